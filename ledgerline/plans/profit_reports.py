"""Reports that explain profitability: what the sources delivered and where it went, and why
margins change from month to month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.scalar import date_lit
from ledgerline.plans import profitability as pf
from ledgerline.session import fresh_dir
from ledgerline.sources.tables import Sources

AMOUNT = "decimal(25,2)"


# ---------------------------------------------------------------- delivered against reported

def _amount(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(AMOUNT)


def _matched(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Rows with ``flag`` set where their key is in ``keys``, which may repeat it."""
    return rows.join(keys.distinct().withColumn(flag, F.lit(True)), keys.columns, "left")


def _account_for(source: str, rows: DataFrame, amount: str, reasons: dict[str, Column],
                 reported: DataFrame) -> DataFrame:
    """One row per item: delivered, lost by reason, reported, and added by repeated matches.

    A row is lost for the first of ``reasons`` that applies. ``reported`` is a
    single row with the reported total.
    """
    reason = F.coalesce(*[F.when(applies, F.lit(name)) for name, applies in reasons.items()])
    named = rows.select(F.col(amount).alias("amount"), reason.alias("reason"))
    sums = named.agg(_amount(F.col("amount")).alias("delivered"), *[
        _amount(F.when(F.col("reason") == name, F.col("amount"))).alias(name) for name in reasons])
    kept = F.col("delivered")
    for name in reasons:
        kept = kept - F.col(name)
    both = sums.join(reported).withColumn("repeated", F.col("reported") - kept)  # two single rows
    items = ["delivered", *reasons, "reported", "repeated"]
    return both.select(F.explode(F.array(*[
        F.struct(F.lit(source).alias("source"), F.lit(item).alias("item"),
                 F.col(item).cast(AMOUNT).alias("amount")) for item in items])).alias("row")).select(
        "row.*")


def reconciliation(src: Sources, profit: DataFrame, p: dt.date = pf.DEFAULT_P) -> DataFrame:
    """Why the margins and fees of the sources at P differ from those in the profitability table.

    ``profit`` holds the stored profitability of P. Source rows that match no
    client, product, fee item or unit are lost. A product or unit that is listed
    more than once adds its rows again; what is reported beyond the kept amounts
    is therefore ``repeated``.
    """
    units = src.client_units.select(F.col("nuc").alias("c_nuc"))
    totals = profit.filter(F.col("dt_processamento") == date_lit(p))

    margins = _matched(src.margin_ops.filter(F.col("dt_referencia") == date_lit(p)), units, "_unit")
    margins = _matched(margins, pf.margin_products(src, p), "_product")
    no_client = F.col("c_nuc").isNull() | F.col("c_nuc").isin(*pf.SENTINEL_UNITS)
    fees = _matched(src.fee_ops.filter(F.col("dt_processamento") == date_lit(p)), units, "_unit")
    fees = _matched(fees, src.product_catalog.filter(F.col("dt_referencia") == date_lit(p))
                    .select("c_produto"), "_product")
    fees = _matched(fees, pf.fee_items(src), "_item")

    unknown = {"unknown_product": F.col("_product").isNull(), "unknown_unit": F.col("_unit").isNull()}
    return _account_for(
        "margins", margins, "vl_margem", {"no_client": no_client, **unknown},
        totals.agg(_amount(F.col("mrg_fin_act") + F.col("mrg_fin_pass")).alias("reported"))
    ).unionByName(_account_for(
        "fees", fees, "vl_comissao", {"unknown_item": F.col("_item").isNull(), **unknown},
        totals.agg(_amount(F.col("mrg_comissao")).alias("reported"))))


# ---------------------------------------------------------------- why margins change

def margin_change_drivers(margins: DataFrame) -> DataFrame:
    """Each product's change in margin between month ends, split into its causes.

    Clients that came and went account for ``gained`` and ``lost``. For those who
    stayed, ``volume`` is what the change of balance brings at the earlier rate,
    and ``rate`` the rest. A client's month is summed first and then counts as
    the later state at its own month end and as the earlier one at the next,
    so both meet in one aggregate without a join.
    """
    ends = margins.filter(F.col("dt_referencia") == F.last_day("dt_referencia"))
    first, last = ends.agg(F.min("dt_referencia"), F.max("dt_referencia")).first()
    client = ["c_produto", "c_nuc"]
    states = ends.groupBy("dt_referencia", *client).agg(F.struct(
        _amount(F.col("vl_saldo_medio")).alias("balance"),
        _amount(F.col("vl_margem")).alias("margin")).alias("state"))
    none = F.lit(None).cast(states.schema["state"].dataType)
    following = F.last_day(F.add_months("dt_referencia", 1))
    seen = states.select(*client, F.explode(F.array(
        F.struct(F.col("dt_referencia").alias("at"), none.alias("old"), F.col("state").alias("new")),
        F.struct(following.alias("at"), F.col("state").alias("old"), none.alias("new")))).alias("s"))
    pairs = seen.select(*client, "s.*").filter(
        (F.col("at") > F.lit(first)) & (F.col("at") <= F.lit(last))).groupBy("at", *client).agg(
        F.max("old").alias("old"), F.max("new").alias("new"))

    stayed = F.col("old").isNotNull() & F.col("new").isNotNull()
    m0, m1, b0, b1 = (F.col(c).cast("double") for c in (
        "old.margin", "new.margin", "old.balance", "new.balance"))
    volume = F.when(b0 == 0, 0.0).otherwise(m0 * (b1 - b0) / F.nullif(b0, F.lit(0.0)))
    rate = m1 - m0 - volume

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(stayed, value)), F.lit(0.0))

    return pairs.groupBy(F.col("at").alias("dt_referencia"), "c_produto").agg(
        _amount(F.col("old.margin")).alias("margin_before"),
        _amount(F.when(F.col("old").isNull(), F.col("new.margin"))).alias("gained"),
        _amount(F.when(F.col("new").isNull(), -F.col("old.margin"))).alias("lost"),
        total(volume).alias("volume"), total(rate).alias("rate"),
        _amount(F.col("new.margin")).alias("margin_after"))


# ---------------------------------------------------------------- jobs over a source folder

def profitability_reconciliation_job(spark: SparkSession, folder: str,
                                     p: dt.date = pf.DEFAULT_P) -> DataFrame:
    """Delivered, lost and reported amounts after a profitability run for P."""
    src = Sources(spark, folder)
    profit = pf.store_profitability(spark, src, fresh_dir(spark, "profitability"), p)
    return reconciliation(src, profit, p)


def margin_change_drivers_job(spark: SparkSession, folder: str) -> DataFrame:
    return margin_change_drivers(Sources(spark, folder).margin_ops)
