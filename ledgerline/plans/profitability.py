"""Client and product profitability: asset margin, liability margin, fees and allocated capital.

For a reporting date P the asset-side margins get a risk weight (current
period, then the period two months earlier, then a default of 1) and an
allocated capital; liability margins and fees are added; everything is summed
per client unit and product and stored per date by delete-and-insert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.scalar import (date_lit, key_suffix, last_day_py, month_ends,
                                         months_back_end, strip_product_code)
from ledgerline.operators.relational import grouping_level_sets, occurrence_number, \
    occurrence_number_if
from ledgerline.session import fresh_dir
from ledgerline.sources.store import StoredTable, store_delete_insert
from ledgerline.sources.tables import Sources

DEFAULT_P = dt.date(2024, 11, 30)
BACKFILL_DATES = tuple(month_ends(dt.date(2024, 5, 1), dt.date(2024, 12, 31)))
# Placeholder client units that carry no client.
SENTINEL_UNITS = (0, 999999999)
# Applications whose average balance counts even with a zero margin.
BALANCE_APPLICATIONS = ("GARANTIAS", "ESTRANG")
# Guarantees and foreign operations: several rows per operation and month.
REPEATED_PRODUCT = 6867
# Catalog codes that differ from the operations' product codes.
CATALOG_ALIASES = {80001804: 1804, 500101: 6867}
ZERO_CAPITAL_PRODUCT = 1804
DEFAULT_WEIGHT = 1
DEFAULT_WEIGHT_MONTH = 190001
ASSET_SIDE, LIABILITY_SIDE = 1, 2
FEE_ITEM_LIST = "fee_item"

MARGIN_COLS = ("c_mes", "dt_referencia", "num_contribuinte", "c_nic", "c_nuc", "c_produto",
               "num_operacao", "c_moeda", "vl_saldo_medio", "vl_margem", "vl_margem_passiva",
               "vl_margem_comissoes", "vl_capital_afecto", "c_mes_rw", "vl_rw", "vl_rw_rent",
               "vl_rwa", "vl_imparidade")
MARGIN_TYPES = {"c_mes": "int", "dt_referencia": "date", "num_contribuinte": "string",
                "c_nic": "bigint", "c_nuc": "bigint", "c_produto": "int",
                "num_operacao": "string", "c_moeda": "string",
                "vl_saldo_medio": "decimal(15,2)", "vl_margem": "decimal(15,2)",
                "vl_margem_passiva": "decimal(15,2)", "vl_margem_comissoes": "decimal(15,2)",
                "vl_capital_afecto": "double", "c_mes_rw": "int", "vl_rw": "decimal(9,6)",
                "vl_rw_rent": "decimal(9,6)", "vl_rwa": "decimal(15,2)",
                "vl_imparidade": "decimal(15,2)"}
RWA_COLS = ("dt_processamento", "c_mes", "num_operacao", "c_produto", "c_nic", "vl_oper",
            "vl_rw", "vl_rw_rent", "vl_rwa", "vl_imparidade", "key_dgr", "chave")
_SUM = T.DecimalType(25, 2)
PROFIT_STORE = T.StructType([T.StructField(name, kind) for name, kind in (
    ("dt_processamento", T.DateType()), ("cod_anomes", T.IntegerType()), ("nuc", T.LongType()),
    ("cod_produto", T.IntegerType()), ("mrg_fin_act", _SUM), ("mrg_fin_pass", _SUM),
    ("mrg_comissao", _SUM), ("cpa", T.DoubleType()), ("origem_info", T.StringType()))])
PROFIT_KEY = ["dt_processamento", "nuc", "cod_produto"]


class ParameterCheckFailed(RuntimeError):
    """The capital-ratio parameter is missing or repeated for the reporting date."""


def pad_to_margin_schema(df: DataFrame, keep=()) -> DataFrame:
    """Typed NULLs for absent columns so the three revenue streams line up."""
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(MARGIN_TYPES[c]).alias(c)
                       for c in MARGIN_COLS], *keep)


def client_universe(client_units: DataFrame) -> DataFrame:
    """Every client-unit row renamed, with no filter and no deduplication."""
    return client_units.select(F.col("nuc").alias("c_nuc"), F.col("num_contribuinte").alias("nif"),
                               F.col("cod_gestor_nuc").alias("c_gestor"),
                               F.col("cod_balcao_resp").alias("c_orgao"), "nome_nuc")


def operations_margins(margin_ops: DataFrame, p: dt.date = DEFAULT_P) -> DataFrame:
    """Margins at P with ``chave``, numbering repeated guarantee and foreign rows."""
    at_p = margin_ops.filter(F.col("dt_referencia") == date_lit(p))
    order = [F.col("vl_saldo_fim_periodo").desc_nulls_first(),
             F.col("vl_saldo_medio").desc_nulls_first(), F.col("vl_margem").desc_nulls_first(),
             F.col("c_moeda").asc_nulls_first(), F.col("c_aplicacao").asc_nulls_first()]
    return occurrence_number_if(at_p, F.col("c_produto") == REPEATED_PRODUCT,
                                ["dt_referencia", "num_operacao", "c_produto", "c_nic"], order)


def latest_rwa_date(rwa: DataFrame, p: dt.date) -> dt.date | None:
    """The latest risk-weighted-asset period not after P (a single value)."""
    return rwa.filter(F.col("dt_processamento") <= date_lit(p)) \
              .agg(F.max("dt_processamento")).first()[0]


def rwa_current(rwa: DataFrame, p: dt.date = DEFAULT_P, rwa_dates: DataFrame | None = None
                ) -> DataFrame:
    """RWA rows of the latest period not after P, numbered, then code-fixed.

    The period is found first, so the row scan filters on a literal date that
    reaches the Parquet reader.
    """
    d = latest_rwa_date(rwa_dates if rwa_dates is not None else rwa, p)
    if d is None:
        return rwa.limit(0).withColumn("chave", F.lit(1)).select(*RWA_COLS)
    rows = rwa.filter(F.col("dt_processamento") == date_lit(d))
    order = [F.col("vl_oper").desc_nulls_first(), F.col("key_dgr").asc_nulls_first(),
             F.col("vl_rw_rent").desc_nulls_first(), F.col("vl_rw").desc_nulls_first(),
             F.col("vl_rwa").desc_nulls_first(), F.col("vl_imparidade").desc_nulls_first(),
             F.col("c_mes").asc_nulls_first()]
    numbered = occurrence_number(rows, ["dt_processamento", "num_operacao", "c_produto", "c_nic"],
                                 order)
    return numbered.withColumn("num_operacao",
                               strip_product_code(F.col("num_operacao"), F.col("c_produto"))) \
                   .select(*RWA_COLS)


def rwa_prior(rwa: DataFrame, p: dt.date = DEFAULT_P) -> DataFrame:
    """Distinct usable RWA rows at the month end two months before P."""
    d = months_back_end(p, 2)
    usable = rwa.filter((F.col("dt_processamento") == date_lit(d))
                        & (key_suffix(F.col("key_dgr")) != "f")
                        & F.col("vl_rw").isNotNull() & F.col("num_operacao").isNotNull()
                        & F.col("c_produto").isNotNull())
    return (usable.select("c_mes", strip_product_code(F.col("num_operacao"), F.col("c_produto"))
                          .alias("num_operacao"), "c_produto",
                          F.col("c_mes").alias("c_mes_rw"), "vl_rw", "vl_rw_rent", "vl_rwa",
                          "vl_imparidade")
            .dropDuplicates())


def material_client_rows(margins: DataFrame) -> DataFrame:
    """Rows of a real client unit with a non-zero margin, or a balance that counts."""
    nuc = F.col("c_nuc")
    material = ((F.col("vl_margem") != 0)
                | (F.col("c_aplicacao").isin(*BALANCE_APPLICATIONS) & (F.col("vl_saldo_medio") != 0)))
    return margins.filter(nuc.isNotNull() & ~nuc.isin(*SENTINEL_UNITS) & material)


def _operation_code(catalog_code: Column) -> Column:
    out = None
    for catalog, op in CATALOG_ALIASES.items():
        out = (F.when(catalog_code == catalog, F.lit(op)) if out is None
               else out.when(catalog_code == catalog, F.lit(op)))
    return out.otherwise(catalog_code)


def catalog_side(src: Sources, p: dt.date, side: int) -> DataFrame:
    """Catalog products of one balance-sheet side at P (a fixed-size dimension)."""
    return (src.product_catalog.filter((F.col("dt_referencia") == date_lit(p))
                                       & (F.col("c_grande_rubrica_agr") == side))
            .select("c_produto"))


def asset_products(src: Sources, p: dt.date) -> DataFrame:
    """Asset products at P with the code that operations use for them."""
    return catalog_side(src, p, ASSET_SIDE).select(
        F.col("c_produto").alias("cat_produto"),
        _operation_code(F.col("c_produto")).alias("op_produto"))


def margin_products(src: Sources, p: dt.date) -> DataFrame:
    """Product codes of operations whose margin counts on either side at P."""
    return asset_products(src, p).select(F.col("op_produto").alias("c_produto")).union(
        catalog_side(src, p, LIABILITY_SIDE))


def fee_items(src: Sources) -> DataFrame:
    return (src.code_lists.filter(F.col("list_name") == FEE_ITEM_LIST)
            .select(F.col("code").alias("c_item")).dropDuplicates())


def universe_nif(src: Sources) -> DataFrame:
    return client_universe(src.client_units).select("c_nuc", F.col("nif").alias("num_contribuinte"))


def active_margin(src: Sources, p: dt.date = DEFAULT_P, with_source: bool = False) -> DataFrame:
    """Asset-side margins with current, fallback or default weight and allocated capital.

    Repeated matches multiply rows on purpose: two catalog products for one
    operation product, a unit listed twice, several fallback rows or two
    parameter rows each yield more rows.
    """
    rows = material_client_rows(operations_margins(src.margin_ops, p))
    catalog = asset_products(src, p)
    base = rows.join(catalog, rows["c_produto"] == catalog["op_produto"]) \
        .drop("c_produto", "op_produto").withColumnRenamed("cat_produto", "c_produto")
    base = base.join(universe_nif(src), "c_nuc")

    cur = rwa_current(src.rwa_histo, p)
    cur = cur.filter((F.col("dt_processamento") == date_lit(p)) & F.col("key_dgr").isNotNull()
                     & (key_suffix(F.col("key_dgr")) != "f"))
    cur = cur.select(F.col("dt_processamento").alias("dt_referencia"), "num_operacao", "c_produto",
                     "c_nic", "chave", F.col("c_mes").alias("c_mes_rw"), "vl_rw", "vl_rw_rent",
                     "vl_rwa", "vl_imparidade")
    weighted = base.join(cur, ["dt_referencia", "num_operacao", "c_produto", "c_nic", "chave"],
                         "left")
    weighted = weighted.withColumn("_cur", F.col("vl_rw_rent").isNotNull())

    prior = rwa_prior(src.rwa_histo, p).select(
        F.col("num_operacao").alias("fb_op"), F.col("c_produto").alias("fb_produto"),
        *[F.col(c).alias("fb_" + c) for c in ("c_mes_rw", "vl_rw", "vl_rw_rent", "vl_rwa",
                                              "vl_imparidade")])
    cond = ((weighted["c_produto"] == prior["fb_produto"])
            & (weighted["num_operacao"] == prior["fb_op"]) & weighted["vl_rw_rent"].isNull())
    filled = weighted.join(prior, cond, "left")
    for c in ("c_mes_rw", "vl_rw", "vl_rw_rent", "vl_rwa", "vl_imparidade"):
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.col("fb_" + c)))
    filled = filled.withColumn("_prior", ~F.col("_cur") & F.col("vl_rw_rent").isNotNull())

    params = (src.capital_params.filter(F.col("dt_processamento") == date_lit(p))
              .select("taxa_nvl_cap_proprio"))
    days = last_day_py(p).day
    weight = F.coalesce(F.col("vl_rw_rent"), F.lit(DEFAULT_WEIGHT).cast("decimal(9,6)"))
    capital = F.when(F.col("c_produto") == ZERO_CAPITAL_PRODUCT, F.lit(0.0)).otherwise(
        F.col("vl_saldo_medio").cast("double") * F.col("taxa_nvl_cap_proprio").cast("double")
        * weight.cast("double") / F.lit(360.0) * F.lit(float(days)))
    # One row of parameters per date (checked before profitability runs): a
    # broadcast of a single row.
    out = (filled.crossJoin(params)
           .withColumn("vl_capital_afecto", capital)
           .withColumn("vl_rw_rent", weight)
           .withColumn("c_mes_rw", F.coalesce(F.col("c_mes_rw"), F.lit(DEFAULT_WEIGHT_MONTH)))
           .withColumn("c_mes", F.lit(p.year * 100 + p.month)))
    shaped = pad_to_margin_schema(out)
    if not with_source:
        return shaped
    # Where the weight came from: the current period, the fallback period or the default.
    source = F.when(F.col("_cur"), "current").when(F.col("_prior"), "prior").otherwise("default")
    return pad_to_margin_schema(out.withColumn("source", source), keep=["source"])


def passive_margin(src: Sources, p: dt.date = DEFAULT_P) -> DataFrame:
    """Liability-side margins at P for client units in the universe.

    They take no risk weight, so repeated rows need no occurrence number.
    """
    rows = material_client_rows(src.margin_ops.filter(F.col("dt_referencia") == date_lit(p)))
    out = (rows.join(catalog_side(src, p, LIABILITY_SIDE), "c_produto")
           .join(universe_nif(src), "c_nuc")
           .withColumn("vl_margem_passiva", F.col("vl_margem"))
           .withColumn("c_mes", F.lit(p.year * 100 + p.month))
           .drop("vl_margem"))
    return pad_to_margin_schema(out)


def commissions(src: Sources, p: dt.date = DEFAULT_P) -> DataFrame:
    """Fees at P for known fee items and client units, dated at the month end."""
    fees = src.fee_ops.filter(F.col("dt_processamento") == date_lit(p))
    out = (fees.join(fee_items(src), "c_item", "left_semi")
           .join(client_universe(src.client_units).select("c_nuc"), "c_nuc")
           .select("c_mes", F.last_day("dt_processamento").alias("dt_referencia"), "c_nuc",
                   "c_produto", F.col("vl_comissao").alias("vl_margem_comissoes")))
    return pad_to_margin_schema(out)


def param_rows(capital_params: DataFrame, p: dt.date) -> int:
    return capital_params.filter(F.col("dt_processamento") == date_lit(p)).count()


def dq_single_param(capital_params: DataFrame, p: dt.date = DEFAULT_P) -> DataFrame:
    """One row: the reporting date, its parameter rows and whether there is exactly one."""
    at_p = capital_params.filter(F.col("dt_processamento") == date_lit(p))
    return at_p.agg(F.count(F.lit(1)).alias("param_rows")).select(
        date_lit(p).alias("p"), "param_rows", (F.col("param_rows") == 1).alias("ok"))


def profitability_batch(src: Sources, p: dt.date = DEFAULT_P) -> DataFrame:
    """Per (date, month, unit, product): the four revenue and capital measures at P.

    Fails unless exactly one capital parameter row exists at P.
    """
    n = param_rows(src.capital_params, p)
    if n != 1:
        raise ParameterCheckFailed(f"{n} capital parameter rows at {p}")
    parts = active_margin(src, p).unionByName(passive_margin(src, p)).unionByName(commissions(src, p))
    products = src.product_catalog.filter(F.col("dt_referencia") == date_lit(p)).select("c_produto")
    joined = (parts.join(client_universe(src.client_units).select("c_nuc"), "c_nuc")
              .join(products, "c_produto"))

    def total(c):
        return F.sum(F.coalesce(F.col(c), F.lit(0).cast(MARGIN_TYPES[c])))

    return (joined.groupBy("dt_referencia", "c_mes", "c_nuc", "c_produto")
            .agg(total("vl_margem").cast("decimal(25,2)").alias("mrg_fin_act"),
                 total("vl_margem_passiva").cast("decimal(25,2)").alias("mrg_fin_pass"),
                 total("vl_margem_comissoes").cast("decimal(25,2)").alias("mrg_comissao"),
                 F.sum(F.coalesce("vl_capital_afecto", F.lit(0.0))).alias("cpa"))
            .select(F.col("dt_referencia").alias("dt_processamento"),
                    F.col("c_mes").alias("cod_anomes"), F.col("c_nuc").alias("nuc"),
                    F.col("c_produto").alias("cod_produto"), "mrg_fin_act", "mrg_fin_pass",
                    "mrg_comissao", "cpa", F.lit(None).cast("string").alias("origem_info")))


def profit_table(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, root, PROFIT_STORE, "dt_processamento")


def store_profitability(spark: SparkSession, src: Sources, root: str, p: dt.date) -> DataFrame:
    """One run for P into the store, which is returned.

    Fails and writes nothing unless exactly one capital parameter row exists at P.
    """
    batch = profitability_batch(src, p)
    # Rows are dated P, and fees at P's month end.
    touched = sorted({p, last_day_py(p)})
    table = profit_table(spark, root)
    store_delete_insert(table, batch, PROFIT_KEY, touched=touched)
    return table.read()


def record_failed_run(spark: SparkSession, root: str, p: dt.date, reason: str) -> None:
    """Append a skipped reporting date to the store's run log."""
    row = spark.createDataFrame([(p, reason)], "dt_processamento date, reason string")
    row.write.mode("append").parquet(f"{root.rstrip('/')}/_failed_runs")


def stored_profitability(spark: SparkSession, src: Sources, dates, root: str | None = None
                         ) -> tuple[DataFrame, list[dt.date]]:
    """Run the dates in order into one store; returns the store and the failed dates.

    A date whose parameter check fails stores nothing, is logged under
    ``_failed_runs`` in the store folder, and does not stop later dates.
    """
    root = root or fresh_dir(spark, "profitability")
    failed = []
    for p in dates:
        try:
            store_profitability(spark, src, root, p)
        except ParameterCheckFailed as reason:
            failed.append(p)
            record_failed_run(spark, root, p, str(reason))
    return profit_table(spark, root).read(), failed


def client_profitability(profit: DataFrame) -> DataFrame:
    return (profit.groupBy("dt_processamento", "nuc")
            .agg(F.sum("mrg_fin_act").cast("decimal(25,2)").alias("mrg_fin_act"),
                 F.sum("mrg_fin_pass").cast("decimal(25,2)").alias("mrg_fin_pass"),
                 F.sum("mrg_comissao").cast("decimal(25,2)").alias("mrg_comissao"),
                 F.sum("cpa").alias("cpa"),
                 F.countDistinct("cod_produto").alias("products"))
            .withColumn("total_margin", (F.col("mrg_fin_act") + F.col("mrg_fin_pass")
                                         + F.col("mrg_comissao")).cast("decimal(26,2)")))


def product_profitability(profit: DataFrame, catalog: DataFrame, p: dt.date) -> DataFrame:
    names = catalog.filter(F.col("dt_referencia") == date_lit(p)).select(
        F.col("c_produto").alias("cod_produto"), "d_produto")
    sums = (profit.groupBy("dt_processamento", "cod_produto")
            .agg(F.sum("mrg_fin_act").cast("decimal(25,2)").alias("mrg_fin_act"),
                 F.sum("mrg_fin_pass").cast("decimal(25,2)").alias("mrg_fin_pass"),
                 F.sum("mrg_comissao").cast("decimal(25,2)").alias("mrg_comissao"),
                 F.sum("cpa").alias("cpa"), F.countDistinct("nuc").alias("clients")))
    return sums.join(names, "cod_produto", "left").select(
        "dt_processamento", "cod_produto", "d_produto", "mrg_fin_act", "mrg_fin_pass",
        "mrg_comissao", "cpa", "clients")


def profitability_by_branch(profit: DataFrame, client_units: DataFrame, branches: DataFrame
                            ) -> DataFrame:
    """Profitability summed per branch, area, region and network of the units' branches."""
    unit_branch = client_units.select(F.col("nuc"), F.col("cod_balcao_resp").alias("c_orgao_resp")) \
        .dropDuplicates()
    tree = branches.filter(F.col("c_area").isNotNull() & F.col("c_regiao").isNotNull()
                           & F.col("c_rede").isNotNull()) \
        .select("c_orgao_resp", "c_area", "c_regiao", "c_rede")
    rows = profit.join(unit_branch, "nuc").join(tree, "c_orgao_resp")
    levels = (("c_rede", "c_regiao", "c_area", "c_orgao_resp"), ("c_rede", "c_regiao", "c_area"),
              ("c_rede", "c_regiao"), ("c_rede",))
    out = grouping_level_sets(rows, ["dt_processamento"], levels, [
        F.sum("mrg_fin_act").cast("decimal(25,2)").alias("mrg_fin_act"),
        F.sum("mrg_fin_pass").cast("decimal(25,2)").alias("mrg_fin_pass"),
        F.sum("mrg_comissao").cast("decimal(25,2)").alias("mrg_comissao"),
        F.sum("cpa").alias("cpa"), F.countDistinct("nuc").alias("clients")])
    return out.select("dt_processamento", "c_nivel", "c_rede", "c_regiao", "c_area",
                      "c_orgao_resp", "mrg_fin_act", "mrg_fin_pass", "mrg_comissao", "cpa",
                      "clients")


def profitability_key_repeats(profit: DataFrame) -> DataFrame:
    return (profit.groupBy("dt_processamento", "nuc", "cod_produto")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("cod_anomes").alias("months"))
            .filter(F.col("rows") > 1))


def universe_duplicates(client_units: DataFrame) -> DataFrame:
    """Units listed more than once, with the number of distinct variants (NULLs equal)."""
    variant = F.struct("num_contribuinte", "cod_gestor_nuc", "cod_balcao_resp", "nome_nuc")
    per_variant = client_units.groupBy("nuc", variant.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    return (per_variant.groupBy("nuc").agg(F.sum("_n").alias("rows"),
                                           F.count(F.lit(1)).alias("variants"))
            .filter(F.col("rows") > 1)
            .select("nuc", F.col("rows").cast("bigint"), F.col("variants").cast("bigint")))


def weight_source(active: DataFrame) -> DataFrame:
    return (active.groupBy("c_produto", "source")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("vl_saldo_medio").cast("decimal(25,2)").alias("balance")))


def margin_multiplicity(margins: DataFrame, active: DataFrame) -> DataFrame:
    src_rows = margins.groupBy("num_operacao", "c_nic").agg(F.count(F.lit(1)).alias("source_rows"))
    out_rows = active.groupBy("num_operacao", "c_nic").agg(F.count(F.lit(1)).alias("output_rows"))
    return (src_rows.join(out_rows, ["num_operacao", "c_nic"])
            .filter(F.col("output_rows") > F.col("source_rows")))


# ---------------------------------------------------------------- jobs over a source folder

def client_universe_job(spark: SparkSession, folder: str) -> DataFrame:
    return client_universe(Sources(spark, folder).client_units)


def operations_margins_job(spark: SparkSession, folder: str) -> DataFrame:
    return operations_margins(Sources(spark, folder).margin_ops)


def rwa_current_job(spark: SparkSession, folder: str) -> DataFrame:
    return rwa_current(Sources(spark, folder).rwa_histo)


def rwa_prior_job(spark: SparkSession, folder: str) -> DataFrame:
    return rwa_prior(Sources(spark, folder).rwa_histo)


def active_margin_job(spark: SparkSession, folder: str) -> DataFrame:
    return active_margin(Sources(spark, folder))


def passive_margin_job(spark: SparkSession, folder: str) -> DataFrame:
    return passive_margin(Sources(spark, folder))


def commissions_job(spark: SparkSession, folder: str) -> DataFrame:
    return commissions(Sources(spark, folder))


def profitability_job(spark: SparkSession, folder: str, p: dt.date = DEFAULT_P) -> DataFrame:
    root = fresh_dir(spark, "profitability")
    return store_profitability(spark, Sources(spark, folder), root, p)


def dq_single_param_job(spark: SparkSession, folder: str) -> DataFrame:
    return dq_single_param(Sources(spark, folder).capital_params)


def dq_profitability_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return profitability_key_repeats(profitability_job(spark, folder))


def profitability_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    return stored_profitability(spark, Sources(spark, folder), list(BACKFILL_DATES))[0]


def client_profitability_job(spark: SparkSession, folder: str) -> DataFrame:
    return client_profitability(profitability_job(spark, folder))


def product_profitability_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return product_profitability(profitability_job(spark, folder), src.product_catalog, DEFAULT_P)


def profitability_by_branch_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return profitability_by_branch(profitability_job(spark, folder), src.client_units, src.branches)


def dq_universe_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return universe_duplicates(Sources(spark, folder).client_units)


def dq_weight_source_job(spark: SparkSession, folder: str) -> DataFrame:
    return weight_source(active_margin(Sources(spark, folder), with_source=True))


def dq_margin_multiplicity_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return margin_multiplicity(operations_margins(src.margin_ops), active_margin(src))
