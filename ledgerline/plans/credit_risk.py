"""Borrower-profile indicator 2: the share of recent credit that is delinquent or in litigation.

For a reporting date P, operations opened within 180 days are labelled with
their branch, product and status, enriched with the derived installment
number, stored per date by delete-and-insert, then counted per branch and
summed up through area, region and network, monthly and quarterly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.scalar import date_lit, month_ends, quarter_key, safe_percentage
from ledgerline.operators.relational import asof_join, global_row_id, grouping_level_sets
from ledgerline.session import fresh_dir
from ledgerline.sources.store import StoredTable, store_delete_insert
from ledgerline.sources.tables import Sources

DEFAULT_P = dt.date(2024, 12, 31)
RECENT_DAYS = 180
# Status 15 is litigation with an agreement; it never counts as recent credit.
EXCLUDED_STATUS = 15
# Products left out of the recent operations.
EXCLUDED_RECENT_PRODUCTS = (1402, 10016)
# Restructured products and excluded product subfamilies.
RESTRUCTURED_PRODUCTS = (1808, 1873, 1249, 1403, 1809, 1874)
EXCLUDED_SUBFAMILIES = (51, 53, 28, 40, 52)
# Delinquent (11) and litigation (16) statuses make an operation irregular.
IRREGULAR_STATUS = (11, 16)
# The installment date before the first installment.
NO_INSTALLMENT = dt.date(1900, 1, 1)
# Instant consumer credit pre-approvals.
INSTANT_CREDIT_CATEGORY = 32
INDICATOR = 2
MONTHLY_DATES = (dt.date(2024, 10, 31), dt.date(2024, 11, 30), dt.date(2024, 12, 31))
BACKFILL_DATES = tuple(month_ends(dt.date(2024, 1, 1), dt.date(2024, 12, 31)))

RECENT_COLS = (
    "d_produto", "c_produto", "d_situacao", "c_situacao", "dt_processamento", "c_nuc", "c_nic",
    "num_operacao", "num_operacao_ant", "c_orgao_resp", "vl_emprestimo", "vl_devedor",
    "dt_ini_incump", "vl_total_util", "num_total_prest", "num_ult_prest", "dt_ult_prest",
    "prazo_carencia", "prazo_amortiz", "dt_abertura", "dt_vencimento", "c_period_cobr_utiliz",
    "dt_carregamento", "dt_prim_utilizacao", "dt_prox_prest", "fl_pre_aprov_cred_imediato",
    "vl_pre_aprov_cred_imediato", "id")
ENRICHED_COLS = RECENT_COLS + ("dt_pre_aprov_cred_imediato",)
HIERARCHY_COLS = ("c_rede", "d_rede", "c_regiao", "d_regiao", "c_area", "d_area",
                  "c_orgao_resp", "d_orgao_resp")
DETAIL_COLS = (
    "c_periodo", "dt_processamento", "c_rede", "d_rede", "c_regiao", "d_regiao", "c_area",
    "d_area", "c_orgao_resp", "d_orgao_resp", "c_indicador", "c_produto", "d_produto",
    "c_situacao", "d_situacao", "c_nuc", "c_nic", "num_operacao", "num_operacao_ant",
    "vl_emprestimo", "vl_devedor", "dt_ini_incump", "vl_total_util", "num_total_prest",
    "num_ult_prest", "dt_ult_prest", "prazo_carencia", "prazo_amortiz", "dt_abertura",
    "dt_vencimento", "c_period_cobr_utiliz", "dt_carregamento", "dt_prim_utilizacao",
    "dt_prox_prest", "fl_pre_aprov_cred_imediato", "vl_pre_aprov_cred_imediato", "id",
    "dt_pre_aprov_cred_imediato")
DETAIL_KEY = ["c_indicador", "dt_processamento", "num_operacao"]
MONTHLY_COLS = ("c_periodo", "dt_processamento", "c_nivel", *HIERARCHY_COLS, "c_indicador",
                "numoper_total", "numoper_irreg", "vl_indicador")
QUARTERLY_COLS = ("c_periodo", "c_nivel", *HIERARCHY_COLS, "c_indicador", "numoper_total",
                  "numoper_irreg", "vl_indicador")
# Hierarchy levels from the branch (4) to the network (1).
LEVELS = (
    ("c_rede", "d_rede", "c_regiao", "d_regiao", "c_area", "d_area", "c_orgao_resp", "d_orgao_resp"),
    ("c_rede", "d_rede", "c_regiao", "d_regiao", "c_area", "d_area"),
    ("c_rede", "d_rede", "c_regiao", "d_regiao"),
    ("c_rede", "d_rede"),
)


def recent_filter(ops: DataFrame, p: dt.date) -> DataFrame:
    """Operations at P opened at most 180 days before P (later openings pass).

    Bare column comparisons with literals, so every condition reaches the scan.
    A NULL status or product drops the row.
    """
    return ops.filter(
        (F.col("dt_processamento") == date_lit(p))
        & (F.col("dt_abertura") >= date_lit(p - dt.timedelta(days=RECENT_DAYS)))
        & (F.col("c_situacao") != EXCLUDED_STATUS)
        & ~F.col("c_produto").isin(*EXCLUDED_RECENT_PRODUCTS))


def products_at(src: Sources, p: dt.date) -> DataFrame:
    """Product versions at P; the catalog has one row per product and version date."""
    return src.product_catalog.filter(F.col("dt_referencia") == date_lit(p))


def status_labels(src: Sources) -> DataFrame:
    return (src.code_lists.filter(F.col("list_name") == "status")
            .select(F.col("code").alias("c_situacao"), F.col("label").alias("d_situacao")))


def _recent_labelled(src: Sources, p: dt.date) -> DataFrame:
    ops = recent_filter(src.credit_ops_histo, p)
    branch = (src.unit_branch_histo.filter(F.col("dt_processamento") == date_lit(p))
              .select("c_nuc", "dt_processamento", "c_orgao_resp"))
    product = products_at(src, p).select("c_produto", "d_produto", "c_subfammis")
    joined = (ops.join(branch, ["c_nuc", "dt_processamento"])
              .join(product, "c_produto")
              .join(status_labels(src), "c_situacao")
              .withColumn("num_ult_prest", F.lit(0).cast("int"))
              .withColumn("fl_pre_aprov_cred_imediato", F.lit(0).cast("smallint"))
              .withColumn("vl_pre_aprov_cred_imediato", F.lit(None).cast("decimal(13,2)")))
    order = [F.col(c).asc_nulls_first() for c in
             ("num_operacao", "c_orgao_resp", "c_produto", "c_situacao", "c_nic", "dt_abertura")]
    # Range bounds come from the filtered scan, which covers every joined row.
    return global_row_id(joined, "num_operacao", order, "id", bounds=ops.select("num_operacao"))


def credit_ops_recent(src: Sources, p: dt.date = DEFAULT_P) -> DataFrame:
    """Recent operations at P with branch, product and status labels and a running id."""
    return _recent_labelled(src, p).select(*RECENT_COLS)


def installment_numbers(history: DataFrame) -> DataFrame:
    """Last-installment number per operation from its monthly history.

    F is the earliest installment date after 1900-01-01. Among the distinct
    (date, opening date, status) rows dated on a month end from F on, the
    highest rank by date is 1 plus the rows dated before the last date. The
    history is read and shuffled once, by operation, which serves every step.
    """
    paid = F.when(F.col("dt_ult_prest") > date_lit(NO_INSTALLMENT), F.col("dt_ult_prest"))
    counts = ((F.col("dt_processamento") == F.last_day("dt_processamento"))
              & (F.col("dt_processamento") >= F.col("dt_first_installment")))
    keys = ["num_operacao", "dt_first_installment"]
    per_date = (history.withColumn("dt_first_installment",
                                   F.min(paid).over(Window.partitionBy("num_operacao")))
                .groupBy(*keys, "dt_processamento")
                .agg(F.countDistinct(F.when(counts, F.struct("dt_abertura", "c_situacao")))
                     .alias("n")))
    last = F.max_by("n", F.when(F.col("n") > 0, F.col("dt_processamento")))
    return per_date.groupBy(*keys).agg(
        F.coalesce(F.sum("n") - last + 1, F.lit(0)).cast("int").alias("num_ult_prest"))


def preapproval_asof(recent: DataFrame, preapprovals: DataFrame) -> DataFrame:
    """Add the latest instant-credit pre-approval date on or before the opening date."""
    usable = preapprovals.filter((F.col("c_categoria") == INSTANT_CREDIT_CATEGORY)
                                 & (F.col("vl_risco_disponivel") > 0)
                                 & F.col("c_nic").isNotNull())
    dates = usable.select("c_nic", "dt_processamento").dropDuplicates()
    return asof_join(recent, dates, by="c_nic", left_time="dt_abertura",
                     right_time="dt_processamento", value=F.col("dt_processamento"),
                     out="dt_pre_aprov_cred_imediato")


def credit_ops_enriched(src: Sources, p: dt.date = DEFAULT_P,
                        preapproval_flag: int = 0) -> DataFrame:
    """Recent operations without restructured products, with the installment number.

    The pre-approval date is blanked while the pre-approval flag is 0; with
    another flag it comes from the as-of join.
    """
    recent = _recent_labelled(src, p)
    kept = recent.filter(~F.col("c_produto").isin(*RESTRUCTURED_PRODUCTS)
                         & ~F.col("c_subfammis").isin(*EXCLUDED_SUBFAMILIES))
    history = src.credit_ops_histo.select("num_operacao", "dt_processamento", "dt_abertura",
                                          "c_situacao", "dt_ult_prest")
    # The operations at P that pass the recent filter: a superset of the kept
    # ones, read straight from the scan instead of recomputing the labelled joins.
    wanted = recent_filter(src.credit_ops_histo, p).select("num_operacao").dropDuplicates()
    inst = installment_numbers(history.join(wanted, "num_operacao", "left_semi"))
    out = (kept.drop("num_ult_prest")
           .join(inst.select("num_operacao", "num_ult_prest"), "num_operacao", "left")
           .withColumn("num_ult_prest", F.coalesce("num_ult_prest", F.lit(0)).cast("int")))
    if preapproval_flag == 0:
        out = out.withColumn("dt_pre_aprov_cred_imediato", F.lit(None).cast("date"))
    else:
        out = preapproval_asof(out, src.preapprovals)
    return out.withColumn("fl_pre_aprov_cred_imediato",
                          F.lit(preapproval_flag).cast("smallint")).select(*ENRICHED_COLS)


def borrower_profile_batch(src: Sources, p: dt.date = DEFAULT_P,
                           preapproval_flag: int = 0) -> DataFrame:
    """Indicator-2 detail rows at P: enriched operations with hierarchy and quarter."""
    branches = (src.branches
                .filter(F.col("c_area").isNotNull() & F.col("c_regiao").isNotNull()
                        & F.col("c_rede").isNotNull())
                .select(*HIERARCHY_COLS))
    rows = credit_ops_enriched(src, p, preapproval_flag).join(branches, "c_orgao_resp")
    return (rows.withColumn("c_indicador", F.lit(INDICATOR).cast("int"))
            .withColumn("c_periodo", quarter_key(F.col("dt_processamento")))
            .select(*DETAIL_COLS))


def detail_table(spark: SparkSession, root: str, sample: DataFrame) -> StoredTable:
    return StoredTable(spark, root, sample.schema, "dt_processamento")


def store_borrower_profile(spark: SparkSession, src: Sources, root: str, p: dt.date,
                           preapproval_flag: int = 0) -> None:
    """One run for P: delete stored rows of the batch's keys, insert the batch.

    Only P's processing-date partition is rewritten. With the pre-approval flag
    set, the stored rows keep it and the pre-approval date.
    """
    batch = borrower_profile_batch(src, p, preapproval_flag)
    store_delete_insert(detail_table(spark, root, batch), batch, DETAIL_KEY, touched=[p])


def borrower_profile_monthly(detail: DataFrame) -> DataFrame:
    """Distinct and irregular operations per branch and date, summed up the hierarchy.

    Operations are first reduced to one row per branch, date and operation,
    so the two distinct counts become plain counts and sums; the four levels
    then come out of one grouping-sets aggregate. Upper levels sum branch
    counts, so an operation in two branches counts twice above.
    """
    d = detail.filter(F.col("c_indicador") == INDICATOR)
    keys = ["c_periodo", "dt_processamento", *HIERARCHY_COLS]
    per_op = d.groupBy(*keys, "num_operacao").agg(
        F.max(F.col("c_situacao").isin(*IRREGULAR_STATUS).cast("int")).alias("irreg"))
    per_branch = per_op.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"),
                                           F.coalesce(F.sum("irreg"), F.lit(0)).alias("irr"))
    levels = grouping_level_sets(per_branch, ["c_periodo", "dt_processamento"], LEVELS,
                                 [F.sum("total").alias("numoper_total"),
                                  F.sum("irr").alias("numoper_irreg")])
    return (levels.withColumn("c_indicador", F.lit(INDICATOR).cast("int"))
            .withColumn("numoper_total", F.col("numoper_total").cast("bigint"))
            .withColumn("numoper_irreg", F.col("numoper_irreg").cast("bigint"))
            .withColumn("vl_indicador", safe_percentage(F.col("numoper_irreg"), F.col("numoper_total")))
            .select(*MONTHLY_COLS))


def borrower_profile_quarterly(monthly: DataFrame) -> DataFrame:
    """Per quarter: sums of counts and the unweighted mean of the monthly percentages."""
    keys = ["c_periodo", "c_nivel", *HIERARCHY_COLS, "c_indicador"]
    return (monthly.groupBy(*keys)
            .agg(F.sum("numoper_total").cast("bigint").alias("numoper_total"),
                 F.sum("numoper_irreg").cast("bigint").alias("numoper_irreg"),
                 F.avg("vl_indicador").alias("vl_indicador"))
            .select(*QUARTERLY_COLS))


def order_report(report: DataFrame) -> DataFrame:
    """Presentation order of the indicator reports: period, date, level, then codes.

    Applied only where a report is shown; stored results stay unordered, so no
    job pays for a global sort.
    """
    keys = [c for c in ("c_periodo", "dt_processamento", "c_nivel", "c_rede", "c_regiao",
                        "c_area", "c_orgao_resp") if c in report.columns]
    return report.orderBy(*[F.col(c).asc_nulls_last() for c in keys])


def irregular_share_approx(detail: DataFrame, lg_k: int = 16) -> DataFrame:
    """Monthly indicator-2 counts estimated with mergeable HLL sketches.

    Sketches are built map-side per branch and date, so no shuffle by
    operation is needed. Small counts stay exact because the sketch keeps
    individual hashes until it fills up.
    """
    d = detail.filter(F.col("c_indicador") == INDICATOR)
    codes = ("c_rede", "c_regiao", "c_area", "c_orgao_resp")
    irregular = F.when(F.col("c_situacao").isin(*IRREGULAR_STATUS), F.col("num_operacao"))
    per_branch = d.groupBy("c_periodo", "dt_processamento", *codes).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("num_operacao", lg_k)).alias("t"),
        F.hll_sketch_estimate(F.hll_sketch_agg(irregular, lg_k)).alias("i"))
    levels = grouping_level_sets(
        per_branch, ["c_periodo", "dt_processamento"],
        (codes, codes[:3], codes[:2], codes[:1]),
        [F.sum("t").cast("double").alias("numoper_total_est"),
         F.sum("i").cast("double").alias("numoper_irreg_est")])
    return (levels.withColumn("vl_indicador_est",
                              safe_percentage(F.col("numoper_irreg_est"), F.col("numoper_total_est")))
            .select("c_periodo", "dt_processamento", "c_nivel", *codes, "numoper_total_est",
                    "numoper_irreg_est", "vl_indicador_est"))


def credit_join_losses(src: Sources, p: dt.date = DEFAULT_P) -> DataFrame:
    """Recent operations at P that the indicator's inner joins drop, by reason."""
    ops = recent_filter(src.credit_ops_histo, p).select(
        "num_operacao", "c_nuc", "dt_processamento", "c_produto", "c_situacao")
    valid = src.branches.select(
        "c_orgao_resp",
        (F.col("c_area").isNotNull() & F.col("c_regiao").isNotNull()
         & F.col("c_rede").isNotNull()).alias("_ok"))
    unit_branch = (src.unit_branch_histo.filter(F.col("dt_processamento") == date_lit(p))
                   .join(valid, "c_orgao_resp", "left")
                   .groupBy("c_nuc", "dt_processamento")
                   .agg(F.max(~F.coalesce("_ok", F.lit(False))).alias("_bad_branch"))
                   .withColumn("_has_branch", F.lit(True)))
    products = products_at(src, p).select("c_produto").dropDuplicates() \
        .withColumn("_has_product", F.lit(True))
    statuses = status_labels(src).select("c_situacao").dropDuplicates() \
        .withColumn("_has_status", F.lit(True))
    flagged = (ops.join(unit_branch, ["c_nuc", "dt_processamento"], "left")
               .join(products, "c_produto", "left")
               .join(statuses, "c_situacao", "left"))
    reasons = F.array(
        F.when(F.col("_has_branch").isNull(), F.lit("no_branch")),
        F.when(F.col("_has_product").isNull(), F.lit("unknown_product")),
        F.when(F.col("_has_status").isNull(), F.lit("unknown_status")),
        F.when(F.coalesce("_bad_branch", F.lit(False)), F.lit("no_hierarchy")))
    counted = (flagged.select("num_operacao", F.explode(reasons).alias("reason"))
               .filter(F.col("reason").isNotNull())
               .groupBy("reason")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.countDistinct("num_operacao").alias("operations")))
    spark = ops.sparkSession
    names = spark.createDataFrame([(r,) for r in ("no_branch", "unknown_product",
                                                  "unknown_status", "no_hierarchy")], "reason string")
    return (names.join(counted, "reason", "left")
            .select("reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("operations", F.lit(0)).cast("bigint").alias("operations")))


def branch_assignment(unit_branch: DataFrame, branches: DataFrame) -> DataFrame:
    """Client units with several branches, or an unknown branch, on a processing date."""
    known = branches.select("c_orgao_resp").dropDuplicates().withColumn("_known", F.lit(True))
    per_unit = (unit_branch.join(known, "c_orgao_resp", "left")
                .groupBy("c_nuc", "dt_processamento")
                .agg(F.countDistinct("c_orgao_resp").alias("branches"),
                     F.max(F.col("_known").isNull()).alias("_unknown")))
    problems = F.array(F.when(F.col("branches") > 1, F.lit("several_branches")),
                       F.when(F.col("_unknown"), F.lit("unknown_branch")))
    return (per_unit.select("c_nuc", "dt_processamento", F.explode(problems).alias("problem"),
                            F.col("branches").cast("bigint").alias("branches"))
            .filter(F.col("problem").isNotNull()))


# ---------------------------------------------------------------- jobs over a source folder

def stored_detail(spark: SparkSession, folder: str, dates) -> tuple[Sources, DataFrame]:
    src = Sources(spark, folder)
    root = fresh_dir(spark, "borrower_profile_detail")
    table = None
    for p in dates:
        batch = borrower_profile_batch(src, p)
        table = detail_table(spark, root, batch)
        store_delete_insert(table, batch, DETAIL_KEY, touched=[p])
    return src, table.read()


def credit_ops_recent_job(spark: SparkSession, folder: str) -> DataFrame:
    return credit_ops_recent(Sources(spark, folder))


def credit_ops_enriched_job(spark: SparkSession, folder: str) -> DataFrame:
    return credit_ops_enriched(Sources(spark, folder))


def preapproval_enriched_job(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched operations with the pre-approval flag set, which keeps the date."""
    return credit_ops_enriched(Sources(spark, folder), preapproval_flag=1)


def installment_number_job(spark: SparkSession, folder: str) -> DataFrame:
    return installment_numbers(Sources(spark, folder).credit_ops_histo)


def preapproval_asof_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    recent = credit_ops_recent(src).select("id", "num_operacao", "c_nic", "dt_abertura")
    return preapproval_asof(recent, src.preapprovals)


def borrower_profile_detail_job(spark: SparkSession, folder: str) -> DataFrame:
    return stored_detail(spark, folder, [DEFAULT_P])[1]


def borrower_profile_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return borrower_profile_monthly(stored_detail(spark, folder, MONTHLY_DATES)[1])


def borrower_profile_quarterly_job(spark: SparkSession, folder: str) -> DataFrame:
    monthly = borrower_profile_monthly(stored_detail(spark, folder, MONTHLY_DATES)[1])
    return borrower_profile_quarterly(monthly)


def borrower_profile_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    monthly = borrower_profile_monthly(stored_detail(spark, folder, BACKFILL_DATES)[1])
    return borrower_profile_quarterly(monthly)


def irregular_share_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return irregular_share_approx(stored_detail(spark, folder, MONTHLY_DATES)[1])


def dq_credit_join_losses_job(spark: SparkSession, folder: str) -> DataFrame:
    return credit_join_losses(Sources(spark, folder))


def dq_branch_assignment_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return branch_assignment(src.unit_branch_histo, src.branches)
