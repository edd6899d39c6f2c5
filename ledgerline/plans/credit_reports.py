"""Reports on top of the credit data: the indicator in presentation order, exact shares to
date, and how operations move between statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.scalar import safe_percentage
from ledgerline.operators.relational import global_row_id, grouping_level_sets
from ledgerline.plans import credit_risk as cr
from ledgerline.session import fresh_dir
from ledgerline.sources.tables import Sources

UNIT = ("c_rede", "c_regiao", "c_area", "c_orgao_resp")
SPANS = ("quarter", "year")  # calendar units that figures run from the start of


# ---------------------------------------------------------------- the indicator, as it is shown

def profile_report(monthly: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Both parts of the indicator report with each figure's position in its part.

    A part has one row per unit and period, whatever the number of operations,
    so one task can number it.
    """
    descriptions = [c.replace("c_", "d_", 1) for c in UNIT]
    order = Window.partitionBy("part").orderBy(
        "c_periodo", "dt_processamento", "c_nivel", *UNIT, *descriptions)
    both = monthly.withColumn("part", F.lit("monthly")).unionByName(
        quarterly.withColumn("part", F.lit("quarterly")), allowMissingColumns=True)
    return both.withColumn("position", F.row_number().over(order).cast("bigint")).select(
        "part", "position", *cr.MONTHLY_COLS)


def write_report(report: DataFrame, path: str) -> None:
    """One file that gives the report from its first to its last row."""
    report.coalesce(1).sortWithinPartitions("part", "position").write.parquet(path)


# ---------------------------------------------------------------- distinct operations to date

def operation_numbers(detail: DataFrame) -> DataFrame:
    """``num_operacao, number``: consecutive numbers, which bitmaps can hold densely."""
    return global_row_id(detail.select("num_operacao").distinct(), "num_operacao",
                         [F.col("num_operacao")], "number")


def operation_bitmaps(detail: DataFrame, numbers: DataFrame) -> DataFrame:
    """Which operations each branch had on each date, and which of them were irregular.

    A row holds the bits of one bucket of numbers. Bitmaps of several dates or
    branches merge into those of a quarter or a region without counting an
    operation twice, so no later report has to read the detail again.
    """
    rows = detail.filter(F.col("c_indicador") == cr.INDICATOR).join(numbers, "num_operacao")
    bit = F.bitmap_bit_position("number")
    irregular = F.when(F.col("c_situacao").isin(*cr.IRREGULAR_STATUS), bit)
    return rows.groupBy("dt_processamento", *UNIT,
                        F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(bit).alias("present"),
        F.bitmap_construct_agg(irregular).alias("irregular"))


def irregular_share_to_date(bitmaps: DataFrame) -> DataFrame:
    """Exact share of irregular operations from the start of each date's quarter and year on.

    Each date's bitmaps count towards all later dates of its quarter and year
    that have data, of which a year has few. A unit appears as soon as it had an
    operation in the span. An operation counts once per unit at every level.
    """
    dates = bitmaps.select(F.col("dt_processamento").alias("upto")).distinct()
    parts = None
    for span in SPANS:
        known = dates.withColumn("start", F.trunc("upto", span))
        part = (bitmaps.withColumn("start", F.trunc("dt_processamento", span)).join(known, "start")
                .filter(F.col("dt_processamento") <= F.col("upto"))
                .withColumn("span", F.lit(span)))
        parts = part if parts is None else parts.unionByName(part)
    merged = parts.groupBy("upto", "span", "bucket", *UNIT).agg(
        F.bitmap_or_agg("present").alias("present"), F.bitmap_or_agg("irregular").alias("irregular"))
    levels = grouping_level_sets(
        merged, ["upto", "span", "bucket"], (UNIT, UNIT[:3], UNIT[:2], UNIT[:1]),
        [F.bitmap_count(F.bitmap_or_agg("present")).alias("total"),
         F.bitmap_count(F.bitmap_or_agg("irregular")).alias("irregular")])
    counts = levels.groupBy(F.col("upto").alias("dt_processamento"), "span", "c_nivel", *UNIT).agg(
        F.sum("total").alias("numoper_total"), F.sum("irregular").alias("numoper_irreg"))
    return counts.withColumn("vl_indicador", safe_percentage(
        F.col("numoper_irreg"), F.col("numoper_total")))


# ---------------------------------------------------------------- moves between statuses

def credit_migration(history: DataFrame) -> DataFrame:
    """Operations and debt that moved from one status to another between month ends.

    Each row counts as the later state at its own month end and as the earlier
    one at the next, so both meet in one aggregate and nothing is joined. An
    operation without a row at one of the two is ``absent`` there.
    """
    ends = history.filter(F.col("dt_processamento") == F.last_day("dt_processamento")).select(
        "num_operacao", "dt_processamento",
        F.struct(F.coalesce(F.col("c_situacao").cast("string"), F.lit("unknown")).alias("state"),
                 F.coalesce("vl_devedor", F.lit(0)).alias("debt")).alias("row"))
    first, last = ends.agg(F.min("dt_processamento"), F.max("dt_processamento")).first()
    after = F.last_day(F.add_months("dt_processamento", 1))
    seen = ends.select("num_operacao", F.explode(F.array(
        F.struct(F.col("dt_processamento").alias("at"), F.lit(None).cast(
            ends.schema["row"].dataType).alias("old"), F.col("row").alias("new")),
        F.struct(after.alias("at"), F.col("row").alias("old"), F.lit(None).cast(
            ends.schema["row"].dataType).alias("new")))).alias("s")).select("num_operacao", "s.*")
    moves = seen.filter((F.col("at") > F.lit(first)) & (F.col("at") <= F.lit(last))).groupBy(
        "num_operacao", "at").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    counts = moves.groupBy(
        F.col("at").alias("dt_processamento"),
        F.coalesce("old.state", F.lit("absent")).alias("from_state"),
        F.coalesce("new.state", F.lit("absent")).alias("to_state")).agg(
        F.count("*").alias("operations"),
        F.sum(F.coalesce("old.debt", "new.debt")).cast("decimal(25,2)").alias("vl_devedor"))
    left = Window.partitionBy("dt_processamento", "from_state")  # a row per status
    return counts.withColumn("share", 100.0 * F.col("operations") / F.sum("operations").over(left))


# ---------------------------------------------------------------- jobs over a source folder

def borrower_profile_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """A year's monthly and quarterly indicator in presentation order."""
    monthly = cr.borrower_profile_monthly(cr.stored_detail(spark, folder, cr.BACKFILL_DATES)[1])
    path = fresh_dir(spark, "profile_report")
    write_report(profile_report(monthly, cr.borrower_profile_quarterly(monthly)), path)
    return spark.read.parquet(path)


def irregular_share_to_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact irregular shares, quarter and year to date, from stored bitmaps."""
    detail = cr.stored_detail(spark, folder, cr.BACKFILL_DATES)[1]
    path = fresh_dir(spark, "operation_bitmaps")
    operation_bitmaps(detail, operation_numbers(detail)).write.parquet(path)
    return irregular_share_to_date(spark.read.parquet(path))


def credit_migration_job(spark: SparkSession, folder: str) -> DataFrame:
    return credit_migration(Sources(spark, folder).credit_ops_histo)
