"""How likely each sound credit operation is to become irregular within three months."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.credit_risk import IRREGULAR_STATUS
from ledgerline.sources.tables import Sources

DEFAULT_DATE = dt.date(2024, 9, 30)
HORIZON = 3               # month ends after the scored one
UNSOUND_STATUS = (*IRREGULAR_STATUS, 15, 20)  # 15 litigation with agreement, 20 settled
RENEGOTIATED = 2
REGULAR = 1
OLDEST = 36               # months since the opening, beyond which age makes no difference
# What is assumed before anything is learned: one operation of twenty turns.
PRIOR_TURNED = 0.05
FEATURES = ("youth", "maturity", "renegotiated", "unusual", "relapse", "owed")


def _month(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)


def observations(history: DataFrame, upto: dt.date) -> DataFrame:
    """Sound operations at each month end up to a date, with what was known then.

    ``turned`` tells whether the operation was irregular at one of the next
    month ends. Copies of a row count once.
    """
    irregular = F.col("c_situacao").isin(*IRREGULAR_STATUS)
    rows = history.filter(
        (F.col("dt_processamento") == F.last_day("dt_processamento"))
        & (F.col("dt_processamento") <= F.last_day(F.add_months(F.lit(upto), HORIZON)))
    ).dropDuplicates(["num_operacao", "dt_processamento"]).select(
        "num_operacao", "dt_processamento", "c_situacao", _month("dt_processamento").alias("month"),
        F.coalesce(irregular, F.lit(False)).alias("irregular"),
        F.least(F.greatest(_month("dt_processamento") - _month("dt_abertura"), F.lit(0)),
                F.lit(OLDEST)).alias("age"),
        F.when(F.col("vl_emprestimo") > 0, F.col("vl_devedor") / F.col("vl_emprestimo")).alias("left"))
    by_month = Window.partitionBy("num_operacao").orderBy("month")
    later = F.max("irregular").over(by_month.rangeBetween(1, HORIZON))
    before = F.max("irregular").over(by_month.rangeBetween(Window.unboundedPreceding, -1))
    status = F.col("c_situacao")
    return rows.withColumns({"turned": F.coalesce(later, F.lit(False)),
                             "relapsed": F.coalesce(before, F.lit(False))}).filter(
        status.isNotNull() & ~status.isin(*UNSOUND_STATUS)
        & (F.col("dt_processamento") <= F.lit(upto))).select(
        "num_operacao", "dt_processamento", "turned",
        (1 / (1 + F.col("age"))).alias("youth"), (F.col("age") / OLDEST).alias("maturity"),
        (status == RENEGOTIATED).cast("double").alias("renegotiated"),
        (~status.isin(REGULAR, RENEGOTIATED)).cast("double").alias("unusual"),
        F.col("relapsed").cast("double").alias("relapse"),
        # Tenths of the loan keep the number of different observations small.
        F.coalesce(F.round(F.least(F.greatest("left", F.lit(0)), F.lit(1)).cast("double"), 1),
                   F.lit(1.0)).alias("owed"))


def default_risk(history: DataFrame, at: dt.date) -> DataFrame:
    """``num_operacao, risk, turned_irregular`` of the operations that are sound at a month end.

    The risk is a logistic regression over earlier month ends whose following
    three had passed by then, so it uses nothing later. All of them count:
    equal observations are first counted, and the model learns from the counts.
    Their number is limited by the steps of the features (a few thousand) and not by the data,
    so one task reads them, in a fixed order that makes a rerun give the same risks.
    """
    spark = history.sparkSession
    seen = observations(history, at)
    known = F.col("dt_processamento") <= F.last_day(F.add_months(F.lit(at), -HORIZON))
    counts = seen.filter(known).groupBy(*FEATURES, "turned").agg(
        F.count("*").cast("double").alias("weight"))
    prior = spark.range(2).select(*[F.lit(0.0).alias(f) for f in FEATURES],
                                  (F.col("id") == 1).alias("turned"),
                                  F.when(F.col("id") == 1, PRIOR_TURNED)
                                  .otherwise(1 - PRIOR_TURNED).alias("weight"))
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(labelCol="label", weightCol="weight", regParam=1e-4).fit(
        vector.transform(counts.unionByName(prior).withColumn("label", F.col("turned").cast("double"))
                         .coalesce(1).sortWithinPartitions(*FEATURES, "turned")))
    now = vector.transform(seen.filter(F.col("dt_processamento") == F.lit(at)))
    return model.transform(now).select(
        "num_operacao", vector_to_array("probability")[1].alias("risk"),
        F.col("turned").alias("turned_irregular"))


def credit_default_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    """Risks at the default date, next to what became of the operations."""
    return default_risk(Sources(spark, folder).credit_ops_histo, DEFAULT_DATE)
