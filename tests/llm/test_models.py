"""Classifiers by held-out accuracy, odd rows, and the whole pipeline."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import language, pii, quality


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_language_of_held_out_documents(spark, folder):
    found = language.document_languages_job(spark, folder).where("held_out")
    known = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL")
    right = found.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred"))
                                                  .cast("int"))).first()[0]
    assert right > 0.97


def test_quality_of_held_out_documents(spark, folder):
    found = quality.document_quality_job(spark, folder).where("held_out")
    known = spark.read.parquet(f"{folder}/labels.parquet").where("quality IS NOT NULL")
    right = found.join(known, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted"))
                                                  .cast("int"))).first()[0]
    assert right > 0.95


def test_texts_without_letters_have_no_language(spark, corpus):
    texts = ["the cat and the dog"] * 20 + [None, "", "12 34 !?", "x"]
    rows = {r.doc_id: r for r in language.document_languages_job(spark, corpus(texts)).collect()}
    assert [rows[i].lang_pred for i in range(19, 24)] == ["en", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_nothing_to_learn_from(spark, corpus):
    folder = corpus(["some text", None], lang=lambda i: None)
    assert {r.lang_pred for r in language.document_languages_job(spark, folder).collect()} == {"und"}
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    none.write.parquet(f"{folder}/labels.parquet")
    assert {r.score for r in quality.document_quality_job(spark, folder).collect()} == {0.5}


def test_flat_trees_score_like_the_fitted_model(spark):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array
    rows = spark.range(400).selectExpr("cast(id % 7 > 3 as double) label",
                                       "array(id % 7 + id % 3, id % 5, id / 100.0D) x")
    rows = rows.select("label", F.col("x").cast("array<double>").alias("x")).withColumn(
        "features", array_to_vector("x"))
    model = GBTClassifier(maxIter=5, maxDepth=3, seed=1).fit(rows)
    wanted = model.transform(rows).select("x", vector_to_array("probability")[1].alias("p")).toPandas()
    import numpy as np
    own = quality.flatten(model).score(np.array(wanted["x"].tolist()))
    assert np.allclose(own, wanted["p"])


def test_pipeline_keeps_clean_documents_and_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        {name: F.lit(1) for name in ("extra", "spans", "_spans", "_score", "_found")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(50), folder).columns == docs.columns
    packed = corpus_pipeline.run(spark, folder)
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    total = good.count()
    assert packed.join(good, "doc_id").select("doc_id").distinct().count() > 0.85 * total


def test_signs_that_are_no_letters_have_no_language(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    signs = spark.createDataFrame([("\u00bd \u00b2 \u2460",), ("12 !",), (None,)], "text string")
    rows = signs.select(language.identify("text", signs, language.train(docs)).alias("x")).collect()
    assert {r.x.lang_pred for r in rows} == {"und"}


def test_personal_data_stage_needs_no_length_column(spark, folder):
    docs = spark.createDataFrame([(1, "write to a@b.co", 5)], "doc_id long, text string, spans int")
    row = pii.remove_personal_data(spark, docs, folder).first()
    assert row.spans == 5 and "a@b.co" not in row.text
