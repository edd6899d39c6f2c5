"""Small tables that the tests of this folder build."""

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def corpus(spark, scratch):
    """Write texts as a table of documents and return its folder."""

    def write(texts, lang=lambda i: "en"):
        rows = [(i, t, lang(i), "web", None if t is None else len(t)) for i, t in enumerate(texts)]
        spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
        return scratch
    return write
