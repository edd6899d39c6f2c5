"""From raw documents to training batches.

Each stage gets the documents that the stage before it kept and decides on all
of them. Results between stages are written as Parquet and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.language import keep_identified
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.pii import remove_personal_data
from ledgerline.llm.quality import keep_good
from ledgerline.llm.simhash import keep_one_of_each
from ledgerline.llm.tables import stored
from ledgerline.sources.tables import source_scan

STAGES = [
    ("quality", keep_good),
    ("language", keep_identified),
    ("near duplicates", keep_one_of_each),
    ("personal data", remove_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = source_scan(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
