"""Named source tables of the pipelines, read from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Source tables by name: the change stream and the monthly datamart extracts.
SOURCE_TABLES = (
    "cdc_events", "credit_ops_histo", "unit_branch_histo", "client_units",
    "preapprovals", "margin_ops", "rwa_histo", "fee_ops", "product_catalog",
    "branches", "code_lists", "capital_params",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def source_scan(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


class Sources:
    """Lazy access to the source tables of one folder: ``Sources(spark, f).margin_ops``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return source_scan(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
