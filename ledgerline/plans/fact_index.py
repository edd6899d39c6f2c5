"""Where the rows of the stored transaction fact lie, so that merges read only those months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.store import BUCKETS, KeyedTable, StoredTable

_MONTH_OF = T.StructType([T.StructField("transaction_id", T.StringType()),
                          T.StructField("txn_month", T.DateType())])
_ACCOUNT_MONTHS = T.StructType([T.StructField("account_id", T.StringType()),
                                T.StructField("customer_id", T.StringType()),
                                T.StructField("txn_month", T.DateType())])


class FactIndex:
    """The month of each transaction, and the months and stored owner of each account.

    Both tables lie beside the fact and are cut into buckets by their keys, so a
    lookup reads the buckets of the keys asked for. They name the state of the
    fact that they describe. If it is another one, because the fact was loaded
    or purged in another way or a run stopped halfway, they are built anew.
    """

    def __init__(self, fact: StoredTable, buckets: int = BUCKETS):
        self.fact = fact
        self.transactions = KeyedTable(fact.spark, f"{fact.root}_transaction_months", _MONTH_OF,
                                       "transaction_id", buckets)
        self.accounts = KeyedTable(fact.spark, f"{fact.root}_account_months", _ACCOUNT_MONTHS,
                                   "account_id", buckets)

    def refresh(self) -> None:
        """Make sure that both tables describe the fact as it is."""
        state = self.fact.state()
        for table in (self.transactions, self.accounts):
            if table.notes().get("state") != state:
                rows = self.fact.read().select(*self._columns(table)).distinct()
                table.put(rows, notes={"state": state})

    def months_of(self, transactions: DataFrame) -> DataFrame:
        """``transaction_id, txn_month`` of those given transactions that are stored."""
        stored = self.transactions.rows(self.transactions.touched(transactions))
        return stored.join(transactions.select("transaction_id"), "transaction_id", "left_semi")

    def moved(self, owners: DataFrame) -> DataFrame:
        """``account_id, txn_month`` of accounts stored with another owner than in ``owners``."""
        now = owners.select("account_id", F.col("customer_id").alias("owner"))
        return (self.accounts.rows(self.accounts.touched(now)).join(now, "account_id")
                .filter(~F.col("customer_id").eqNullSafe(F.col("owner")))
                .select("account_id", "txn_month"))

    def follow(self, made: DataFrame, moved: DataFrame) -> None:
        """Take over the rows that a merge has just ``made``, among them all of ``moved`` accounts."""
        state = self.fact.state()
        for table, outdated in ((self.transactions, made), (self.accounts, moved)):
            rows = made.select(*self._columns(table)).distinct()
            touched = table.touched(rows.select(table.key).union(outdated.select(table.key)))
            kept = table.rows(touched).join(outdated.select(table.key), table.key, "left_anti")
            table.put(kept.union(rows).distinct(), touched, {"state": state})

    @staticmethod
    def _columns(table: KeyedTable) -> list[str]:
        return [c for c in table.schema.fieldNames() if c != "bucket"]
