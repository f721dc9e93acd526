"""Shared wiring for jobs: the snapshot instant, typed snapshot tables and the store location."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import documents as D
from ledgerlake.session import prepare, shared_dir
from ledgerlake.sources.snapshot import SNAPSHOT_TABLE, snapshot_lines
from ledgerlake.sources.tables import read_table

# The snapshot instant every job is anchored to unless told otherwise (UTC).
AS_OF = "2024-07-01 00:00:00"


def warehouse_dir(spark: SparkSession, root: str) -> str:
    """Store folder for tables built from the inputs under ``root``, inside the shared folder."""
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/warehouse/{digest}"


def snapshot_tag(spark: SparkSession, path: str) -> str:
    """Identity of a snapshot input: its path, total size, file count and modification time, read
    with one metadata call for the whole folder (not one per file)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    return f"{path}:{summary.getLength()}:{summary.getFileCount()}:{fs.getFileStatus(p).getModificationTime()}"


# Typed snapshot tables kept in the store: name -> (builder, column whose month partitions it). Invoice
# documents are parsed once: the tables of DERIVED are built from the typed ones.
DERIVED = {"invoices": "invoice_details", "line_items": "invoice_details"}
TYPED = {
    "invoices": (D.invoices_of, "date"),
    "invoice_details": (D.invoice_documents, None),
    "line_items": (D.line_items_of, "date"),
    "estimates": (D.build_estimates, "date"),
    "clients": (D.build_clients, None),
    "accounts": (D.build_accounts, None),
    "account_identifiers": (D.build_account_identifiers, None),
    "jobs": (D.build_jobs, None),
    "payout_accounts": (D.build_payout_accounts, None),
    "grants": (D.build_grants, None),
    "agreements": (D.build_agreements, None),
    "masters": (D.master_documents, None),
}


class Inputs:
    """Typed inputs of one root folder.

    Snapshot collections are typed once per snapshot: the first job that needs a table parses
    the lines and publishes the table to the store (partitioned by month where it has a date);
    later jobs, and reruns on the same snapshot, read the stored Parquet with column pruning
    and filter pushdown instead of parsing JSON again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root
        self._tag = None

    @property
    def tag(self) -> str:
        if self._tag is None:
            self._tag = snapshot_tag(self.spark, f"{self.root.rstrip('/')}/{SNAPSHOT_TABLE}.parquet")
        return self._tag

    @property
    def run_id(self) -> str:
        """A folder name for runs over this snapshot."""
        return f"snapshot-{hashlib.sha256(self.tag.encode()).hexdigest()[:16]}"

    def typed(self, name: str) -> DataFrame:
        """The stored typed table ``name``, built from the snapshot when missing or stale."""
        from ledgerlake.sources import store

        builder, month_of = TYPED[name]
        path = store.table_path(self.spark, warehouse_dir(self.spark, self.root), name)
        cur = store.current_version(self.spark, path)
        if cur is not None and cur.tag == self.tag:
            table = store.read_current(self.spark, path)
        else:
            df = builder(self.typed(DERIVED[name]) if name in DERIVED else self.lines)
            cols = df.columns
            part = None
            if month_of:
                df = df.withColumn("month", F.date_format(F.col(month_of), "yyyy-MM"))
                part = ["month"]
            table, _ = store.replace_table(df, path, tag=self.tag, partition_by=part)
            table = table.select(*cols)
            return table
        return table.drop("month") if "month" in table.columns else table

    def recent(self, name: str, as_of: str, days: int) -> DataFrame:
        """A month-partitioned typed table restricted to the months that can hold dates in
        ``[as_of - days, as_of)``: the month predicate prunes partitions at file listing, and the
        operator's exact date window then applies within them."""
        from ledgerlake.sources import store

        self.typed(name)
        path = store.table_path(self.spark, warehouse_dir(self.spark, self.root), name)
        return self.months(store.read_current(self.spark, path), as_of, days)

    @staticmethod
    def months(table: DataFrame, as_of: str, days: int) -> DataFrame:
        """The partitions of the months that can hold dates in ``[as_of - days, as_of)``."""
        end = dt.datetime.fromisoformat(as_of)
        start = end - dt.timedelta(days=days)
        return table.filter((F.col("month") >= start.strftime("%Y-%m")) & (F.col("month") <= end.strftime("%Y-%m"))).drop("month")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def lines(self) -> DataFrame:
        return snapshot_lines(self.spark, self.root)

    @property
    def invoices(self) -> DataFrame:
        return self.typed("invoices")

    @property
    def invoice_details(self) -> DataFrame:
        return self.typed("invoice_details")

    @property
    def line_items(self) -> DataFrame:
        return self.typed("line_items")

    @property
    def estimates(self) -> DataFrame:
        return self.typed("estimates")

    @property
    def clients(self) -> DataFrame:
        return self.typed("clients")

    @property
    def accounts(self) -> DataFrame:
        return self.typed("accounts")

    @property
    def identifiers(self) -> DataFrame:
        return self.typed("account_identifiers")

    @property
    def jobs(self) -> DataFrame:
        return self.typed("jobs")

    @property
    def payout_accounts(self) -> DataFrame:
        return self.typed("payout_accounts")

    @property
    def grants(self) -> DataFrame:
        return self.typed("grants")

    @property
    def agreements(self) -> DataFrame:
        return self.typed("agreements")

    @property
    def masters(self) -> DataFrame:
        return self.typed("masters")
