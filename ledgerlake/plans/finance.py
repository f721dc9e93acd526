"""Financial report jobs over all accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import finance as FN
from ledgerlake.plans.context import AS_OF, Inputs, warehouse_dir
from ledgerlake.plans.ingest import payment_orders_frame


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    return FN.invoice_totals(Inputs(spark, root).invoice_details)


def paid_totals(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return FN.paid_totals(i.invoice_details, payment_orders_frame(i), i.accounts)


def paid_statement(spark: SparkSession, root: str, year: int = 2024, currency: str = "USD", run_id: str | None = None) -> DataFrame:
    """Statement of paid invoices for a year and currency, exported as one CSV file per account
    under ``run_id`` (by default one for each snapshot); an existing export of that run is kept as it is."""
    i = Inputs(spark, root)
    st = FN.paid_statement(i.invoice_details, i.accounts, year, currency)
    out = f"{warehouse_dir(spark, root)}/exports/paid_statement_{year}_{currency}/{run_id or i.run_id}"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(out)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        st.repartition("account_id").write.mode("errorifexists").partitionBy("account_id").option("header", True).csv(out)
    return st


def balances(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return FN.balances(i.invoice_details, i.estimates, i.accounts, AS_OF)


def pnl_report(spark: SparkSession, root: str) -> DataFrame:
    return FN.pnl(Inputs(spark, root).invoice_details, "2024-01-01", "2024-06-30", AS_OF)


def estimate_balances(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return FN.estimate_balances(i.estimates, i.accounts)


def job_stats(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return FN.job_stats(i.jobs, i.invoice_details, AS_OF)


def work_counts(spark: SparkSession, root: str) -> DataFrame:
    return FN.work_counts(Inputs(spark, root).jobs)
