"""Financial reports over all accounts in one job: recomputed invoice totals, paid totals,
statements, balances, profit-and-loss buckets, estimate balances and job statistics.

Money that the reports sum exactly is kept in decimals; amounts stored as doubles by the
documents are summed as doubles where the report is a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import extjson as X
from ledgerlake.functions.keys import guid
from ledgerlake.functions.time import ts

PAID = ["Paid", "PaidByCard"]
WORK = T.DecimalType(30, 8)


def _received_amounts(text_col: str = "received_payments_text") -> F.Column:
    return F.transform(X.array_of(text_col, ["Amount", "Date"]), lambda p: X.decimal(p["Amount"], 18, 2))


def received_total_decimal(text_col: str = "received_payments_text") -> F.Column:
    """Sum of received payment amounts (0 when none)."""
    return F.aggregate(
        F.coalesce(_received_amounts(text_col), F.array().cast("array<decimal(18,2)>")),
        F.lit(0).cast("decimal(28,2)"),
        lambda acc, x: (acc + F.coalesce(x, F.lit(0).cast("decimal(18,2)"))).cast("decimal(28,2)"),
    )


def invoice_totals(details: DataFrame) -> DataFrame:
    """Subtotal, discount, tax, total, received, amount due and drift from the stored total.

    Discount type 0 is a percentage of the subtotal, type 1 an absolute amount. Taxable lines are
    the flagged items, or all items when none is flagged; their amount is reduced in proportion to
    the discount. Exclusive tax (type 0) is added, inclusive tax (type 1) is contained; both round
    half-up to cents. Amounts that are too large, or a tax without a defined base, are NULL in that invoice.
    """
    zero = F.lit(0).cast(WORK)

    def amount(it):
        quantity, price = X.decimal(it["quantity_text"], 18, 6), X.decimal(it["unit_price_text"], 18, 6)
        return F.when(quantity.isNull() | price.isNull(), zero).otherwise(F.try_multiply(quantity, price).try_cast(WORK))

    lines = F.transform("items", lambda it: F.struct(amount(it).alias("amount"), F.coalesce(it["is_tax_applied"], F.lit(False)).alias("taxed")))
    d = details.select(
        F.col("id").alias("invoice_id"), "account_id", "total_amount", "received_payments_text", "discount_leaf", "tax_leaf",
        lines.alias("lines"),
    )
    plus = lambda acc, line: F.try_add(acc, line["amount"]).try_cast(WORK)
    any_flag = F.exists("lines", lambda l: l["taxed"])
    d = d.withColumns({"subtotal": F.aggregate("lines", zero, plus), "taxable": F.aggregate(F.filter("lines", lambda l: l["taxed"] | ~any_flag), zero, plus)})
    dval = X.decimal(F.col("discount_leaf.Value"), 28, 6).try_cast(WORK)
    dtype = X.integer(F.col("discount_leaf.Type"))
    share = F.try_divide(F.try_multiply(F.col("subtotal"), dval), F.lit(100)).try_cast(WORK)
    d = d.withColumn("discount", F.when((dtype == 0) & dval.isNotNull(), share).when((dtype == 1) & dval.isNotNull(), dval).otherwise(zero))
    # Multiplied before it is divided: a quotient cut off too early can tip half a cent.
    base = F.when(F.col("subtotal") == 0, zero).otherwise(
        F.try_divide(F.try_multiply(F.col("taxable"), F.try_subtract("subtotal", F.col("discount"))), F.col("subtotal"))
    ).try_cast(WORK)
    rate = X.decimal(F.col("tax_leaf.PercentValue"), 28, 6).try_cast(WORK)
    ttype = X.integer(F.col("tax_leaf.Type"))
    d = d.withColumns({"base": base, "rate": rate})
    exclusive = F.round(F.try_divide(F.try_multiply(F.col("base"), F.col("rate")), F.lit(100)), 2)
    inclusive = F.round(F.try_subtract("base", F.try_divide(F.col("base"), F.lit(1).cast(WORK) + F.col("rate") / 100)), 2)
    tax = F.when((ttype == 0) & F.col("rate").isNotNull(), exclusive).when((ttype == 1) & F.col("rate").isNotNull(), inclusive).otherwise(zero)
    d = d.withColumn("tax", tax.try_cast("decimal(18,2)")).withColumn(
        "exclusive_tax", F.when(ttype == 0, F.col("tax")).otherwise(F.lit(0).cast("decimal(18,2)"))
    )
    total = F.try_add(F.try_subtract("subtotal", F.col("discount")), F.col("exclusive_tax")).try_cast("decimal(18,2)")
    d = d.withColumn("total", total).withColumn("received", received_total_decimal().try_cast("decimal(18,2)"))
    return d.select(
        "invoice_id",
        "account_id",
        F.round("subtotal", 2).try_cast("decimal(18,2)").alias("subtotal"),
        F.round("discount", 2).try_cast("decimal(18,2)").alias("discount"),
        "tax",
        "total",
        "received",
        (F.col("total") - F.col("received")).try_cast("decimal(18,2)").alias("amount_due"),
        (F.col("total") - F.col("total_amount").try_cast("decimal(18,2)")).try_cast("decimal(18,2)").alias("drift"),
    )


def _with_currency(df: DataFrame, accounts: DataFrame, own: str) -> DataFrame:
    acc = accounts.select("account_id", F.col("currency_code").alias("_acc_cur"))
    return df.join(acc, "account_id", "left").withColumn(
        "currency", F.coalesce(F.col(own), F.col("_acc_cur"), F.lit("USD"))
    ).drop("_acc_cur")


def paid_items(details: DataFrame, orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Paid invoices and paid payment requests as (currency, date, amount) items."""
    inv = details.filter(F.col("status").isin(PAID)).select(
        "account_id",
        F.coalesce("paid_date", "mark_as_paid_date", "date").alias("paid_at"),
        F.col("total_amount").try_cast("decimal(18,2)").alias("amount"),
        F.col("currency_code").alias("own_currency"),
    )
    req = orders.filter(F.col("is_paid") & (F.col("entity_label") == "PaymentRequest")).select(
        "account_id", F.col("updated_at").alias("paid_at"), "amount", F.col("currency").alias("own_currency")
    )
    items = _with_currency(inv.unionByName(req), accounts, "own_currency")
    return items.filter(F.col("paid_at").isNotNull() & F.col("amount").isNotNull())


def paid_totals(details: DataFrame, orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Paid documents and amounts per currency at year, quarter and month grain (a rollup)."""
    items = paid_items(details, orders, accounts).select(
        "currency",
        F.year("paid_at").alias("year"),
        F.quarter("paid_at").alias("quarter"),
        F.month("paid_at").alias("month"),
        "amount",
    )
    r = items.rollup("currency", "year", "quarter", "month").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("amount").cast("decimal(28,2)").alias("amount"), F.grouping_id().alias("gid")
    )
    grain = F.when(F.col("gid") == 0, "month").when(F.col("gid") == 1, "quarter").when(F.col("gid") == 3, "year")
    return r.withColumn("grain", grain).filter(F.col("grain").isNotNull()).select(
        "currency", "grain", F.col("year").cast("int"), F.col("quarter").cast("int"), F.col("month").cast("int"),
        "documents", "amount",
    )


def paid_statement(details: DataFrame, accounts: DataFrame, year: int, currency: str, client: str | None = None) -> DataFrame:
    """Paid invoices of a year and currency with stored total, received and due.

    With a client filter every status of that client's invoices is kept.
    """
    d = details.withColumn("paid_at", F.coalesce("paid_date", "mark_as_paid_date", "date"))
    d = _with_currency(d, accounts, "currency_code")
    if client is None:
        d = d.filter(F.col("status").isin(PAID) & (F.year("paid_at") == year) & (F.col("currency") == currency))
    else:
        d = d.filter(guid("client_id") == guid(F.lit(client)))
    received = F.aggregate(
        F.coalesce(_received_amounts(), F.array().cast("array<decimal(18,2)>")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0)),
    )
    return d.select(
        F.col("id").alias("invoice_id"), "account_id", "number", "client_id", F.col("paid_at").alias("paid_date"),
        F.col("total_amount").alias("total"), received.alias("received"),
    ).withColumn("due", F.col("total") - F.col("received"))


def balances(details: DataFrame, estimates: DataFrame, accounts: DataFrame, as_of: str) -> DataFrame:
    """Per account and currency: invoiced, paid and due amounts and document counts."""
    overdue = (F.col("status") == "NotPaid") & (
        F.timestamp_add("DAY", F.col("due_days"), F.col("date")) < ts(as_of)
    )
    inv = _with_currency(details, accounts, "currency_code").select(
        "account_id", "currency",
        F.lit(1).alias("is_inv"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total"),
        received_total_decimal().cast("double").alias("paid"),
        F.col("status").isin(PAID).alias("is_paid"),
        (F.col("status") == "NotPaid").alias("is_unpaid"),
        F.coalesce(overdue, F.lit(False)).alias("is_overdue"),
        F.lit(0).alias("is_est"),
    )
    est = _with_currency(estimates, accounts, "currency_code").select(
        "account_id", "currency", F.lit(0).alias("is_inv"), F.lit(0.0).alias("total"), F.lit(0.0).alias("paid"),
        F.lit(False).alias("is_paid"), F.lit(False).alias("is_unpaid"), F.lit(False).alias("is_overdue"), F.lit(1).alias("is_est"),
    )
    g = inv.unionByName(est).groupBy("account_id", "currency").agg(
        F.sum("is_inv").cast("bigint").alias("invoices"),
        F.sum("total").alias("total"),
        F.sum("paid").alias("paid"),
        F.count_if("is_paid").alias("paid_count"),
        F.count_if("is_unpaid").alias("unpaid_count"),
        F.count_if("is_overdue").alias("overdue_count"),
        F.sum("is_est").cast("bigint").alias("estimates"),
    )
    return g.select(
        "account_id", "currency", "invoices", "total", "paid", (F.col("total") - F.col("paid")).alias("due"),
        "paid_count", "unpaid_count", "overdue_count", "estimates",
    )


def pnl(invoices_with_due: DataFrame, start: str, end: str, as_of: str) -> DataFrame:
    """Paid, overdue and not-yet-due invoice counts and amounts per month of ``[start, end]`` and overall."""
    d = invoices_with_due.filter((F.to_date("date") >= F.lit(start).cast("date")) & (F.to_date("date") <= F.lit(end).cast("date")))
    overdue = F.timestamp_add("DAY", F.col("due_days"), F.col("date")) < ts(as_of)
    kind = (
        F.when(F.col("status").isin(PAID), "paid")
        .when((F.col("status") == "NotPaid") & F.coalesce(overdue, F.lit(False)), "overdue")
        .when(F.col("status") == "NotPaid", "not_yet_due")
    )
    k = d.select(F.date_format("date", "yyyy-MM").alias("period"), kind.alias("kind"), F.coalesce("total_amount", F.lit(0.0)).alias("amt"))
    k = k.filter(F.col("kind").isNotNull())
    r = k.rollup("kind", "period").agg(F.count(F.lit(1)).alias("invoices"), F.sum("amt").alias("amount"), F.grouping_id().alias("gid"))
    r = r.filter(F.col("gid") <= 1).select(F.coalesce("period", F.lit("all")).alias("period"), "kind", "invoices", "amount")
    spark = invoices_with_due.sparkSession
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("m")
    ).select(F.date_format("m", "yyyy-MM").alias("period"))
    periods = months.unionByName(spark.range(1).select(F.lit("all").alias("period")))
    grid = periods.select("period", F.explode(F.array(F.lit("paid"), F.lit("overdue"), F.lit("not_yet_due"))).alias("kind"))
    return grid.join(r, ["period", "kind"], "left").select(
        "period", "kind", F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
    )


OPEN_ESTIMATE = ["Draft", "Sent", "Approved"]


def estimate_balances(estimates: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate counts and amounts per status and currency, with open and overall totals."""
    e = _with_currency(estimates, accounts, "currency_code").select(
        "currency", F.coalesce("status", F.lit("Unknown")).alias("status"), F.coalesce("total_amount", F.lit(0.0)).alias("amt")
    )
    buckets = e.select(
        "currency", "amt",
        F.explode(
            F.filter(
                F.array(F.col("status"), F.when(F.col("status").isin(OPEN_ESTIMATE), F.lit("open")), F.lit("all")),
                lambda b: b.isNotNull(),
            )
        ).alias("bucket"),
    )
    g = buckets.groupBy("currency", "bucket").agg(F.count(F.lit(1)).alias("estimates"), F.sum("amt").alias("amount"))
    opens = g.select("currency").distinct().select("currency", F.lit("open").alias("bucket"))
    g = opens.join(g, ["currency", "bucket"], "full")
    return g.select(
        "currency", "bucket", F.coalesce("estimates", F.lit(0)).cast("bigint").alias("estimates"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
    )


def job_status(jobs: DataFrame, details: DataFrame, as_of: str) -> DataFrame:
    """Derived status, overdue alert and display amount per live job."""
    now = ts(as_of)
    v = F.col("visits")

    def has(cond):
        return F.exists(v, cond)

    status = (
        F.when(F.col("manual_status").isNotNull(), F.lower("manual_status"))
        .when(F.size(v) == 0, "unscheduled")
        .when(has(lambda x: x["status"] == "InProgress"), "in_progress")
        .when(has(lambda x: (x["status"] == "Scheduled") & (x["scheduled_at"] > now)), "scheduled")
        .when(has(lambda x: (x["status"] == "Scheduled") & (x["scheduled_at"] <= now)), "awaiting_completion")
        .when(has(lambda x: x["status"] == "Completed"), "completed")
        .otherwise("cancelled")
    )
    overdue = has(lambda x: (x["status"] == "Scheduled") & (x["scheduled_at"] < now))
    inv = details.select(
        "account_id", guid("id").alias("inv_key"), "status", F.col("total_amount").try_cast("decimal(18,2)").alias("inv_total"),
        received_total_decimal().alias("inv_received"),
    ).withColumnRenamed("status", "inv_status")
    j = jobs.filter(~F.col("is_deleted")).withColumn("inv_key", guid("invoice_id")).join(inv, ["account_id", "inv_key"], "left")
    amount = (
        F.when(F.col("inv_status").isin(PAID), F.col("inv_total"))
        .when(F.col("inv_status") == "NotPaid", F.col("inv_total") - F.col("inv_received"))
        .otherwise(F.col("scope_total"))
    )
    return j.select("id", "account_id", "currency_code", status.alias("status"), F.coalesce(overdue, F.lit(False)).alias("overdue"), amount.cast("decimal(18,2)").alias("amount"))


def job_stats(jobs: DataFrame, details: DataFrame, as_of: str) -> DataFrame:
    js = job_status(jobs, details, as_of)
    return js.groupBy("status", "currency_code").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("amount").cast("decimal(28,2)").alias("amount"), F.count_if("overdue").alias("overdue_jobs")
    )


def work_counts(jobs: DataFrame) -> DataFrame:
    """Scheduled, completed and skipped visits per worker, with a total row."""
    v = jobs.filter(~F.col("is_deleted")).select(F.explode("visits").alias("v")).select("v.worker_id", "v.status")
    r = v.rollup("worker_id").agg(
        F.count_if(F.col("status").isin("Scheduled", "InProgress")).alias("scheduled"),
        F.count_if(F.col("status") == "Completed").alias("completed"),
        F.count_if(F.col("status") == "Skipped").alias("skipped"),
        F.count(F.lit(1)).alias("visits"),
        F.grouping_id().alias("gid"),
    )
    return r.select(
        F.when(F.col("gid") == 1, F.lit("(total)")).otherwise(F.col("worker_id")).alias("worker_id"),
        "scheduled", "completed", "skipped", "visits",
    )
