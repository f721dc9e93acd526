"""Per-account features over typed documents, anchored to the snapshot instant ``as_of``.

Each feature operator returns one row per account that has data for it; ``account_metrics``
joins them onto the eligible accounts. Every aggregate is keyed by ``account_id``, so the
joins in ``account_metrics`` reuse one hash partitioning of the account key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.keys import guid
from ledgerlake.functions.time import fractional_days, in_window, ts

# Substrings that mark a client name as a business, matched case-insensitively anywhere.
B2B_MARKERS = ["llc", "inc", "corp", "property management", "llp", "ltd"]


def eligible_accounts(accounts: DataFrame, invoices: DataFrame, as_of: str, days: int = 90) -> DataFrame:
    """Accounts neither deleted nor technical, with whether they created an invoice in the last ``days``."""
    recent = (
        invoices.filter(in_window("created_time", as_of, days)).select(F.lower("account_id").alias("account_id")).distinct()
    )
    base = accounts.filter(~F.col("is_deleted") & ~F.col("is_technical")).select("account_id")
    return base.join(recent.withColumn("has_recent_invoice", F.lit(True)), "account_id", "left").select(
        "account_id", F.coalesce("has_recent_invoice", F.lit(False)).alias("has_recent_invoice")
    )


def invoice_volume(invoices: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Count, mean amount, population coefficient of variation and mean line count over ``[as_of - days, as_of)``."""
    w = invoices.filter(in_window("date", as_of, days))
    mean = F.avg("total_amount")
    return w.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("invoice_count_30d"),
        mean.alias("avg_invoice_amount"),
        F.when(mean > 0, F.stddev_pop("total_amount") / mean).alias("invoice_amount_variance_cv"),
        F.avg("line_item_count").cast("double").alias("avg_line_items_per_invoice"),
    )


def repeat_clients(invoices: DataFrame, as_of: str, days: int = 365) -> DataFrame:
    """Share of an account's clients with 2+ invoices in the window, and their mean gap in days."""
    w = invoices.filter(in_window("date", as_of, days) & F.col("client_id").isNotNull())
    per_client = w.groupBy("account_id", guid("client_id").alias("client")).agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("first"), F.max("date").alias("last")
    )
    gap = F.when(F.col("n") >= 2, fractional_days("last", "first") / (F.col("n") - 1))
    return per_client.groupBy("account_id").agg(
        (F.count_if(F.col("n") >= 2) / F.count(F.lit(1))).alias("repeat_customer_ratio"),
        F.avg(gap).alias("avg_days_between_repeats"),
    )


def estimate_conversion(estimates: DataFrame, as_of: str, days: int = 365) -> DataFrame:
    """Estimates of the window and the share linked to an invoice."""
    w = estimates.filter(in_window("date", as_of, days))
    return w.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("estimate_count"),
        F.avg(F.col("invoice_id").isNotNull().cast("double")).alias("estimate_to_invoice_rate"),
    )


def _strip(col) -> F.Column:
    """Remove leading and trailing white space of any kind (``trim`` leaves tabs and newlines)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def client_signals(clients: DataFrame) -> DataFrame:
    """Business-looking clients and distinct work addresses per account."""
    entries = clients.select("account_id", F.explode_outer("info").alias("e"))
    pattern = "|".join(B2B_MARKERS)
    address = F.lower(_strip(F.col("e.address")))
    agg = entries.groupBy("account_id").agg(
        F.coalesce(F.bool_or(F.lower(F.col("e.name")).rlike(pattern)), F.lit(False)).alias("b2b_clients_present"),
        F.count_distinct(F.when(address != "", address)).alias("distinct_addresses"),
    )
    return agg.select(
        "account_id", "b2b_clients_present", "distinct_addresses", (F.col("distinct_addresses") >= 2).alias("multi_address_work")
    )


def _top_k(values: DataFrame, value_col: str, k: int, out_name: str, label: str) -> DataFrame:
    """Top ``k`` values per account by count descending, then value ascending, as an ordered array."""
    counted = values.groupBy("account_id", value_col).agg(F.count(F.lit(1)).alias("count"))
    rank = F.row_number().over(Window.partitionBy("account_id").orderBy(F.col("count").desc(), F.col(value_col)))
    ranked = counted.withColumn("rk", rank).filter(F.col("rk") <= k)
    return ranked.groupBy("account_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rk", F.col(value_col).alias(label), "count"))),
            lambda s: F.struct(s[label].alias(label), s["count"].alias("count")),
        ).alias(out_name)
    )


def top_values(invoices: DataFrame, item_k: int = 50, note_k: int = 20) -> DataFrame:
    """All-time most used item names and notes per account, with counts."""
    names = invoices.select("account_id", F.explode("item_names").alias("name"))
    notes = invoices.filter(F.col("notes").rlike(r"\S")).select("account_id", F.col("notes").alias("value"))
    top_names = _top_k(names, "name", item_k, "top_item_names", "name")
    top_notes = _top_k(notes, "value", note_k, "top_notes", "value")
    name_type = T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("count", T.LongType(), False)]))
    note_type = T.ArrayType(T.StructType([T.StructField("value", T.StringType()), T.StructField("count", T.LongType(), False)]))
    return top_names.join(top_notes, "account_id", "full").select(
        "account_id",
        F.coalesce("top_item_names", F.array().cast(name_type)).alias("top_item_names"),
        F.coalesce("top_notes", F.array().cast(note_type)).alias("top_notes"),
    )


METRIC_COLUMNS = [
    "account_id", "business_name", "invoice_count_30d", "avg_invoice_amount", "invoice_amount_variance_cv",
    "avg_line_items_per_invoice", "repeat_customer_ratio", "avg_days_between_repeats", "estimate_count",
    "estimate_to_invoice_rate", "b2b_clients_present", "distinct_addresses", "multi_address_work", "top_item_names",
    "expires_at", "updated_at",
]


def account_metrics(
    accounts: DataFrame,
    invoices: DataFrame,
    estimates: DataFrame,
    clients: DataFrame,
    as_of: str,
    require_recent_invoice: bool = False,
    invoices_30d: DataFrame | None = None,
    invoices_365d: DataFrame | None = None,
    estimates_365d: DataFrame | None = None,
) -> DataFrame:
    """One row per eligible account with invoice, client, estimate and item features.

    Only ``invoice_count_30d`` defaults to 0; every other feature stays NULL without data.
    Rows expire 24 hours after ``as_of``. The optional window frames are the same tables already
    narrowed to the months of each window (partition pruning); each feature still applies its
    exact window.
    """
    eligible = eligible_accounts(accounts, invoices, as_of)
    if require_recent_invoice:
        eligible = eligible.filter("has_recent_invoice")
    base = eligible.join(accounts.select("account_id", "business_name"), "account_id", "left")
    out = (
        base.join(invoice_volume(invoices_30d if invoices_30d is not None else invoices, as_of), "account_id", "left")
        .join(repeat_clients(invoices_365d if invoices_365d is not None else invoices, as_of), "account_id", "left")
        .join(estimate_conversion(estimates_365d if estimates_365d is not None else estimates, as_of), "account_id", "left")
        .join(client_signals(clients), "account_id", "left")
        .join(top_values(invoices).select("account_id", "top_item_names"), "account_id", "left")
    )
    return out.select(
        "account_id",
        "business_name",
        F.coalesce("invoice_count_30d", F.lit(0)).cast("bigint").alias("invoice_count_30d"),
        "avg_invoice_amount",
        "invoice_amount_variance_cv",
        "avg_line_items_per_invoice",
        "repeat_customer_ratio",
        "avg_days_between_repeats",
        F.col("estimate_count").cast("bigint").alias("estimate_count"),
        "estimate_to_invoice_rate",
        "b2b_clients_present",
        F.col("distinct_addresses").cast("bigint").alias("distinct_addresses"),
        "multi_address_work",
        F.when(F.size("top_item_names") > 0, F.col("top_item_names")).alias("top_item_names"),
        F.timestamp_add("HOUR", F.lit(24), ts(as_of)).alias("expires_at"),
        ts(as_of).alias("updated_at"),
    )


def refresh_candidates(stored: DataFrame, active: DataFrame, as_of: str, limit: int = 500) -> DataFrame:
    """Accounts to refresh next: the ``limit`` oldest expired stored rows, plus active accounts never stored.

    The expired set is a global top-``limit`` (the refresh batch size); the missing set is complete.
    """
    expired = (
        stored.filter(F.col("expires_at") <= ts(as_of))
        .orderBy(F.col("expires_at"), F.col("account_id"))
        .limit(limit)
        .select("account_id", F.lit("expired").alias("reason"), "expires_at")
    )
    missing = active.select("account_id").join(stored.select("account_id"), "account_id", "left_anti")
    missing = missing.join(expired.select("account_id"), "account_id", "left_anti").select(
        "account_id", F.lit("missing").alias("reason"), F.lit(None).cast("timestamp").alias("expires_at")
    )
    return expired.unionByName(missing)


def _mismatch(dtype: T.DataType, left: F.Column, right: F.Column) -> F.Column:
    both_null = left.isNull() & right.isNull()
    one_null = left.isNull() != right.isNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        diff = F.abs(left - right) > F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(left))
        return ~both_null & (one_null | diff)
    return ~left.eqNullSafe(right)


def table_parity(left: DataFrame, right: DataFrame, key: str = "account_id") -> DataFrame:
    """Compare two builds of a keyed table column by column in one pass over a full outer join."""
    cols = [c for c in left.columns if c != key and c in right.columns]
    l = left.select(key, *[F.col(c).alias(f"l_{c}") for c in cols]).withColumn("_l", F.lit(True))
    r = right.select(key, *[F.col(c).alias(f"r_{c}") for c in cols]).withColumn("_r", F.lit(True))
    j = l.join(r, key, "full")
    both = F.col("_l").isNotNull() & F.col("_r").isNotNull()
    dtypes = dict(left.dtypes)
    schema = {f.name: f.dataType for f in left.schema.fields}
    aggs = [
        F.count_if(F.col("_l").isNotNull() & F.col("_r").isNull()).alias("left_only"),
        F.count_if(F.col("_r").isNotNull() & F.col("_l").isNull()).alias("right_only"),
    ]
    for c in cols:
        aggs += [
            F.count_if(F.col("_l").isNotNull() & F.col(f"l_{c}").isNull()).alias(f"ln_{c}"),
            F.count_if(F.col("_r").isNotNull() & F.col(f"r_{c}").isNull()).alias(f"rn_{c}"),
            F.count_if(both & _mismatch(schema[c], F.col(f"l_{c}"), F.col(f"r_{c}"))).alias(f"mm_{c}"),
        ]
    del dtypes
    totals = j.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"ln_{c}").alias("left_nulls"),
                    F.col(f"rn_{c}").alias("right_nulls"),
                    F.col(f"mm_{c}").alias("mismatches"),
                )
                for c in cols
            ]
        )
    )
    rows = totals.select("left_only", "right_only", stack.alias("s"))
    return rows.select(
        "s.column_name",
        F.col("left_only").cast("bigint"),
        F.col("right_only").cast("bigint"),
        F.col("s.left_nulls").cast("bigint").alias("left_nulls"),
        F.col("s.right_nulls").cast("bigint").alias("right_nulls"),
        F.col("s.mismatches").cast("bigint").alias("mismatches"),
        F.when((F.col("left_only") == 0) & (F.col("right_only") == 0) & (F.col("s.mismatches") == 0), "pass")
        .otherwise("fail")
        .alias("verdict"),
    )


def activity_summary(
    accounts: DataFrame, invoices: DataFrame, estimates: DataFrame, as_of: str, days: int = 90
) -> DataFrame:
    """Per live account and document type: window count, raw amount, distinct clients, top currency,
    lifetime count and last activity. Zeros when the account has no documents."""
    docs = invoices.select(
        "account_id", F.lit("invoice").alias("doc_type"), F.col("created_time").alias("at"), "total_amount", "client_id", "currency_code"
    ).unionByName(
        estimates.select(
            "account_id", F.lit("estimate").alias("doc_type"), F.col("date").alias("at"), "total_amount", "client_id", "currency_code"
        )
    )
    inw = in_window("at", as_of, days)
    client = F.when(inw & (F.trim("client_id") != ""), guid("client_id"))
    per = docs.groupBy("account_id", "doc_type").agg(
        F.count_if(inw).alias("count_90d"),
        F.sum(F.when(inw, F.col("total_amount"))).alias("amount_90d"),
        F.count_distinct(client).alias("clients_90d"),
        F.count(F.lit(1)).alias("lifetime_count"),
        F.max("at").alias("last_activity_at"),
    )
    cur = docs.filter(inw & F.col("currency_code").isNotNull()).groupBy("account_id", "doc_type", "currency_code").count()
    rank = F.row_number().over(Window.partitionBy("account_id", "doc_type").orderBy(F.col("count").desc(), F.col("currency_code")))
    top = cur.withColumn("rk", rank).filter("rk = 1").select("account_id", "doc_type", F.col("currency_code").alias("top_currency"))
    live = accounts.filter(~F.col("is_deleted")).select("account_id")
    types = live.select("account_id", F.explode(F.array(F.lit("invoice"), F.lit("estimate"))).alias("doc_type"))
    out = types.join(per, ["account_id", "doc_type"], "left").join(top, ["account_id", "doc_type"], "left")
    return out.select(
        "account_id",
        "doc_type",
        F.coalesce("count_90d", F.lit(0)).cast("bigint").alias("count_90d"),
        F.coalesce("amount_90d", F.lit(0.0)).cast("double").alias("amount_90d"),
        F.coalesce("clients_90d", F.lit(0)).cast("bigint").alias("clients_90d"),
        "top_currency",
        F.coalesce("lifetime_count", F.lit(0)).cast("bigint").alias("lifetime_count"),
        "last_activity_at",
    )


# Industries whose accounts fit field-service work.
FSM_INDUSTRIES = ["handyman", "cleaning", "hvac", "plumbing", "painting", "appliance_repair", "general_contracting"]


def latest_classification(labels: DataFrame) -> DataFrame:
    """Latest classifier-run label per account (gold labels excluded); ties by larger source name."""
    runs = labels.filter(F.col("source") != "gold")
    return runs.groupBy("account_id").agg(
        F.max_by(F.struct("industry", "specialization"), F.struct("labeled_at", "source")).alias("c")
    ).select("account_id", "c.industry", "c.specialization")


def account_dimension(accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """Segment columns per account: classified industry and onboarding answers."""
    cls = latest_classification(labels.withColumn("account_id", F.lower("account_id")))
    out = accounts.select("account_id", "team_size", "job_mix").join(cls, "account_id", "left")
    return out.select(
        "account_id", "industry", "specialization", "team_size", "job_mix",
        F.coalesce(F.col("industry").isin(FSM_INDUSTRIES), F.lit(False)).alias("fsm_industry"),
    )


def workflow_signals(invoices: DataFrame, estimates: DataFrame) -> DataFrame:
    """After-hours and weekend invoicing, estimate-to-invoice lag, undated invoices and stale estimates."""
    ct = F.col("created_time")
    inv = invoices.groupBy("account_id").agg(
        F.avg(F.when(ct.isNotNull(), (F.hour(ct) >= 19).cast("double"))).alias("after_hours_share"),
        F.avg(F.when(ct.isNotNull(), F.dayofweek(ct).isin(1, 7).cast("double"))).alias("weekend_share"),
        F.count_if(F.col("date").isNull()).alias("undated_invoices"),
    )
    linked = estimates.filter(F.col("invoice_id").isNotNull()).select(
        "account_id", guid("invoice_id").alias("inv_key"), F.col("date").alias("est_date")
    ).join(
        invoices.select("account_id", guid("id").alias("inv_key"), F.col("date").alias("inv_date")),
        ["account_id", "inv_key"],
    )
    lag = linked.groupBy("account_id").agg(F.avg(fractional_days("inv_date", "est_date")).alias("estimate_lag_days"))
    est = estimates.groupBy("account_id").agg(
        F.count_if(F.col("status").isin("Sent", "Approved") & F.col("invoice_id").isNull()).alias("estimates_never_invoiced")
    )
    keys = invoices.select("account_id").unionByName(estimates.select("account_id")).distinct()
    out = keys.join(inv, "account_id", "left").join(lag, "account_id", "left").join(est, "account_id", "left")
    return out.select(
        "account_id",
        "after_hours_share",
        "weekend_share",
        "estimate_lag_days",
        F.coalesce("undated_invoices", F.lit(0)).cast("bigint").alias("undated_invoices"),
        F.coalesce("estimates_never_invoiced", F.lit(0)).cast("bigint").alias("estimates_never_invoiced"),
    )
