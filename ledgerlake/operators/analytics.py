"""Product, revenue and marketing analytics over resolved events, documents and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.stats import lower_median


def event_activity(events: DataFrame, prop: str = "channel", grain: str = "day") -> DataFrame:
    """Events and distinct people per UTC day (or week starting Sunday), type and JSON property
    value, with the value's share of its (period, type)."""
    day = F.to_date("event_time")
    period = week_start_sunday(day) if grain == "week" else day
    e = events.select(
        period.alias("day"), "event_type", F.get_json_object("event_properties", f"$.{prop}").alias(prop),
        "platform_user_id",
    )
    g = e.groupBy("day", "event_type", prop).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("platform_user_id").alias("people"))
    w = Window.partitionBy("day", "event_type")
    return g.withColumn("share", F.col("events") / F.sum("events").over(w))


def week_start_sunday(col) -> F.Column:
    """The Sunday that starts the week of a date."""
    d = F.col(col) if isinstance(col, str) else col
    return F.date_sub(d, F.dayofweek(d) - 1)


def engagement(events: DataFrame, action: str = "invoice_sent") -> DataFrame:
    """Monthly active users, the share who performed ``action`` and discrete median and p90 actions per actor."""
    e = events.filter(F.col("platform_user_id").isNotNull()).select(
        F.trunc(F.to_date("event_time"), "month").alias("month"), "platform_user_id", (F.col("event_type") == action).alias("is_action")
    )
    per_user = e.groupBy("month", "platform_user_id").agg(F.count_if("is_action").alias("actions"))
    return per_user.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("actions") > 0).alias("actors"),
        (F.count_if(F.col("actions") > 0) / F.count(F.lit(1))).alias("actor_share"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN actions > 0 THEN actions END)").cast("bigint").alias("median_actions"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY CASE WHEN actions > 0 THEN actions END)").cast("bigint").alias("p90_actions"),
    )


def sent_documents(invoices: DataFrame, hub_accounts: DataFrame) -> DataFrame:
    """Invoices per month by sent method, and sent invoices per person per month."""
    inv = invoices.filter(F.col("date").isNotNull()).select("account_id", F.trunc(F.to_date("date"), "month").alias("month"), "sent_method")
    by_method = inv.groupBy("month", "sent_method").agg(F.count(F.lit(1)).alias("invoices")).select(
        F.lit("method").alias("kind"), "month", "sent_method", F.lit(None).cast("string").alias("platform_user_id"), "invoices"
    )
    hub = hub_accounts.select("account_id", "platform_user_id")
    by_person = inv.filter(F.col("sent_method").isNotNull()).join(hub, "account_id", "left").groupBy("month", "platform_user_id").agg(
        F.count(F.lit(1)).alias("invoices")
    ).select(F.lit("person").alias("kind"), "month", F.lit(None).cast("string").alias("sent_method"), "platform_user_id", "invoices")
    return by_method.unionByName(by_person)


def payment_summary(orders: DataFrame, hub_accounts: DataFrame) -> DataFrame:
    """Succeeded payments per month with volume and fee pass-through share; totals per person and currency."""
    paid = orders.filter("is_paid")
    month = paid.groupBy(F.trunc(F.to_date("updated_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast("decimal(28,2)").alias("volume"),
        F.round(100 * F.avg((F.coalesce("client_fee_amount", F.lit(0)) > 0).cast("double")), 1).alias("fee_on_client_pct"),
    )
    hub = hub_accounts.select("account_id", "platform_user_id")
    person = paid.join(hub, "account_id", "left").groupBy("platform_user_id", "currency").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(28,2)").alias("volume")
    )
    null_s = F.lit(None).cast("string")
    return month.select(
        F.lit("month").alias("kind"), "month", null_s.alias("platform_user_id"), null_s.alias("currency"), "orders", "volume", "fee_on_client_pct"
    ).unionByName(
        person.select(
            F.lit("person").alias("kind"), F.lit(None).cast("date").alias("month"), "platform_user_id", "currency", "orders", "volume",
            F.lit(None).cast("double").alias("fee_on_client_pct"),
        )
    )


def customer_bridge(norm: DataFrame, subs: DataFrame) -> DataFrame:
    """Distinct (web customer, tenant account) pairs through the subscription key."""
    web = norm.filter((F.col("app_name") == "web_app") & F.col("customer_id").isNotNull()).select(
        "app_name", "account_id", "original_transaction_id", "customer_id"
    ).distinct()
    tenants = subs.filter(F.col("tenant_account_id").isNotNull()).select("app_name", "account_id", "original_transaction_id", "tenant_account_id")
    return web.join(tenants, ["app_name", "account_id", "original_transaction_id"]).select("customer_id", "tenant_account_id").distinct()


def net_billing_revenue(transactions: DataFrame, bridge: DataFrame, k: int = 50) -> DataFrame:
    """Net succeeded charges minus refunds per tenant account (minor units to major); top ``k``."""
    tx = transactions.filter((F.col("status") == "succeeded") & F.col("type").isin("charge", "refund"))
    j = tx.join(bridge, tx["customer"] == bridge["customer_id"])
    per = j.groupBy(F.col("tenant_account_id").alias("account_id")).agg(
        (F.sum(F.when(F.col("type") == "charge", F.col("amount")).otherwise(-F.col("amount"))).cast("decimal(28,2)") / 100)
        .cast("decimal(28,2)").alias("net_amount"),
        F.count_if(F.col("type") == "charge").alias("charges"),
        F.count_if(F.col("type") == "refund").alias("refunds"),
    )
    top = per.orderBy(F.col("net_amount").desc(), "account_id").limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("net_amount").desc(), "account_id")).cast("int")).select(
        "rank", "account_id", "net_amount", "charges", "refunds"
    )


def connected_accounts(payouts: DataFrame, k: int = 20) -> DataFrame:
    """Connected payout accounts per country; the ``k`` largest."""
    g = payouts.filter(F.col("status") == "Connected").groupBy("country").agg(F.count(F.lit(1)).alias("connected"))
    return g.orderBy(F.col("connected").desc(), F.col("country").asc_nulls_last()).limit(k)


def trade_price_list(items: DataFrame, dimension: DataFrame, industry: str, since: str, min_lines: int = 50, k: int = 30) -> DataFrame:
    """Item names billed by one trade since a date, with more than ``min_lines`` lines; top ``k`` by lines."""
    accts = dimension.filter(F.col("industry") == industry).select("account_id")
    lines = items.filter(
        (F.col("date") >= F.lit(since).cast("timestamp")) & F.col("item_name").isNotNull() & F.col("unit_price").isNotNull()
    ).join(accts, "account_id", "left_semi")
    g = lines.groupBy("item_name").agg(F.count(F.lit(1)).alias("lines"), lower_median("unit_price").alias("median_price")).filter(
        F.col("lines") > min_lines
    )
    top = g.orderBy(F.col("lines").desc(), "item_name").limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("lines").desc(), "item_name")).cast("int")).select(
        "rank", "item_name", "lines", F.col("median_price").cast("double")
    )


def approx_daily_users(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per UTC day and platform from mergeable HLL sketches.

    Sketches are built per task and merged, so a hot day or platform never collects its users in
    one place; small cardinalities are counted exactly by the sketch's list and set modes.
    """
    e = events.filter(F.col("platform_user_id").isNotNull())
    g = e.groupBy(F.to_date("event_time").alias("day"), "platform").agg(F.hll_sketch_agg("platform_user_id", lg_k).alias("s"))
    return g.select("day", "platform", F.hll_sketch_estimate("s").cast("bigint").alias("users")).filter(F.col("users") > 0)


def approx_top_items(items: DataFrame, k: int = 100, tracked: int = 10000) -> DataFrame:
    """The ``k`` most billed item names (lower-cased, trimmed) with approximate line counts from a
    frequent-items sketch that tracks ``tracked`` candidates per partition before merging."""
    names = items.select(F.lower(F.trim("item_name")).alias("name")).filter(F.col("name").isNotNull() & (F.col("name") != ""))
    top = names.agg(F.expr(f"approx_top_k(name, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("name"), F.col("t.count").cast("bigint").alias("lines"))


def approx_price_quantiles(rows: DataFrame, min_rows: int = 30, accuracy: int = 10000) -> DataFrame:
    """Rows and approximate p50 and p90 unit price per frequent name (rank error about 1/accuracy)."""
    g = rows.groupBy("item_name_norm").agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("unit_price", [0.5, 0.9], accuracy).alias("q")
    ).filter(F.col("rows") >= min_rows)
    return g.select("item_name_norm", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def unified_revenue_events(app_payments: DataFrame, bus: DataFrame) -> DataFrame:
    """App payments and backend subscription messages in one feed tagged by source.

    ``app_payments`` holds subscription_paid rows with their price and currency. App revenue is
    0.7 of the USD price (the store's share removed). Equal (time, name, account, source) rows
    count once, keeping the largest revenue.
    """
    app = app_payments.select(
        "event_time", "event_name", "account_id", F.lit("app").alias("source"),
        F.when(F.col("currency") == "USD", F.lit(0.7) * F.col("user_price").cast("double")).alias("revenue"),
    )
    backend = bus.filter((F.col("environment") == "production") & F.col("event_type").isin("SubscriptionStarted", "SubscriptionRenewed")).select(
        F.col("occurred_at").alias("event_time"), F.col("event_type").alias("event_name"), "account_id", F.lit("backend").alias("source"),
        F.when(F.col("currency") == "USD", F.col("value")).alias("revenue"),
    )
    u = app.unionByName(backend)
    return u.groupBy("event_time", "event_name", "account_id", "source").agg(F.max("revenue").alias("revenue"))
