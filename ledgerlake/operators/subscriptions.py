"""Subscription state from store and web billing events.

Events are normalised once (``normalize_billing_events``); the SKU catalogue, the per-subscription
fold, status and plan selection all start from that frame. Every fold is one ``groupBy`` on the
subscription key with partial aggregation, so a subscriber with many events never gathers its rows
in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.durations import duration_days
from ledgerlake.functions.enums import tier_priority
from ledgerlake.functions.keys import short_id
from ledgerlake.functions.stats import latest_non_null, lower_median
from ledgerlake.functions.time import ts

LIFECYCLE_EVENTS = [
    "subscription_paid", "trial_started", "subscription_expired", "subscription_cancelled",
    "renew_state_changed", "renew_product_changed",
]
STORE_APPS = ["ios_app", "android_app", "field_app"]
WEB_APP = "web_app"
SUB_KEY = ["app_name", "account_id", "original_transaction_id"]


def _param(key: str) -> F.Column:
    """The value struct of the first parameter with ``key``, in array order."""
    return F.get(F.filter("event_params", lambda p: p["key"] == key), 0)["value"]


def _param_text(key: str) -> F.Column:
    v = _param(key)
    return F.coalesce(v["string_value"], v["int_value"].cast("string"))


def normalize_billing_events(events: DataFrame, month_days: int = 31, extra_params: dict | None = None) -> DataFrame:
    """Lifecycle events with their parameters lifted to typed columns; repeated rows are kept.

    ``extra_params`` maps further output columns to parameter keys, read as text.
    """
    ev = events.filter(F.col("event_name").isin(LIFECYCLE_EVENTS))
    out = ev.select(
        "app_name",
        "event_name",
        "event_time",
        "account_id",
        F.upper("firebase_id").alias("firebase_id"),
        "appsflyer_id",
        F.upper("idfa").alias("idfa"),
        _param_text("product_id").alias("product_id"),
        _param_text("original_transaction_id").alias("original_transaction_id"),
        _param_text("subscription_duration").alias("duration_text"),
        _param_text("store_country").alias("store_country"),
        _param("renew_enabled")["int_value"].alias("renew_enabled"),
        _param("user_price")["numeric_value"].alias("user_price"),
        _param("is_in_intro_offer_period")["int_value"].alias("in_intro"),
        _param_text("trial_duration").alias("trial_duration"),
        _param_text("offer_metadata.trial_price").alias("trial_price_cents"),
        _param_text("promotional_offer_id").alias("coupon_id"),
        _param_text("customer_id").alias("customer_id"),
        *[_param_text(k).alias(n) for n, k in (extra_params or {}).items()],
    ).filter(F.col("account_id").isNotNull() & F.col("original_transaction_id").isNotNull())
    cols = out.columns
    out = out.withColumn("duration_days", duration_days("duration_text", month_days))
    order = cols[: cols.index("duration_text") + 1] + ["duration_days"] + cols[cols.index("duration_text") + 1 :]
    return out.select(*order)


def _mode(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Most frequent non-null ``value`` per key; ties go to the smaller value."""
    counted = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy(*keys).agg(
        F.min_by(F.col(value), F.struct((-F.col("_n")).alias("n"), F.col(value).alias("v"))).alias(name)
    )


def sku_catalog(norm: DataFrame) -> DataFrame:
    """Catalogue per (app, product) from paid and trial events: length, trial days and prices."""
    keys = ["app_name", "product_id"]
    ev = norm.filter(F.col("event_name").isin("subscription_paid", "trial_started") & F.col("product_id").isNotNull())
    non_intro = F.when(F.coalesce(F.col("in_intro"), F.lit(0)) == 0, F.col("user_price"))
    intro = F.when(F.col("in_intro") == 1, F.col("user_price"))
    ev = ev.withColumn("non_intro_price", non_intro).withColumn("intro_price", intro)
    base = ev.groupBy(*keys).agg(
        F.coalesce(F.max(duration_days("trial_duration")), F.lit(0)).cast("bigint").alias("trial_days"),
        F.max("non_intro_price").alias("max_price"),
        F.max(F.col("trial_price_cents").try_cast("decimal(38,9)")).alias("max_trial_cents"),
        F.bool_or(F.col("event_name") == "trial_started").alias("has_trial"),
    )
    length = _mode(ev.filter(F.col("event_name") == "subscription_paid"), keys, "duration_text", "length_text")
    price_mode = _mode(ev, keys, "non_intro_price", "mode_price")
    intro_mode = _mode(ev, keys, "intro_price", "mode_intro")
    j = base.join(length, keys, "left").join(price_mode, keys, "left").join(intro_mode, keys, "left")
    web = F.col("app_name") == WEB_APP
    sub_length = F.coalesce(duration_days("length_text").cast("string"), F.col("length_text"))
    sub_price = F.when(web, F.col("max_price")).otherwise(F.col("mode_price"))
    trial_price = F.when(
        web,
        F.when(F.col("max_trial_cents").isNotNull(), F.col("max_trial_cents") / 100).when(F.col("has_trial"), F.lit(0)),
    ).otherwise(F.coalesce(F.col("mode_intro"), F.lit(0)))
    out = j.select(
        *keys,
        sub_length.alias("sub_length"),
        "trial_days",
        sub_price.cast("decimal(38,9)").alias("sub_price"),
        trial_price.cast("decimal(38,9)").alias("trial_price"),
    )
    return out.filter(~web | F.col("sub_price").isNotNull())


def merge_sku_catalog(target: DataFrame | None, source: DataFrame, as_of: str) -> DataFrame:
    """Merge a derived catalogue into the stored one without erasing values.

    New keys are inserted with ``first_seen_date``; for existing keys trial days change only to a
    positive value, prices take the new value when present, and the web trial price and the
    length are never updated.
    """
    keys = ["app_name", "product_id"]
    if target is None:
        return source.select(*source.columns, F.to_date(ts(as_of)).alias("first_seen_date"))
    t = target.alias("t")
    s = source.alias("s")
    j = t.join(s, keys, "full")
    web = F.col("app_name") == WEB_APP
    exists = F.col("t.first_seen_date").isNotNull()
    return j.select(
        *keys,
        F.when(exists, F.col("t.sub_length")).otherwise(F.col("s.sub_length")).alias("sub_length"),
        F.when(exists, F.when(F.col("s.trial_days") > 0, F.col("s.trial_days")).otherwise(F.col("t.trial_days")))
        .otherwise(F.col("s.trial_days"))
        .alias("trial_days"),
        F.coalesce(F.col("s.sub_price"), F.col("t.sub_price")).alias("sub_price"),
        F.when(exists & web, F.col("t.trial_price"))
        .otherwise(F.coalesce(F.col("s.trial_price"), F.col("t.trial_price")))
        .alias("trial_price"),
        F.coalesce(F.col("t.first_seen_date"), F.to_date(ts(as_of))).alias("first_seen_date"),
    )


def rollup_subscriptions(norm: DataFrame) -> DataFrame:
    """One row per (app, subscriber, original transaction) folding its lifecycle events. Of events at
    the same time the greater value counts."""
    name = F.col("event_name")
    paid = name == "subscription_paid"
    trial = name == "trial_started"
    t = F.col("event_time")
    return norm.groupBy(*SUB_KEY).agg(
        F.max_by(F.col("product_id"), F.when(paid & F.col("product_id").isNotNull(), F.struct(t, "product_id"))).alias("paid_product"),
        F.max_by(F.col("product_id"), F.when(trial & F.col("product_id").isNotNull(), F.struct(t, "product_id"))).alias("trial_product"),
        latest_non_null("store_country", "event_time").alias("store_country"),
        latest_non_null("firebase_id", "event_time").alias("firebase_id"),
        latest_non_null("appsflyer_id", "event_time").alias("appsflyer_id"),
        latest_non_null("idfa", "event_time").alias("idfa"),
        F.max_by(F.col("renew_enabled"), F.when(name == "renew_state_changed", F.struct(t, "renew_enabled"))).alias("renew_flag"),
        F.max(F.when(name == "renew_state_changed", F.lit(1))).alias("has_renew_event"),
        F.max("duration_days").alias("sub_length_days"),
        F.min(F.when(paid | trial, t)).alias("started_at"),
        F.min(F.when(trial, t)).alias("trial_started_at"),
        F.max(F.when(paid, t)).alias("last_paid_at"),
        F.max(F.when(name == "subscription_expired", t)).alias("expired_at"),
        F.max(F.when(name == "subscription_cancelled", t)).alias("refunded_at"),
        F.max(t).alias("last_event_at"),
        F.count_if(paid).alias("paid_count"),
    ).select(
        *SUB_KEY,
        F.coalesce("paid_product", "trial_product").alias("product_id"),
        "store_country", "firebase_id", "appsflyer_id", "idfa",
        F.when(F.col("has_renew_event") == 1, F.col("renew_flag") == 1).alias("auto_renew_enabled"),
        "sub_length_days", "started_at", "trial_started_at", "last_paid_at", "expired_at", "refunded_at",
        "last_event_at", F.col("paid_count").cast("bigint").alias("paid_count"),
    )


def resolve_subscribers(subs: DataFrame, identifiers: DataFrame, owned: DataFrame, links: DataFrame, canonical: DataFrame) -> DataFrame:
    """Tenant account and platform user of each subscription.

    Account: the identifier whose user id starts with the subscriber id, else an account owned by
    a master that links that public id (smallest). User: the canonical first link of the master
    linking the public id, else the identifier's user. Bridges are reduced to one row per key
    before joining so no subscription fans out.
    """
    ident = identifiers.filter(F.col("user_id").isNotNull()).groupBy(short_id("user_id").alias("sub_id")).agg(
        F.min("account_id").alias("ident_account"),
        F.min_by("user_id", "account_id").alias("ident_user"),
    )
    owned_acc = owned.filter(F.col("role") == "owned").groupBy("master_user_id").agg(F.min("account_id").alias("m_account"))
    master_bridge = (
        links.select(F.col("public_id").alias("sub_id"), "master_user_id")
        .join(owned_acc, "master_user_id")
        .groupBy("sub_id")
        .agg(F.min("m_account").alias("master_account"))
    )
    canon = canonical.groupBy(F.col("public_id").alias("sub_id")).agg(
        F.min_by(F.struct("first_link_platform_user_id", "master_user_id"), "master_user_id").alias("c")
    ).select("sub_id", F.col("c.first_link_platform_user_id").alias("canon_user"), F.col("c.master_user_id").alias("canon_master"))
    s = subs.withColumn("sub_id", F.col("account_id"))
    j = s.join(ident, "sub_id", "left").join(master_bridge, "sub_id", "left").join(canon, "sub_id", "left")
    return j.drop("sub_id").withColumns(
        {
            "tenant_account_id": F.coalesce("ident_account", "master_account"),
            "resolved_via": F.when(F.col("ident_account").isNotNull(), "identifier").when(
                F.col("master_account").isNotNull(), "master"
            ),
            "platform_user_id": F.coalesce("canon_user", "ident_user"),
            "master_user_id": F.col("canon_master"),
        }
    ).drop("ident_account", "ident_user", "master_account", "canon_user", "canon_master")


def product_tiers(norm: DataFrame, registry: DataFrame) -> DataFrame:
    """Tier of every (app, product) seen: the registry's, else Plus on store apps, else Unknown."""
    seen = norm.filter(F.col("product_id").isNotNull()).select("app_name", "product_id").distinct()
    reg = registry.groupBy("app_name", "product_id").agg(F.min("tier").alias("reg_tier"))
    j = seen.join(reg, ["app_name", "product_id"], "left")
    tier = F.coalesce(
        F.col("reg_tier"), F.when(F.col("app_name").isin(STORE_APPS), F.lit("Plus")).otherwise(F.lit("Unknown"))
    )
    return j.select(
        "app_name", "product_id", tier.alias("tier"), tier_priority(tier).cast("int").alias("priority"),
        F.col("reg_tier").isNotNull().alias("in_registry"),
    )


SUBSCRIPTION_COLUMNS = [
    "app_name", "account_id", "original_transaction_id", "tenant_account_id", "resolved_via", "platform_user_id",
    "master_user_id", "product_id", "tier", "store_country", "sub_length_days", "paid_count", "is_trial",
    "started_at", "trial_started_at", "last_paid_at", "expired_at", "refunded_at", "last_event_at", "expires_at",
    "status", "is_active", "auto_renew_enabled",
]


def _base_expiry(trial_days: Column, default_trial_days: int) -> Column:
    """The last payment plus the length, else trial start plus trial days (0 or unknown: the default)."""
    return F.coalesce(
        F.timestamp_add("DAY", F.col("sub_length_days"), F.col("last_paid_at")),
        F.timestamp_add("DAY", F.coalesce(F.when(trial_days > 0, trial_days), F.lit(default_trial_days)), F.col("trial_started_at")),
    )


def subscription_status(
    subs: DataFrame, skus: DataFrame | None, tiers: DataFrame, as_of: str | None, default_trial_days: int = 7, as_of_col: str | None = None
) -> DataFrame:
    """Expiry, status and tier of resolved subscriptions at ``as_of``.

    Base expiry is the last payment plus the length, else trial start plus the catalogue's trial
    days (0 or unknown means ``default_trial_days``). A refund, then an expiry event, overrides
    it. Status order: refunded, expired, trial, active. With ``as_of_col`` each row is evaluated at its own
    instant. Without ``skus``, the rows have their catalogue's ``trial_days`` already.
    """
    j = subs if skus is None else subs.join(skus.select("app_name", "product_id", "trial_days"), ["app_name", "product_id"], "left")
    j = j.join(tiers.select("app_name", "product_id", "tier"), ["app_name", "product_id"], "left")
    now = F.col(as_of_col) if as_of_col else ts(as_of)
    j = j.withColumn("_base", _base_expiry(F.col("trial_days"), default_trial_days))
    status = (
        F.when(F.col("refunded_at").isNotNull(), "refunded")
        .when(F.col("expired_at").isNotNull() | F.col("_base").isNull() | (F.col("_base") < now), "expired")
        .when(F.col("paid_count") == 0, "trial")
        .otherwise("active")
    )
    tier = F.coalesce(
        F.col("tier"), F.when(F.col("app_name").isin(STORE_APPS), F.lit("Plus")).otherwise(F.lit("Unknown"))
    )
    out = j.withColumns(
        {
            "expires_at": F.coalesce("refunded_at", "expired_at", "_base"),
            "status": status,
            "is_active": F.col("refunded_at").isNull() & F.col("expired_at").isNull() & F.coalesce(F.col("_base") >= now, F.lit(False)),
            "is_trial": F.col("paid_count") == 0,
            "tier": tier,
        }
    )
    return out.select(*SUBSCRIPTION_COLUMNS, *([as_of_col] if as_of_col else []))


def daily_subscription_states(norm: DataFrame, resolve, tiers: DataFrame, start: str, end: str, default_trial_days: int = 7) -> DataFrame:
    """The subscriptions table as of each day ``d`` in ``[start, end]`` over the events before ``d``, for all days
    in one job. A subscription has a row for each ``day`` on which its state may differ from the day before: after
    an event, when it runs out, or when the catalogue's trial days for its product change. It holds until the next.

    Each event falls in the first day after it (earlier events in ``start``); the fold's parts are
    aggregated per (subscription, day) and combined cumulatively over days with running windows,
    which gives for every day exactly the fold over the events before it. ``resolve`` maps the
    distinct subscription keys to their resolved identities once.
    """
    d0, d1 = F.lit(start).cast("date"), F.lit(end).cast("date")
    day = F.greatest(d0, F.date_add(F.to_date("event_time"), 1))
    ev = norm.withColumn("day", day).filter(F.col("day") <= d1)
    name = F.col("event_name")
    paid, trial = name == "subscription_paid", name == "trial_started"
    t = F.col("event_time")

    def latest(cond, value):
        return F.max(F.when(cond & F.col(value).isNotNull(), F.struct(t.alias("t"), F.col(value).alias("v"))))

    parts = ev.groupBy(*SUB_KEY, "day").agg(
        latest(paid, "product_id").alias("paid_product"),
        latest(trial, "product_id").alias("trial_product"),
        *[latest(F.lit(True), c).alias(c) for c in ["store_country", "firebase_id", "appsflyer_id", "idfa"]],
        F.max(F.when(name == "renew_state_changed", F.struct(t.alias("t"), F.col("renew_enabled").alias("v")))).alias("renew"),
        F.max("duration_days").alias("sub_length_days"),
        F.min(F.when(paid | trial, t)).alias("started_at"),
        F.min(F.when(trial, t)).alias("trial_started_at"),
        F.max(F.when(paid, t)).alias("last_paid_at"),
        F.max(F.when(name == "subscription_expired", t)).alias("expired_at"),
        F.max(F.when(name == "subscription_cancelled", t)).alias("refunded_at"),
        F.max(t).alias("last_event_at"),
        F.count_if(paid).alias("paid_count"),
    )
    by_day = Window.partitionBy(*SUB_KEY).orderBy("day")
    w = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    maxes = ["paid_product", "trial_product", "store_country", "firebase_id", "appsflyer_id", "idfa", "renew", "sub_length_days", "last_paid_at", "expired_at", "refunded_at", "last_event_at"]
    mins = ["started_at", "trial_started_at"]
    g = parts.select(
        *SUB_KEY, "day", F.coalesce(F.lead("day").over(by_day), F.date_add(d1, 1)).alias("until"),
        *[F.max(c).over(w).alias(c) for c in maxes],
        *[F.min(c).over(w).alias(c) for c in mins],
        F.sum("paid_count").over(w).cast("bigint").alias("paid_count"),
    )
    rolled = g.select(
        *SUB_KEY, "day", "until",
        F.coalesce(F.col("paid_product.v"), F.col("trial_product.v")).alias("product_id"),
        *[F.col(f"{c}.v").alias(c) for c in ["store_country", "firebase_id", "appsflyer_id", "idfa"]],
        F.when(F.col("renew").isNotNull(), F.col("renew.v") == 1).alias("auto_renew_enabled"),
        "sub_length_days", "started_at", "trial_started_at", "last_paid_at", "expired_at", "refunded_at", "last_event_at", "paid_count",
    )
    rolled = rolled.join(resolve(norm.filter(F.to_date("event_time") < d1).select(*SUB_KEY).distinct()), SUB_KEY, "left")
    cat = ev.filter(paid | trial).filter(F.col("product_id").isNotNull()).groupBy("app_name", "product_id", "day").agg(
        F.max(duration_days("trial_duration")).alias("td"),
        F.max(F.when(F.coalesce(F.col("in_intro"), F.lit(0)) == 0, F.col("user_price"))).alias("full_price"),
    )
    cw = Window.partitionBy("app_name", "product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    skus = cat.select(
        "app_name", "product_id", "day",
        F.coalesce(F.max("td").over(cw), F.lit(0)).cast("bigint").alias("trial_days"), F.max("full_price").over(cw).alias("full_price"),
    )
    # The catalogue lists a web product from its first full price on. A product has an entry a day at most.
    skus = skus.filter((F.col("app_name") != WEB_APP) | F.col("full_price").isNotNull())
    # Only days on which its trial days change matter: a busy product has events every day, but few such changes.
    changed = ~F.col("trial_days").eqNullSafe(F.lag("trial_days").over(Window.partitionBy("app_name", "product_id").orderBy("day")))
    skus = skus.withColumn("changed", changed).filter("changed")
    skus = skus.groupBy("app_name", "product_id").agg(F.sort_array(F.collect_list(F.struct("day", "trial_days"))).alias("catalogue"))
    rolled = rolled.join(skus, ["app_name", "product_id"], "left").withColumn("catalogue", F.coalesce("catalogue", F.expr("CAST(array() AS array<struct<day: date, trial_days: bigint>>)")))
    known = F.concat(F.array(F.lit(0).cast("bigint")), F.transform("catalogue", lambda c: c.trial_days))
    runs_out = F.transform(known, lambda trial_days: F.date_add(F.to_date(_base_expiry(trial_days, default_trial_days)), 1))
    days = F.concat(F.array("day"), F.transform("catalogue", lambda c: c.day), runs_out)
    days = F.array_distinct(F.filter(days, lambda d: (d >= F.col("day")) & (d < F.col("until"))))
    rolled = rolled.withColumn("day", F.explode(days))
    listed = F.filter("catalogue", lambda c: c.day <= F.col("day"))
    rolled = rolled.withColumn("trial_days", F.get(listed, F.size(listed) - 1)["trial_days"]).withColumn("as_of_ts", F.to_timestamp("day"))
    out = subscription_status(rolled.drop("day", "until", "catalogue"), None, tiers, None, default_trial_days, as_of_col="as_of_ts")
    return out.withColumn("day", F.to_date("as_of_ts")).drop("as_of_ts")


def apply_grants(grants: DataFrame, as_of: str) -> DataFrame:
    """Free plan grants as subscription-like candidates, active when unrevoked and current."""
    now = ts(as_of)
    active = ~F.col("revoked") & (F.col("started_at") <= now) & (now < F.col("expires_at"))
    return grants.select(
        "grant_id", "platform_user_id", "tier", "started_at", "expires_at", "revoked",
        F.coalesce(active, F.lit(False)).alias("is_active"),
        F.when(F.coalesce(active, F.lit(False)), "active").otherwise("expired").alias("status"),
    )


def current_plan(subs: DataFrame, grants: DataFrame, owned: DataFrame, links: DataFrame, identifiers: DataFrame) -> DataFrame:
    """One plan per account.

    Accounts owned by a master see the subscriptions of the master's first-link users; accounts
    with no master row see subscriptions of their identifier's user. Grants join by platform user.
    Pick: active first; then tier, latest expiry (none wins), a real subscription over a grant and
    the largest transaction id; with nothing active, the latest start.
    """
    owned_only = owned.filter(F.col("role") == "owned").select("account_id", "master_user_id").distinct()
    first_links = links.filter("is_first_link").select("master_user_id", "public_id", "platform_user_id")
    via_master = owned_only.join(first_links, "master_user_id").select(
        "account_id", F.col("master_user_id").alias("owner_master"), "public_id", "platform_user_id"
    )
    with_master = owned.select("account_id").distinct()
    via_ident = identifiers.join(with_master, "account_id", "left_anti").filter(F.col("user_id").isNotNull()).select(
        "account_id", F.lit(None).cast("string").alias("owner_master"), short_id("user_id").alias("public_id"),
        F.col("user_id").alias("platform_user_id"),
    )
    bridge = via_master.unionByName(via_ident).distinct()
    sub_cands = bridge.select("account_id", "owner_master", "public_id").distinct().join(
        subs.withColumnRenamed("account_id", "public_id"), "public_id"
    ).select(
        "account_id",
        F.coalesce("owner_master", "master_user_id").alias("master_user_id"),
        "app_name", "product_id", "tier", "status", "is_active", "is_trial",
        F.lit(False).alias("is_grant"), "started_at", "expires_at", "auto_renew_enabled",
        "original_transaction_id",
    )
    grant_cands = bridge.select("account_id", "owner_master", "platform_user_id").distinct().join(grants, "platform_user_id").select(
        "account_id",
        F.col("owner_master").alias("master_user_id"),
        F.lit(None).cast("string").alias("app_name"),
        F.lit(None).cast("string").alias("product_id"),
        "tier", "status", "is_active",
        F.lit(False).alias("is_trial"),
        F.lit(True).alias("is_grant"),
        "started_at", "expires_at",
        F.lit(None).cast("boolean").alias("auto_renew_enabled"),
        F.col("grant_id").alias("original_transaction_id"),
    )
    cands = sub_cands.unionByName(grant_cands)
    act = F.col("is_active")
    rank = F.struct(
        act.alias("a"),
        F.when(act, tier_priority("tier")).alias("p"),
        F.when(act, F.col("expires_at").isNull()).alias("n"),
        F.when(act, F.col("expires_at")).alias("e"),
        F.when(act, ~F.col("is_grant")).alias("g"),
        F.when(act, F.col("original_transaction_id")).alias("o"),
        F.when(~act, F.col("started_at")).alias("s"),
        F.col("original_transaction_id").alias("t"),
    )
    cols = ["master_user_id", "app_name", "product_id", "tier", "status", "is_active", "is_trial", "is_grant", "started_at", "expires_at", "auto_renew_enabled"]
    best = cands.groupBy("account_id").agg(F.max_by(F.struct(*cols), rank).alias("b"))
    return best.select("account_id", *[F.col(f"b.{c}").alias(c) for c in cols])


def coupon_prices(norm: DataFrame) -> DataFrame:
    """Lower-median charged price per (app, product, coupon) over intro payments with a coupon."""
    rows = norm.filter(
        (F.col("event_name") == "subscription_paid") & (F.col("in_intro") == 1) & F.col("coupon_id").isNotNull()
        & F.col("user_price").isNotNull()
    )
    return rows.groupBy("app_name", "product_id", "coupon_id").agg(
        F.count(F.lit(1)).alias("payments"), lower_median("user_price").cast("decimal(38,9)").alias("median_price")
    )


def duplicate_subscriptions(subs: DataFrame) -> DataFrame:
    """Users with two or more active subscriptions whose auto-renew is not off."""
    live = subs.filter(F.col("is_active") & F.coalesce(F.col("auto_renew_enabled"), F.lit(True)) & F.col("platform_user_id").isNotNull())
    return live.groupBy("platform_user_id").agg(
        F.count(F.lit(1)).alias("active_renewing"),
        F.array_sort(F.collect_set("product_id")).alias("products"),
        F.array_sort(F.collect_set("app_name")).alias("apps"),
    ).filter(F.col("active_renewing") >= 2)


def active_trend(subs: DataFrame, start: str, end: str) -> DataFrame:
    """Active subscriptions and users at each month start in ``[start, end]``.

    Each subscription emits the month starts it covers (a handful per row), so the count is a
    plain aggregate with no range join.
    """
    s = F.to_date("started_at")
    stop = F.coalesce(F.to_date(F.coalesce("expired_at", "refunded_at", "expires_at")), F.lit("2099-01-01").cast("date"))
    first = F.when(F.dayofmonth(s) == 1, s).otherwise(F.add_months(F.trunc(s, "month"), 1))
    first = F.greatest(first, F.lit(start).cast("date"))
    last_m = F.least(F.trunc(F.date_sub(stop, 1), "month"), F.lit(end).cast("date"))
    months = subs.filter(F.col("started_at").isNotNull()).select(
        "platform_user_id",
        F.explode(
            F.when(first <= last_m, F.sequence(first, last_m, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))
        ).alias("month_start"),
    )
    counts = months.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("active_subs"), F.count_distinct("platform_user_id").alias("active_users")
    )
    spark = subs.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    return calendar.join(counts, "month_start", "left").select(
        "month_start",
        F.coalesce("active_subs", F.lit(0)).cast("bigint").alias("active_subs"),
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
    )


def subscription_kpis(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Per start month: count, trial share, lower-median length. Per tier now: covered accounts and
    paying users."""
    month = subs.filter(F.col("started_at").isNotNull()).groupBy(F.trunc(F.to_date("started_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("subs"),
        F.avg((F.col("is_trial") | F.col("trial_started_at").isNotNull()).cast("double")).alias("trial_share"),
        lower_median("sub_length_days").cast("bigint").alias("median_length_days"),
    )
    covered = plans.filter("is_active").groupBy("tier").agg(F.count(F.lit(1)).alias("covered_accounts"))
    paying = subs.filter("is_active").groupBy("tier").agg(F.count_distinct("platform_user_id").alias("paying_users"))
    tier = covered.join(paying, "tier", "left")
    null_s = F.lit(None).cast("string")
    null_l = F.lit(None).cast("bigint")
    m = month.select(
        F.lit("month").alias("kind"), "month", null_s.alias("tier"), F.col("subs").cast("bigint"), "trial_share",
        "median_length_days", null_l.alias("covered_accounts"), null_l.alias("paying_users"),
    )
    t = tier.select(
        F.lit("tier").alias("kind"), F.lit(None).cast("date").alias("month"), "tier", null_l.alias("subs"),
        F.lit(None).cast("double").alias("trial_share"), null_l.alias("median_length_days"),
        F.col("covered_accounts").cast("bigint"), F.coalesce("paying_users", F.lit(0)).cast("bigint").alias("paying_users"),
    )
    return m.unionByName(t)


SERVER_TYPES = ["subscription_renewed", "payment_received", "email_delivered"]


def dormant_payers(subs: DataFrame, events: DataFrame, as_of: str, strict: bool = False) -> DataFrame:
    """Active payers whose only events in the last 30 days are server-sent renewals, and payers with
    no events at all in that window."""
    payers = subs.filter("is_active").filter(F.col("platform_user_id").isNotNull()).select("platform_user_id").distinct()
    day = F.to_date("event_time")
    d0 = F.date_sub(F.to_date(ts(as_of)), 30)
    d1 = F.date_sub(F.to_date(ts(as_of)), 1)
    ev = events.filter((day >= d0) & (day <= d1) & F.col("platform_user_id").isNotNull())
    non_activity = SERVER_TYPES if strict else ["subscription_renewed"]
    per = ev.groupBy("platform_user_id").agg(
        F.count_if(F.col("event_type") == "subscription_renewed").alias("renewals"),
        F.count_if(~F.col("event_type").isin(non_activity)).alias("other"),
    )
    j = payers.join(per, "platform_user_id", "left")
    kind = F.when(F.col("renewals").isNull(), "untracked").when((F.col("renewals") >= 1) & (F.col("other") == 0), "dormant")
    return j.select("platform_user_id", kind.alias("kind"), F.coalesce("renewals", F.lit(0)).cast("bigint").alias("renewals")).filter(
        F.col("kind").isNotNull()
    )
