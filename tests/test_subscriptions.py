import datetime as dt
from decimal import Decimal

from ledgerlake.operators import subscriptions as S

AS_OF = "2024-07-01 00:00:00"
PARAMS = "array<struct<key:string,value:struct<string_value:string,int_value:bigint,numeric_value:decimal(38,9)>>>"


def _p(**kv):
    out = []
    for k, v in kv.items():
        k = k.replace("__", ".")
        if isinstance(v, str):
            out.append((k, (v, None, None)))
        elif isinstance(v, Decimal):
            out.append((k, (None, None, v)))
        else:
            out.append((k, (None, v, None)))
    return out


def _events(spark, rows):
    return spark.createDataFrame(
        [(t, app, name, acc, None, None, None, params) for t, app, name, acc, params in rows],
        f"event_time timestamp, app_name string, event_name string, account_id string, firebase_id string, appsflyer_id string, idfa string, event_params {PARAMS}",
    )


def _status(spark, events, skus=None):
    norm = S.normalize_billing_events(events)
    rolled = S.rollup_subscriptions(norm).withColumns({"tenant_account_id": S.F.lit(None).cast("string"), "resolved_via": S.F.lit(None).cast("string"),
                                                       "platform_user_id": S.F.lit(None).cast("string"), "master_user_id": S.F.lit(None).cast("string")})
    reg = spark.createDataFrame([("ios_app", "prem.y", "Premium", "1y", 1.0)], "app_name string, product_id string, tier string, duration string, list_price double")
    return {r.original_transaction_id: r for r in S.subscription_status(rolled, skus if skus is not None else S.sku_catalog(norm), S.product_tiers(norm, reg), AS_OF).collect()}


def test_first_parameter_wins_and_rows_need_keys(spark):
    ev = _events(spark, [
        (dt.datetime(2024, 1, 1), "ios_app", "subscription_paid", "u1", _p(product_id="p1", original_transaction_id="t1", subscription_duration="1m") + _p(product_id="p2")),
        (dt.datetime(2024, 1, 1), "ios_app", "subscription_paid", None, _p(product_id="p1", original_transaction_id="t2")),
        (dt.datetime(2024, 1, 1), "ios_app", "paywall_dismissed", "u1", _p(original_transaction_id="t3")),
    ])
    rows = S.normalize_billing_events(ev).collect()
    assert len(rows) == 1 and rows[0].product_id == "p1" and rows[0].duration_days == 31


def test_unconverted_trial_defaults_to_seven_days(spark):
    ev = _events(spark, [(dt.datetime(2024, 6, 28), "ios_app", "trial_started", "u1", _p(product_id="prem.y", original_transaction_id="t1"))])
    r = _status(spark, ev)["t1"]
    assert r.expires_at == dt.datetime(2024, 7, 5) and r.status == "trial" and r.is_active and r.tier == "Premium"


def test_refund_wins_over_expiry(spark):
    ev = _events(spark, [
        (dt.datetime(2024, 5, 1), "ios_app", "subscription_paid", "u1", _p(product_id="x", original_transaction_id="t1", subscription_duration="1y")),
        (dt.datetime(2024, 5, 3), "ios_app", "subscription_expired", "u1", _p(product_id="x", original_transaction_id="t1")),
        (dt.datetime(2024, 5, 2), "ios_app", "subscription_cancelled", "u1", _p(product_id="x", original_transaction_id="t1")),
    ])
    r = _status(spark, ev)["t1"]
    assert r.status == "refunded" and r.expires_at == dt.datetime(2024, 5, 2) and not r.is_active and r.tier == "Plus"


def test_higher_tier_wins_current_plan(spark):
    subs = spark.createDataFrame(
        [("ios_app", "u1short", "t1", "Premium", "active", True, False, dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 10), None, "p1", None),
         ("ios_app", "u1short", "t2", "Plus", "active", True, False, dt.datetime(2024, 1, 1), dt.datetime(2024, 12, 1), None, "p2", None)],
        "app_name string, account_id string, original_transaction_id string, tier string, status string, is_active boolean, is_trial boolean, "
        "started_at timestamp, expires_at timestamp, auto_renew_enabled boolean, product_id string, master_user_id string",
    )
    idents = spark.createDataFrame([("acc1", "u1short" + "x" * 40)], "account_id string, user_id string")
    owned = spark.createDataFrame([], "master_user_id string, account_id string, role string, user_deleted boolean")
    links = spark.createDataFrame([], "master_user_id string, platform_user_id string, public_id string, platform bigint, product string, is_first_link boolean, created_at timestamp, user_deleted boolean")
    grants = spark.createDataFrame([], "grant_id string, platform_user_id string, tier string, started_at timestamp, expires_at timestamp, revoked boolean, is_active boolean, status string")
    subs = subs.withColumn("account_id", S.F.lit(("u1short" + "x" * 40)[:25]))
    r = S.current_plan(subs, grants, owned, links, idents).collect()[0]
    assert r.account_id == "acc1" and r.tier == "Premium"


def test_catalog_merge_is_idempotent_and_never_erases(spark):
    src = spark.createDataFrame([("ios_app", "p", "31", 0, Decimal("9.99"), None)], "app_name string, product_id string, sub_length string, trial_days bigint, sub_price decimal(38,9), trial_price decimal(38,9)")
    first = S.merge_sku_catalog(None, src, AS_OF)
    again = S.merge_sku_catalog(first, src, AS_OF)
    assert sorted(first.collect()) == sorted(again.collect())
    blank = spark.createDataFrame([("ios_app", "p", "7", 0, None, None)], src.schema)
    kept = S.merge_sku_catalog(first, blank, "2024-08-01").collect()[0]
    assert kept.sub_price == Decimal("9.99") and kept.sub_length == "31" and str(kept.first_seen_date) == "2024-07-01"


def test_active_trend_and_duplicates(spark):
    subs = spark.createDataFrame(
        [("u1", dt.datetime(2024, 1, 1), None, None, dt.datetime(2024, 3, 1, 5), True, None, "p1", "ios_app"),
         ("u1", dt.datetime(2024, 1, 15), None, None, None, True, True, "p2", "web_app"),
         ("u2", dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 1), None, None, False, False, "p1", "ios_app")],
        "platform_user_id string, started_at timestamp, expired_at timestamp, refunded_at timestamp, expires_at timestamp, "
        "is_active boolean, auto_renew_enabled boolean, product_id string, app_name string",
    )
    trend = {str(r.month_start): (r.active_subs, r.active_users) for r in S.active_trend(subs, "2023-12-01", "2024-04-01").collect()}
    assert trend == {"2023-12-01": (0, 0), "2024-01-01": (1, 1), "2024-02-01": (2, 1), "2024-03-01": (1, 1), "2024-04-01": (1, 1)}
    dup = S.duplicate_subscriptions(subs).collect()
    assert len(dup) == 1 and dup[0].platform_user_id == "u1" and dup[0].active_renewing == 2
    assert dup[0].products == ["p1", "p2"] and dup[0].apps == ["ios_app", "web_app"]


def test_daily_states_have_rows_only_where_something_may_change(spark):
    web, product = "web_app", "price_a"
    paid = lambda day, account: (dt.datetime(2024, 6, day, 9), web, "subscription_paid", account, _p(product_id=product, original_transaction_id=account, user_price=Decimal("9")))
    # The product has events every day, its trial days change once.
    rows = [paid(day, f"other{day}") for day in range(1, 21)] + [paid(2, "a")]
    rows.append((dt.datetime(2024, 6, 10, 9), web, "trial_started", "b", _p(product_id=product, original_transaction_id="b", trial_duration="14d")))
    norm = S.normalize_billing_events(_events(spark, rows))
    tiers = S.product_tiers(norm, spark.createDataFrame([], "app_name string, product_id string, tier string"))
    resolve = lambda keys: keys.selectExpr("*", *[f"CAST(NULL AS string) AS {c}" for c in ("tenant_account_id", "resolved_via", "platform_user_id", "master_user_id")])
    states = S.daily_subscription_states(norm, resolve, tiers, "2024-06-01", "2024-06-30").filter("account_id = 'a'")
    days = sorted(str(r.day) for r in states.collect())
    assert days[0] == "2024-06-03" and "2024-06-11" in days and len(days) <= 4
