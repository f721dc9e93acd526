"""Spark jobs against their DuckDB reference SQL on the sf0.01 tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from ledgerlake.plans import accounts, analytics, subscriptions

TABLES = ["email_sends", "service_logs", "payment_orders", "ad_insights", "billing_events", "product_registry", "doc_snapshot"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted(tuple(_norm(x) for x in row) for row in cur.fetchall())


@pytest.mark.parametrize(
    "job, sql",
    [
        (analytics.email_quota_flags, analytics.EMAIL_QUOTA_FLAGS_SQL),
        (analytics.invite_attempt_outcomes, analytics.INVITE_ATTEMPT_OUTCOMES_SQL),
        (analytics.request_histograms, analytics.REQUEST_HISTOGRAMS_SQL),
        (subscriptions.billing_events_normalized, subscriptions.BILLING_EVENTS_NORMALIZED_SQL),
        (subscriptions.coupon_prices, subscriptions.COUPON_PRICES_SQL),
        (subscriptions.product_tiers, subscriptions.PRODUCT_TIERS_SQL),
        (analytics.log_context, analytics.LOG_CONTEXT_SQL),
        (accounts.invoice_volume_30d, accounts.INVOICE_VOLUME_30D_SQL),
        (accounts.repeat_clients_365d, accounts.REPEAT_CLIENTS_365D_SQL),
        (accounts.estimate_conversion_365d, accounts.ESTIMATE_CONVERSION_365D_SQL),
        (accounts.client_signals, accounts.CLIENT_SIGNALS_SQL),
        (accounts.top_item_names, accounts.TOP_ITEM_NAMES_SQL),
        (accounts.account_metrics_refresh, accounts.ACCOUNT_METRICS_SQL),
        (accounts.eligible_accounts, accounts.ELIGIBLE_ACCOUNTS_SQL),
    ],
)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference(spark, data_dir, job, sql, sf):
    root = os.path.join(data_dir, sf)
    cols, expected = _duck(root, sql)
    got = sorted(tuple(_norm(x) for x in row) for row in job(spark, root).select(*cols).collect())
    assert got == expected
