"""Analytics jobs: product events, documents, payments, ads, experiments, onboarding and operations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import ads as AD
from ledgerlake.operators import analytics as AN
from ledgerlake.operators import experiments as EX
from ledgerlake.operators import metrics as M
from ledgerlake.operators import ops as OP
from ledgerlake.operators import retention as RT
from ledgerlake.operators import subscriptions as S
from ledgerlake.plans.accounts import metrics_frame
from ledgerlake.plans.context import AS_OF, Inputs
from ledgerlake.plans.identity import IdentityGraph
from ledgerlake.plans.ingest import ad_insights_frame, payment_orders_frame
from ledgerlake.plans.subscriptions import Billing
from ledgerlake.streaming.bus import bus_events, route_events, route_totals

log = logging.getLogger(__name__)


def _resolved_with_props(inputs: Inputs) -> DataFrame:
    return IdentityGraph(inputs).resolved_events()


def event_activity(spark: SparkSession, root: str) -> DataFrame:
    ev = _resolved_with_props(Inputs(spark, root))
    return AN.event_activity(ev, "channel")


def engagement(spark: SparkSession, root: str) -> DataFrame:
    return AN.engagement(_resolved_with_props(Inputs(spark, root)), "invoice_sent")


def send_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's first-time invoice senders who send again in later months."""
    return RT.cohort_retention(RT.active_months(_resolved_with_props(Inputs(spark, root)), "invoice_sent"))


def invoicing_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """New, current, resurrected and dormant people per month by whether they create invoices."""
    return RT.lifecycle(RT.active_months(_resolved_with_props(Inputs(spark, root)), "invoice_created"))


def invoice_funnel(spark: SparkSession, root: str) -> DataFrame:
    """From invoice created to sent to paid: accounts per month and step, conversion and hours taken."""
    return RT.invoice_funnel(_resolved_with_props(Inputs(spark, root)))


def sent_documents(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return AN.sent_documents(i.invoices, IdentityGraph(i).hub_accounts())


def payment_summary(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return AN.payment_summary(payment_orders_frame(i), IdentityGraph(i).hub_accounts())


def net_billing_revenue(spark: SparkSession, root: str) -> DataFrame:
    b = Billing(Inputs(spark, root))
    bridge = AN.customer_bridge(b.norm, b.subscriptions())
    tx = b.i.table("card_transactions")
    share = tx.filter(F.col("customer").isNotNull()).select("customer").distinct().join(
        bridge.select(F.col("customer_id").alias("customer"), F.lit(1).alias("b")).distinct(), "customer", "left"
    ).agg(F.avg(F.col("b").isNotNull().cast("double"))).first()[0]
    log.info("customers with a bridge row: %s", share)
    return AN.net_billing_revenue(tx, bridge, 50)


def connected_accounts(spark: SparkSession, root: str) -> DataFrame:
    return AN.connected_accounts(Inputs(spark, root).payout_accounts, 20)


def trade_price_list(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    dim = M.account_dimension(i.accounts, i.table("fit_labels"))
    return AN.trade_price_list(i.line_items, dim, "plumbing", "2024-01-01", 50, 30)


def approx_daily_users(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    ev = IdentityGraph(i).resolved_events()
    return AN.approx_daily_users(ev)


def approx_top_items(spark: SparkSession, root: str) -> DataFrame:
    return AN.approx_top_items(Inputs(spark, root).line_items, 100)


def unified_revenue_events(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    norm = S.normalize_billing_events(i.table("billing_events"), extra_params={"currency": "currency"})
    pays = norm.filter(F.col("event_name") == "subscription_paid")
    return AN.unified_revenue_events(pays, bus_events(i.table("bus_messages")))


def resolved_ads(spark: SparkSession, root: str) -> DataFrame:
    return AD.resolve_ads(Inputs(spark, root).table("ad_objects"))


def ad_daily(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return AD.ad_daily(ad_insights_frame(i), AD.resolve_ads(i.table("ad_objects")))


def ad_report(spark: SparkSession, root: str) -> DataFrame:
    return AD.ad_report(ad_daily(spark, root), "2024-06-01", "2024-06-30")


def acquisition_cost(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    ev = IdentityGraph(i).events()
    web = ev.filter(
        (F.col("source_project") == "web")
        & (F.col("event_time") >= F.lit("2024-06-01").cast("timestamp"))
        & (F.col("event_time") < F.lit("2024-07-01").cast("timestamp"))
    )
    return AD.acquisition_cost(ad_daily(spark, root), web, Billing(i).subscriptions(), i.table("ad_objects"), "2024-06-01", "2024-06-30")


def campaign_trial_cost(spark: SparkSession, root: str) -> DataFrame:
    """June 2024: ad spend per trial starter and campaign, by first and by last ad touch."""
    i = Inputs(spark, root)
    web = IdentityGraph(i).events().filter("source_project = 'web'")
    return AD.campaign_trial_cost(ad_daily(spark, root), web, i.table("ad_objects"), "2024-06-01", "2024-06-30")


def experiment_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return EX.assign_cohorts(metrics_frame(spark, root).select("account_id"))


def attributed_conversions(spark: SparkSession, root: str) -> DataFrame:
    ev = _resolved_with_props(Inputs(spark, root))
    return EX.attribute_conversions(ev, experiment_cohorts(spark, root))


def experiment_readout(spark: SparkSession, root: str) -> DataFrame:
    ev = _resolved_with_props(Inputs(spark, root))
    conv = ev.filter(
        (F.col("event_type") == "trial_started")
        & (F.col("event_time") >= F.lit("2024-04-01").cast("timestamp"))
        & (F.col("event_time") < F.lit("2024-05-01").cast("timestamp"))
    ).select(F.col("account_id_full").alias("account_id"))
    return EX.experiment_readout(experiment_cohorts(spark, root), conv)


def onboarding_funnel(spark: SparkSession, root: str) -> DataFrame:
    return EX.state_funnel(Inputs(spark, root).payout_accounts, AS_OF)


def funnel_blockers(spark: SparkSession, root: str) -> DataFrame:
    return EX.funnel_blockers(Inputs(spark, root).payout_accounts)


def request_histograms(spark: SparkSession, root: str) -> DataFrame:
    return OP.request_histograms(OP.request_rows(Inputs(spark, root).table("service_logs")))


def red_metrics(spark: SparkSession, root: str) -> DataFrame:
    return OP.red_metrics(request_histograms(spark, root))


def email_quota_flags(spark: SparkSession, root: str) -> DataFrame:
    return OP.rolling_quota(Inputs(spark, root).table("email_sends"))


def error_groups(spark: SparkSession, root: str) -> DataFrame:
    return OP.group_errors(Inputs(spark, root).table("service_logs"))


def log_context(spark: SparkSession, root: str) -> DataFrame:
    return OP.log_context(Inputs(spark, root).table("service_logs"))


def invite_attempt_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return OP.attempt_outcomes(Inputs(spark, root).table("service_logs"))


def event_routing_stream(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the routing stream: per destination and user, routed count, value and latest time."""
    return route_totals(route_events(bus_events(Inputs(spark, root).table("bus_messages"))))


# Reference SQL (DuckDB dialect, tables registered as views under their names) for the flags of
# document e-mails sent when the account already had its 24-hour quota of successful sends.
EMAIL_QUOTA_FLAGS_SQL = """
SELECT s.send_id, s.account_id, s.sent_at, s.platform,
       (SELECT count(*) FROM email_sends p
         WHERE p.account_id = s.account_id AND p.outcome = 'sent'
           AND p.sent_at >= s.sent_at - INTERVAL 24 HOUR AND p.sent_at < s.sent_at) AS prior_sends,
       CASE WHEN s.platform = 'web' THEN 20 ELSE 100 END AS quota,
       (SELECT count(*) FROM email_sends p
         WHERE p.account_id = s.account_id AND p.outcome = 'sent'
           AND p.sent_at >= s.sent_at - INTERVAL 24 HOUR AND p.sent_at < s.sent_at)
         >= CASE WHEN s.platform = 'web' THEN 20 ELSE 100 END AS flagged
FROM email_sends s
"""

# Reference SQL for invitation retries per token.
INVITE_ATTEMPT_OUTCOMES_SQL = """
WITH r AS (
  SELECT token, ts, status_code,
         (status_code BETWEEN 200 AND 299 OR status_code = 409) AS ok,
         row_number() OVER (PARTITION BY token ORDER BY ts, status_code) AS n
  FROM service_logs WHERE token IS NOT NULL AND route LIKE '%/invites/%')
SELECT token, count(*) AS attempts, arg_min(status_code, (ts, status_code)) AS first_status,
       bool_or(ok) AS succeeded, min(CASE WHEN ok THEN n END) AS first_success_attempt,
       CASE WHEN count(*) > 1 THEN (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 / (count(*) - 1) END AS mean_gap_s
FROM r GROUP BY token
"""

# Reference SQL for one-minute request histograms (batch form of the stream).
REQUEST_HISTOGRAMS_SQL = """
WITH r AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start, route,
         CASE WHEN upper(method) IN ('GET','POST','PUT','PATCH','DELETE','HEAD') THEN upper(method) ELSE 'OTHER' END AS method,
         CASE WHEN status_code BETWEEN 200 AND 599 THEN CAST(status_code // 100 AS VARCHAR) || 'xx' ELSE 'other' END AS status_class,
         duration_ms
  FROM service_logs WHERE route <> '/health' AND upper(method) <> 'OPTIONS')
SELECT window_start, route, method, status_class, count(*) AS requests, sum(duration_ms) AS sum_ms,
       [count(*) FILTER (WHERE duration_ms >= 0 AND duration_ms < 5), count(*) FILTER (WHERE duration_ms >= 5 AND duration_ms < 10),
        count(*) FILTER (WHERE duration_ms >= 10 AND duration_ms < 25), count(*) FILTER (WHERE duration_ms >= 25 AND duration_ms < 50),
        count(*) FILTER (WHERE duration_ms >= 50 AND duration_ms < 75), count(*) FILTER (WHERE duration_ms >= 75 AND duration_ms < 100),
        count(*) FILTER (WHERE duration_ms >= 100 AND duration_ms < 250), count(*) FILTER (WHERE duration_ms >= 250 AND duration_ms < 500),
        count(*) FILTER (WHERE duration_ms >= 500 AND duration_ms < 750), count(*) FILTER (WHERE duration_ms >= 750 AND duration_ms < 1000),
        count(*) FILTER (WHERE duration_ms >= 1000 AND duration_ms < 2500), count(*) FILTER (WHERE duration_ms >= 2500 AND duration_ms < 5000),
        count(*) FILTER (WHERE duration_ms >= 5000 AND duration_ms < 7500), count(*) FILTER (WHERE duration_ms >= 7500 AND duration_ms < 10000),
        count(*) FILTER (WHERE duration_ms >= 10000)] AS buckets
FROM r GROUP BY ALL
"""

# Reference SQL for log rows around each error: same trace, else same account or device within 60 seconds.
LOG_CONTEXT_SQL = """
WITH a AS (SELECT DISTINCT trace_id AS a_trace, ts AS a_ts, account_id AS a_acc, device_id AS a_dev FROM service_logs WHERE severity = 'ERROR'),
c AS (
  SELECT a.a_trace, a.a_ts, l.trace_id, l.ts, l.route, l.status_code, l.severity,
    CASE WHEN l.trace_id = a.a_trace THEN 0
         WHEN l.account_id = a.a_acc AND abs(epoch_us(l.ts) - epoch_us(a.a_ts)) <= 60000000 THEN 1
         WHEN l.device_id = a.a_dev AND abs(epoch_us(l.ts) - epoch_us(a.a_ts)) <= 60000000
              AND (l.account_id IS NULL OR a.a_acc IS NULL OR l.account_id <> a.a_acc) THEN 2 END AS prio
  FROM a JOIN service_logs l
    ON l.trace_id = a.a_trace
    OR (l.account_id = a.a_acc AND abs(epoch_us(l.ts) - epoch_us(a.a_ts)) <= 60000000)
    OR (l.device_id = a.a_dev AND abs(epoch_us(l.ts) - epoch_us(a.a_ts)) <= 60000000)
  WHERE NOT (l.trace_id = a.a_trace AND l.ts = a.a_ts))
SELECT a_trace AS anchor_trace_id, a_ts AS anchor_ts, trace_id, ts,
  arg_min(CASE prio WHEN 0 THEN 'trace' WHEN 1 THEN 'account' ELSE 'device' END, prio) AS relation,
  (epoch_us(ts) - epoch_us(a_ts)) / 1e6 AS offset_s,
  arg_min(route, prio) AS route, arg_min(status_code, prio) AS status_code, arg_min(severity, prio) AS severity
FROM c WHERE prio IS NOT NULL GROUP BY a_trace, a_ts, trace_id, ts
"""
