"""Subscription jobs: normalised billing events, the SKU catalogue, the subscriptions table,
current plans and the reports built on them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import subscriptions as S
from ledgerlake.plans.context import AS_OF, Inputs, warehouse_dir
from ledgerlake.plans.identity import IdentityGraph
from ledgerlake.sources import store

log = logging.getLogger(__name__)


class Billing:
    """Subscription state of one input folder at ``as_of``, optionally from events before ``as_of`` only."""

    def __init__(self, inputs: Inputs, as_of: str = AS_OF, events_before_as_of: bool = False):
        self.i = inputs
        self.as_of = as_of
        self.graph = IdentityGraph(inputs)
        self.cutoff = events_before_as_of

    @property
    def norm(self) -> DataFrame:
        ev = self.i.table("billing_events")
        if self.cutoff:
            ev = ev.filter(F.col("event_time") < F.lit(self.as_of).cast("timestamp"))
        return S.normalize_billing_events(ev)

    @property
    def tiers(self) -> DataFrame:
        return S.product_tiers(self.norm, self.i.table("product_registry"))

    def subscriptions(self) -> DataFrame:
        norm = self.norm
        rolled = S.rollup_subscriptions(norm)
        g = self.graph
        resolved = S.resolve_subscribers(rolled, self.i.identifiers, g.owned, g.links, g.canonical)
        return S.subscription_status(resolved, S.sku_catalog(norm), S.product_tiers(norm, self.i.table("product_registry")), self.as_of)

    def grants(self) -> DataFrame:
        return S.apply_grants(self.i.grants, self.as_of)

    def plans(self, subs: DataFrame | None = None) -> DataFrame:
        g = self.graph
        return S.current_plan(subs if subs is not None else self.subscriptions(), self.grants(), g.owned, g.links, self.i.identifiers)


def billing_events_normalized(spark: SparkSession, root: str) -> DataFrame:
    return Billing(Inputs(spark, root)).norm


def sku_catalog_merge(spark: SparkSession, root: str) -> DataFrame:
    """Derive the catalogue from events and merge it into the stored catalogue; a rerun with the
    same events writes nothing."""
    b = Billing(Inputs(spark, root))
    path = store.table_path(spark, warehouse_dir(spark, root), "sku_catalog")
    target = store.read_current(spark, path)
    merged = S.merge_sku_catalog(target, S.sku_catalog(b.norm), b.as_of)
    if target is not None and store.same_rows(merged, target):
        return target
    table, _ = store.replace_table(merged, path)
    return table


def subscriptions_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the subscriptions table (a full replace on each run) and log the resolved share."""
    b = Billing(Inputs(spark, root))
    path = store.table_path(spark, warehouse_dir(spark, root), "subscriptions")
    table, _ = store.replace_table(b.subscriptions(), path)
    share = table.agg(F.avg(F.col("tenant_account_id").isNotNull().cast("double"))).first()[0]
    log.info("subscriptions resolved to an account: %s", share)
    return table


def _stored_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return Billing(Inputs(spark, root)).subscriptions()


def product_tiers(spark: SparkSession, root: str) -> DataFrame:
    return Billing(Inputs(spark, root)).tiers


def apply_grants(spark: SparkSession, root: str) -> DataFrame:
    return Billing(Inputs(spark, root)).grants()


def current_plan(spark: SparkSession, root: str) -> DataFrame:
    """Pick one plan per account and replace the current-plan table."""
    b = Billing(Inputs(spark, root))
    path = store.table_path(spark, warehouse_dir(spark, root), "current_plan")
    table, _ = store.replace_table(b.plans(), path)
    return table


def coupon_prices(spark: SparkSession, root: str) -> DataFrame:
    return S.coupon_prices(Billing(Inputs(spark, root)).norm)


def duplicate_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return S.duplicate_subscriptions(_stored_subscriptions(spark, root))


def active_subscription_trend(spark: SparkSession, root: str) -> DataFrame:
    return S.active_trend(_stored_subscriptions(spark, root), "2023-11-01", "2024-07-01")


def subscription_kpis(spark: SparkSession, root: str) -> DataFrame:
    b = Billing(Inputs(spark, root))
    subs = b.subscriptions()
    return S.subscription_kpis(subs, b.plans(subs))


def dormant_payers(spark: SparkSession, root: str) -> DataFrame:
    b = Billing(Inputs(spark, root))
    return S.dormant_payers(b.subscriptions(), b.graph.resolved_events(), b.as_of)


# Reference SQL (DuckDB dialect, tables registered as views under their names) for the normalised
# lifecycle events: first parameter per key, duration text to days.
BILLING_EVENTS_NORMALIZED_SQL = """
WITH p AS (
  SELECT *,
    list_filter(event_params, lambda x: x.key = 'product_id')[1].value AS v_product,
    list_filter(event_params, lambda x: x.key = 'original_transaction_id')[1].value AS v_otid,
    list_filter(event_params, lambda x: x.key = 'subscription_duration')[1].value AS v_dur,
    list_filter(event_params, lambda x: x.key = 'store_country')[1].value AS v_country,
    list_filter(event_params, lambda x: x.key = 'renew_enabled')[1].value AS v_renew,
    list_filter(event_params, lambda x: x.key = 'user_price')[1].value AS v_price,
    list_filter(event_params, lambda x: x.key = 'is_in_intro_offer_period')[1].value AS v_intro,
    list_filter(event_params, lambda x: x.key = 'trial_duration')[1].value AS v_trial,
    list_filter(event_params, lambda x: x.key = 'offer_metadata.trial_price')[1].value AS v_tprice,
    list_filter(event_params, lambda x: x.key = 'promotional_offer_id')[1].value AS v_coupon,
    list_filter(event_params, lambda x: x.key = 'customer_id')[1].value AS v_customer
  FROM billing_events
  WHERE event_name IN ('subscription_paid','trial_started','subscription_expired','subscription_cancelled','renew_state_changed','renew_product_changed')
), t AS (
  SELECT app_name, event_name, event_time, account_id, upper(firebase_id) AS firebase_id, appsflyer_id, upper(idfa) AS idfa,
    coalesce(v_product.string_value, CAST(v_product.int_value AS VARCHAR)) AS product_id,
    coalesce(v_otid.string_value, CAST(v_otid.int_value AS VARCHAR)) AS original_transaction_id,
    coalesce(v_dur.string_value, CAST(v_dur.int_value AS VARCHAR)) AS duration_text,
    coalesce(v_country.string_value, CAST(v_country.int_value AS VARCHAR)) AS store_country,
    v_renew.int_value AS renew_enabled, v_price.numeric_value AS user_price, v_intro.int_value AS in_intro,
    coalesce(v_trial.string_value, CAST(v_trial.int_value AS VARCHAR)) AS trial_duration,
    coalesce(v_tprice.string_value, CAST(v_tprice.int_value AS VARCHAR)) AS trial_price_cents,
    coalesce(v_coupon.string_value, CAST(v_coupon.int_value AS VARCHAR)) AS coupon_id,
    coalesce(v_customer.string_value, CAST(v_customer.int_value AS VARCHAR)) AS customer_id
  FROM p)
SELECT *,
  CASE WHEN regexp_extract(lower(duration_text), '[dwmy]') <> '' THEN
    coalesce(TRY_CAST(nullif(regexp_extract(duration_text, '[0-9]+'), '') AS BIGINT), 1) *
    CASE regexp_extract(lower(duration_text), '[dwmy]') WHEN 'd' THEN 1 WHEN 'w' THEN 7 WHEN 'm' THEN 31 ELSE 365 END
  END AS duration_days
FROM t WHERE account_id IS NOT NULL AND original_transaction_id IS NOT NULL
"""

# Reference SQL for the lower-median charged price per product and coupon.
COUPON_PRICES_SQL = """
SELECT app_name, product_id, coupon_id, count(*) AS payments, quantile_disc(user_price, 0.5) AS median_price
FROM (""" + BILLING_EVENTS_NORMALIZED_SQL + """)
WHERE event_name = 'subscription_paid' AND in_intro = 1 AND coupon_id IS NOT NULL AND user_price IS NOT NULL
GROUP BY ALL
"""

# Reference SQL for the tier of every product seen in billing events.
PRODUCT_TIERS_SQL = """
WITH seen AS (SELECT DISTINCT app_name, product_id FROM (""" + BILLING_EVENTS_NORMALIZED_SQL + """) WHERE product_id IS NOT NULL),
reg AS (SELECT app_name, product_id, min(tier) AS tier FROM product_registry GROUP BY ALL)
SELECT s.app_name, s.product_id,
  coalesce(r.tier, CASE WHEN s.app_name IN ('ios_app','android_app','field_app') THEN 'Plus' ELSE 'Unknown' END) AS tier,
  CASE coalesce(r.tier, CASE WHEN s.app_name IN ('ios_app','android_app','field_app') THEN 'Plus' ELSE 'Unknown' END)
    WHEN 'FsmBusiness' THEN 6 WHEN 'FsmTeam' THEN 5 WHEN 'FsmSolo' THEN 4 WHEN 'Invoicing' THEN 3 WHEN 'Premium' THEN 2 WHEN 'Plus' THEN 1 ELSE 0 END AS priority,
  r.tier IS NOT NULL AS in_registry
FROM seen s LEFT JOIN reg r USING (app_name, product_id)
"""
