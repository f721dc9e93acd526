"""Period-history jobs: subscription periods backfilled day by day, as-of reads, transitions and
platform-link periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import history as H
from ledgerlake.operators import timeline
from ledgerlake.plans.context import Inputs, warehouse_dir
from ledgerlake.plans.identity import IdentityGraph
from ledgerlake.plans.subscriptions import Billing
from ledgerlake.sources import store
from ledgerlake.sources.keyed import append, read_final, state_of

SUB_KEY = ["app_name", "account_id", "original_transaction_id"]
SUB_TRACKED = ["product_id", "status", "is_active", "expires_at", "auto_renew_enabled"]
LINK_KEY = ["master_user_id", "platform_user_id"]
LINK_TRACKED = ["public_id", "platform", "product", "is_first_link", "user_deleted"]


def stored_periods(spark: SparkSession, path: str, key: list[str]) -> DataFrame | None:
    """The whole history at ``path``, closed periods and open ones, or None if there is none yet."""
    log = read_final(spark, path)
    return None if log is None else H.periods(log, key)


def apply_day(spark: SparkSession, path: str, snapshot: DataFrame, key: list[str], tracked: list[str], day: str) -> DataFrame:
    """Apply one day's snapshot to the stored history in one step: the periods that it closes and those that it
    opens are appended, and nothing stored is written again. Days must come in order; a day already applied is
    skipped, so a rerun or a restart resumes after the last applied day."""
    state = state_of(spark, path)
    if state is None or state.tag < day:
        stored = stored_periods(spark, path, key)
        now, closed = H.day_changes(None if stored is None else stored.filter("valid_to IS NULL"), snapshot, key, tracked, day)
        append(closed.unionByName(now.filter(F.col("valid_from") == F.lit(day).cast("date"))), path, tag=day)
    return stored_periods(spark, path, key)


def subscription_periods(spark: SparkSession, root: str, start: str = "2024-06-01", end: str = "2024-07-01") -> DataFrame:
    """Backfill subscription periods: for each day d, the subscriptions table as of d over the events
    before d, applied in day order with one write per day.

    What changes on each day is found for all days in one job and stored by day; the loop then appends each
    day's closed and opened periods to the history. Days already applied are skipped, so a rerun is a
    no-op and a restart resumes after the last applied day.
    """
    from ledgerlake.operators import subscriptions as S

    i = Inputs(spark, root)
    path = store.table_path(spark, warehouse_dir(spark, root), "subscription_periods")
    state, last = state_of(spark, path), dt.date.fromisoformat(end)
    day = dt.date.fromisoformat(start)
    if state is not None:
        day = max(day, dt.date.fromisoformat(state.tag) + dt.timedelta(days=1))
    if day <= last:
        b = Billing(i)
        g = b.graph

        def resolve(keys):
            r = S.resolve_subscribers(keys, i.identifiers, g.owned, g.links, g.canonical)
            return r.select(*SUB_KEY, "tenant_account_id", "resolved_via", "platform_user_id", "master_user_id")

        states = S.daily_subscription_states(b.norm, resolve, b.tiers, day.isoformat(), end).select("day", *SUB_KEY, *SUB_TRACKED)
        stored = stored_periods(spark, path, SUB_KEY)
        changes = H.changes_by_day(None if stored is None else stored.filter("valid_to IS NULL"), states, SUB_KEY, SUB_TRACKED, day.isoformat())
        # Computed once: dealing rows out by day reads them twice.
        changes, _ = store.replace_table(changes, f"{path}_found")
        changes, _ = store.replace_table(changes, f"{path}_changes", partition_by=["day"])
    while day <= last:
        append(changes.filter(F.col("day") == F.lit(day)).drop("day"), path, tag=day.isoformat())
        day += dt.timedelta(days=1)
    return stored_periods(spark, path, SUB_KEY).select(*SUB_KEY, *SUB_TRACKED, *H.PERIOD_COLUMNS)


def periods_as_of(spark: SparkSession, root: str) -> DataFrame:
    h = subscription_periods(spark, root)
    return H.as_of(h, ["2024-06-01", "2024-06-15", "2024-06-30"], SUB_KEY, SUB_TRACKED)


def plan_transitions(spark: SparkSession, root: str) -> DataFrame:
    return H.transitions(subscription_periods(spark, root), SUB_KEY, ["status", "product_id"])


def platform_link_periods(spark: SparkSession, root: str, day: str = "2024-07-01") -> DataFrame:
    """Apply the snapshot's platform links as the state of ``day``; rerunning changes nothing."""
    links = IdentityGraph(Inputs(spark, root)).links
    path = store.table_path(spark, warehouse_dir(spark, root), "platform_link_periods")
    table = apply_day(spark, path, links, LINK_KEY, LINK_TRACKED, day)
    return table.select(*LINK_KEY, *LINK_TRACKED, "valid_from", "valid_to", "is_current", "is_deleted")


def document_timeline(spark: SparkSession, root: str) -> DataFrame:
    """What happened to each invoice and estimate: created, status, mail and payment events, from its change log.
    Those older than the log have their creation from the snapshot."""
    i = Inputs(spark, root)
    return timeline.document_timeline(timeline.typed_versions(timeline.with_unlogged(i.table("document_versions"), i.lines)))
