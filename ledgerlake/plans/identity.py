"""Identity jobs: master bridges, canonical links, hub dimensions and event resolution."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import identity as I
from ledgerlake.plans.context import Inputs
from ledgerlake.streaming.bus import bus_events

log = logging.getLogger(__name__)


class IdentityGraph:
    """The identity edge tables of one snapshot, built lazily from the typed masters and identifiers."""

    def __init__(self, inputs: Inputs):
        self.i = inputs

    @property
    def owned(self) -> DataFrame:
        return I.master_owned_accounts(self.i.masters)

    @property
    def links(self) -> DataFrame:
        return I.master_platform_links(self.i.masters)

    @property
    def canonical(self) -> DataFrame:
        return I.canonical_identity(self.links)

    def hub_accounts(self, check: bool = False) -> DataFrame:
        hub = I.identity_hub_accounts(self.i.accounts, self.i.identifiers, self.owned, self.links)
        if check:
            collided = hub.filter("short_collision").limit(5).collect()
            if collided:
                raise ValueError(f"short account ids collide: {[r.account_id for r in collided]}")
        return hub

    @property
    def hub_users(self) -> DataFrame:
        return I.identity_hub_users(self.i.identifiers, self.links, self.owned, self.i.masters)

    def events(self) -> DataFrame:
        """Product events, one row per insert_id (the earliest-received copy)."""
        return I.dedupe_events(self.i.table("app_events"))

    def resolved_events(self) -> DataFrame:
        return I.resolve_events(self.events(), self.hub_accounts(), self.hub_users, self.i.masters)


def master_owned_accounts(spark: SparkSession, root: str) -> DataFrame:
    return IdentityGraph(Inputs(spark, root)).owned


def master_platform_links(spark: SparkSession, root: str) -> DataFrame:
    return IdentityGraph(Inputs(spark, root)).links


def canonical_identity(spark: SparkSession, root: str) -> DataFrame:
    return IdentityGraph(Inputs(spark, root)).canonical


def first_owner_links(spark: SparkSession, root: str) -> DataFrame:
    return I.first_owner(IdentityGraph(Inputs(spark, root)).links)


def identity_hub_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account identity dimension; the build fails when two accounts share a short id."""
    return IdentityGraph(Inputs(spark, root)).hub_accounts(check=True)


def identity_hub_users(spark: SparkSession, root: str) -> DataFrame:
    return IdentityGraph(Inputs(spark, root)).hub_users


def resolved_events(spark: SparkSession, root: str) -> DataFrame:
    """Product events with full account, platform user and master ids; logs the resolved shares."""
    ev = IdentityGraph(Inputs(spark, root)).resolved_events()
    shares = ev.agg(
        F.avg(F.col("platform_user_id").isNotNull().cast("double")).alias("user"),
        F.avg(F.col("account_id_full").isNotNull().cast("double")).alias("account"),
    ).first()
    log.info("events resolved to a user: %s, to an account: %s", shares["user"], shares["account"])
    return ev.select(
        "insert_id", "event_time", "event_type", "source_project", "account_id_full", "platform_user_id", "master_user_id"
    )


def server_event_attribution(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    g = IdentityGraph(i)
    return I.attribute_server_events(bus_events(i.table("bus_messages")), g.owned, g.links, i.identifiers)


def document_links(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return I.link_documents(i.invoices, i.clients, i.estimates, i.table("payment_orders"))
