"""Message-bus envelopes to typed analytics events, and their fan-out to destinations.

The same column logic serves batch frames and streams: ``parse_envelopes`` is a projection, and
redeliveries (same ``message_id``) are removed by ``dropDuplicates`` in batch. A stream compares each
micro-batch with the stored events of the same publish days, as a redelivery keeps its publish time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.keyed import merge, read_keyed, state_of
from ledgerlake.streaming.attempts import append_attempt, latest_attempts, other_batches

PAYLOAD = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("occurred_at", T.StringType()),
        T.StructField("is_initial_account", T.StringType()),
        T.StructField("is_purchaser", T.StringType()),
        T.StructField("environment", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("_corrupt", T.StringType()),
    ]
)

EVENT_COLUMNS = [
    "message_id", "publish_time", "subscription_name", "schema_version", "event_type", "account_id", "user_id",
    "occurred_at", "is_initial_account", "is_purchaser", "environment", "value", "currency",
]


def _bool(c: F.Column) -> F.Column:
    lc = F.lower(c)
    return F.when(lc == "true", True).when(lc == "false", False)


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Typed events from envelopes, with ``readable`` telling whether ``data`` is a JSON object."""
    d = F.from_json("data", PAYLOAD, {"columnNameOfCorruptRecord": "_corrupt"})
    p = envelopes.withColumn("_d", d)
    readable = F.col("data").startswith("{") & F.col("_d").isNotNull() & F.col("_d._corrupt").isNull()
    return p.select(
        "message_id",
        "publish_time",
        "subscription_name",
        F.try_element_at("attributes", F.lit("schema_version")).alias("schema_version"),
        F.col("_d.event_type").alias("event_type"),
        F.lower(F.col("_d.account_id")).alias("account_id"),
        F.col("_d.user_id").alias("user_id"),
        F.col("_d.occurred_at").try_cast("timestamp").alias("occurred_at"),
        _bool(F.col("_d.is_initial_account")).alias("is_initial_account"),
        _bool(F.col("_d.is_purchaser")).alias("is_purchaser"),
        F.col("_d.environment").alias("environment"),
        F.col("_d.value").try_cast("double").alias("value"),
        F.col("_d.currency").alias("currency"),
        F.coalesce(readable, F.lit(False)).alias("readable"),
        "data",
    )


def bus_events(envelopes: DataFrame) -> DataFrame:
    """Batch form: one typed event per readable ``message_id``."""
    parsed = parse_envelopes(envelopes).filter("readable")
    return parsed.dropDuplicates(["message_id"]).select(*EVENT_COLUMNS)


# Destination routes: name -> (event types or None for every type not routed elsewhere, required flag).
DEFAULT_ROUTES = {
    "purchases": (["InvoicePaid", "SubscriptionStarted", "SubscriptionRenewed"], "is_purchaser"),
    "accounts": (["AccountCreated"], "is_initial_account"),
    "activity": (None, None),
}


def route_events(events: DataFrame, routes: dict = DEFAULT_ROUTES) -> DataFrame:
    """Tag production events with every destination they match (an event may match several)."""
    prod = events.filter(F.col("environment") == "production")
    listed = [t for types, _ in routes.values() if types for t in types]
    tagged = []
    for name, (types, flag) in routes.items():
        cond = F.col("event_type").isin(types) if types else ~F.col("event_type").isin(listed)
        if flag:
            cond = cond & F.coalesce(F.col(flag), F.lit(False))
        tagged.append(F.when(cond, F.lit(name)))
    return prod.withColumn("destination", F.explode(F.filter(F.array(*tagged), lambda x: x.isNotNull())))


def route_totals(routed: DataFrame) -> DataFrame:
    """Cumulative routed count, value and latest time per (destination, user)."""
    return routed.groupBy("destination", "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total_value"),
        F.max("occurred_at").alias("last_occurred_at"),
    )


def publish_day() -> F.Column:
    """The day that a message's stored copy is filed under; messages without a time share one."""
    return F.coalesce(F.date_format("publish_time", "yyyy-MM-dd"), F.lit("none"))


def new_events(batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """Readable events of a micro-batch, once each, that no other batch has stored under ``seen_path``."""
    events = batch.filter("readable").dropDuplicates(["message_id"]).select(*EVENT_COLUMNS)
    seen = other_batches(batch.sparkSession, seen_path, batch_id)
    if seen is None:
        return events
    days = [r[0] for r in batch.select(publish_day()).distinct().collect()]
    return events.join(seen.filter(F.col("publish_day").cast("string").isin(days)).select("message_id"), "message_id", "left_anti")


def run_event_stream(
    source: DataFrame,
    events_path: str,
    quarantine_path: str,
    counts_path: str,
    checkpoint: str,
):
    """Start the bus stream: typed events once per ``message_id``, unreadable payloads to a
    quarantine table, and per-batch counts per event type as a side output.

    No message is too late: redeliveries are found in the events table, not in state that expires.
    Outputs are appended per batch attempt (see ``attempts``), so a micro-batch that runs again
    after a failure replaces its own rows for readers without deleting anything. Returns the
    started query.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        good = new_events(batch, events_path, batch_id).checkpoint(eager=True)
        append_attempt(good.withColumn("publish_day", publish_day()), events_path, batch_id, ("publish_day",))
        append_attempt(batch.filter(~F.col("readable")).select("message_id", "publish_time", "data"), quarantine_path, batch_id)
        append_attempt(good.groupBy("event_type").agg(F.count(F.lit(1)).alias("events")), counts_path, batch_id)

    return parse_envelopes(source).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_events(spark, events_path: str) -> DataFrame:
    """The events table the bus stream maintains."""
    return latest_attempts(spark, events_path).select(*EVENT_COLUMNS)


def running_counts(spark, counts_path: str) -> DataFrame:
    """Running count per event type over all processed batches."""
    return latest_attempts(spark, counts_path).groupBy("event_type").agg(F.sum("events").alias("events"))


def add_to_totals(changes: DataFrame, path: str, batch_id: int) -> None:
    """Add the totals of one micro-batch to the stored ones. The table names the last batch it holds, so a
    batch that runs again adds nothing."""
    state = state_of(changes.sparkSession, path)
    if state is None or state.tag != str(batch_id):
        add = lambda old, new: old + new
        merge(changes, path, ["destination", "user_id"], tag=str(batch_id), combine={"events": add, "total_value": add, "last_occurred_at": F.greatest})


def run_routing_stream(source: DataFrame, base: str, checkpoint: str, routes: dict = DEFAULT_ROUTES):
    """Start the routing stream: each new production event is appended to the table of every
    destination it matches (``base/routed/<destination>``), and the running totals in ``base/totals``
    are updated for the (destination, user) pairs of the batch. Events routed by earlier
    batches (by ``message_id``) are skipped; a batch that runs again replaces its own rows for
    readers (append per attempt, nothing deleted).
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        events = new_events(batch, f"{base}/seen", batch_id).checkpoint(eager=True)
        routed = route_events(events, routes)
        for name in routes:
            append_attempt(routed.filter(F.col("destination") == name).drop("destination"), f"{base}/routed/{name}", batch_id)
        add_to_totals(route_totals(routed), f"{base}/totals", batch_id)
        append_attempt(events.select("message_id", publish_day().alias("publish_day")), f"{base}/seen", batch_id, ("publish_day",))

    return parse_envelopes(source).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def running_route_totals(spark, base: str) -> DataFrame:
    """Cumulative routed count, value and latest time per (destination, user) over all batches."""
    totals = read_keyed(spark, f"{base}/totals")
    if totals is None:
        return spark.createDataFrame([], "destination string, user_id string, events bigint, total_value double, last_occurred_at timestamp")
    return totals
