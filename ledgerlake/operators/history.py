"""Day-grain period history (SCD type 2): half-open ``[valid_from, valid_to)`` versions per key.

``scd2_apply`` folds one snapshot into the history: changed keys close their open version and open
a new one, vanished keys close as deleted, untracked changes open nothing, and applying the same
snapshot again changes nothing. Only open versions meet the snapshot, in one join on the key: closed
ones are final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_COLUMNS = ["valid_from", "valid_to", "is_current", "is_deleted", "row_hash"]


def tracked_hash(tracked: list[str]) -> F.Column:
    """MD5 of the tracked values as JSON with NULLs written out, so NULL and a value differ."""
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in tracked]), {"ignoreNullFields": "false"}))


def day_changes(open_: DataFrame | None, snapshot: DataFrame, key: list[str], tracked: list[str], day: str) -> tuple[DataFrame, DataFrame]:
    """What ``snapshot``, the state of ``day`` with unique keys, makes of the open periods: those open after it,
    one for each of its keys, and those that it closes."""
    d, null_date = F.lit(day).cast("date"), F.lit(None).cast("date")
    snap = snapshot.select(*key, *tracked).withColumn("row_hash", tracked_hash(tracked))
    if open_ is None:
        open_ = snap.limit(0).withColumn("valid_from", null_date)
    kept = [*tracked, "valid_from", "row_hash"]
    before = open_.select(*key, F.struct(*kept).alias("old"))
    joined = before.join(snap.select(*key, F.struct(*tracked, d.alias("valid_from"), "row_hash").alias("new")), key, "full")
    same = F.coalesce(F.col("old.row_hash") == F.col("new.row_hash"), F.lit(False))
    now = joined.filter(F.col("new").isNotNull()).select(*key, F.when(same, F.col("old")).otherwise(F.col("new")).alias("row"))
    # A period that began on this very day leaves no trace, unless its key vanished.
    ended = joined.filter(F.col("old").isNotNull() & ~same & (F.col("new").isNull() | (F.col("old.valid_from") < d)))
    closed = ended.select(*key, F.col("old").alias("row"), d.alias("valid_to"), F.col("new").isNull().alias("is_deleted"))
    shaped = lambda df, valid_to, deleted: df.select(
        *key, *[F.col(f"row.{c}").alias(c) for c in [*tracked, "valid_from"]],
        valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"), deleted.alias("is_deleted"), F.col("row.row_hash").alias("row_hash"),
    )
    return shaped(now, null_date, F.lit(False)), shaped(closed, F.col("valid_to"), F.col("is_deleted"))


def changes_by_day(open_: DataFrame | None, states: DataFrame, key: list[str], tracked: list[str], start: str) -> DataFrame:
    """What the states of many days make of the open periods: for each ``day``, the periods that begin on it, still
    open, and those that end on it.

    ``states`` (day, key, tracked columns) says what holds for a key from a day on, ``start`` at the earliest, until
    its next row. Open periods of keys that it lacks end on ``start``.
    """
    key_by_day = Window.partitionBy(*key).orderBy("valid_from")
    rows = states.select(*key, *tracked, F.col("day").alias("valid_from"), tracked_hash(tracked).alias("row_hash"), F.lit(False).alias("stored"))
    if open_ is not None:
        rows = rows.unionByName(open_.select(*key, *tracked, "valid_from", "row_hash", F.lit(True).alias("stored")))
    rows = rows.withColumn("gone", F.min("stored").over(Window.partitionBy(*key))).withColumn("before", F.lag("row_hash").over(key_by_day))
    rows = rows.filter(~F.col("row_hash").eqNullSafe(F.col("before"))).withColumn("next", F.lead("valid_from").over(key_by_day))
    ends = F.when(F.col("gone"), F.lit(start).cast("date")).otherwise(F.col("next"))
    no_date = F.lit(None).cast("date")
    moment = lambda day, valid_to, deleted: F.struct(day.alias("day"), valid_to.alias("valid_to"), deleted.alias("is_deleted"))
    moments = F.array(F.when(~F.col("stored"), moment(F.col("valid_from"), no_date, F.lit(False))), F.when(ends.isNotNull(), moment(ends, ends, F.col("gone"))))
    rows = rows.withColumn("at", F.explode(F.array_compact(moments)))
    return rows.select("at.day", *key, *tracked, "valid_from", "at.valid_to", F.col("at.valid_to").isNull().alias("is_current"), "at.is_deleted", "row_hash")


def periods(log: DataFrame, key: list[str]) -> DataFrame:
    """The history that a log of begun and ended periods makes: a period is in it once, as ended if it did."""
    rest = [c for c in log.columns if c not in (*key, "valid_from")]
    last = log.groupBy(*key, "valid_from").agg(F.max_by(F.struct(*rest), F.col("valid_to").isNotNull()).alias("row"))
    return last.select(*key, "valid_from", "row.*").select(*log.columns)


def scd2_apply(history: DataFrame | None, snapshot: DataFrame, key: list[str], tracked: list[str], day: str) -> DataFrame:
    """The history after applying ``snapshot`` as the state of ``day`` (snapshot keys must be unique)."""
    now, closed = day_changes(None if history is None else history.filter("valid_to IS NULL"), snapshot, key, tracked, day)
    out = closed.unionByName(now)
    return out if history is None else history.filter("valid_to IS NOT NULL").select(*out.columns).unionByName(out)


def as_of(history: DataFrame, dates: list[str], key: list[str], tracked: list[str]) -> DataFrame:
    """The live version of each key on each date (a handful of dates, expanded per version)."""
    ds = F.array(*[F.lit(x).cast("date") for x in dates])
    h = history.select("*", F.explode(ds).alias("as_of_date"))
    live = (F.col("valid_from") <= F.col("as_of_date")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("as_of_date"))) & ~F.coalesce(
        F.col("is_deleted"), F.lit(False)
    )
    return h.filter(live).select("as_of_date", *key, *tracked)


def transitions(history: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Before/after pairs each time a column's value changed between consecutive versions of a key
    (null-safe), the first version included with a NULL before-value."""
    w = Window.partitionBy(*key).orderBy("valid_from")
    text = lambda c: F.col(c).cast("string")
    # All columns in one pass over the history.
    pairs = [F.struct(F.lit(c).alias("column_name"), F.lag(text(c)).over(w).alias("from_value"), text(c).alias("to_value")) for c in columns]
    rows = history.select(*key, F.col("valid_from").alias("changed_on"), (F.row_number().over(w) == 1).alias("first"), F.array(*pairs).alias("pairs"))
    rows = rows.select(*key, "changed_on", "first", F.explode("pairs").alias("pair")).filter(F.col("first") | ~F.col("pair.from_value").eqNullSafe(F.col("pair.to_value")))
    return rows.select(*key, "pair.column_name", "changed_on", "pair.from_value", "pair.to_value")
