from pyspark.sql import functions as F

from ledgerlake.operators import history as H

KEY, TRACKED = ["k"], ["v"]


def _snap(spark, rows):
    return spark.createDataFrame(rows, "k string, v string, extra string")


def _rows(df):
    return sorted((r.k, r.v, str(r.valid_from), str(r.valid_to), r.is_deleted) for r in df.collect())


def test_scd2_cases(spark):
    h1 = H.scd2_apply(None, _snap(spark, [("a", "1", "x"), ("b", "1", "x"), ("c", "1", "x")]), KEY, TRACKED, "2024-06-01")
    assert len(h1.collect()) == 3
    same = H.scd2_apply(h1, _snap(spark, [("a", "1", "x"), ("b", "1", "x"), ("c", "1", "x")]), KEY, TRACKED, "2024-06-02")
    assert _rows(same) == _rows(h1)
    h2 = H.scd2_apply(h1, _snap(spark, [("a", "2", "x"), ("b", "1", "changed")]), KEY, TRACKED, "2024-06-02")
    assert _rows(h2) == [
        ("a", "1", "2024-06-01", "2024-06-02", False),
        ("a", "2", "2024-06-02", "None", False),
        ("b", "1", "2024-06-01", "None", False),
        ("c", "1", "2024-06-01", "2024-06-02", True),
    ]
    again = H.scd2_apply(h2, _snap(spark, [("a", "2", "x"), ("b", "1", "changed")]), KEY, TRACKED, "2024-06-02")
    assert _rows(again) == _rows(h2)
    on = H.as_of(h2, ["2024-06-01", "2024-06-02"], KEY, TRACKED)
    # The version closed by a vanished key carries the deleted flag and is not read as live.
    assert sorted((str(r.as_of_date), r.k, r.v) for r in on.collect()) == [
        ("2024-06-01", "a", "1"), ("2024-06-01", "b", "1"), ("2024-06-02", "a", "2"), ("2024-06-02", "b", "1")
    ]
    tr = H.transitions(h2, KEY, ["v"]).filter("k = 'a'").orderBy("changed_on").collect()
    assert [(r.from_value, r.to_value) for r in tr] == [(None, "1"), ("1", "2")]


def test_null_counts_as_a_value(spark):
    h1 = H.scd2_apply(None, _snap(spark, [("a", None, "x")]), KEY, TRACKED, "2024-06-01")
    h2 = H.scd2_apply(h1, _snap(spark, [("a", "1", "x")]), KEY, TRACKED, "2024-06-02")
    assert len(h2.collect()) == 2


def test_stored_days_equal_the_whole_history(spark, scratch):
    import random

    from ledgerlake.plans.history import apply_day

    rng, whole = random.Random(4), None
    for day in range(1, 7):
        snap = _snap(spark, [(k, rng.choice("12"), "x") for k in "abcdefgh" if rng.random() < 0.8])
        date = f"2024-06-0{day}"
        whole = H.scd2_apply(whole, snap, KEY, TRACKED, date)
        stored = apply_day(spark, f"{scratch}/periods", snap, KEY, TRACKED, date)
    assert _rows(stored) == _rows(whole)
    assert _rows(apply_day(spark, f"{scratch}/periods", snap.limit(0), KEY, TRACKED, "2024-06-06")) == _rows(whole)


def test_changes_of_many_days_equal_daily_snapshots(spark):
    import random

    rng, whole, log, state = random.Random(5), None, None, {}
    schema = ", ".join(f"{c} string" for c in [*KEY, *TRACKED])
    for first in (1, 4):
        states = []
        if first == 4:
            state.pop("a")  # a key that is missing when the second batch of days begins
        for day in range(first, first + 3):
            state |= {k: (rng.choice("12"), "x") for k in "abcdefgh"[first > 1 :] if rng.random() < 0.6}
            snap = spark.createDataFrame([(k, *v)[: len(KEY) + len(TRACKED)] for k, v in state.items()], schema)
            whole = H.scd2_apply(whole, snap, KEY, TRACKED, f"2024-06-0{day}")
            states.append(snap.withColumn("day", F.lit(f"2024-06-0{day}").cast("date")))
        open_ = None if log is None else H.periods(log, KEY).filter("valid_to IS NULL")
        changes = H.changes_by_day(open_, states[0].union(states[1]).union(states[2]), KEY, TRACKED, f"2024-06-0{first}").localCheckpoint()
        assert changes.filter("day <> coalesce(valid_to, valid_from)").isEmpty()
        log = changes.drop("day") if log is None else log.unionByName(changes.drop("day"))
    assert _rows(H.periods(log, KEY)) == _rows(whole.select(*log.columns))
    # Only what begins or ends is written: unchanged periods aren't.
    assert log.count() == whole.count() + whole.filter("valid_to IS NOT NULL").count()


def test_transitions_read_the_history_once(spark):
    history = H.scd2_apply(None, _snap(spark, [("a", "1", "x"), ("b", None, "y")]), KEY, ["v", "extra"], "2024-06-01")
    history = H.scd2_apply(history, _snap(spark, [("a", "2", "x"), ("b", None, "z")]), KEY, ["v", "extra"], "2024-06-02").localCheckpoint()
    found = H.transitions(history, KEY, ["v", "extra"])
    got = {(r.k, r.column_name, r.changed_on.day): (r.from_value, r.to_value) for r in found.collect()}
    assert got == {
        ("a", "v", 1): (None, "1"), ("a", "v", 2): ("1", "2"), ("a", "extra", 1): (None, "x"),
        ("b", "v", 1): (None, None), ("b", "extra", 1): (None, "y"), ("b", "extra", 2): ("y", "z"),
    }
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
