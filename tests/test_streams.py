import datetime as dt
import os

from ledgerlake.streaming.attempts import append_attempt
from ledgerlake.streaming.bus import add_to_totals, bus_events, run_event_stream, run_routing_stream, running_counts, running_route_totals, stream_events
from ledgerlake.streaming.requests import stored_histograms

SCHEMA = "subscription_name string, message_id string, publish_time timestamp, data string, attributes map<string,string>"


def _envelopes(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_bus_stream_drops_redeliveries_and_quarantines(spark, scratch):
    t = dt.datetime(2024, 1, 1, 12)
    # Made-up bus messages; m2 is delivered twice and m3 is truncated.
    good = '{"event_type":"InvoicePaid","account_id":"ACC","user_id":"u","occurred_at":"2024-01-01T11:59:00Z","environment":"production","value":5.5,"currency":"USD"}'
    rows = [("s", "m1", t, good, {"schema_version": "2"}), ("s", "m2", t, good, {}), ("s", "m2", t, good, {}), ("s", "m3", t, '{"event_type":"Inv', {})]
    src = os.path.join(scratch, "in")
    _envelopes(spark, rows).write.parquet(src)
    base = os.path.join(scratch, "out")
    stream = spark.readStream.schema(SCHEMA).parquet(src)
    run_event_stream(stream, f"{base}/events", f"{base}/quarantine", f"{base}/counts", f"{base}/cp").awaitTermination()
    events = stream_events(spark, f"{base}/events")
    assert sorted(r.message_id for r in events.collect()) == ["m1", "m2"]
    assert spark.read.parquet(f"{base}/quarantine").count() == 1
    assert running_counts(spark, f"{base}/counts").first()["events"] == 2
    first = events.filter("message_id = 'm1'").first()
    assert first.account_id == "acc" and first.schema_version == "2" and first.value == 5.5
    # A later file redelivers m1; the restarted stream resumes from its checkpoint and adds nothing for it.
    _envelopes(spark, [("s", "m1", t, good, {}), ("s", "m4", t + dt.timedelta(minutes=1), good, {})]).write.mode("append").parquet(src)
    stream = spark.readStream.schema(SCHEMA).parquet(src)
    run_event_stream(stream, f"{base}/events", f"{base}/quarantine", f"{base}/counts", f"{base}/cp").awaitTermination()
    assert sorted(r.message_id for r in stream_events(spark, f"{base}/events").collect()) == ["m1", "m2", "m4"]
    assert running_counts(spark, f"{base}/counts").first()["events"] == 3
    batch = bus_events(spark.read.parquet(src))
    assert batch.count() == 3


def test_late_messages_are_kept(spark, scratch):
    t = dt.datetime(2024, 1, 20)
    # Made-up bus messages; the second run brings one that was published ten days earlier.
    data = '{"event_type":"AccountCreated","environment":"production","is_initial_account":true,"user_id":"u","value":1}'
    src, base = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for rows in ([("s", "m1", t, data, {})], [("s", "m0", t - dt.timedelta(days=10), data, {}), ("s", "m1", t, data, {})]):
        _envelopes(spark, rows).write.mode("append").parquet(src)
        stream = spark.readStream.schema(SCHEMA).parquet(src)
        run_event_stream(stream, f"{base}/events", f"{base}/quarantine", f"{base}/counts", f"{base}/cp").awaitTermination()
        run_routing_stream(stream, f"{base}/routing", f"{base}/cp2").awaitTermination()
    assert sorted(r.message_id for r in stream_events(spark, f"{base}/events").collect()) == ["m0", "m1"]
    assert spark.read.parquet(f"{base}/routing/routed/accounts").count() == 2
    assert [(r.destination, r.events) for r in running_route_totals(spark, f"{base}/routing").collect()] == [("accounts", 2)]


def test_histogram_windows_are_appended_and_read_as_last_changed(spark, scratch):
    table, rows = os.path.join(scratch, "table"), "window_start timestamp, route string, method string, status_class string, requests long, sum_ms double, buckets array<long>"
    at = dt.datetime(2024, 1, 1)
    for batch, n in ((0, 1), (1, 3)):
        append_attempt(spark.createDataFrame([(at, "/a", "GET", "2xx", n, 5.0 * n, [n])], rows), table, batch)
    got = stored_histograms(spark, table).collect()
    assert [(r.requests, r.sum_ms, r.buckets) for r in got] == [(3, 15.0, [3])]


def test_running_totals_hold_each_batch_once(spark, scratch):
    at, columns = dt.datetime(2024, 1, 1), "destination string, user_id string, events long, total_value double, last_occurred_at timestamp"
    batches = [[("a", "u", 2, 1.5, at), ("a", None, 1, 0.0, None)], [("a", "u", 1, 2.0, None), ("b", "u", 1, 3.0, at)], [("a", None, 4, 1.0, at)]]
    for number, rows in enumerate(batches):
        for _ in range(2):  # every batch runs again, as after a failure
            add_to_totals(spark.createDataFrame(rows, columns), f"{scratch}/totals", number)
    got = {(r.destination, r.user_id): tuple(r)[2:] for r in running_route_totals(spark, scratch).collect()}
    assert got == {("a", "u"): (3, 3.5, at), ("a", None): (5, 1.0, at), ("b", "u"): (1, 3.0, at)}
    assert running_route_totals(spark, f"{scratch}/none").count() == 0
