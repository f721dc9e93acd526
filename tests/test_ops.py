import datetime as dt

from ledgerlake.operators import ops as OP


def test_latency_bucket_is_lower_inclusive(spark):
    logs = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 5), "/a", "get", 200, 100.0), (dt.datetime(2024, 1, 1, 0, 0, 6), "/health", "GET", 200, 1.0),
         (dt.datetime(2024, 1, 1, 0, 0, 7), "/a", "options", 200, 1.0), (dt.datetime(2024, 1, 1, 0, 0, 8), "/a", "PURGE", 503, 20000.0)],
        "ts timestamp, route string, method string, status_code int, duration_ms double",
    )
    rows = {(r.method, r.status_class): r for r in OP.request_histograms(OP.request_rows(logs)).collect()}
    assert set(rows) == {("GET", "2xx"), ("OTHER", "5xx")}
    assert rows[("GET", "2xx")].buckets[6] == 1 and sum(rows[("GET", "2xx")].buckets) == 1
    assert rows[("OTHER", "5xx")].buckets[14] == 1


def test_red_percentiles_interpolate(spark):
    h = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0), "/a", "GET", "2xx", 4, 0.0, [0, 0, 0, 4] + [0] * 11)],
        "window_start timestamp, route string, method string, status_class string, requests bigint, sum_ms double, buckets array<bigint>",
    )
    rows = OP.red_metrics(h).orderBy("window_start").collect()
    assert len(rows) == 5
    assert rows[0].p50_ms == 37.5 and rows[0].top_routes == ["/a"] and rows[0].error_ratio == 0.0


def test_quota_counts_strictly_earlier_sends(spark):
    t0 = dt.datetime(2024, 1, 1, 23, 0)
    sends = [(f"s{k}", t0 + dt.timedelta(minutes=k), "a", "u", "web", "invoice", "sent") for k in range(21)]
    sends.append(("e1", t0 - dt.timedelta(minutes=1), "a", "u", "web", "invoice", "error"))
    sends.append(("same", t0 + dt.timedelta(minutes=20), "a", "u", "ios", "invoice", "sent"))
    df = spark.createDataFrame(sends, "send_id string, sent_at timestamp, account_id string, user_id string, platform string, document_type string, outcome string")
    rows = {r.send_id: r for r in OP.rolling_quota(df).collect()}
    assert rows["s19"].prior_sends == 19 and rows["s19"].flagged is False
    assert rows["s20"].prior_sends == 20 and rows["s20"].flagged is True
    assert rows["same"].prior_sends == 20 and rows["same"].quota == 100 and rows["same"].flagged is False


def test_message_normalisation(spark):
    df = spark.createDataFrame([("Invoice 99161b0c-46ec failed for 'Bob' (v12) at 2024-05-17",)], "m string")
    assert df.select(OP.normalize_message("m").alias("x")).first().x == "invoice failed for at"


def test_red_sums_buckets_across_rows_and_minutes(spark):
    def b(k, n):
        return [0] * k + [n] + [0] * (14 - k)

    rows = [
        (dt.datetime(2024, 1, 1, 0, 0), "/a", "GET", "2xx", 2, 0.0, b(0, 2)),
        (dt.datetime(2024, 1, 1, 0, 1), "/b", "GET", "5xx", 2, 0.0, b(2, 2)),
        (dt.datetime(2024, 1, 1, 0, 1), "/b", "POST", "2xx", 1, 0.0, b(2, 1)),
    ]
    h = spark.createDataFrame(rows, "window_start timestamp, route string, method string, status_class string, requests bigint, sum_ms double, buckets array<bigint>")
    r = {x.window_start: x for x in OP.red_metrics(h).collect()}
    w = r[dt.datetime(2024, 1, 1, 0, 0)]
    assert w.requests == 5 and w.error_ratio == 0.4
    # rank 2.5 of 5: 2 rows in [0,5), so the median lies half-way into the [10,25) bucket's 3 rows
    assert abs(w.p50_ms - (10 + 15 * (0.5 / 3))) < 1e-9
    assert w.top_routes == ["/b", "/a"]
    assert r[dt.datetime(2024, 1, 1, 0, 1)].requests == 3
    assert r[dt.datetime(2023, 12, 31, 23, 56)].requests == 2
