"""Operational data: request histograms and RED metrics, e-mail quotas, error grouping, log context
and invitation retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.time import MICROS_PER_DAY, seconds_between

# Lower bounds of the latency buckets in milliseconds; the last bucket is open-ended.
LATENCY_BOUNDS = [0, 5, 10, 25, 50, 75, 100, 250, 500, 750, 1000, 2500, 5000, 7500, 10000]
KNOWN_METHODS = ["GET", "POST", "PUT", "PATCH", "DELETE", "HEAD"]


def request_rows(logs: DataFrame) -> DataFrame:
    """API requests without health checks and OPTIONS, with normalised method and status class."""
    m = F.upper("method")
    r = logs.filter((F.col("route") != "/health") & (m != "OPTIONS"))
    cls = F.when((F.col("status_code") >= 200) & (F.col("status_code") < 600), F.concat((F.col("status_code") / 100).cast("int").cast("string"), F.lit("xx")))
    cls = F.when(F.col("status_code").between(200, 599), cls).otherwise("other")
    return r.select(
        "ts", "route", F.when(m.isin(KNOWN_METHODS), m).otherwise("OTHER").alias("method"), cls.alias("status_class"), "duration_ms", "status_code"
    )


def _bucket_counts(col: str = "duration_ms") -> list:
    d = F.col(col)
    out = []
    for i, lo in enumerate(LATENCY_BOUNDS):
        hi = LATENCY_BOUNDS[i + 1] if i + 1 < len(LATENCY_BOUNDS) else None
        cond = (d >= lo) if hi is None else ((d >= lo) & (d < hi))
        out.append(F.count_if(cond))
    return out


def request_histograms(requests: DataFrame, interval: str = "1 minute") -> DataFrame:
    """Per tumbling interval, route, method and status class: count, duration sum and 15 lower-inclusive
    latency buckets. Works on a batch frame or on a watermarked stream."""
    g = requests.groupBy(F.window("ts", interval).alias("w"), "route", "method", "status_class").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("duration_ms").alias("sum_ms"), F.array(*_bucket_counts()).alias("buckets")
    )
    return g.select(F.col("w.start").alias("window_start"), "route", "method", "status_class", "requests", "sum_ms", "buckets")


def red_metrics(histograms: DataFrame, minutes: int = 5, top: int = 10) -> DataFrame:
    """Rate, 5xx ratio, interpolated p50/p95/p99 and top routes over sliding windows of ``minutes``
    minutes stepping by one minute. Each minute row contributes to the ``minutes`` windows that
    cover it, so the sums need no range join."""
    h = histograms.select(
        F.explode(F.sequence(F.lit(0), F.lit(minutes - 1))).alias("k"), "window_start", "route", "status_class", "requests", "buckets"
    ).withColumn("w", F.col("window_start") - F.make_dt_interval(F.lit(0), F.lit(0), F.col("k")))
    totals = h.groupBy("w").agg(
        F.sum("requests").alias("requests"), F.sum(F.when(F.col("status_class") == "5xx", F.col("requests")).otherwise(0)).alias("errors")
    )
    n = len(LATENCY_BOUNDS)
    summed = h.select("w", F.posexplode("buckets").alias("i", "c")).groupBy("w", "i").agg(F.sum("c").alias("c"))
    per_bucket = summed.groupBy("w").agg(F.array_sort(F.collect_list(F.struct("i", "c"))).alias("bc")).select(
        "w", F.transform("bc", lambda x: x["c"]).alias("counts")
    )
    lows = F.array(*[F.lit(float(b)) for b in LATENCY_BOUNDS])
    highs = F.array(*[F.lit(float(b)) for b in LATENCY_BOUNDS[1:]] + [F.lit(float(LATENCY_BOUNDS[-1]))])

    def quantile(q: float) -> F.Column:
        rank = F.lit(q) * F.col("requests")
        cums = F.col("cums")
        idx = F.array_position(F.transform(cums, lambda c: c >= rank), True) - 1
        before = F.get(cums, idx) - F.get(F.col("counts"), idx)
        within = F.get(F.col("counts"), idx)
        lo = F.get(lows, idx)
        hi = F.get(highs, idx)
        interp = lo + (hi - lo) * F.try_divide(rank - before, within)
        return F.when(idx == n - 1, F.lit(float(LATENCY_BOUNDS[-1]))).otherwise(F.coalesce(interp, lo))

    routes = h.groupBy("w", "route").agg(F.sum("requests").alias("r"))
    rk = F.row_number().over(Window.partitionBy("w").orderBy(F.col("r").desc(), "route"))
    top_routes = routes.withColumn("rk", rk).filter(F.col("rk") <= top).groupBy("w").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rk", "route"))), lambda s: s["route"]).alias("top_routes")
    )
    per_bucket = per_bucket.withColumn(
        "cums", F.transform("counts", lambda c, i: F.aggregate(F.slice(F.col("counts"), 1, i + 1), F.lit(0).cast("bigint"), lambda a, x: a + x))
    )
    j = totals.filter(F.col("requests") > 0).join(per_bucket, "w").join(top_routes, "w")
    return j.select(
        F.col("w").alias("window_start"),
        "requests",
        (F.col("requests") / F.lit(minutes * 60.0)).alias("rate"),
        (F.col("errors") / F.col("requests")).alias("error_ratio"),
        quantile(0.5).alias("p50_ms"),
        quantile(0.95).alias("p95_ms"),
        quantile(0.99).alias("p99_ms"),
        "top_routes",
    )


def rolling_quota(sends: DataFrame, web_limit: int = 20, other_limit: int = 100) -> DataFrame:
    """Flag sends made when the account already had its quota of successful sends in the previous
    24 hours (strictly earlier instants only).

    Rows are partitioned by (account, UTC day) and each successful send is also copied into the
    next day's partition, so the 24-hour look-back is complete inside one partition and a busy
    account is split by day instead of landing in one task.
    """
    us = F.unix_micros("sent_at")
    base = sends.withColumn("_us", us).withColumn("_day", F.floor(F.col("_us") / MICROS_PER_DAY))
    queries = base.select("send_id", "account_id", "sent_at", "platform", "_us", F.col("_day").alias("_b"), F.lit(0).alias("_c"))
    sent = base.filter(F.col("outcome") == "sent")
    counts = sent.select(
        F.lit(None).cast("string").alias("send_id"), "account_id", F.lit(None).cast("timestamp").alias("sent_at"),
        F.lit(None).cast("string").alias("platform"), "_us", F.explode(F.array(F.col("_day"), F.col("_day") + 1)).alias("_b"), F.lit(1).alias("_c"),
    )
    u = queries.unionByName(counts)
    w = Window.partitionBy("account_id", "_b").orderBy("_us").rangeBetween(-MICROS_PER_DAY, -1)
    r = u.withColumn("prior_sends", F.coalesce(F.sum("_c").over(w), F.lit(0)).cast("bigint")).filter(F.col("_c") == 0)
    quota = F.when(F.col("platform") == "web", F.lit(web_limit)).otherwise(F.lit(other_limit)).cast("int")
    return r.select("send_id", "account_id", "sent_at", "platform", "prior_sends", quota.alias("quota")).withColumn(
        "flagged", F.col("prior_sends") >= F.col("quota")
    )


def normalize_message(col) -> F.Column:
    """Message text without quoted or parenthesised parts and without tokens holding a digit, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(c, r"""'[^']*'|"[^"]*"|\([^)]*\)""", " ")
    tokens = F.filter(F.split(F.lower(stripped), r"\s+"), lambda t: (t != "") & ~t.rlike("[0-9]"))
    return F.array_join(tokens, " ")


def fingerprint(issue_id, error_type, top_frame, message) -> F.Column:
    f = F.col
    return (
        F.when(f(issue_id).isNotNull(), F.concat(F.lit("issue:"), f(issue_id)))
        .when(f(error_type).isNotNull() & f(top_frame).isNotNull(), F.concat(F.lit("frame:"), F.sha2(F.concat_ws("|", f(error_type), f(top_frame)), 256)))
        .otherwise(F.concat(F.lit("msg:"), F.sha2(normalize_message(message), 256)))
    )


def group_errors(logs: DataFrame) -> DataFrame:
    """Error rows grouped by a stable fingerprint: issue id, else type and frame, else normalised message."""
    e = logs.filter(F.col("severity") == "ERROR").withColumn("fingerprint", fingerprint("issue_id", "error_type", "top_frame", "message"))
    return e.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("trace_id").alias("traces"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.array_sort(F.collect_set("route")).alias("routes"),
        F.min_by("message", F.struct("ts", "trace_id")).alias("sample_message"),
    )


def log_context(logs: DataFrame, radius_s: int = 60) -> DataFrame:
    """Rows around each error: the same trace, or the same account or device within ``radius_s``.

    Account and device matches join on the key plus a time bucket of ``radius_s`` seconds (the
    anchor side spans three buckets), so a busy account splits into many small join groups.
    """
    cols = ["trace_id", "ts", "account_id", "device_id", "route", "status_code", "severity"]
    rows = logs.select(*cols)
    anchors = logs.filter(F.col("severity") == "ERROR").select(
        F.col("trace_id").alias("a_trace"), F.col("ts").alias("a_ts"), F.col("account_id").alias("a_acc"), F.col("device_id").alias("a_dev")
    ).distinct()
    bucket = F.floor(F.unix_seconds("ts") / radius_s)
    a_bucket = F.floor(F.unix_seconds("a_ts") / radius_s)
    by_trace = rows.join(anchors, rows["trace_id"] == anchors["a_trace"]).withColumn("relation", F.lit("trace")).withColumn("prio", F.lit(0))
    ab = anchors.withColumn("b", F.explode(F.array(a_bucket - 1, a_bucket, a_bucket + 1)))
    rb = rows.withColumn("b", bucket)
    near = F.abs(F.unix_micros("ts") - F.unix_micros("a_ts")) <= radius_s * 1_000_000
    by_acc = rb.join(ab, (rb["account_id"] == ab["a_acc"]) & (rb["b"] == ab["b"])).filter(near).drop("b").withColumn(
        "relation", F.lit("account")
    ).withColumn("prio", F.lit(1))
    by_dev = rb.join(ab, (rb["device_id"] == ab["a_dev"]) & (rb["b"] == ab["b"])).filter(
        near & (F.col("account_id").isNull() | F.col("a_acc").isNull() | (F.col("account_id") != F.col("a_acc")))
    ).drop("b").withColumn("relation", F.lit("device")).withColumn("prio", F.lit(2))
    u = by_trace.select(*cols, "a_trace", "a_ts", "relation", "prio").unionByName(by_acc.select(*cols, "a_trace", "a_ts", "relation", "prio")).unionByName(
        by_dev.select(*cols, "a_trace", "a_ts", "relation", "prio")
    )
    u = u.filter(~((F.col("trace_id") == F.col("a_trace")) & (F.col("ts") == F.col("a_ts"))))
    best = u.groupBy("a_trace", "a_ts", "trace_id", "ts").agg(F.min_by(F.struct("relation", "route", "status_code", "severity"), "prio").alias("c"))
    return best.select(
        F.col("a_trace").alias("anchor_trace_id"), F.col("a_ts").alias("anchor_ts"), "trace_id", "ts", F.col("c.relation").alias("relation"),
        seconds_between("ts", "a_ts").alias("offset_s"), F.col("c.route").alias("route"), F.col("c.status_code").alias("status_code"),
        F.col("c.severity").alias("severity"),
    )


def attempt_outcomes(logs: DataFrame, benign_codes: list[int] = (409,)) -> DataFrame:
    """Invitation requests per token: attempts, first outcome, eventual success, first successful
    attempt and mean gap between retries."""
    r = logs.filter(F.col("token").isNotNull() & F.col("route").contains("/invites/"))
    ok = F.col("status_code").between(200, 299) | F.col("status_code").isin(list(benign_codes))
    w = Window.partitionBy("token").orderBy("ts", "status_code")
    r = r.withColumn("ok", ok).withColumn("n", F.row_number().over(w))
    g = r.groupBy("token").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min_by("status_code", F.struct("ts", "status_code")).alias("first_status"),
        F.bool_or("ok").alias("succeeded"),
        F.min(F.when(F.col("ok"), F.col("n"))).cast("int").alias("first_success_attempt"),
        F.min("ts").alias("t0"),
        F.max("ts").alias("t1"),
    )
    return g.select(
        "token", "attempts", "first_status", "succeeded", "first_success_attempt",
        F.when(F.col("attempts") > 1, seconds_between("t1", "t0") / (F.col("attempts") - 1)).alias("mean_gap_s"),
    )
