"""Request histograms as a stream: one-minute tumbling windows with an event-time watermark, appended
to a metrics table keyed by (window, route, method, status class)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.ops import request_histograms, request_rows
from ledgerlake.streaming.attempts import append_attempt, latest_attempts

KEY = ["window_start", "route", "method", "status_class"]
VALUES = ["requests", "sum_ms", "buckets"]


def run_histogram_stream(logs: DataFrame, table_path: str, checkpoint: str, delay: str = "10 minutes", interval: str = "1 minute"):
    """Start the stream. Windows are aggregated with state under a ``delay`` watermark (rows later
    than that are dropped by Spark). Each micro-batch appends the windows that it changed, so the last
    windows are there before the watermark closes them; nothing stored is rewritten. Returns the
    started query."""
    hist = request_histograms(request_rows(logs).withWatermark("ts", delay), interval)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_attempt(batch, table_path, batch_id)

    return hist.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stored_histograms(spark: SparkSession, table_path: str) -> DataFrame:
    """Each window as the latest batch that changed it left it."""
    rows = latest_attempts(spark, table_path)
    last = rows.groupBy(*KEY).agg(F.max_by(F.struct(*VALUES), "batch_id").alias("last"))
    return last.select(*KEY, "last.*")
