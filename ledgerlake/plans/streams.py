"""Streaming jobs run to completion over the landed inputs (available-now triggers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.ingest import type_payment_orders
from ledgerlake.plans.context import Inputs, warehouse_dir
from ledgerlake.session import shared_dir
from ledgerlake.sources.keyed import read_keyed
from ledgerlake.streaming.bus import run_event_stream, run_routing_stream, running_route_totals, stream_events
from ledgerlake.streaming.requests import run_histogram_stream, stored_histograms
from ledgerlake.streaming.upsert import run_stream_upsert


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A file stream over an input table: its folder, or, for a table landed as one file, its
    parent folder filtered to that file name."""
    batch = Inputs(spark, root).table(name)
    path = f"{root.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(batch.schema)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def bus_event_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream bus envelopes into the typed events table; a restart resumes from the checkpoint."""
    shared_dir(spark)
    base = f"{warehouse_dir(spark, root)}/bus_stream"
    q = run_event_stream(_stream(spark, root, "bus_messages"), f"{base}/events", f"{base}/quarantine", f"{base}/counts", f"{base}/_checkpoint")
    q.awaitTermination()
    return stream_events(spark, f"{base}/events")


def request_histograms_stream(spark: SparkSession, root: str) -> DataFrame:
    base = f"{warehouse_dir(spark, root)}/request_stream"
    q = run_histogram_stream(_stream(spark, root, "service_logs"), f"{base}/histograms", f"{base}/_checkpoint")
    q.awaitTermination()
    return stored_histograms(spark, f"{base}/histograms")


def payment_orders_stream(spark: SparkSession, root: str) -> DataFrame:
    base = f"{warehouse_dir(spark, root)}/payment_stream"
    changes = type_payment_orders(_stream(spark, root, "payment_orders"))
    q = run_stream_upsert(changes, f"{base}/mirror", ["id"], "updated_at", f"{base}/_checkpoint")
    q.awaitTermination()
    return read_keyed(spark, f"{base}/mirror")


def event_routing_stream(spark: SparkSession, root: str) -> DataFrame:
    """Route bus events to destination tables as a stream and return the running totals per user."""
    shared_dir(spark)
    base = f"{warehouse_dir(spark, root)}/routing_stream"
    q = run_routing_stream(_stream(spark, root, "bus_messages"), base, f"{base}/_checkpoint")
    q.awaitTermination()
    return running_route_totals(spark, base)
