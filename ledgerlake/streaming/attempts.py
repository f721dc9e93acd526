"""Append-only side outputs of micro-batches.

A micro-batch may run again after a failure. Its outputs are appended to a folder for each batch id and
attempt stamp, and readers keep, per batch, only the rows of its latest attempt; nothing written
before is deleted or overwritten. Which attempt is the latest is known from the folders alone.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_attempt(df: DataFrame, path: str, batch_id: int, partition_by: tuple = ()) -> None:
    stamped = df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn("attempt", F.lit(time.time_ns()).cast("bigint"))
    stamped.write.mode("append").partitionBy("batch_id", "attempt", *partition_by).parquet(path)


def latest_attempts(spark: SparkSession, path: str) -> DataFrame:
    """Rows of each batch's latest attempt, without the bookkeeping columns."""
    df = spark.read.parquet(path)
    last = df.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return df.join(F.broadcast(last), ["batch_id", "attempt"], "left_semi").drop("attempt")


def other_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Latest-attempt rows of every batch except ``batch_id`` (None before the first write)."""
    try:
        df = latest_attempts(spark, path)
    except Exception as exc:
        # Before the first batch the output does not exist yet.
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return df.filter(F.col("batch_id") != batch_id)


