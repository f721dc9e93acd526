"""Contiguous shards of nearly equal byte size, cut from a global prefix sum.

Documents keep their order by ``doc_id``. Each range of documents is added up where it lies, the ranges'
totals are added up across the table, and a document's shard follows from the bytes before it. Texts never
move: only ids, sizes and checksums are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import written

#: Bytes that a row takes besides its text.
ROW_BYTES = 8


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Put each row of ``docs`` (``doc_id``, ``text``) into one of ``shards`` contiguous shards.

    Returns doc_id, size (UTF-8 bytes plus 8; a null text has none), text_crc32, shard (0 to shards - 1)
    and slot (position in the shard, gapless from 0). Shard sizes differ by at most one document's size.
    Repeated rows are all kept, null ids come first, an empty table gives no rows. With fewer documents
    than shards, or documents larger than a shard's share, some shards stay empty.
    """
    order = ["doc_id", "text_crc32", "size"]
    text = F.coalesce("text", F.lit(""))
    ranges = (
        docs.select("doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
        .repartitionByRange(*order)
        .withColumn("range", F.spark_partition_id())
    )
    # Written once: the ranges are cut from a sample, and totals and rows must see the same ones.
    rows = written(ranges, "ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    everything = Window.partitionBy()
    totals = totals.select(
        "range",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("all_bytes"),
    )
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        rows.withColumns({"bytes_up_to": F.sum("size").over(within), "rows_up_to": F.count("*").over(within)})
        .join(totals, "range")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            # The shard that holds the middle of the document.
            F.expr(f"CAST((2 * (bytes_before + bytes_up_to) - size) * {int(shards)} DIV (2 * all_bytes) AS INT)").alias("shard"),
            (F.col("rows_before") + F.col("rows_up_to") - 1).alias("place"),
        )
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(first, "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` in 24 contiguous shards of nearly equal bytes."""
    shards = assign_shards(spark.read.parquet(f"{root}/documents.parquet"), 24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
