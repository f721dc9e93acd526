"""Streaming upsert: each micro-batch is merged into a keyed table by the batch merge."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.sources.keyed import merge


def run_stream_upsert(changes: DataFrame, table_path: str, key: list[str], cursor: str, checkpoint: str):
    """Merge every micro-batch of ``changes`` into the table by ``key`` (the later ``cursor`` wins).
    The merge writes nothing for rows already present, so replaying a batch is harmless."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge(batch, table_path, key, order_by=cursor)

    return changes.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
