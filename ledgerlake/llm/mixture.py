"""Mixing sources to target weights by a low-discrepancy schedule.

The schedule has a slot for every BLOCK words of the mix. Golden-ratio points, mapped through the sources'
cumulative shares, say which source fills each slot, so every stretch of the schedule holds the sources close
to their shares. Each source's documents are shuffled, laid end to end and cut into blocks of equal words;
its slots take these blocks in turn and start again when they run out.

Points can miss a source by a few slots, which is much for a small one. So slots beyond a source's target are
left out, and those that it still lacks are added, spread evenly over the schedule.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import written
from ledgerlake.llm.words import PLAIN, batches

#: Weights that sources take in turn, words of the mix for each word of the input, and repeats of a source at most.
WEIGHTS, SHARE, MOST_REPEATS = (5, 2, 1), 1.5, 2
#: Words of a block.
BLOCK = 512
#: Slots that are dealt at a time.
RUN = 1 << 16
#: Stretches into which each source's shuffled documents are cut for adding up, at least, and rows from which on there are more.
STRETCHES, STRETCH_ROWS = 4096, 100_000
GOLDEN = (math.sqrt(5) - 1) / 2
#: The same in units of 2**-64, so that points stay exact however many slots there are.
GOLDEN_STEP = np.uint64(0x9E3779B97F4A7C15)


def _count_words(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, found in batches(stream, PLAIN):
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("source"), pa.array(np.diff(found.first))], ["doc_id", "source", "size"])


def word_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size in words) of every row; null texts have 0."""
    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(_count_words, "doc_id long, source string, size long")


def targets(sizes: list[int], weights: list[float], total: float, most_repeats: float = MOST_REPEATS) -> list[float]:
    """Share ``total`` by weight; what exceeds a source's size times ``most_repeats`` goes to the others."""
    out, left = [0.0] * len(sizes), set(range(len(sizes)))
    while left:
        rate = (total - sum(out)) / sum(weights[i] for i in left)
        full = {i for i in left if rate * weights[i] >= most_repeats * sizes[i]}
        for i in full or left:
            out[i] = float(most_repeats * sizes[i]) if full else rate * weights[i]
        left = left - full if full else set()
    return out


def _fill(stream: Iterator[pa.RecordBatch], slots: int, numbers: list[int], shares: list[float]) -> Iterator[pa.RecordBatch]:
    """The slots of each run with their source and its earlier slots in the run."""
    ends = np.cumsum(shares) / max(sum(shares), 1)
    for batch in stream:
        for run in batch.column("run").to_pylist():
            slot = np.arange(run * RUN, min(slots, (run + 1) * RUN))
            point = (slot.astype(np.uint64) * GOLDEN_STEP >> np.uint64(11)) / 2.0**53
            source = np.searchsorted(ends[:-1], point, "right")
            order = np.argsort(source, kind="stable")
            count = np.bincount(source)
            nth = np.arange(len(slot)) - np.repeat(np.cumsum(count) - count, count)
            number = np.array(numbers, np.int32)[source[order]]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slot), run)), pa.array(slot[order]), pa.array(number), pa.array(nth)], ["run", "slot", "number", "nth"])


class Mixture(NamedTuple):
    """documents: number (of the source), stretch and row (which together name an input row), doc_id, size.
    pieces: slot, number, stretch, row and words: the words that a document adds to a slot, in slot order.
    sources: number, source, source_size, target (in words)."""

    documents: DataFrame
    pieces: DataFrame
    sources: DataFrame


def mix(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, block: int = BLOCK) -> Mixture:
    """Mix documents given as (doc_id, source, size), a table that is read several times.

    Sources are ordered by code point with null last; one row for each comes to the driver. Documents and
    sources without words have no pieces; repeated rows are documents of their own. No document is taken
    more than MOST_REPEATS times. The same input gives the same mix.
    """
    spark = sizes.sparkSession
    known = sizes.groupBy("source").agg(F.sum("size").alias("n"), F.count("*").alias("documents")).orderBy(F.col("source").asc_nulls_last()).collect()
    total = share * sum(r.n for r in known)
    goals = targets([r.n for r in known], [weights[i % len(weights)] for i in range(len(known))], total)
    sources = spark.createDataFrame([(i, r.source, r.n, goals[i]) for i, r in enumerate(known)], "number int, source string, source_size long, target double")

    documents = sizes.join(sources, sizes.source.eqNullSafe(sources.source)).select("number", "doc_id", "size", F.xxhash64("doc_id", F.lit("order")).alias("key"))
    documents = documents.withColumn("stretch", F.pmod("key", F.lit(max(STRETCHES, max((r.documents for r in known), default=0) // STRETCH_ROWS))))
    within = Window.partitionBy("number", "stretch").orderBy("key", "doc_id", "size")
    documents = documents.withColumns({"row": F.row_number().over(within), "up_to": F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    before = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = documents.groupBy("number", "stretch").agg(F.sum("size").alias("n"), F.count("*").alias("documents")).select("number", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    cut = (
        documents.filter("size > 0")
        .join(starts, ["number", "stretch"])
        .select("number", "stretch", "row", (F.col("before") + F.col("up_to") - F.col("size")).alias("begin"), (F.col("before") + F.col("up_to")).alias("end"))
        .withColumn("block", F.explode(F.expr(f"sequence(begin DIV {block}, (end - 1) DIV {block})")))
        .select("number", "stretch", "row", "block", F.greatest("begin", F.col("block") * block).alias("begin"), F.least("end", (F.col("block") + 1) * block).alias("end"))
    )

    dealt = [i for i, goal in enumerate(goals) if goal > 0]
    shares = [goals[i] for i in dealt]
    slots = math.ceil(sum(shares) / block)
    runs = spark.range(math.ceil(slots / RUN)).withColumnRenamed("id", "run")
    filled = runs.mapInArrow(lambda stream: _fill(stream, slots, dealt, shares), "run long, slot long, number int, nth long")
    earlier = Window.partitionBy("number").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    turns = filled.groupBy("number", "run").agg(F.count("*").alias("n")).select("number", "run", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    by_points = filled.join(turns.drop("n"), ["number", "run"]).select("slot", "number", (F.col("earlier") + F.col("nth")).alias("turn"))

    # A turn takes a block. Passes over a source follow each other, the last one up to what its target leaves.
    goal = F.round("target").cast("long")
    in_pass = [F.greatest(F.lit(0), F.least("source_size", goal - k * F.col("source_size"))) for k in range(MOST_REPEATS)]
    needed = sum((F.ceil(words / block) for words in in_pass), F.lit(0)).cast("long")
    lengths = sources.filter("target > 0").select("number", "source_size", goal.alias("goal"), F.ceil(F.col("source_size") / block).cast("long").alias("blocks"), needed.alias("needed"))
    given = turns.groupBy("number").agg(F.sum("n").alias("given"))
    lacking = lengths.join(given, "number", "left").withColumn("given", F.coalesce("given", F.lit(0))).filter("given < needed")
    lacking = lacking.select("number", "needed", F.explode(F.expr("sequence(given, needed - 1)")).alias("turn"))
    place = (F.col("turn") - F.col("needed")) * GOLDEN + F.col("number") * GOLDEN**2
    added = lacking.select(F.floor((place - F.floor(place)) * slots).alias("slot"), "number", "turn")
    chosen = (
        by_points.unionByName(added)
        .join(lengths, "number")
        .filter("turn < needed")
        .withColumn("pass", F.expr("turn DIV blocks"))
        .select("slot", "number", (F.col("turn") % F.col("blocks")).alias("block"), F.least("source_size", F.col("goal") - F.col("pass") * F.col("source_size")).alias("until"))
    )

    taken = F.least("end", "until") - F.col("begin")
    pieces = chosen.join(cut, ["number", "block"]).select("slot", "number", "stretch", "row", taken.alias("words")).filter("words > 0")
    return Mixture(documents.select("number", "stretch", "row", "doc_id", "size"), pieces, sources)


def words_taken(mixture: Mixture) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every mixed document, ``taken`` counting repeats."""
    row = ["number", "stretch", "row"]
    taken = mixture.pieces.groupBy(*row).agg(F.sum("words").alias("taken"))
    return (
        mixture.documents.join(taken, row, "left")
        .join(mixture.sources, "number")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, to the nearest whole document.

    Documents without words stay out. Rows that repeat an id are taken equally often.
    """
    taken = words_taken(mix(written(word_counts(docs), "sizes")))
    times = taken.groupBy("doc_id").agg(F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("times"))
    copies = times.filter("times > 0").select("doc_id", F.explode(F.sequence(F.lit(1), "times")))
    return docs.alias("d").join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id"))).select("d.*")


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """What the mix of all ``documents`` takes of each, beside its own size and its source's size and target."""
    return words_taken(mix(written(word_counts(spark.read.parquet(f"{root}/documents.parquet")), "sizes")))
