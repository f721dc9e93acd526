"""All pairs of documents whose word shingles overlap enough, found as a sparse matrix product.

The matrix has a row for each distinct set of shingles and a column for each shingle. Its product with
itself counts the shingles that two sets share. Most of it is never computed:

- Each set is cut into more parts than there are shingles in which it can differ from a similar one, so some parts
  are alike in both. Only names of parts are shuffled. A set that shares too few of them with anyone has no partner
  and drops out; the others meet through their rarest shared parts. Texts that only quote the same phrases don't.
- Sets that can meet form groups. Large ones are split by the shingles that come first in a fixed order, of which
  similar sets share some too. Groups are cut into blocks of bounded size, and each pair of blocks is
  multiplied in a task of its own, which adds up overlaps and drops pairs below the bound that their sizes set.

Nothing is sampled or capped: every link between different texts is found. A block reports which of its sets
hang together, not every pair.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.components import components
from ledgerlake.llm.scratch import written
from ledgerlake.llm.words import LOWER, batches, mix, windows

#: Sets and shingles in a block.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1 << 19
#: Columns with more entries than this are multiplied as dense ones, so many at a time.
DENSE, DENSE_COLUMNS = 12, 4096
#: Bits in a bitmap of Spark's, and bits for each id that is looked up in one.
BITMAP, BITS_PER_ID = 1 << 15, 16
#: Numbers of ranges that sets are cut into.
RANGES = np.unique(np.ceil(2 ** (np.arange(80) / 2)).astype(np.int64))


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles in ascending order; fewer words than ``size`` make one shingle, none make none."""
    return np.unique(windows(hashes, min(size, len(hashes)))) if len(hashes) else np.empty(0, np.uint64)


def _key(shingles: np.ndarray) -> int:
    """A name for the whole set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def least_overlap(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` shares with any set similar enough."""
    return -(-n * percent // 100)


def most_changes(n: int, percent: int) -> int:
    """Shingles that only one of two similar sets has, the smaller one having ``n``: at most so many."""
    return n * (100 - percent) // percent


def _common_parts(n: int, percent: int) -> int:
    """Parts that are at least alike in two similar sets, the smaller one having ``n`` shingles. Never falls as ``n`` grows."""
    return 1 + (most_changes(n, percent) + 2) // 4


def part_names(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Names of the parts that a sorted set is cut into by ranges of hashes, and how many of them any similar set has too.

    A shingle that only one of two sets has changes one part, and there are more parts than such shingles. The number of
    ranges follows the size of the smaller set, so a set is cut once for each number that a partner may ask for.
    """
    n = len(shingles)
    smallest = least_overlap(n, percent)
    least, most = (most_changes(m, percent) + _common_parts(m, percent) for m in (smallest, n))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(shingles), out=sums[1:])
    names = []
    for ranges in RANGES[np.searchsorted(RANGES, least) : np.searchsorted(RANGES, most) + 1].tolist():
        border = np.arange(min(most, ranges) + 1, dtype=np.uint64) * np.uint64((1 << 64) // ranges - 1)
        part = sums[np.searchsorted(shingles, border)]
        names.append(mix(part[1:] - part[:-1] + mix(border[1:])))
    return np.concatenate(names), _common_parts(smallest, percent)


def first_shingles(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The first shingles of a sorted set, and how many of them any similar set has too among its own."""
    common = lambda n: max(1, (n - least_overlap(n, percent)) // 2)
    n = len(shingles)
    return shingles[: n - least_overlap(n, percent) + common(n)], common(least_overlap(n, percent))


def _sets(stream: Iterator[pa.RecordBatch], size: int, percent: int, naming: Callable[[np.ndarray, int], tuple[np.ndarray, int]]) -> Iterator[pa.RecordBatch]:
    for rows, found in batches(stream, LOWER):
        n, key, common, names = [], [], [], [np.empty(0, np.uint64)]
        for a, b in zip(found.first[:-1], found.first[1:], strict=True):
            shingles = shingle_set(found.hash[a:b], size)
            own, least = naming(shingles, percent) if len(shingles) else (names[0], 0)
            n.append(len(shingles))
            key.append(_key(shingles))
            common.append(least)
            names.append(own)
        ends = np.cumsum([len(x) for x in names], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(names).view(np.int64)))
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n, key, common)), lists], ["doc_id", "n", "key", "common", "names"])


def overlaps(row: np.ndarray, column: np.ndarray, rows: int) -> np.ndarray:
    """The product of a sparse 0/1 matrix, given by its entries, with its transpose."""
    order = np.argsort(column, kind="stable")
    row, column = row[order].astype(np.int64), column[order]
    start = np.flatnonzero(np.append(True, column[1:] != column[:-1])) if len(column) else np.empty(0, int)
    entries = np.diff(np.append(start, len(column)))
    product = np.zeros((rows, rows), np.float32)
    number = np.cumsum(entries > DENSE) - 1
    wide = np.repeat(entries > DENSE, entries)
    dense_row, dense_column = row[wide], np.repeat(number, entries)[wide]
    for at in range(0, int(number[-1]) + 1 if len(number) else 0, DENSE_COLUMNS):
        a, b = np.searchsorted(dense_column, (at, at + DENSE_COLUMNS))
        block = np.zeros((rows, DENSE_COLUMNS), np.float32)
        block[dense_row[a:b], dense_column[a:b] - at] = 1
        product += block @ block.T
    row, column = row[~wide], column[~wide]
    for step in range(1, DENSE):
        same = np.flatnonzero(column[step:] == column[:-step])
        if not len(same):
            break
        pairs = np.bincount(row[same] * rows + row[same + step], minlength=rows * rows).reshape(rows, rows)
        product += pairs + pairs.T
    return product


def links_of_block(keys: np.ndarray, shingles: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that hold together the sets of a block which are similar enough, one for each set but the first."""
    size = np.array([len(s) for s in shingles], np.int64)
    row, column = np.repeat(np.arange(len(size)), size), np.concatenate(shingles)
    shared = overlaps(row, column, len(size)).astype(np.int64)
    similar = 100 * shared >= percent * (size[:, None] + size - shared)
    np.fill_diagonal(similar, True)
    label = np.arange(len(size))
    while True:
        least = np.where(similar, label, len(size)).min(1)
        least = least[least]
        if np.array_equal(least, label):
            return [(int(keys[i]), int(keys[j])) for i, j in enumerate(label) if i != j]
        label = least


def _link_block(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Links between the texts of a block. Of rows that repeat an id, those with another set than the named one are left out."""
    sets: dict[int, np.ndarray] = {}
    for rows, found in batches(iter(table.to_batches()), LOWER):
        for key, a, b in zip(rows.column("key").to_pylist(), found.first[:-1], found.first[1:], strict=True):
            if key not in sets and _key(shingles := shingle_set(found.hash[a:b], size)) == key:
                sets[key] = shingles
    links = links_of_block(np.array(list(sets), np.int64), list(sets.values()), percent) if sets else []
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _places_by_size(chosen: DataFrame, percent: int) -> DataFrame:
    """The blocks of sets in large groups, and those that each must meet.

    A group is cut by the sets' sizes, so finely that similar ones lie in the same band or in two that adjoin, and
    each band into blocks. ``own`` and ``others`` name blocks by band and number.
    """
    # A little wider than the bound, so that rounding can't put similar sets two bands apart.
    width = 1.001 * math.log(100 / percent) if percent < 100 else 1.0
    chosen = chosen.withColumn("band", F.floor(F.log("n") / width).cast("long"))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("long")
    bands = written(chosen.groupBy("group", "band").agg(parts.alias("parts")), "bands")
    beside = lambda step, name: bands.select("group", (F.col("band") - step).alias("band"), F.col("parts").alias(name))
    sized = chosen.join(bands.join(beside(1, "above"), ["group", "band"], "left").join(beside(-1, "below"), ["group", "band"], "left"), ["group", "band"])
    block = "(({band}) * 1048576 + {part})"
    listed = "IF({count} > 0, transform(sequence(0L, {count} - 1), b -> " + block.format(band="{band}", part="b") + "), CAST(array() AS array<bigint>))"
    sized = sized.withColumn("own", F.expr(block.format(band="band", part="pmod(xxhash64(key), parts)")))
    others = ", ".join(listed.format(count=f"coalesce({count}, 0L)", band=band) for count, band in (("parts", "band"), ("above", "band + 1"), ("below", "band - 1")))
    others = F.array_remove(F.expr(f"concat({others})"), F.col("own"))
    return sized.select("key", "own", F.col("group").alias("pack"), F.when(F.size(others) > 0, others).otherwise(F.array("own")).alias("others"))


def _groups(named: DataFrame) -> DataFrame:
    """(key, group) of the sets that can have a partner: similar ones are in the same group."""
    # One row for each distinct set; its names that other sets have too, the rarest first.
    distinct = named.filter("n > 0").dropDuplicates(["key"]).select("key", "common", "names")
    names = distinct.select("key", "common", F.explode("names").alias("name"))
    # Counting ``common`` keeps the columns of both uses of the distinct sets alike, so that they are shuffled once.
    shared = names.groupBy("name").agg(F.count("common").alias("sets")).filter("sets > 1")
    rare = (
        names.join(shared, "name")
        .groupBy("key", "common")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "name"))).alias("names"))
        .withColumn("take", F.size("names") - F.col("common") + 1)
        .filter("take > 0")
        .select("key", F.explode(F.expr("slice(names, 1, CAST(take AS INT))")).alias("entry"))
        .select("key", "entry.name")
    )
    rare = written(rare, "names")
    hubs = rare.groupBy("name").agg(F.min("key").alias("hub"), F.max("key").alias("last")).filter("hub < last")
    groups = components(rare.join(hubs, "name").select("key", "hub"))
    return written(groups.select(F.col("a").alias("key"), F.col("b").alias("group")).union(groups.select("b", "b").distinct()), "groups")


def _in_blocks(chosen: DataFrame, blocks: str) -> DataFrame:
    """The sets of groups that fill so many blocks."""
    sizes = chosen.groupBy("group").agg(F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    return chosen.join(sizes.filter(blocks).select("group"), "group")


def _likely_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows of ``docs`` whose doc_id is in ``ids``, and a few others.

    A bit for each hash says which ids occur: about two bytes for an id, so that rows are told apart where they
    are, however many ids there are, and don't have to be shuffled for it.
    """
    hashed = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP * (1 + ids.count() * BITS_PER_ID // BITMAP)))
    place = lambda rows: rows.withColumn("hash", hashed).withColumn("bitmap", F.expr(f"hash DIV {BITMAP}")).withColumn("bit", F.col("hash") % BITMAP)
    bits = place(ids).select("bitmap", "bit").repartition("bitmap").groupBy("bitmap").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = "CAST(conv(hex(substring(bits, CAST(bit DIV 8 AS INT) + 1, 1)), 16, 10) AS BIGINT)"
    return place(docs).join(F.broadcast(bits), "bitmap").filter(F.expr(f"getbit({byte}, CAST(bit % 8 AS INT)) = 1")).select(docs.columns)


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of ``size``-word shingles (A-Z in lower case) have at least
    ``percent`` hundredths of their union in common; component_id is the smallest id that links lead to.
    Texts without words, null ones too, have 0 shingles and no links. Rows that repeat an id are documents
    of their own. Rows without an id are linked only to equal sets and name no component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    named = lambda texts, naming: texts.mapInArrow(functools.partial(_sets, size=size, percent=percent, naming=naming), "doc_id long, n long, key long, common long, names array<long>")
    unnamed = lambda *_: (np.empty(0, np.uint64), 0)
    sets = written(named(docs, unnamed).select("doc_id", "n", "key"), "sets")
    chosen = sets.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n")).join(_groups(named(docs, part_names)), "key")
    chosen = written(chosen, "members")
    # Texts travel, not their shingles: they take a third of the bytes. Only those of sets in groups do.
    texts = written(_likely_rows(docs, chosen.select("doc_id")).join(chosen.select("doc_id", "key"), "doc_id").dropDuplicates(), "texts")
    large = _in_blocks(chosen, "blocks > 1")
    if not large.isEmpty():
        # Parts of small sets can be alike by chance and tie many of them together; few of these share single shingles too.
        again = _groups(named(texts.join(large.select("key"), "key", "left_semi").select("doc_id", "text"), first_shingles))
        chosen = written(_in_blocks(chosen, "blocks = 1").unionByName(large.drop("group").join(again, "key")), "members")

    # Small groups share a block; large ones are cut, and each two of their blocks that can have links meet once.
    total = chosen.agg(F.count("*").alias("sets"), F.sum("n").alias("shingles")).first()
    packs = 1 + max(total.sets * 2 // BLOCK_SETS, (total.shingles or 0) * 2 // BLOCK_SHINGLES)
    small = _in_blocks(chosen, "blocks = 1").select(
        "key", F.lit(0).cast("long").alias("own"), F.pmod(F.xxhash64("group"), F.lit(packs)).alias("pack"), F.array(F.lit(-1).cast("long")).alias("others")
    )
    places = small.unionByName(_places_by_size(_in_blocks(chosen, "blocks > 1"), percent))
    placed = (
        texts.join(places, "key")
        .withColumn("other", F.explode("others"))
        .select("key", "text", "pack", F.when(F.col("other") < 0, -1).otherwise(F.least("own", "other")).alias("i"), F.greatest("own", "other").alias("j"))
    )
    links = placed.groupBy("pack", "i", "j").applyInArrow(lambda table: _link_block(table.select(["key", "text"]), size, percent), "a long, b long")
    joined = components(links).toDF("key", "root")
    rooted = sets.join(joined, "key", "left").select("doc_id", "n", F.when(F.col("n") > 0, F.coalesce("root", "key")).alias("root"))
    names = rooted.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(names, "root", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of linked documents the one with the smallest id stays.
    Documents without words all stay; of rows that repeat id and text one stays."""
    kept = link_documents(docs, size, percent).filter("doc_id <=> component_id").select(F.col("doc_id").alias("kept")).distinct()
    return docs.alias("d").join(kept.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k.kept")), "left_semi").dropDuplicates(["doc_id", "text"])


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all ``documents``: three-word shingles that overlap by nine tenths."""
    return link_documents(spark.read.parquet(f"{root}/documents.parquet"), size=3, percent=90)
