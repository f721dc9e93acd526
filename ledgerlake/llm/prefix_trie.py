"""A trie of conversations: which openings many of them share, and how much text that is.

The trie is compacted: an edge stands for all turns between two branchings, and belongs to the smallest
conversation that runs through it. Its entry in a table is the hash of that conversation up to the edge's
handle, the depth on the edge with the most trailing zero bits. By such handles a conversation finds the edge
where it leaves the trie in as many joins as its length has bits, not turns (a fat binary search).

Conversations are inserted in batches. All those still outside look for their exit; of those that leave at the
same place with the same next turn the smallest is inserted, and the others go on from there in the next batch.
There are as many batches as branchings lie within one another. Only hashes travel, never texts. At the end the
edges are expanded to one row for each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import written


class Trie(NamedTuple):
    """``conversations``: conv_id, n_turns, shared (turns shared with smaller conversations; -1 for the smallest
    of all), owner (the one it leaves at that depth), batch and chars (code points up to each turn).
    ``nodes``: a row for each distinct opening."""

    conversations: DataFrame
    nodes: DataFrame


def _hashed(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """(conv_id, n_turns, opening, chars): opening[d] is the hash of the first d + 1 turns, of 128 bits."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    turns = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit("second"), *said).alias("b"), F.length(said[1]).cast("long").alias("chars")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("d", F.row_number().over(order))
    opening = F.struct(*[F.bit_xor(F.xxhash64("d", "a", "b", F.lit(k))).over(so_far).alias(f"h{k}") for k in (1, 2)])
    steps = placed.select("conv_id", F.struct("d", opening.alias("opening"), F.sum("chars").over(so_far).alias("chars")).alias("step"))
    found = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    if ids is not None:
        found = found.join(ids.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct(), "conv_id", "full")
    steps = F.coalesce("steps", F.array().cast(found.schema["steps"].dataType))
    return found.select("conv_id", F.size(steps).alias("n_turns"), steps.getField("opening").alias("opening"), steps.getField("chars").alias("chars"))


def _edges(inserted: DataFrame) -> DataFrame:
    """The compacted edges of inserted conversations. Each covers turns low + 1 to high of its owner."""
    cuts = inserted.filter("shared >= 0").select(F.col("owner").alias("conv_id"), F.col("shared").alias("high"))
    cuts = cuts.union(inserted.select("conv_id", "n_turns")).distinct()
    before = F.lag("high").over(Window.partitionBy("conv_id").orderBy("high"))
    spans = cuts.withColumn("before", before).join(inserted.select("conv_id", "shared", "opening"), "conv_id")
    spans = spans.withColumn("low", F.greatest(F.lit(0), F.coalesce("before", "shared"))).filter("low < high")
    return spans.select(
        F.col("conv_id").alias("edge_owner"),
        "low",
        "high",
        F.expr(f"opening[{_fattest('low', 'high')} - 1]").alias("handle"),
        F.expr("opening[low]").alias("name"),
        F.expr("opening[high - 1]").alias("extent"),
        F.expr("slice(opening, low + 1, high - low)").alias("along"),
    )


def _fattest(low: str, high: str) -> str:
    """The number in (low, high] with the most trailing zero bits."""
    bit = f"(length(bin({low} ^ {high})) - 1)"
    return f"shiftleft(shiftright({high}, {bit}), {bit})"


def _exits(outside: DataFrame, edges: DataFrame, steps: int) -> DataFrame:
    """``outside`` with the turns ``shared`` with the trie and the ``owner`` of the place where it is left.
    It has the same columns before, for a branching that is known to be passed."""
    handles = edges.select("handle", "edge_owner", "low", "high", "extent")
    found = outside.withColumn("most", F.col("n_turns"))
    kept = [*outside.columns, "most"]
    for _ in range(steps):
        at = F.expr(f"IF(shared < most, {_fattest('shared', 'most')}, 0)")
        found = found.withColumn("at", at).withColumn("handle", F.expr("IF(at > 0, get(opening, at - 1), NULL)")).join(handles, "handle", "left")
        # Either the whole edge is passed, or it is left after its handle, or it isn't reached.
        passed = F.expr("coalesce(high <= n_turns AND get(opening, high - 1) = extent, false)")
        entered = F.col("edge_owner").isNotNull()
        found = found.select(
            *[c for c in kept if c not in ("shared", "owner", "most")],
            F.when(passed, F.col("high")).when(entered, F.col("low")).otherwise(F.col("shared")).alias("shared"),
            F.when(passed, F.col("edge_owner")).otherwise(F.col("owner")).alias("owner"),
            F.when(passed, F.col("most")).when(entered, F.col("low")).when(F.col("at") > 0, F.col("at") - 1).otherwise(F.col("most")).alias("most"),
        )
    found = found.drop("most").withColumn("name", F.expr("get(opening, shared)")).join(edges.select("name", "edge_owner", "along"), "name", "left")
    equal = F.expr("aggregate(zip_with(along, slice(opening, shared + 1, size(along)), (x, y) -> IF(x = y, 1, 0)), 0, (n, x) -> n + x)")
    return found.select(
        *[c for c in outside.columns if c not in ("shared", "owner")],
        (F.col("shared") + F.coalesce(equal, F.lit(0))).alias("shared"),
        F.coalesce("edge_owner", "owner").alias("owner"),
    )


def _insert_all(sequences: DataFrame) -> tuple[DataFrame, int]:
    """Insert all conversations, batch by batch; returns (conv_id, n_turns, shared, owner, batch) and the last batch."""
    first, longest = sequences.agg(F.min("conv_id"), F.max("n_turns")).first()
    if first is None:
        return sequences.select("conv_id", "n_turns", F.lit(0).alias("shared"), F.col("conv_id").alias("owner"), F.lit(0).alias("batch")), 0
    rows = sequences.select("conv_id", "n_turns", "opening", F.lit(0).alias("shared"), F.lit(first).alias("owner"))
    is_first = F.col("conv_id") == first
    inserted = rows.filter(is_first).withColumn("shared", F.lit(-1)).withColumn("batch", F.lit(0))
    outside, batch, done = rows.filter(~is_first), 0, [inserted.drop("opening")]
    while True:
        batch += 1
        edges = written(_edges(inserted), "edges")
        found = _exits(outside, edges, int(longest).bit_length()).withColumn("next", F.expr("get(opening, shared)"))
        found = written(found, "exits")
        # The smallest of those that go on with the same turn; one that ends within the trie needs no edge.
        leaders = found.filter("next IS NOT NULL").groupBy("next").agg(F.min("conv_id").alias("leader"))
        chosen = written(found.join(leaders, "next", "left").drop("next").withColumn("batch", F.lit(batch)), "batch")
        new = chosen.filter("leader IS NULL OR leader = conv_id").drop("leader")
        done.append(new.drop("opening"))
        inserted = inserted.unionByName(new.filter("shared < n_turns"))
        outside = chosen.filter("leader <> conv_id").drop("leader", "batch")
        if outside.isEmpty():
            break
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return written(out, "conversations"), batch


def _with_descendants(conversations: DataFrame, last: int) -> DataFrame:
    """Adds, over a conversation and all that left it, directly or not: ``members``, ``again`` (code points they
    share with smaller ones) and ``ends`` (openings that none continues). Owners are one batch earlier."""
    own = conversations.withColumn("again", F.expr("IF(shared > 0, chars[shared - 1], 0L)"))
    longer = conversations.filter("shared < n_turns AND shared >= 0").select(F.col("owner").alias("conv_id"), F.col("shared").alias("n_turns")).distinct()
    own = own.join(longer.withColumn("continued", F.lit(True)), ["conv_id", "n_turns"], "left")
    own = own.select(
        "conv_id", "n_turns", "shared", "owner", "batch", "chars", F.lit(1).cast("long").alias("members"), "again",
        F.expr("CAST(shared < n_turns AND continued IS NULL AS LONG)").alias("ends"),
    ).withColumn("own_end", F.col("ends"))
    own = written(own, "own")
    sums = ("members", "again", "ends")
    levels = [own.filter(F.col("batch") == last)]
    for batch in range(last - 1, -1, -1):
        below = levels[-1].groupBy(F.col("owner").alias("conv_id")).agg(*[F.sum(c).alias(f"more_{c}") for c in sums])
        level = own.filter(F.col("batch") == batch).join(below, "conv_id", "left")
        summed = [(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) if c in sums else F.col(c) for c in own.columns]
        levels.append(written(level.select(*summed), "level"))
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def build_trie(turns: DataFrame, ids: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A conversation's turns are ordered by ``turn``, null first; rows with equal numbers, repeated ones too, are
    turns of their own, in an order that their content decides. Null roles and texts are empty. Rows without a
    conversation are left out. ``ids`` (conv_id) may name conversations that have no turns.

    ``nodes`` has a row for each distinct opening, the empty one included if there is any conversation:
    conv_id (the smallest that begins so), depth, parent_conv_id, n_convs, n_children, n_leaves (openings below
    that none continues, itself included) and saved_tokens (code points that need no second reading when what is
    below it is shared). A conversation's hashes, 24 bytes a turn, travel in one row.
    """
    sequences = written(_hashed(turns, ids), "sequences")
    placed, last = _insert_all(sequences)
    conversations = _with_descendants(placed.join(sequences.select("conv_id", "chars"), "conv_id"), last)
    conversations = written(conversations, "conversations")

    opened = conversations.filter("shared < n_turns")
    nodes = opened.select("conv_id", "n_turns", "shared", "owner", "own_end", "chars", F.explode(F.expr("sequence(shared + 1, n_turns)")).alias("depth"))
    nodes = nodes.withColumn("before", F.expr("IF(depth > 1, get(chars, depth - 2), 0L)")).drop("chars")
    left = (
        conversations.filter("shared >= 0")
        .groupBy(F.col("owner").alias("conv_id"), F.col("shared").alias("depth"))
        .agg(*[F.sum(c).alias(c) for c in ("members", "again", "ends")], F.sum(F.expr("CAST(n_turns > shared AS LONG)")).alias("children"))
    )
    deeper = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = {c: F.coalesce(F.sum(c).over(deeper), F.lit(0)) for c in ("members", "again", "ends")}
    nodes = nodes.join(left, ["conv_id", "depth"], "left").select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        F.expr("CASE WHEN depth = 0 THEN NULL WHEN depth - 1 > shared THEN conv_id WHEN shared < 0 THEN conv_id ELSE owner END").alias("parent_conv_id"),
        (1 + total["members"]).alias("n_convs"),
        (F.expr("CAST(depth < n_turns AS LONG)") + F.coalesce("children", F.lit(0))).alias("n_children"),
        (F.col("own_end") + total["ends"]).alias("n_leaves"),
        (total["again"] - total["members"] * F.col("before")).alias("saved_tokens"),
    )
    return Trie(conversations.select("conv_id", "n_turns", "shared", "owner", "batch", "chars"), nodes)


def ending_at(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, member): each conversation with the node at which it ends."""
    return conversations.select(F.expr("IF(shared < n_turns, conv_id, owner)").alias("conv_id"), F.col("n_turns").cast("long").alias("depth"), F.col("conv_id").alias("member"))


def _joined(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of the members of each node, one for each stretch of rows."""
    for batch in stream:
        conv, depth, member = (x.to_numpy() for x in batch.columns)
        start = np.flatnonzero(np.concatenate([[True], (conv[1:] != conv[:-1]) | (depth[1:] != depth[:-1])])) if len(conv) else np.empty(0, int)
        ends = np.append(start[1:], len(conv))
        lists = [",".join(map(str, member[a:b].tolist())) for a, b in zip(start, ends, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(conv[start]), pa.array(depth[start]), pa.array(member[start]), pa.array(lists, pa.string())], ["conv_id", "depth", "member", "list"])


def _checksums(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A checksum of each node's lists, which come in order and are never held together."""
    node, total = None, None
    for batch in stream:
        out = []
        for conv, depth, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "list")), strict=True):
            if (conv, depth) == node:
                total.update(b",")
            else:
                if node:
                    out.append((*node, total.hexdigest()))
                node, total = (conv, depth), hashlib.sha256()
            total.update(text.encode())
        yield _rows(out)
    yield _rows([(*node, total.hexdigest())] if node else [])


def _rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], ["conv_id", "depth", "members_sha256"])


def node_digest(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The nodes of ``build_trie`` with ``ends_sha256``, a checksum of the conversations that end there (their
    ids, ascending, joined by commas). A node at which many end is read in pieces, so no task holds them all."""
    trie = build_trie(turns, ids)
    ended = ending_at(trie.conversations)
    counts = ended.groupBy("conv_id", "depth").agg(F.count("*").alias("n"), F.min("member").alias("only"))
    several = ended.join(counts.filter("n > 1").select("conv_id", "depth"), ["conv_id", "depth"])
    several = several.repartitionByRange("conv_id", "depth", "member").sortWithinPartitions("conv_id", "depth", "member")
    lists = several.mapInArrow(_joined, "conv_id long, depth long, member long, list string")
    lists = lists.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
    checksums = lists.mapInArrow(_checksums, "conv_id long, depth long, members_sha256 string")
    alone = F.sha2(F.when(F.col("n") == 1, F.col("only").cast("string")).otherwise(""), 256)
    nodes = trie.nodes.join(counts, ["conv_id", "depth"], "left").join(checksums, ["conv_id", "depth"], "left")
    return nodes.select(*trie.nodes.columns, F.coalesce("members_sha256", alone).alias("ends_sha256"))
