"""Removing long passages that occurred before, found by recompression.

Recompression shortens texts step by step: tokens in runs are renamed, then pairs of tokens become single
symbols. Names are hashes of what they stand for, so tasks agree on them without a shuffle, and which tokens
merge depends on their neighbours only. Equal passages thus have the same symbols inside, wherever they stand.

Each window of words is represented by the least symbol well inside it, which the next level joins with its
neighbours. Such high-level symbols that occur once in the corpus rule out most windows; the others are compared as a whole. Only the first place of each of these windows is
sent back to its document, which drops what its other ones cover. Frequent passages are added up before they
are shuffled.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import written
from ledgerlake.llm.words import PLAIN, Words, batches, mix, sequence_keys, windows

WINDOW = 20
#: Words before a symbol that can change how it is cut, and words that its name on the next level covers: these
#: and the following ones. Runs of so many words seldom recur by chance.
CONTEXT, COVERED = 2, 8
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_RUN, _PAIR, _SIDE = np.uint64(0x51ED270B7F4A7C15), np.uint64(0x2545F4914F6CDD1D), np.uint64(0x94D049BB133111EB)


def symbols(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One round of recompression of the texts that begin at ``first``: the name of the symbol that begins
    at each token, or the largest number if none does. Tokens that repeat a neighbour take a run's name.
    Then each token on the left side joins a following one on the right side, sides being a bit of the name."""
    n = len(tokens)
    inner = np.ones(n, bool)  # inner[i]: token i follows another of its text
    inner[first[first < n]] = False
    equal = np.append(inner[1:] & (tokens[1:] == tokens[:-1]), False)
    run = equal | np.append(False, equal[:-1])
    names = np.where(run, mix(tokens ^ _RUN), tokens)
    left = (mix(names ^ _SIDE) & np.uint64(1)).astype(bool)
    joined = np.flatnonzero(left[:-1] & ~left[1:] & inner[1:])
    out = names.copy()
    out[joined] = mix(names[joined] * _PAIR + names[joined + 1])
    out[joined + 1] = _NONE
    return out


class Stretches(NamedTuple):
    """Windows in a row that are represented by the same symbol: the first window, their number, the
    symbol's name and the text."""

    start: np.ndarray
    count: np.ndarray
    name: np.ndarray
    text: np.ndarray


def stretches(found: Words, window: int = WINDOW) -> Stretches:
    """All windows of a run of texts. The least symbol inside a window represents it, by the name that it has
    together with its neighbours; all of them lie in the window."""
    n = len(found.hash) - window + 1
    size = np.maximum(np.diff(found.first) - window + 1, 0)
    if n <= 0 or not size.any():
        return Stretches(*[np.empty(0, np.int64)] * 2, np.empty(0, np.uint64), np.empty(0, np.int64))
    at = symbols(found.hash, found.first)[CONTEXT:]
    width = window - COVERED + 1
    least = at[:n].copy()
    for i in range(1, width):
        np.minimum(least, at[i : i + n], out=least)
    place = np.zeros(n, np.int64)
    for i in range(width - 1, -1, -1):
        place[at[i : i + n] == least] = i
    place += np.arange(n)
    text = np.repeat(np.arange(len(size)), size)
    windows_at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(found.first[:-1], size)
    place = place[windows_at]
    begin = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])))
    return Stretches(windows_at[begin], np.diff(np.append(begin, len(place))), windows(found.hash, COVERED)[place[begin]], text[begin])


def _lists(values: np.ndarray, text: np.ndarray, texts: int) -> pa.Array:
    ends = np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int64()))


def _survey(stream: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for rows, found in batches(stream, PLAIN):
        digests = [hashlib.sha256(b" ".join(t.encode().split()) if t else b"").hexdigest() for t in rows.column("text").to_pylist()]
        own = stretches(found, window)
        columns = [rows.column("doc_id"), pa.array(np.diff(found.first)), pa.array(sequence_keys(found)), pa.array(digests), _lists(own.name.view(np.int64), own.text, rows.num_rows)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "key", "sha256", "symbols"])


def _members(name: np.ndarray, text: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Which (name, text) pairs are in the texts' lists."""
    number = np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets)))
    values = np.asarray(lists.flatten()).view(np.uint64)
    tag = lambda v, t: v ^ mix(t.astype(np.uint64) + np.uint64(1))
    return np.isin(tag(name, text), tag(values, number))


def _recurring(rows: pa.RecordBatch, found: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows whose symbol recurs: (first word, text, name)."""
    own = stretches(found, window)
    chosen = _members(own.name, own.text, rows.column("symbols"))
    count = own.count[chosen]
    at = np.repeat(own.start[chosen] - np.cumsum(count) + count, count) + np.arange(count.sum())
    return at, np.repeat(own.text[chosen], count), windows(found.hash, window)[at] if len(at) else np.empty(0, np.uint64)


def _candidates(stream: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for rows, found in batches(stream, PLAIN):
        at, text, name = _recurring(rows, found, window)
        yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), rows.column("doc_id").take(pa.array(text)), pa.array(at - found.first[text], pa.int64())], ["window", "doc_id", "start"])


def _remove(stream: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for rows, found in batches(stream, PLAIN):
        at, text, name = _recurring(rows, found, window)
        placed = name ^ ((at - found.first[text]).astype(np.uint64) << np.uint64(32))
        later = at[~_members(placed, text, rows.column("firsts"))]
        change = np.zeros(len(found.hash) + 1, np.int64)
        change[later] += 1
        change[later + window] -= 1
        gone = np.cumsum(change[:-1]) > 0
        removed = np.diff(np.append(0, np.cumsum(gone))[found.first])
        kept: list[str | None] = [None] * rows.num_rows
        for i in np.flatnonzero(removed).tolist():
            marks = gone[found.first[i] : found.first[i + 1]].tolist()
            kept[i] = b" ".join([w for w, g in zip(rows.column("text")[i].as_py().encode().split(), marks, strict=True) if not g]).decode()
        columns = [rows.column("doc_id"), pa.array(sequence_keys(found)), pa.array(removed), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256, kept) for each row of ``docs`` (doc_id, text).

    A word goes if it lies in ``window`` consecutive words that also start earlier: in a document with a
    smaller id, or before in the same one. ``kept`` holds the remaining words, joined by single spaces,
    where some went (``window`` is 9 at least); kept_sha256 is a digest of the remaining words for every row. Texts with fewer words,
    null ones too, stay whole. Rows that repeat an id are one document whose texts start at the same place.
    Rows without an id count as one document after all others.
    """
    last = 2**63 - 1
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc_id"), F.col("text").cast("string"))
    survey = written(docs.mapInArrow(functools.partial(_survey, window=window), "doc_id long, n_words long, key long, sha256 string, symbols array<long>"), "survey")

    # Later copies of a whole text go altogether and take no part in the search.
    first = written(survey.filter(f"n_words >= {int(window)}").groupBy("key").agg(F.min("doc_id").alias("first")), "texts")
    sole = survey.join(first, "key").filter("doc_id = first")
    entries = sole.select("doc_id", F.explode("symbols").alias("symbol"))
    recurring = entries.groupBy("symbol").agg(F.count("*").alias("n")).filter("n > 1").select("symbol")
    wanted = written(entries.join(recurring, "symbol").groupBy("doc_id").agg(F.collect_set("symbol").alias("symbols")), "symbols")

    texts = docs.join(wanted, "doc_id").select("doc_id", "text", "symbols")
    candidates = texts.mapInArrow(functools.partial(_candidates, window=window), "window long, doc_id long, start long")
    places = candidates.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("place"))
    # A window's name and place in one number: texts that share an id may begin with the same window.
    placed = F.col("window").bitwiseXOR(F.shiftleft("place.start", 32))
    firsts = written(places.groupBy("place.doc_id").agg(F.collect_list(placed).alias("firsts")), "places")

    cut = texts.join(firsts, "doc_id", "left").withColumn("firsts", F.coalesce("firsts", F.array().cast("array<long>")))
    cut = cut.mapInArrow(functools.partial(_remove, window=window), "doc_id long, key long, n_removed long, kept string").filter("n_removed > 0")
    cut = cut.withColumn("digest", F.sha2(F.col("kept").cast("binary"), 256)).dropDuplicates(["doc_id", "key"])
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return (
        survey.select("doc_id", "n_words", "key", "sha256")
        .join(first, "key", "left")
        .join(cut, ["doc_id", "key"], "left")
        .select(
            F.nullif("doc_id", F.lit(last)).alias("doc_id"),
            "n_words",
            F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(copy, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("digest", "sha256")).alias("kept_sha256"),
            F.when(copy, F.lit("")).otherwise(F.col("kept")).alias("kept"),
        )
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all ``documents`` without passages of 20 words that occurred before."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "n_words", "n_removed", "kept_sha256")
