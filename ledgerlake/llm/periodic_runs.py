"""Finds stretches of a text that repeat the same few words over and over, and cuts them to one round.

A run is a stretch of words in which every word equals the one a period before it, for several periods. Any
run of period ``p`` covers a few multiples of ``p``, so looking at those places alone finds it: about
``n log n`` looks for a text of ``n`` words. Where the words at three such steps agree, the stretch is measured
by longest common extensions. These are answered from an index of few suffixes: those that start at a
difference cover, a choice of residues in which any two places of a text meet after a few words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import PLAIN, texts, windows, words

#: Every difference modulo COVER is one between two of these residues.
COVER, RESIDUES = 13, np.array([0, 1, 3, 9])
#: Places that are measured together.
TOGETHER = 1 << 18

_RESIDUE_OF = np.array([next(int(a) for a in RESIDUES if (a + d) % COVER in RESIDUES) for d in range(COVER)])


class Runs(NamedTuple):
    """Runs in ascending order of text, start and period; starts are word numbers in their text."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _dense_rank(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.int64)


class Extensions:
    """Longest common extensions of places in a sequence whose last letter, and any other border that must
    not be crossed, occurs once."""

    def __init__(self, letters: np.ndarray):
        self.letters = letters
        n = len(letters)
        blocks = -(-n // COVER) + 1
        # Sampled suffixes, residue by residue, so that the next block of a suffix is the next entry.
        place = (np.arange(blocks)[None, :] * COVER + RESIDUES[:, None]).ravel()
        padded = np.concatenate([letters, np.arange(3 * COVER, dtype=np.uint64)])
        rank = _dense_rank(windows(padded, COVER)[np.minimum(place, n + COVER)])
        self._entry = np.full(COVER, -1)
        self._entry[RESIDUES] = np.arange(len(RESIDUES)) * blocks
        # Sort them by doubling: ranks of 1, 2, 4, ... blocks.
        levels, step = [rank], 1
        while step < blocks and rank.max() + 1 < len(rank):
            later = np.zeros(len(rank), np.int64)
            later[:-step] = rank[step:] + 1
            later.reshape(len(RESIDUES), blocks)[:, -step:] = 0
            rank = _dense_rank(rank * (len(rank) + 1) + later)
            levels.append(rank)
            step *= 2
        order = np.argsort(rank, kind="stable")
        self._rank = np.empty(len(order), np.int64)
        self._rank[order] = np.arange(len(order))
        # Blocks that neighbours in that order share, then the least over 1, 2, 4, ... neighbours.
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int32)
        last = len(rank) - 1
        for k in range(len(levels) - 1, -1, -1):
            same = (levels[k][np.minimum(a, last)] == levels[k][np.minimum(b, last)]) & (a <= last) & (b <= last)
            for x in (shared, a, b):
                x[same] += 1 << k
        self._least = [shared]
        while 2 << (len(self._least) - 1) <= len(shared):
            half = 1 << (len(self._least) - 1)
            self._least.append(np.minimum(self._least[-1][:-half], self._least[-1][half:]))

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal letters from i and j on, up to ``most``."""
        out = np.zeros(len(i), np.int64)
        active = np.flatnonzero(most > 0)
        while len(active):
            at = out[active]
            active = active[self.letters[i[active] + at] == self.letters[j[active] + at]]
            out[active] += 1
            active = active[out[active] < most[active]]
        return out

    def of(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many letters from each i on equal those from j on; i < j."""
        gap = (_RESIDUE_OF[(j - i) % COVER] - i) % COVER
        out = self._compare(i, j, gap)
        on = np.flatnonzero(out == gap)
        x, y = i[on] + gap[on], j[on] + gap[on]
        inside = y < len(self.letters)
        on, x, y = on[inside], x[inside], y[inside]
        a, b = (self._rank[self._entry[z % COVER] + z // COVER] for z in (x, y))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        blocks = np.zeros(len(on), np.int64)
        for k in np.unique(level):
            own, row = level == k, self._least[k]
            blocks[own] = np.minimum(row[low[own]], row[high[own] - (1 << int(k))])
        equal = blocks * COVER
        out[on] += equal + self._compare(x + equal, y + equal, np.full(len(on), COVER))
        return out


def _grid(letters: np.ndarray, ends: np.ndarray, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, periods) where a run of ``repeats`` periods can be: multiples of the period at which the letter
    and the next ones a period apart are equal. ``ends[p]``: where texts long enough for period p end."""
    places, periods, found = [], [], 0
    for p in range(1, len(ends)):
        at = letters[: ends[p] : p]
        same = at[1:] == at[:-1]
        hits = same[: len(same) - repeats + 2].copy()
        for k in range(1, repeats - 1):
            hits &= same[k : len(same) - repeats + 2 + k]
        k = np.flatnonzero(hits)
        if len(k):
            places.append(k * p)
            periods.append(np.full(len(k), p))
            found += len(k)
        if places and found >= TOGETHER:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, found = [], [], 0
    if places:
        yield np.concatenate(places), np.concatenate(periods)


def _sequence(hashes: np.ndarray, first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of the chosen texts, a border of its own after each; and where each text begins."""
    n = first[chosen + 1] - first[chosen]
    begin = np.concatenate([[0], np.cumsum(n + 1)])
    out = np.arange(begin[-1], dtype=np.uint64)
    inside = np.ones(len(out), bool)
    inside[begin[1:] - 1] = False
    out[inside] = hashes[np.repeat(first[chosen] - begin[:-1] + np.arange(len(chosen)), n) + np.flatnonzero(inside) - np.repeat(np.arange(len(chosen)), n)]
    return out, begin


def find_runs(hashes: np.ndarray, first: np.ndarray, least: int = 6, repeats: int = 4) -> Runs:
    """Maximal stretches of at least ``least`` words and ``repeats`` of their smallest periods, in texts whose
    words are ``hashes[first[t]:first[t + 1]]``. ``repeats`` is 3 or more."""
    length = np.diff(first)
    chosen = np.argsort(-length, kind="stable")
    chosen = chosen[length[chosen] >= max(least, repeats)]
    empty = Runs(*[np.empty(0, np.int64)] * 4)
    if not len(chosen):
        return empty

    def prepared(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        letters, begin = _sequence(hashes, first, chosen)
        long_enough = np.searchsorted(-length[chosen], -repeats * np.arange(length[chosen[0]] // repeats + 1), "right")
        return letters, begin, begin[long_enough]

    # Most texts have no place to measure: they need no index.
    letters, begin, ends = prepared(chosen)
    busy = np.zeros(len(chosen), bool)
    for places, _ in _grid(letters, ends, repeats):
        busy[np.searchsorted(begin, places, "right") - 1] = True
    if not busy.any():
        return empty
    chosen = chosen[busy]
    letters, begin, ends = prepared(chosen)
    extensions, parts = Extensions(letters), []
    before = (-1, -1, -1)  # the last place of the batch before: period, place, extension
    for i, p in _grid(letters, ends, repeats):
        ahead = extensions.of(i, i + p)
        # A place that the one before reaches lies in the same run.
        was_p, was_i, was_ahead = (np.concatenate([[b], x[:-1]]) for b, x in zip(before, (p, i, ahead), strict=True))
        before = (int(p[-1]), int(i[-1]), int(ahead[-1]))
        new = ~((was_p == p) & (was_i == i - p) & (was_ahead >= p)) & (ahead > (repeats - 2) * p)
        i, p, ahead = i[new], p[new], ahead[new]
        # The run starts less than a period before: halve that stretch.
        low, start = np.maximum(i - p, -1), i.copy()
        while len(open_ := np.flatnonzero(start - low > 1)):
            middle = (start[open_] + low[open_]) // 2
            inside = extensions.of(middle, middle + p[open_]) >= i[open_] - middle
            start[open_[inside]] = middle[inside]
            low[open_[~inside]] = middle[~inside]
        total = ahead + p + i - start
        keep = total >= np.maximum(least, repeats * p)
        parts.append(np.column_stack([start, total, p])[keep])
    found = np.concatenate(parts)
    # A multiple of a run's period gives the same stretch.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    again = np.zeros(len(found), bool)
    again[1:] = (found[1:, :2] == found[:-1, :2]).all(1)
    start, total, period = found[~again].T
    own = np.searchsorted(begin, start, "right") - 1
    text, start = chosen[own], start - begin[own]
    order = np.lexsort((period, start, text))
    return Runs(text[order], start[order], total[order], period[order])


def _collapsed(text: bytes, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> bytes:
    """The words, joined by single spaces, without those that repeat a run's first period."""
    parts = text.split()
    if len(start):
        edge = np.zeros(len(parts) + 1, np.int64)
        np.add.at(edge, start + period, 1)
        np.add.at(edge, start + length, -1)
        parts = [parts[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
    return b" ".join(parts)


def collapse_runs(docs: DataFrame, least: int = 6, repeats: int = 4) -> DataFrame:
    """The rows of ``docs`` as ``row``, with ``runs`` (start, length and period of each, in words, by start and
    period), ``n_words`` and ``collapsed``, the text's words with every run cut to its first period.

    Runs are maximal and have ``repeats`` periods and ``least`` words or more. Null and empty texts have no
    words and collapse to an empty text; rows that repeat, or lack an id, are treated like any other.
    Memory follows the longest text.
    """
    kind = "array<struct<start: bigint, length: bigint, period: bigint>>"
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    fields = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def find(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for row, end, data, offsets in texts(batch.column(0)):
                found = words(data, offsets, PLAIN)
                runs = find_runs(found.hash, found.first, least, repeats)
                of_text = np.searchsorted(runs.text, np.arange(end - row + 1))
                raw = data.tobytes()
                collapsed = [
                    _collapsed(raw[offsets[t] : offsets[t + 1]], *(x[of_text[t] : of_text[t + 1]] for x in runs[1:])) for t in range(end - row)
                ]
                spans = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in runs[1:]], fields=list(fields))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(1).slice(row, end - row),
                        pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), spans),
                        pa.array(np.diff(found.first).astype(np.int64)),
                        pa.array(collapsed, pa.binary()).cast(pa.string()),
                    ],
                    ["row", "runs", "n_words", "collapsed"],
                )

    schema = docs.select(whole, F.lit(None).cast(kind).alias("runs"), F.lit(None).cast("long").alias("n_words"), F.lit(None).cast("string").alias("collapsed")).schema
    return docs.select(F.col("text").cast("string"), whole).mapInArrow(find, schema)


def run_digest(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, the one that repeats most often, and checksums of all runs and of
    the collapsed text. Of runs that repeat equally often the first counts."""
    most = """reduce(runs, CAST(NULL AS struct<start: bigint, length: bigint, period: bigint>), (best, r) ->
        CASE WHEN best IS NULL OR r.length * best.period > best.length * r.period THEN r ELSE best END)"""
    found = collapse_runs(docs).withColumn("most", F.expr(most))
    return found.select(
        "row.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length DIV most.period").alias("exponent_milli"),
        F.expr("sha2(array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), ''), 256)").alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
