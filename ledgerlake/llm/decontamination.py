"""Benchmark decontamination with a suffix automaton of the test items.

The automaton accepts every run of words of any item. Training words stream through it; at each word it
knows the longest run ending there that some item contains, so all matches are found in one pass however
long they are. Words that occur in no item can't be part of a match, and only stretches of item words as
long as the shortest window are followed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.words import ALPHANUMERIC, Words, batches, texts, words

#: Words in a row that count as a copy; a shorter item must occur whole.
WINDOW = 10


class SuffixAutomaton:
    """A generalised suffix automaton of word sequences, with the items of each window."""

    def __init__(self, items: list[tuple[int, list[int]]], window: int = WINDOW) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        ends: list[tuple[int, int, int]] = []
        for item, sequence in items:
            state = 0
            for position, word in enumerate(sequence):
                state = self._extend(state, word)
                if position + 1 >= window or position + 1 == len(sequence):
                    ends.append((state, min(window, len(sequence)), item))
        #: For each state, the windows that are suffixes of its runs: (length, items).
        self.windows: list[dict[int, set[int]]] = [{} for _ in self.next]
        for state, n, item in ends:
            while self.link[state] >= 0 and self.length[self.link[state]] >= n:
                state = self.link[state]
            self.windows[state].setdefault(n, set()).add(item)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            inherited = self.windows[self.link[state]]
            if inherited:
                self.windows[state] = inherited | self.windows[state]
        self.words = np.unique(np.array([w for _, s in items for w in s], np.uint64))
        self.shortest = min((n for _, n, _ in ends), default=window)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._state(self.length[last] + 1, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return state

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter runs of a state that came by other ways a state of their own."""
        state = self._state(self.length[last] + 1, dict(self.next[known]))
        self.link[state], self.link[known] = self.link[known], state
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def matches(self, sequence: list[int]) -> Iterator[tuple[int, int, set[int]]]:
        """(end, length, items) of every window that ends at a word of the sequence."""
        state = matched = 0
        for end, word in enumerate(sequence, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            for n, items in self.windows[state].items():
                if n <= matched:
                    yield end, n, items


class Hits(NamedTuple):
    """Hit words of a run of texts (a mark for each word) and the matched items of each text that has any."""

    hit: np.ndarray
    items: dict[int, set[int]]


def find_hits(found: Words, automaton: SuffixAutomaton) -> Hits:
    n = len(found.hash)
    change = np.zeros(n + 1, np.int64)
    items: dict[int, set[int]] = {}
    if n and len(automaton.words):
        at = np.searchsorted(automaton.words, found.hash).clip(max=len(automaton.words) - 1)
        known = np.concatenate([[False], automaton.words[at] == found.hash, [False]])
        start, end = np.flatnonzero(known[1:] & ~known[:-1]), np.flatnonzero(known[:-1] & ~known[1:])
        # A stretch ends where its text does.
        inner = found.first[1:-1][(found.first[1:-1] > 0) & (found.first[1:-1] < n)]
        inner = np.unique(inner[known[inner] & known[inner + 1]])
        start, end = np.sort(np.append(start, inner)), np.sort(np.append(end, inner))
        long = end - start >= automaton.shortest
        for a, b in zip(start[long].tolist(), end[long].tolist(), strict=True):
            for stop, length, matched in automaton.matches(found.hash[a:b].tolist()):
                change[a + stop - length] += 1
                change[a + stop] -= 1
                items.setdefault(int(np.searchsorted(found.first, a, "right")) - 1, set()).update(matched)
    return Hits(np.cumsum(change[:-1]) > 0, items)


def build_automaton(benchmark: DataFrame, window: int = WINDOW) -> SuffixAutomaton:
    """The automaton of (item_id, text). A benchmark is a bounded set of test items: it comes to the
    driver and goes to every task. Items without words match nothing."""
    rows = benchmark.select("item_id", "text").filter("text IS NOT NULL").toArrow().combine_chunks()
    items = []
    if rows.num_rows:
        ids = rows.column("item_id").to_pylist()
        for row, _, data, offsets in texts(rows.column("text").combine_chunks()):
            found = words(data, offsets, ALPHANUMERIC)
            items += [(ids[row + i], found.hash[a:b].tolist()) for i, (a, b) in enumerate(zip(found.first[:-1], found.first[1:], strict=True))]
    return SuffixAutomaton([x for x in items if x[1]], window)


def _report(stream: Iterator[pa.RecordBatch], automaton, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    for rows, found in batches(stream, ALPHANUMERIC):
        hits = find_hits(found, automaton.value)
        n_hit = np.diff(np.append(0, np.cumsum(hits.hit))[found.first])
        matched = [sorted(x for x in hits.items.get(i, ()) if x is not None) for i in range(rows.num_rows)]
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(found.first)), pa.array(n_hit), pa.array(matched, pa.list_(kind))], ["doc_id", "n_words", "n_hit", "items"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_hit, items) of every row: how many words lie in copies of ``window`` item words
    (or of a whole shorter item), and the ids of the items they come from, as texts if the benchmark has such.
    Null and empty texts have no words, repeated rows each have a row, no rows give none. Items without an id
    count for the words alone."""
    automaton, named = docs.sparkSession.sparkContext.broadcast(build_automaton(benchmark, window)), dict(benchmark.dtypes)["item_id"] == "string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(functools.partial(_report, automaton=automaton, kind=pa.string() if named else pa.int64()), f"doc_id long, n_words long, n_hit long, items array<{'string' if named else 'long'}>")


def _cut(stream: Iterator[pa.RecordBatch], automaton, most_hit: float) -> Iterator[pa.RecordBatch]:
    for rows, found in batches(stream, ALPHANUMERIC):
        hits = find_hits(found, automaton.value)
        n_hit = np.diff(np.append(0, np.cumsum(hits.hit))[found.first])
        column = rows.column("text").to_pylist()
        for i in np.flatnonzero(n_hit).tolist():
            a, b = int(found.first[i]), int(found.first[i + 1])
            if n_hit[i] > most_hit * (b - a):
                continue
            text, offset = column[i].encode(), int(found.start[a]) - _first_word(column[i].encode())
            edge = np.diff(np.concatenate([[0], hits.hit[a:b].astype(np.int8), [0]]))
            kept, at = [], 0
            for s, e in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True):
                kept.append(text[at : int(found.start[a + s]) - offset])
                at = int(found.end[a + e - 1]) - offset
            column[i] = b"".join([*kept, text[at:]]).decode()
        keep = pa.array(n_hit <= most_hit * np.diff(found.first))
        yield rows.set_column(rows.schema.get_field_index("text"), "text", pa.array(column, pa.string())).filter(keep)


def _first_word(text: bytes) -> int:
    return int(np.flatnonzero(ALPHANUMERIC[np.frombuffer(text, np.uint8)])[0])


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_hit: float = 0.5) -> DataFrame:
    """``docs`` without copied spans; documents with more than ``most_hit`` of their words in copies go.

    ``n_chars``, where there is one, is counted anew for texts that changed. Other columns stay.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(build_automaton(benchmark, window))
    out = docs.withColumn("text", F.col("text").cast("string")).mapInArrow(functools.partial(_cut, automaton=automaton, most_hit=most_hit), docs.schema)
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each of the ``documents`` that copy ``benchmark`` items, and a digest of the items' ids."""
    found = find_contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
