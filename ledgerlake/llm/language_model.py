"""Scoring texts by a language model that mixes the predictions of several contexts.

Every word is a series of yes-or-no decisions: a Huffman code for frequent words, an escape and a class for
others. Hashed contexts (no word, the word before, the one before that, both) count these decisions over all
learned text, and a logistic mixer, gated by how much the contexts have seen, weighs their predictions. Within
its class a word counts by its share. New words are spelled out bit by bit in the same way, by contexts of up
to four letters; each distinct one is spelled once, however often it occurs.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import written
from ledgerlake.llm.words import LOWER, Words, batches, mix, sequence_keys, texts

#: Contexts, and slots (a power of two) for the bits that each predicts.
CONTEXTS, SLOTS = 5, 1 << 19
CHUNK = 1 << 12
#: Steps of the last correction for each gate.
STEPS = 24
#: Contexts of a word, and slots (as a power of two) for the decisions that each predicts.
WORD_CONTEXTS, WORD_BITS = 4, 21
WORD_CHUNK = 1 << 14
#: Levels of how much a context has seen; the word before and both words together choose the gate.
LEVELS = (0, 3, 30)
GATES = (len(LEVELS) + 1) ** 2
#: Words that are decided at a time.
STRETCH = 1 << 12
#: Decisions between two changes of the mixing weights.
STEP = 1 << 11
#: The upper half of a symmetric matrix of contexts, and where each cell of the whole one is in it.
ROW, COLUMN = np.triu_indices(WORD_CONTEXTS)
SQUARE = np.array([[int(np.flatnonzero((ROW == min(i, j)) & (COLUMN == max(i, j)))[0]) for j in range(WORD_CONTEXTS)] for i in range(WORD_CONTEXTS)])
#: Classes of words that have no code of their own, as a power of two.
CLASS_BITS = 8
#: Words that make up at least this part of the training text have a code of their own: at most so many.
FREQUENT = 1 << 14
#: Words that make up at least this part of it are looked up in a table that every task holds: at most so many.
LISTED = 1 << 18
#: Bytes of texts that a task gets at a time; Spark's own limit is high next to the tables that tasks hold.
BATCH_BYTES = 4 << 20
#: Bytes of texts that are cut into words at a time, next to those tables.
RUN_BYTES = 1 << 19
#: Words that are spelled at a time.
SPELLED = 2000
RATE = 0.02
END = np.int64(0x5DEECE66D)


def spell(spelled: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits of words as (slots of each context, bits, word of each). A word ends with a space; the end of
    a text is a line feed alone."""
    data = np.frombuffer(b"".join(w + b" " if w else b"\n" for w in spelled), np.uint8).astype(np.uint64)
    size = np.array([len(w) + 1 for w in spelled])
    word = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(data)) - np.repeat(np.cumsum(size) - size, size)
    context, before = [np.minimum(place, 15).astype(np.uint64)], np.zeros(len(data), np.uint64)
    for k in range(1, CONTEXTS):
        last = np.zeros(len(data), np.uint64)
        last[k:] = np.where(place[k:] >= k, data[:-k] if k < len(data) else data[:0], np.uint64(0))
        before = before << np.uint64(8) | last
        context.append(before.copy())
    slots = np.empty((CONTEXTS, 8, len(data)), np.int64)
    bits = np.empty((8, len(data)), bool)
    for j in range(8):
        node = (data | np.uint64(256)) >> np.uint64(8 - j)
        bits[j] = (data >> np.uint64(7 - j)) & np.uint64(1)
        for k, seen in enumerate(context):
            slots[k, j] = (mix((seen << np.uint64(12)) + node * np.uint64(8) + np.uint64(k)) & np.uint64(SLOTS - 1)).astype(np.int64)
    return slots.reshape(CONTEXTS, -1), bits.reshape(-1), np.tile(word, 8)


def _pack(data: bytes) -> bytes:
    return zstandard.compress(data, 1)


class Packed:
    """Tables of counts are mostly small numbers, so they travel and lie on disk packed. They are unpacked row by
    row, so that a task never holds a table twice."""

    def __getstate__(self) -> dict[str, tuple]:
        return {k: (v.dtype.str, v.shape, [_pack(row.tobytes()) for row in v]) for k, v in self.__dict__.items() if k != "tables"}

    def __setstate__(self, state: dict[str, tuple]) -> None:
        for name, (dtype, shape, rows) in state.items():
            table = np.empty(shape, dtype)
            for i, row in enumerate(rows):
                table[i] = np.frombuffer(zstandard.decompress(row), dtype).reshape(shape[1:])
            self.__dict__[name] = table


@dataclass
class Speller(Packed):
    """Counts of each context's bits (all, ones), mixing weights for each gate and the last correction."""

    seen: np.ndarray
    ones: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.full((CONTEXTS + 1, CONTEXTS), 0.4))
    refined: np.ndarray = field(default_factory=lambda: np.zeros((2, CONTEXTS + 1, STEPS)))

    def inputs(self, slots: np.ndarray, bits: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Each context's prediction as a logit, and the gate: how many contexts know the place. ``own``
        is 1 for words that were counted: their own share is taken out again."""
        if not own:
            logits, known = self.tables
            return _look_up(logits, slots), _look_up(known, slots).sum(0)
        seen = np.maximum(_look_up(self.seen, slots) - np.float32(own), 0)
        ones = np.maximum(_look_up(self.ones, slots) - np.float32(own) * bits.astype(np.float32), 0)
        return np.log((ones + np.float32(0.2)) / (np.maximum(seen - ones, 0) + np.float32(0.2))), (seen > 2).sum(0)

    @functools.cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        return np.log((self.ones + 0.2) / (np.maximum(self.seen - self.ones, 0) + 0.2)), self.seen > 2

    def mixed(self, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip((self.weights[gate].T * inputs).sum(0), -11.5, 11.5)

    def learn(self, spelled: list[bytes]) -> None:
        slots, bits, _ = spell(spelled)
        inputs, gate = self.inputs(slots, bits, 1)
        logit = self.mixed(inputs, gate)
        wrong = bits - 1 / (1 + np.exp(-logit))
        for k in range(CONTEXTS):
            change = np.bincount(gate, wrong * inputs[k], CONTEXTS + 1)
            self.weights[:, k] += RATE * change / np.maximum(np.bincount(gate, minlength=CONTEXTS + 1), 100)
        cell = gate * STEPS + _step(logit)
        for i, weight in enumerate((None, bits)):
            self.refined[i] += np.bincount(cell, weight, self.refined[i].size).reshape(self.refined[i].shape)

    def log_probabilities(self, spelled: list[bytes]) -> np.ndarray:
        """Natural logarithms of the words' probabilities as new words."""
        slots, bits, word = spell(spelled)
        inputs, gate = self.inputs(slots, bits, 0)
        logit = self.mixed(inputs, gate)
        p, (seen, ones) = 1 / (1 + np.exp(-logit)), self.refined[:, gate, _step(logit)]
        p = (p + (ones + 20 * p) / (seen + 20)) / 2
        return np.bincount(word, np.log(np.where(bits, p, 1 - p)), len(spelled))


def _look_up(tables: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Each context's slots in its own table."""
    return np.stack([table.take(slot, mode="clip") for table, slot in zip(tables, slots, strict=True)])


def _step(logit: np.ndarray) -> np.ndarray:
    return ((logit + 12) * (STEPS / 24)).astype(np.int64)


def _distinct_words(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, spelled, n): each word of a batch, the end of a text too, with its count in learned texts."""
    for rows, found in batches(stream, LOWER):
        learned = np.asarray(rows.column("learned").cast(pa.int8())).astype(np.int64)
        name, at, back = np.unique(found.hash, return_index=True, return_inverse=True)
        n = np.bincount(back, np.repeat(learned, np.diff(found.first)), len(name)).astype(np.int64)
        data = found.data.tobytes().lower()
        spelled = [data[a:b] for a, b in zip(found.start[at].tolist(), found.end[at].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(np.append(name.view(np.int64), END)), pa.array([*spelled, b""], pa.binary()), pa.array(np.append(n, learned.sum()))], ["word", "spelled", "n"])


def _word_lists(stream: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    for batch in stream:
        for at in range(0, batch.num_rows, SPELLED):
            yield batch.column("spelled").slice(at, SPELLED).to_pylist()


def _count_bits(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros((2, CONTEXTS * SLOTS), np.int64)
    offset = (np.arange(CONTEXTS) * SLOTS)[:, None]
    for spelled in _word_lists(stream):
        slots, bits, _ = spell(spelled)
        np.add.at(seen[0], (slots + offset).ravel(), 1)
        np.add.at(seen[1], (slots + offset)[:, bits].ravel(), 1)
    for chunk in range(0, seen.shape[1], CHUNK):
        counts = seen[:, chunk : chunk + CHUNK].astype(np.int32)
        if counts[0].any():
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), pa.array([_pack(counts.tobytes())], pa.binary())], ["chunk", "counts"])


def _add_counts(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(zstandard.decompress(x.as_py()), np.int32).astype(np.float32) for x in table.column("counts"))
    return pa.table({"chunk": table.column("chunk").slice(0, 1), "counts": pa.array([total.tobytes()], pa.binary())})


def _learn(stream: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    own, n = Speller(model.value.seen, model.value.ones), 0
    for spelled in _word_lists(stream):
        own.learn(spelled)
        n += len(spelled)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([own.weights.tobytes()], pa.binary()), pa.array([own.refined.tobytes()], pa.binary())], ["n", "weights", "refined"])


def train_speller(spelled: DataFrame) -> Speller:
    """Learn from a table of distinct words (``spelled``, binary). Tasks count and mix their own words;
    tables of fixed size are added up and averaged."""
    context = spelled.sparkSession.sparkContext
    counts = spelled.mapInArrow(_count_bits, "chunk long, counts binary").groupBy("chunk").applyInArrow(_add_counts, "chunk long, counts binary")
    table = np.zeros((2, CONTEXTS * SLOTS), np.float32)
    for r in counts.toLocalIterator():
        table[:, r.chunk : r.chunk + CHUNK] = np.frombuffer(r.counts, np.float32).reshape(2, -1)
    model = Speller(*table.reshape(2, CONTEXTS, SLOTS))
    shared = context.broadcast(model)
    parts = spelled.mapInArrow(functools.partial(_learn, model=shared), "n long, weights binary, refined binary").collect()
    shared.destroy()
    if parts:
        model.weights = sum(r.n * np.frombuffer(r.weights).reshape(model.weights.shape) for r in parts) / sum(r.n for r in parts)
        model.refined = sum(np.frombuffer(r.refined).reshape(model.refined.shape) for r in parts)
    return model


def _spelled_scores(stream: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in stream:
        scores = [model.value.log_probabilities(s) for s in _word_lists([batch])]
        yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["word", "n", "spelling"])


class Codes(NamedTuple):
    """Symbols are the words in ``name`` (sorted hashes), one for all others, and the classes of these. The
    decisions of symbol i are at ``first[i]:first[i + 1]`` in ``node`` (a hash) and ``bit``."""

    name: np.ndarray
    first: np.ndarray
    node: np.ndarray
    bit: np.ndarray


def word_codes(name: np.ndarray, count: np.ndarray, others: int) -> Codes:
    """A Huffman code for words by their counts and for ``others`` together; classes have equal lengths."""
    heap = [(n, i) for i, n in enumerate([*count.tolist(), max(others, 1)])]
    heapq.heapify(heap)
    above, inner = {}, len(heap)
    while len(heap) > 1:
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        above[left], above[right] = (inner, 0), (inner, 1)
        heapq.heappush(heap, (a + b, inner))
        inner += 1
    codes = []
    for symbol in range(len(name) + 1):
        codes.append([])
        while symbol in above:
            codes[-1].append(above[symbol])
            symbol = above[symbol][0]
    for c in range(1 << CLASS_BITS):
        codes.append([(inner + (1 << j | c >> (CLASS_BITS - j)), c >> (CLASS_BITS - 1 - j) & 1) for j in range(CLASS_BITS)])
    node, bit = np.array([x for code in codes for x in code], np.uint64).reshape(-1, 2).T
    return Codes(name, np.cumsum([0, *map(len, codes)]), mix(node + np.uint64(1)), bit.astype(np.int64))


def running_words(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts, each text with its end, and a hash of each of their contexts."""
    word = np.insert(found.hash.view(np.int64), found.first[1:], END).view(np.uint64)
    start = found.first[:-1] + np.arange(len(found.first) - 1)
    before = [word]
    for _ in range(2):
        last = np.roll(before[-1], 1)
        last[start] = 0
        before.append(last)
    _, one, two = before
    return word, np.stack([np.zeros_like(word), mix(one + np.uint64(1)), mix(two + np.uint64(2)), mix(mix(one + np.uint64(3)) + two)])


def decisions(codes: Codes, word: np.ndarray, context: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, int]]:
    """For each stretch of words: where it is, slots of each context, bits, the word in the stretch that each
    belongs to, and the number of decisions before those on classes."""
    others = len(codes.name)
    for a in range(0, len(word), STRETCH):
        own = word[a : a + STRETCH]
        symbol = np.searchsorted(codes.name, own.view(np.int64))
        known = np.append(codes.name, 0)[symbol] == own.view(np.int64)
        symbol[~known | (symbol == others)] = others
        rest = np.flatnonzero(symbol == others)
        symbol = np.append(symbol, others + 1 + (own[rest] >> np.uint64(64 - CLASS_BITS)).astype(np.int64))
        first = codes.first[symbol]
        count = codes.first[symbol + 1] - first
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
        of = np.repeat(np.append(np.arange(len(own)), rest), count)
        slots = _look_up(context[:, a : a + STRETCH], [of] * len(context))
        slots ^= codes.node[at]
        slots *= np.uint64(0x9E3779B97F4A7C15)
        slots >>= np.uint64(64 - WORD_BITS)
        yield slice(a, a + len(own)), slots.view(np.int64), codes.bit[at], of, int(count[: len(own)].sum())


@dataclass
class Predictor(Packed):
    """What scoring needs of a learned mixer, a third of its counts in size: each context's predictions as
    logits, how much the two contexts that choose the gate have seen, and the mixing weights."""

    logits: np.ndarray
    level: np.ndarray
    weights: np.ndarray

    def log_probabilities(self, slots: np.ndarray, bits: np.ndarray) -> np.ndarray:
        gate = _gate(_look_up(self.level, slots[[1, 3]]))
        logit = np.zeros(len(bits), np.float32)
        for logits, weight, slot in zip(self.logits, self.weights.T, slots, strict=True):
            logit += weight.take(gate, mode="clip") * logits.take(slot, mode="clip")
        np.clip(logit, -15, 15, out=logit)
        return -np.log1p(np.exp(np.where(bits, -logit, logit)))


@dataclass
class WordMixer(Packed):
    """Counts of each context's decisions (no, yes) and mixing weights for each gate."""

    counts: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.full((GATES, WORD_CONTEXTS), 0.3))

    def predictor(self) -> Predictor:
        parts = [_prediction(no[None], yes[None], (0,)) for no, yes in np.moveaxis(self.counts, 2, 1)]
        return Predictor(np.concatenate([logits.astype(np.float16) for logits, _ in parts]), np.concatenate([parts[1][1], parts[3][1]]), self.weights.astype(np.float32))

    def learn(self, slots: np.ndarray, bits: np.ndarray, curve: np.ndarray) -> None:
        """One Newton step for each gate after every ``STEP`` decisions; ``curve`` adds up the second derivatives.
        The decisions were counted: their own share is taken out again."""
        pairs = self.counts.view(np.int64)[..., 0]
        no, yes = np.moveaxis(_look_up(pairs, slots).view(np.float32).reshape(*slots.shape, 2), 2, 0)
        bits = bits.astype(np.float32)
        inputs, level = _prediction(np.maximum(no - (1 - bits), 0), np.maximum(yes - bits, 0), (1, 3))
        gate = _gate(level)
        # Decisions of one step and gate lie side by side.
        cell = np.arange(len(bits)) // STEP * GATES + gate
        order = np.argsort(cell.astype(np.min_scalar_type(len(bits) // STEP * GATES + GATES)), kind="stable")
        inputs, bits = inputs.take(order, axis=1), bits[order]
        size = np.bincount(cell, minlength=-(-len(bits) // STEP) * GATES).reshape(-1, GATES)
        products = inputs[ROW] * inputs[COLUMN]
        for step, own in enumerate(size):
            here, some = slice(step * STEP, (step + 1) * STEP), np.flatnonzero(own)
            start = (np.cumsum(own) - own)[some]
            x = inputs[:, here]
            logit = (np.repeat(self.weights.T.astype(np.float32), own, axis=1) * x).sum(0)
            p = 1 / (1 + np.exp(-np.clip(logit, -15, 15)))
            slope = np.add.reduceat(x * (bits[here] - p), start, axis=1)
            bend = np.add.reduceat(products[:, here] * (p * (1 - p)), start, axis=1)
            curve[some] += bend.T[:, SQUARE]
            self.weights[some] += np.linalg.solve(curve[some], slope.T[..., None])[..., 0]


def _prediction(no: np.ndarray, yes: np.ndarray, levels: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Logits of all contexts, and how much those in ``levels`` have seen."""
    seen = np.stack([no[k] + yes[k] for k in levels])
    return np.log((yes + np.float32(0.1)) / (no + np.float32(0.1))), sum((seen > n).astype(np.uint8) for n in LEVELS)


def _gate(level: np.ndarray) -> np.ndarray:
    return level[0].astype(np.int64) * (len(LEVELS) + 1) + level[1]


def _running_words(stream: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``running_words`` of long runs of texts, which are cut into words in short ones. They come in whole stretches, the
    last of each long run aside."""
    for batch in stream:
        for row, end, _, _ in texts(batch.column("text")):
            word, context = np.empty(0, np.uint64), np.empty((WORD_CONTEXTS, 0), np.uint64)
            for _, found in batches(iter([batch.slice(row, end - row)]), LOWER, most_bytes=RUN_BYTES):
                more = running_words(found)
                word, context = np.append(word, more[0]), np.append(context, more[1], axis=1)
                whole = len(word) // STRETCH * STRETCH
                yield word[:whole], context[:, :whole]
                word, context = word[whole:], context[:, whole:]
            yield word, context


def _count_decisions(stream: Iterator[pa.RecordBatch], codes) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * WORD_CONTEXTS << WORD_BITS, np.int32)
    offset = (np.arange(WORD_CONTEXTS) << WORD_BITS)[:, None]
    for word, context in _running_words(stream):
        for _, slots, bits, _, _ in decisions(codes.value, word, context):
            np.add.at(counts, ((slots + offset) * 2 + bits).ravel(), np.int32(1))
    for chunk in range(0, len(counts), WORD_CHUNK):
        own = counts[chunk : chunk + WORD_CHUNK]
        if own.any():
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), pa.array([_pack(own.tobytes())], pa.binary())], ["chunk", "counts"])


def _learn_mixing(stream: Iterator[pa.RecordBatch], codes, model) -> Iterator[pa.RecordBatch]:
    own, curve = WordMixer(model.value.counts), np.tile(10 * np.eye(WORD_CONTEXTS), (GATES, 1, 1))
    for word, context in _running_words(stream):
        for _, slots, bits, _, _ in decisions(codes.value, word, context):
            own.learn(slots, bits, curve)
    yield pa.RecordBatch.from_arrays([pa.array([curve.tobytes()], pa.binary()), pa.array([own.weights.tobytes()], pa.binary())], ["curve", "weights"])


def train_word_mixer(texts: DataFrame, codes) -> WordMixer:
    """Count the decisions of all ``texts``, then learn the mixing weights from all of them again. Each task has
    tables of fixed size, so there are no more tasks than cores."""
    context = texts.sparkSession.sparkContext
    texts = texts.select("text").coalesce(context.defaultParallelism)
    counted = texts.mapInArrow(functools.partial(_count_decisions, codes=codes), "chunk long, counts binary")
    counts = np.zeros(2 * WORD_CONTEXTS << WORD_BITS, np.float32)
    for r in counted.groupBy("chunk").applyInArrow(_add_counts, "chunk long, counts binary").toLocalIterator():
        counts[r.chunk : r.chunk + WORD_CHUNK] = np.frombuffer(r.counts, np.float32)
    model = WordMixer(counts.reshape(WORD_CONTEXTS, -1, 2))
    shared = context.broadcast(model)
    learn = functools.partial(_learn_mixing, codes=codes, model=shared)
    parts = [(np.frombuffer(r.curve).reshape(GATES, WORD_CONTEXTS, -1), np.frombuffer(r.weights).reshape(GATES, -1, 1)) for r in texts.mapInArrow(learn, "curve binary, weights binary").collect()]
    shared.destroy()
    if parts:
        model.weights = np.linalg.solve(sum(c for c, _ in parts), sum(c @ w for c, w in parts))[..., 0]
    return model


def _terms(stream: Iterator[pa.RecordBatch], codes, model, listed) -> Iterator[pa.RecordBatch]:
    """A row for each text with the sums over its listed words and all decisions but those on the classes of
    others (``times`` 0), and one for each other word of it with the decisions on its class. ``listed`` has
    sorted words, their base scores and their scores within their classes."""
    name, base, share = listed.value
    for rows, found in batches(stream, LOWER, most_bytes=RUN_BYTES):
        word, context = running_words(found)
        path, inner = np.zeros((2, len(word)))
        for where, slots, bits, of, split in decisions(codes.value, word, context):
            score = model.value.log_probabilities(slots, bits) / math.log(10)
            n = where.stop - where.start
            path[where], inner[where] = np.bincount(of[:split], score[:split], n), np.bincount(of[split:], score[split:], n)
        parts, keys = [], sequence_keys(found)
        for i, (a, b) in enumerate(zip(found.first[:-1], found.first[1:], strict=True)):
            own = slice(a + i, b + i + 1)
            tokens, back, times = np.unique(word[own].view(np.int64), return_inverse=True, return_counts=True)
            at = np.searchsorted(name, tokens).clip(max=max(len(name) - 1, 0))
            often = name[at] == tokens if len(name) else np.zeros(len(tokens), bool)
            n = times[often]
            rest = np.bincount(back, inner[own], len(tokens))
            sums = (b - a + 1, n.sum(), (base[at[often]] * n).sum(), path[own].sum() + rest[often].sum() + (share[at[often]] * n).sum())
            parts.append((i, keys[i], np.append(keys[i], tokens[~often]), np.append(0, times[~often]), np.append(0.0, rest[~often]), sums))
        count = [len(p[2]) for p in parts]
        first = np.cumsum(count) - count
        total = np.zeros((4, sum(count)))
        total[:, first] = np.array([p[5] for p in parts]).T
        total[3] += np.concatenate([p[4] for p in parts])
        arrays = [
            rows.column("doc_id").take(pa.array(np.repeat([p[0] for p in parts], count))),
            pa.array(np.repeat(np.array([p[1] for p in parts], np.int64), count)),
            pa.array(np.concatenate([p[2] for p in parts])),
            pa.array(np.concatenate([p[3] for p in parts])),
            *(pa.array(t.astype(np.int64)) for t in total[:2]),
            *map(pa.array, total[2:]),
        ]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "key", "word", "times", "n_tokens", "n_known", "base", "score"])


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs`` (doc_id, text).

    Texts for which ``learned`` holds train the model. Scores are log10 probabilities of the whole text:
    ``base_score`` by smoothed word counts alone, ``score`` by the model. Tokens are words (A-Z in lower
    case) and one end; null and empty texts have the end only. Learned texts score higher than others, as the
    model has counted them. Without any text to learn from, every word is spelled by an untrained model.
    """
    spark = docs.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learned, F.lit(False)).alias("learned"))
    words = docs.mapInArrow(_distinct_words, "word long, spelled binary, n long").groupBy("word").agg(F.first("spelled").alias("spelled"), F.sum("n").alias("n"))
    words = written(words, "words")
    total = words.agg(*[F.coalesce(F.sum(x), F.lit(0)) for x in (F.col("n"), (F.col("n") > 0).cast("long"), (F.col("n") == 1).cast("long"), (F.col("n") == 2).cast("long"))]).first()
    tokens, kinds, once, twice = total
    # Words seen once have no code, so that the model learns where rare words stand.
    coded = (F.col("n") > 1) & (F.col("n") * FREQUENT > tokens)
    word_base = F.log10((F.col("n") + 0.5) / (tokens + 0.5 * (kinds + 1))).alias("word_base")
    often = words.filter(coded).select("word", "n").orderBy("word").toPandas()
    others = tokens - int(often.n.sum())
    codes = spark.sparkContext.broadcast(word_codes(often.word.to_numpy(np.int64), often.n.to_numpy(np.int64), others))
    mixer = spark.sparkContext.broadcast(train_word_mixer(docs.filter("learned"), codes).predictor())

    speller = spark.sparkContext.broadcast(train_speller(words.filter("n > 0").select("spelled")))
    # Each known word without a code gives up a part of one occurrence for new words.
    discount = (once + 1) / (once + 2 * twice + 2)
    new = (discount * (kinds - len(often)) + 1) / (others + 1)
    spelled = words.filter("n = 0").mapInArrow(functools.partial(_spelled_scores, model=speller), "word long, n long, spelling double")
    spelled = spelled.select("word", "n", word_base, (math.log10(new) + F.col("spelling") / math.log(10)).alias("word_score"))
    known = words.filter("n > 0").withColumn("class", F.shiftrightunsigned("word", 64 - CLASS_BITS))
    shares = known.filter(~coded).groupBy("class").agg(F.sum(F.col("n") - discount).alias("all"))
    share = F.when(coded, 0.0).otherwise(F.log10((1 - new) * (F.col("n") - discount) / F.col("all")))
    known = known.join(F.broadcast(shares), "class", "left").select("word", "n", word_base, share.alias("word_score"))
    scored = written(spelled.unionByName(known), "scores")
    in_list = coded | (F.col("n") * LISTED > tokens)
    table = scored.filter(in_list).select("word", "word_base", "word_score").orderBy("word").toPandas()
    listed = spark.sparkContext.broadcast((table.word.to_numpy(np.int64), table.word_base.to_numpy(float), table.word_score.to_numpy(float)))
    terms = docs.select("doc_id", "text").mapInArrow(
        functools.partial(_terms, codes=codes, model=mixer, listed=listed), "doc_id long, key long, word long, times long, n_tokens long, n_known long, base double, score double"
    )
    whole = F.col("times") == 0
    sums = (
        terms.join(scored.filter(~in_list), "word", "left")
        .groupBy("doc_id", "key")
        .agg(
            F.sum(whole.cast("long")).alias("rows"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.when(whole, F.col("n_known")).when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.when(whole, F.col("base")).otherwise(F.col("times") * F.col("word_base"))).alias("base"),
            # The class of a new word says nothing: it is spelled.
            F.sum(F.when(whole, F.col("score")).otherwise(F.when(F.col("n") > 0, F.col("score")).otherwise(0.0) + F.col("times") * F.col("word_score"))).alias("score"),
        )
    )
    # Rows that repeat id and text were added up together.
    return sums.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id",
        F.expr("n_tokens DIV rows").alias("n_tokens"),
        F.expr("n_known DIV rows").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("rows")).alias("base_score"),
        (F.col("score") / F.col("rows")).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of all ``documents`` by a model that learns from four fifths of them."""
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = score_texts(spark.read.parquet(f"{root}/documents.parquet"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
