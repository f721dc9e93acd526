"""A quality classifier that compares how well a text compresses with good and with bad examples.

Zstandard dictionaries are cut from labelled good and bad texts. A text that resembles the bad examples
compresses better with their dictionary than with the other one. This is measured on the text itself and on
its shape (every letter, capital and digit replaced by one sign), which shows layout and noise apart from
the words. A small logistic regression turns the normalised size differences into a score.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.scratch import written

#: Labelled texts of each class that are used at most: the fit is bounded, scoring is not.
FIT_TEXTS = 3000
#: A dictionary's bytes, shared by its examples, the least and the most that one adds, and the places these are taken from.
DICTIONARY_BYTES, EXAMPLE_BYTES, PLACES = 1 << 18, (256, 1500), 4
#: Texts are compressed in pieces, so that the dictionary matters all the way through.
PIECE_BYTES, LEVEL = 2000, 3
KEEP = 0.3

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a") : ord("z") + 1] = _SHAPE[128:] = ord("a")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")


def views(text: str | None) -> tuple[bytes, bytes]:
    data = (text or "").encode()
    return data, _SHAPE[np.frombuffer(data, np.uint8)].tobytes()


@dataclass
class Classifier:
    """``dictionaries`` holds (bad, good) for each view; ``weights`` is empty if one class had no examples."""

    dictionaries: list[tuple[bytes, bytes]]
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    share: float

    def compressors(self) -> list:
        import zstandard

        def ready(raw: bytes):
            dictionary = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False)

        return [[ready(raw) for raw in pair] for pair in self.dictionaries]

    def score(self, features: np.ndarray) -> np.ndarray:
        if not len(self.weights):
            return np.full(len(features), self.share)
        return 1 / (1 + np.exp(-np.clip(_terms((features - self.mean) / self.spread) @ self.weights, -30, 30)))


def measure(text: str | None, compressors: list) -> list[float]:
    """For each view the normalised difference of the two compressed sizes and the larger of them against
    the length (as a logarithm); at last the length. The larger size is that by the other class's examples,
    which a text doesn't escape by being an example itself."""
    out, data = [], b""
    for data, pair in zip(views(text), compressors, strict=True):
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        bad, good = (sum(len(c.compress(p)) for p in pieces) for c in pair)
        out += [(bad - good) / max(1, bad + good), np.log((max(bad, good) + 20) / (len(data) + 20))]
    return [*out, np.log(len(data) + 20)]


def _terms(x: np.ndarray) -> np.ndarray:
    """Straight and clipped, so that texts unlike any example get no wild score."""
    return np.column_stack([np.ones(len(x)), np.clip(x, -2.5, 2.5)])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curve, x.T @ (y - p) - ridge * weights)
    return weights


def _excerpt(data: bytes, size: int) -> bytes:
    """Pieces from all over a text, ``size`` bytes together."""
    width = size // PLACES
    return data if len(data) <= size else b"".join(data[i : i + width] for i in ((len(data) - width) * k // (PLACES - 1) for k in range(PLACES)))


def _excerpts(stream: Iterator[pa.RecordBatch], sizes: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in stream:
        labels = batch.column("label").to_pylist()
        parts = [[_excerpt(view, sizes[y]) for view in views(t.as_py())] for t, y in zip(batch.column("text"), labels, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array([p[0] for p in parts], pa.binary()), pa.array([p[1] for p in parts], pa.binary())], ["doc_id", "label", "text", "shape"])


def fit(examples: DataFrame) -> Classifier:
    """Fit on (doc_id, text, label 0 or 1, learns), whole texts: those that ``learns`` marks fill the dictionaries,
    the rest calibrate the score. Texts are read by tasks; short excerpts and measures come to the driver."""
    learns = F.col("learns")
    counts = {(r.label, r.learns): r["count"] for r in examples.groupBy("label", "learns").count().collect()}
    share = (sum(n for (y, _), n in counts.items() if y) + 1) / (sum(counts.values()) + 2)
    none = Classifier([(b"", b"")] * 2, np.zeros(5), np.ones(5), np.empty(0), float(share))
    if len(counts) < 4:
        return none
    least, most = EXAMPLE_BYTES
    sizes = [min(most, max(least, DICTIONARY_BYTES // counts[y, True])) for y in (0, 1)]
    rows = examples.filter(learns).mapInArrow(functools.partial(_excerpts, sizes=sizes), "doc_id long, label int, text binary, shape binary").collect()
    rows.sort()
    dictionaries = [tuple(b"".join(r[view] for r in rows if r.label == y).ljust(8) for y in (0, 1)) for view in ("text", "shape")]
    out = Classifier(dictionaries, none.mean, none.spread, none.weights, none.share)
    measured = sorted(_measured(examples.filter(~learns), out).select("row.doc_id", "row.label", "measures").collect())
    features, y = np.array([r.measures for r in measured]), np.array([r.label for r in measured])
    out.mean, out.spread = features.mean(0), features.std(0) + 1e-6
    terms = _terms((features - out.mean) / out.spread)
    out.weights = _logistic(terms, y)
    # Likeness to good examples may not count against a text: few examples can suggest that by chance.
    against = [i for i in (1, 3) if out.weights[i] < 0]
    if against:
        terms[:, against] = 0
        out.weights = _logistic(terms, y)
    return out


def held_out(doc_id="doc_id"):
    """Documents whose labels are never learned from: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on up to FIT_TEXTS documents of each label in ``labels`` (doc_id, quality), held-out ones left
    out. Labels other than 0 and 1 don't count."""
    examples = []
    for label in (0, 1):
        chosen = labels.filter((F.col("quality") == label) & F.col("doc_id").isNotNull() & ~held_out()).select(F.col("doc_id").cast("long")).distinct()
        chosen = chosen.orderBy(F.xxhash64("doc_id")).limit(FIT_TEXTS)
        found = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
        # Of rows that repeat an id one is an example.
        examples.append(found.groupBy("doc_id").agg(F.min("text").alias("text")).withColumn("label", F.lit(label)))
    # Every other example of a label, in a fixed order.
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id")))
    return fit(written(examples[0].unionByName(examples[1]).withColumn("learns", place % 2 == 1), "quality-examples"))


def _measured(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """The rows of ``docs`` as ``row``, with their ``measures``."""
    model = docs.sparkSession.sparkContext.broadcast(classifier)

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.value.compressors()
        for batch in stream:
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([measure(t.as_py(), compressors) for t in batch.column(0)], pa.list_(pa.float64()))], ["row", "measures"])

    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return docs.select(F.col("text").cast("string"), whole).mapInArrow(run, docs.select(whole).schema.add("measures", T.ArrayType(T.DoubleType())))


def score_documents(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` (any columns) with ``score`` from 0 to 1, higher for better texts, from the text alone.
    Null and empty texts are scored like any other."""
    model = docs.sparkSession.sparkContext.broadcast(classifier)

    def score(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.value.compressors()
        for batch in stream:
            features = np.array([measure(t.as_py(), compressors) for t in batch.column(0)]).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(model.value.score(features))], ["row", "score"])

    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    scored = docs.select(F.col("text").cast("string"), whole).mapInArrow(score, docs.select(whole).schema.add("score", "double"))
    return scored


def keep_good(docs: DataFrame, labels: DataFrame, at_least: float = KEEP) -> DataFrame:
    """The rows of ``docs`` that score ``at_least``, by a classifier fitted on ``labels``."""
    return score_documents(docs, fit_on_labels(docs, labels)).filter(F.col("score") >= at_least).select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each of the ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    classifier = fit_on_labels(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_documents(docs, classifier).select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= KEEP).cast("int").alias("predicted"))
