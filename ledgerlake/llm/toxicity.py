"""A toxicity classifier: boosted trees over a few dense measures of a text, with calibrated scores.

The measures count insults and how close they stand to words of address, capitals, punctuation and disguised
words. The insults aren't given: they are the words that labelled toxic texts use far more often than others.
Digits and signs that stand for letters are read as those letters, so that a disguised insult counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import written
from ledgerlake.llm.words import byte_values, texts, words

#: Labelled texts that are learned from at most: the fit is bounded, scoring is not.
FIT_TEXTS = 20_000
#: How surely a word must belong to toxic texts (twice the logarithm of the likelihood ratio), and in how many of them it must occur.
SURE, LEAST_TEXTS = 30.0, 4
#: Words of address this near to an insult, on either side, count with it.
NEAR = 5
TOXIC = 0.5

#: English, German, French and Spanish words for the person spoken to.
SECOND_PERSON = """you your yours yourself u ur du dich dir dein deine deinen deiner ihr euch euer sie tu te toi ton ta tes
    vous votre vos tú ti tus usted ustedes vosotros""".split()

_SPACES_AND_MARKS = bytes(b for b in range(128) if not chr(b).isalnum() and chr(b) not in "@$")
_UNDISGUISED = byte_values(_SPACES_AND_MARKS, lower=True)
for _sign, _letter in zip(b"013457@$", b"oieastas", strict=True):
    _UNDISGUISED[_sign] = _UNDISGUISED[_letter]

MEASURES = ["insults", "insult_density", "insult_weight", "near_address", "address_density", "capitals", "exclamations", "punctuation", "disguise", "length"]


class Lexicon(NamedTuple):
    """Hashes of words in ascending order, and how strongly each speaks for a toxic text."""

    hashes: np.ndarray
    weights: np.ndarray


class Classifier(NamedTuple):
    """Without ``trees``, when one class had too few examples, every text scores ``share``."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float


def _hashes_of(listed: list[str]) -> np.ndarray:
    data = [w.encode() for w in listed]
    offsets = np.cumsum([0] + [len(w) for w in data])
    return np.sort(words(np.frombuffer(b"".join(data), np.uint8), offsets, _UNDISGUISED).hash)


def _found(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in an ascending list, and where."""
    if not len(among):
        return np.zeros(len(values), bool), np.zeros(len(values), int)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return among[at] == values, at


def measure(data: np.ndarray, offsets: np.ndarray, lexicon: Lexicon, address: np.ndarray) -> np.ndarray:
    """A row of MEASURES for each text that lies in ``data`` between consecutive ``offsets``."""
    found = words(data, offsets, _UNDISGUISED)

    def count(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=float)])
        return sums[borders[1:]] - sums[borders[:-1]]

    insult, at = _found(found.hash, lexicon.hashes)
    weight = np.where(insult, lexicon.weights[at] if len(lexicon.weights) else 0.0, 0.0)
    you, _ = _found(found.hash, address)
    before = np.concatenate([[0], np.cumsum(you)])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first))
    place = np.arange(len(found.hash))
    low, high = np.maximum(place - NEAR, found.first[:-1][text]), np.minimum(place + NEAR + 1, found.first[1:][text])
    near = insult & (before[high] > before[low])

    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    letter = upper | lower | (data >= 128)
    mark = (data > 32) & (data < 127) & ~letter
    inner = np.zeros(len(data), bool)
    inner[1:-1] = mark[1:-1] & letter[:-2] & letter[2:] & (data[1:-1] != 39) & (data[1:-1] != 45)
    n, size = np.diff(found.first) + 1.0, np.diff(offsets) + 1.0
    hits = count(insult, found.first)
    return np.column_stack([
        np.log1p(hits), hits / n, np.log1p(count(weight, found.first)), np.log1p(count(near, found.first)), count(you, found.first) / n,
        count(upper, offsets) / (count(upper | lower, offsets) + 1), count((data == 33) | (data == 63), offsets) / size,
        count(mark, offsets) / size, count(inner, offsets) / n, np.log(n),
    ])


def _measured(docs: DataFrame, lexicon: Lexicon, kept: list[str]) -> DataFrame:
    """The ``kept`` columns of ``docs`` and ``measures``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    out = docs.select(*kept)

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address = _hashes_of(SECOND_PERSON)
        for batch in stream:
            for row, end, data, offsets in texts(batch.column(0)):
                values = measure(data, offsets, shared.value, address)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(end - row + 1) * len(MEASURES), pa.int32()), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([*(c.slice(row, end - row) for c in batch.columns[1:]), lists], [*kept, "measures"])

    return docs.select(F.col("text").cast("string"), *kept).mapInArrow(run, out.withColumn("measures", F.array(F.lit(0.0))).schema)


def learn_lexicon(examples: DataFrame) -> Lexicon:
    """Words of ``examples`` (text, toxic) that toxic texts use far more often than others."""

    def distinct(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            label = batch.column(1).to_numpy()
            for row, end, data, offsets in texts(batch.column(0)):
                found = words(data, offsets, _UNDISGUISED)
                for k in range(end - row):
                    own = np.unique(found.hash[found.first[k] : found.first[k + 1]]).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), label[row + k], np.int32))], ["word", "toxic"])

    totals = examples.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    toxic, clean = float(totals.toxic or 0), float(totals.n - (totals.toxic or 0))
    if not toxic or not clean:
        return Lexicon(np.empty(0, np.uint64), np.empty(0))
    used = examples.select("text", F.col("toxic").cast("int")).mapInArrow(distinct, "word long, toxic int")
    used = used.groupBy("word").agg(F.sum("toxic").cast("double").alias("t"), F.sum(1 - F.col("toxic")).cast("double").alias("c"))
    expected = (F.col("t") + F.col("c")) * toxic / (toxic + clean)
    surely = 2 * (F.col("t") * F.log(F.col("t") / expected) + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (F.col("t") + F.col("c") - expected))).otherwise(0))
    weight = F.log((F.col("t") + 0.5) * clean / ((F.col("c") + 0.5) * toxic))
    rows = used.filter((F.col("t") >= LEAST_TEXTS) & (F.col("t") > 2 * expected) & (surely >= SURE)).select("word", weight.alias("weight")).collect()
    hashes = np.array([r.word for r in rows], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Lexicon(hashes[order], np.array([r.weight for r in rows])[order])


def held_out(doc_id="doc_id"):
    """Documents whose labels are never learned from: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on up to FIT_TEXTS whole texts with a label in ``labels`` (doc_id, toxic), held-out ones left out.
    Labels other than 0 and 1 don't count. A quarter of the texts calibrates what the trees say."""
    chosen = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", F.col("toxic").cast("int")).distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "toxic").limit(FIT_TEXTS)
    examples = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    examples = written(examples, "toxicity-examples")
    lexicon = learn_lexicon(examples)
    examples = _measured(examples, lexicon, ["doc_id", "toxic"]).select(
        F.col("toxic").cast("double").alias("label"), array_to_vector("measures").alias("features"), (F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)) == 0).alias("calibrates")
    )
    # A few thousand short rows: more parts would only cost time.
    examples = written(examples.coalesce(4), "toxicity-measures").coalesce(4)
    counts = {(r.calibrates, r.label): r["count"] for r in examples.groupBy("calibrates", "label").count().collect()}
    share = (sum(n for (_, label), n in counts.items() if label) + 1) / (sum(counts.values()) + 2)
    if len(counts) < 4:
        return Classifier(lexicon, None, None, share)
    trees = GBTClassifier(maxIter=20, maxDepth=3, maxBins=64, stepSize=0.2, seed=1).fit(examples.filter("NOT calibrates"))
    said = trees.transform(examples.filter("calibrates")).select("label", vector_to_array("probability")[1].alias("said"))
    return Classifier(lexicon, trees, IsotonicRegression(featuresCol="said", predictionCol="calibrated").fit(said), share)


def score_documents(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """The rows of ``docs`` as ``row``, with ``score`` from 0 to 1, higher for texts that are likelier toxic, from
    the text alone. Null texts are scored as empty ones, repeated rows each on their own; no rows give none."""
    whole = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    if classifier.trees is None:
        return whole.select("row", F.lit(classifier.share).alias("score"))
    said = classifier.trees.transform(_measured(whole, classifier.lexicon, ["row"]).withColumn("features", array_to_vector("measures")))
    said = said.select("row", vector_to_array("probability")[1].alias("said"))
    return classifier.calibration.transform(said).select("row", F.col("calibrated").alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each of the ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = score_documents(docs, fit(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
