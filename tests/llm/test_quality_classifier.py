import random

import pytest

from ledgerlake.llm.quality_classifier import fit_on_labels, held_out, keep_good, score_documents


def corpus(n=900):
    # Made up for the test: plain sentences are good, shouted or starred words are bad.
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("aeiourstln", k=rng.randint(2, 8)))
    docs, labels = [], []
    for i in range(n):
        words, bad = [word() for _ in range(rng.randint(30, 300))], i % 4 == 0
        docs.append((i, " ".join(w.upper() + "!!" if i % 8 else w + "***" for w in words) if bad else " ".join(words).capitalize() + "."))
        labels.append((i, int(not bad)))
    return docs, labels


def test_held_out_documents_are_told_apart(spark):
    docs, labels = corpus()
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = score_documents(d, fit_on_labels(d, spark.createDataFrame([*labels, (5, None), (None, 1), (7, 3)], "doc_id long, quality int")))
    rows = got.filter(held_out("row.doc_id")).selectExpr("row.doc_id", "score").collect()
    assert len(rows) > 100 and got.count() == len(docs)
    assert sum((r.score >= 0.3) == bool(dict(labels)[r.doc_id]) for r in rows) >= 0.97 * len(rows)


def test_odd_rows_and_columns(spark):
    docs, labels = corpus(300)
    rows = [(d, t, "a", "b") for d, t in docs] + [(400, None, "a", None), (401, "", None, "b"), (401, "", None, "b"), (None, "x" * 300_000, "a", "b")]
    d = spark.createDataFrame(rows, "doc_id long, text string, score string, row string")
    kept = keep_good(d, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert kept.columns == d.columns and kept.filter("doc_id % 4 > 0 AND doc_id < 300").count() >= 220
    assert keep_good(d.limit(0), spark.createDataFrame(labels, "doc_id long, quality int")).count() == 0


def test_without_both_labels_the_score_is_the_share(spark):
    d = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    model = fit_on_labels(d, spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int"))
    assert [r.score for r in score_documents(d, model).collect()] == pytest.approx([0.75, 0.75])
