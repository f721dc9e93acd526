import numpy as np
import pytest

from ledgerlake.llm.toxicity import MEASURES, Lexicon, _hashes_of, document_toxicity, fit, held_out, measure, score_documents

#: Invented filler words and invented insults; no text here is real.
FILLER = [f"word{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(300)]
INSULTS = ["blorfhead", "snizzler", "grubkin"]


def made_up_examples(n, seed=5):
    rng = np.random.default_rng(seed)
    rows = []
    for k in range(n):
        words = list(rng.choice(FILLER, rng.integers(20, 200)))
        toxic = int(k % 6 == 0)
        for _ in range(toxic * 3):
            words.insert(int(rng.integers(0, len(words))), str(rng.choice(INSULTS)))
        rows.append((k, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def learned(spark):
    rows = made_up_examples(1500)
    docs = spark.createDataFrame([(k, t, "x") for k, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows] + [(None, 1), (3, None), (4, 7)], "doc_id long, toxic int")
    return docs, labels, fit(docs, labels)


def test_lexicon_holds_the_insults_alone(learned):
    assert learned[2].lexicon.hashes.tolist() == _hashes_of(INSULTS).tolist()


def test_held_out_accuracy(learned):
    docs, labels, classifier = learned
    scored = score_documents(docs, classifier).select("row.doc_id", "score").join(labels, "doc_id").filter(held_out()).collect()
    toxic, clean = ([r.score for r in scored if r.toxic == y] for y in (1, 0))
    assert len(toxic) > 30 and np.mean(np.array(toxic) >= 0.5) > 0.95 and np.mean(np.array(clean) >= 0.5) < 0.02


def test_odd_texts_get_scores(spark, learned):
    rows = [(1, None, "a"), (2, "", "a"), (2, "", "a"), (None, "You BL0RFHEAD, you sn1zzler and grubkin!", None), (5, "word " * 200_000, "b"), (6, "x" * 500_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = score_documents(docs, learned[2]).collect()
    assert sorted(r.row.doc_id or 0 for r in got) == [0, 1, 2, 2, 5, 6] and all(0 <= r.score <= 1 for r in got)
    assert [r.score >= 0.5 for r in got] == [r.row.doc_id is None for r in got]
    assert score_documents(docs.limit(0), learned[2]).count() == 0


def test_without_examples_every_text_scores_the_share(spark, tmp_path):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(9)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = document_toxicity(spark, str(tmp_path)).collect()
    assert len(got) == 9 and {r.score for r in got} == {0.5}


def test_measures():
    text = "Hey YOU gr@bkin! ok i*d*k".encode()
    lexicon = Lexicon(_hashes_of(["grabkin"]), np.array([2.0]))
    row = dict(zip(MEASURES, measure(np.frombuffer(text, np.uint8), np.array([0, len(text)]), lexicon, _hashes_of(["you"]))[0]))
    assert row["insults"] == row["near_address"] == np.log(2) and row["insult_weight"] == np.log(3)
    assert row["disguise"] == pytest.approx(3 / 8) and row["capitals"] == pytest.approx(4 / 18)
