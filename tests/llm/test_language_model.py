import itertools
import math
import pickle
import random
import re
import tracemalloc
from types import SimpleNamespace
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import language_model
from ledgerlake.llm.language_model import CONTEXTS, SLOTS, WORD_BITS, WORD_CONTEXTS, Speller, WordMixer, decisions, score_texts, word_codes


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_base_scores_are_exact_and_the_model_predicts_better(spark):
    rng = random.Random(6)
    syllables = ["an", "be", "ço", "du", "el", "fi"]
    word = lambda: "".join(rng.choices(syllables, k=rng.choice([1, 2, 4])))
    docs = [(i, " ".join(rng.choice(["The", "of", word(), word()]) for _ in range(rng.randrange(60))), 1) for i in range(400)]
    docs += [(400, None, 1), (401, "", 1), (7, docs[7][1], 1), (8, "other text", 2), (None, "no id", 3)]
    got = score_texts(spark.createDataFrame(docs, "doc_id long, text string, n int").repartition(3), F.col("doc_id") % 5 != 1).collect()
    count = Counter(t for d, text, _ in docs if d is not None and d % 5 != 1 for t in tokens(text))
    n, v = sum(count.values()), len(count)
    want = sorted((-1 if d is None else d, len(t), sum(count[x] > 0 for x in t), n, sum(math.log10((count[x] + 0.5) / (n + 0.5 * (v + 1))) for x in t)) for d, t in ((d, tokens(x)) for d, x, _ in docs))
    rows = sorted(got, key=lambda r: (-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known))
    assert [(-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [w[:4] for w in want]
    assert [r.base_score for r in rows] == pytest.approx([w[4] for w in want])
    # Unlike the base score, the model spells new words; it needs less than half of a byte for each.
    letters = {(-1 if d is None else d, len(t)): sum(len(x.encode()) for x in t if x and not count[x]) for d, t in ((d, tokens(x)) for d, x, _ in docs)}
    new = [(r, letters[r.doc_id or -1, r.n_tokens]) for r in rows if r.n_known < r.n_tokens and (r.doc_id or 0) % 5 == 1]
    assert len(new) > 20 and all(r.score < 0 for r in rows)
    assert sum(r.score for r, _ in new) > sum(r.base_score - n * math.log10(256) / 2 for r, n in new)
    assert sum(r.score for r in rows if r.n_known == r.n_tokens) > 1.01 * sum(r.base_score for r in rows if r.n_known == r.n_tokens)


def test_order_of_words_counts(spark):
    rng = random.Random(3)
    phrases = ["the red fox runs home", "a small bird sings at dawn", "we count every word twice", "rain falls on the old roof"]
    docs = [(i, " ".join(rng.choices(phrases, k=20))) for i in range(200)]
    fluent = " ".join(phrases * 3)
    shuffled = fluent.split()
    rng.shuffle(shuffled)
    docs += [(1000, fluent), (1001, " ".join(shuffled))]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") < 1000).collect()}
    assert got[1000].base_score == pytest.approx(got[1001].base_score)
    assert got[1000].score > got[1001].score / 2 and got[1000].score > got[1000].base_score / 2


def test_words_have_probabilities_that_add_up_to_one():
    rng = np.random.default_rng(1)
    name = np.sort(rng.integers(-(2**62), 2**62, 50))
    codes = word_codes(name, rng.integers(1, 90, 50), 7)
    mixer = WordMixer(rng.integers(0, 9, (WORD_CONTEXTS, 1 << WORD_BITS, 2)).astype(np.float32))
    context = np.tile(np.array([[0], [5], [6], [7]], np.uint64), (1, 51))
    _, slots, bits, of, split = next(decisions(codes, np.append(name, 1).view(np.uint64), context))
    p = np.exp(np.bincount(of[:split], mixer.predictor().log_probabilities(slots, bits)[:split]))
    assert p.sum() == pytest.approx(1, abs=1e-5)


def test_spelling_is_a_probability():
    model = Speller(*np.zeros((2, CONTEXTS, SLOTS), np.float32))
    model.learn([b"aa", b"ab"] * 50)
    letters = [bytes([b]) for b in range(256)]
    first = np.exp(model.log_probabilities([a + b"" for a in letters])).sum()
    assert 0 < first < 1
    short = [b"", *letters, *(a + b for a, b in itertools.product(letters[97:123], repeat=2))]
    assert np.exp(model.log_probabilities(short)).sum() < 1


def test_nothing_to_learn_from_or_to_score(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert all(r.score < 0 and r.train_tokens == 0 and r.n_known == 0 for r in score_texts(docs, F.lit(False)).collect())
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_mixing_weights_are_learned_from_every_text(spark, monkeypatch):
    learned, real = spark.sparkContext.accumulator(0), language_model._learn_mixing

    def counting(stream, codes, model):
        def counted():
            for batch in stream:
                learned.add(batch.num_rows)
                yield batch

        return real(counted(), codes, model)

    monkeypatch.setattr(language_model, "_learn_mixing", counting)
    texts = spark.range(1500).selectExpr("id AS doc_id", "repeat(concat('word', id % 7, ' follows '), 1000) AS text")
    name = np.array([1], np.int64)
    codes = spark.sparkContext.broadcast(language_model.word_codes(name, np.array([5]), 3))
    language_model.train_word_mixer(texts, codes)
    assert learned.value == 1500


def test_unpacking_a_table_takes_little_more_than_the_table():
    counts = np.random.default_rng(2).integers(0, 3, (WORD_CONTEXTS, 1 << WORD_BITS, 2)).astype(np.float32)
    packed = pickle.dumps(WordMixer(counts), 5)
    tracemalloc.start()
    found = pickle.loads(packed)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(found.counts, counts) and np.array_equal(found.weights, WordMixer(counts).weights)
    assert most < 1.5 * counts.nbytes + len(packed)


def test_a_task_needs_little_more_memory_than_its_table():
    rng = random.Random(5)
    texts = pa.RecordBatch.from_arrays([pa.array([" ".join(rng.choices(["the", "of", "a", "word"], k=1000)) for _ in range(1200)])], ["text"])
    codes = SimpleNamespace(value=word_codes(np.array([1, 2]), np.array([5, 6]), 3))
    tracemalloc.start()
    chunks = sum(1 for _ in language_model._count_decisions(iter([texts]), codes))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert chunks and most < (2 * WORD_CONTEXTS << WORD_BITS) * 4 + (60 << 20)
