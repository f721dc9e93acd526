import hashlib
import random

import numpy as np
import pytest

from ledgerlake.llm.repeats import remove_repeats, symbols


def brute_force(docs, window):
    docs = [(2**63 if d is None else d, (t or "").split(), d) for d, t, *_ in docs]
    first = {}
    for d, words, _ in docs:
        for i in range(len(words) - window + 1):
            w = tuple(words[i : i + window])
            first[w] = min(first.get(w, (d, i)), (d, i))
    out = []
    for d, words, own in docs:
        gone = {j for i in range(len(words) - window + 1) if first[tuple(words[i : i + window])] < (d, i) for j in range(i, i + window)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((-1 if own is None else own, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("vocabulary", [3, 500])
def test_removed_words_equal_a_brute_force_search(spark, vocabulary):
    rng = random.Random(vocabulary)
    draw = lambda n: rng.choices([f"é{i}" for i in range(vocabulary)], k=n)
    passages = [draw(n) for n in (20, 21, 25, 60)] + [["a"] * 45, ["a", "b"] * 15, ["a", "a", "b"] * 12]
    texts = [None, "", "short", " \n", " ".join(["a"] * 19)]
    for _ in range(150):
        parts = [rng.choice([draw(rng.randrange(30)), rng.choice(passages)]) for _ in range(rng.randrange(6))]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    docs = list(zip(rng.sample(range(1000), len(texts)), texts, ["x"] * len(texts), strict=True))
    docs += docs[10:20] + [(d + 1000, t, "copy") for d, t, _ in docs[20:50]] + [(docs[30][0], texts[40], "same id"), (docs[31][0], texts[41], "same id"), (None, texts[50], "no id")]
    got = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string, first string").repartition(3)).collect()
    want = brute_force(docs, 20)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got) == want
    assert sum(0 < w[2] < w[1] for w in want) > 40


def test_equal_passages_have_equal_symbols_inside():
    rng = np.random.default_rng(2)
    for _ in range(300):
        passage = rng.integers(1, 4, 12).astype(np.uint64)
        inside = []
        for _ in range(2):
            before, after = (rng.integers(1, 4, rng.integers(0, 9)).astype(np.uint64) for _ in range(2))
            names = symbols(np.concatenate([before, passage, after]), np.array([0]))
            inside.append(names[len(before) + 2 : len(before) + 9].tolist())
        assert inside[0] == inside[1]


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
