import hashlib

import numpy as np
import pytest

from ledgerlake.llm.periodic_runs import Extensions, collapse_runs, find_runs, run_digest


def brute_runs(words, least=6, repeats=4):
    """Every stretch that keeps a period and can't grow, by its smallest period."""
    found = {}
    for p in range(1, len(words) // repeats + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(least, repeats * p) and j > i:
                found.setdefault((i, j - i + p), p)
            i = max(j, i) + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def brute_collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_words(rng):
    """Invented words: a text with some stretches that repeat."""
    words = []
    for _ in range(rng.integers(0, 7)):
        piece = [f"w{x}" for x in rng.integers(0, rng.choice([1, 2, 3, 50]) + 1, rng.integers(1, 12))]
        words += piece * int(rng.integers(1, 9)) + piece[: rng.integers(0, len(piece) + 1)]
    return words


def test_extensions_equal_comparison():
    rng = np.random.default_rng(3)
    for n in (2, 5, 14, 40, 200):
        letters = rng.integers(0, 2, n).astype(np.uint64)
        letters[-1] = 99
        i, j = np.triu_indices(n, 1)
        want = [next(k for k in range(n) if letters[a + k] != letters[b + k]) for a, b in zip(i, j)]
        assert Extensions(letters).of(i, j).tolist() == want


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_brute_force(seed):
    rng = np.random.default_rng(seed)
    texts = [made_up_words(rng) for _ in range(12)]
    hashes = np.array([int(w[1:]) * 7919 + 10**6 for t in texts for w in t], np.uint64)
    first = np.cumsum([0] + [len(t) for t in texts])
    runs = find_runs(hashes, first)
    for k, t in enumerate(texts):
        own = runs.text == k
        assert sorted(zip(runs.start[own], runs.length[own], runs.period[own])) == brute_runs(t)


def test_collapsed_texts_and_odd_rows(spark):
    rng = np.random.default_rng(7)
    long = [f"w{x}" for x in rng.integers(0, 5000, 30_000)] + ["a", "b", "c"] * 2000 + ["end"]
    texts = {1: None, 2: "", 3: " \n\t ", 4: "no no no no no no yes", 5: "x" * 300_000, 6: " ".join(long), 7: "a  b\na b\ta b a b a"}
    texts |= {k: " ".join(made_up_words(rng)) for k in range(10, 40)}
    rows = [(k, t, "en", k) for k, t in texts.items()] + [(None, "z z z z z z", None, None), (4, texts[4], "en", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed int")
    found = collapse_runs(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        words = (r.row.text or "").split()
        want = brute_runs(words) if len(words) < 20_000 else [(30_000, 6000, 3)]
        assert [tuple(x) for x in r.runs] == want and r.n_words == len(words)
        assert r.collapsed == brute_collapsed(words, want)
    digest = {r.doc_id: r for r in run_digest(docs).collect()}
    assert digest[4][1:6] == (1, 0, 6, 1, 6000)
    assert digest[4].runs_sha256 == hashlib.sha256(b"0,6,1\n").hexdigest()
    assert digest[1][1:6] == (0, None, None, None, None) and digest[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_digest(docs.limit(0)).count() == 0
