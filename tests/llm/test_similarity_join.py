import random
import re

import numpy as np
import pytest

from ledgerlake.llm import similarity_join as S
from ledgerlake.llm.components import components


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(docs, size, percent):
    sets = [shingles(t, size) for _, t, *_ in docs]
    label = [d for d, *_ in docs]
    changed = True
    links = [(i, j) for i in range(len(docs)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            if label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return sorted((d[0], len(s), c) for d, s, c in zip(docs, sets, label, strict=True)), len(links)


def corpus(rng):
    phrase = " ".join(rng.choices([f"p{i}" for i in range(50)], k=40))
    docs = []
    for family in range(25):
        words = rng.choices([f"w{i}" for i in range(400)] + ["the", "of"] * 40, k=rng.choice([1, 2, 3, 9, 12, 40, 200]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(rng.randrange(6) * len(words) // 60 + rng.randrange(2)):
                copy[rng.randrange(len(copy))] = rng.choice(["x", "y", "THE"])
            docs.append(" ".join(copy) + (" " + phrase if family % 5 == 0 else ""))
    docs += [None, "", " \n", "a", "A", "a b", "a  B"]
    ids = rng.sample(range(10_000), len(docs))
    return list(zip(ids, docs, ["x"] * len(docs), strict=True))


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 512), (5, 80, 6), (2, 60, 20)])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(S, "BLOCK_SETS", block)
    docs = corpus(random.Random(size))
    want, links = brute_force(docs, size, percent)
    got = S.link_documents(spark.createDataFrame(docs, "doc_id long, text string, key string").repartition(3), size, percent)
    assert sorted(tuple(r) for r in got.collect()) == want and links > 50


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(3, text, 1), (2, text + " more", 2), (2, text + " more", 2), (5, None, 3), (6, "", 3), (7, "other", 4), (None, "no id", 5)], "doc_id long, text string, kept int")
    out = S.keep_one_of_each(docs)
    assert out.columns == docs.columns and sorted((r.doc_id or 0) for r in out.collect()) == [0, 2, 5, 6, 7]
    assert S.keep_one_of_each(docs.limit(0)).count() == 0


def test_products_count_common_columns():
    rng = np.random.default_rng(1)
    dense = (rng.random((40, 300)) < rng.random(300) * 0.8).astype(int)
    row, column = np.nonzero(dense)
    got = S.overlaps(row, column * 7, 40)
    want = dense @ dense.T
    np.fill_diagonal(got, 0), np.fill_diagonal(want, 0)
    assert (got == want).all()


def test_components_of_a_chain_a_star_and_a_ring(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 540)] + [(3, 520)]
    ring = [(1000 + i, 1000 + (i + 1) % 7) for i in range(7)] + [(7, 7)]
    got = dict(tuple(r) for r in components(spark.createDataFrame(chain + star + ring, "x long, y long")).collect())
    assert all(got[i] == 100 for i in range(101, 161)) and all(got[i] == 3 for i in range(500, 540))
    assert 7 not in got and len(got) == 60 + 40 + 6


def test_texts_that_quote_the_same_phrases_do_not_travel_together(spark, monkeypatch):
    monkeypatch.setattr(S, "BLOCK_SETS", 20)
    sent, real = spark.sparkContext.accumulator(0), S._link_block

    def counting(table, size, percent):
        sent.add(table.num_rows)
        return real(table, size, percent)

    monkeypatch.setattr(S, "_link_block", counting)
    rng = random.Random(4)
    phrases = [" ".join(f"p{i}x{j}" for j in range(12)) for i in range(60)]
    docs = [(i, " ".join(rng.choice(phrases) if rng.random() < 0.6 else " ".join(f"w{i}x{j}x{k}" for k in range(12)) for j in range(25))) for i in range(400)]
    docs += [(1000 + i, docs[i][1] + " more") for i in range(30)]
    got = {r.doc_id: r.component_id for r in S.link_documents(spark.createDataFrame(docs, "doc_id long, text string"), 3, 90).collect()}
    assert got == {d: d % 1000 for d, _ in docs}
    assert sent.value < len(docs)


def test_texts_without_near_copies_are_not_shuffled(spark, monkeypatch):
    sent, likely = [], S._likely_rows
    monkeypatch.setattr(S, "_likely_rows", lambda docs, ids: sent.append(likely(docs, ids)) or sent[-1])
    docs = [(i, " ".join(f"w{i}x{j}" for j in range(30))) for i in range(2000)]
    docs += [(5000 + i, docs[i][1]) for i in range(3)] + [(6000 + i, docs[9][1] + " more") for i in range(2)] + [(None, docs[9][1])]
    got = {r.doc_id: r.component_id for r in S.link_documents(spark.createDataFrame(docs, "doc_id long, text string"), 3, 90).collect()}
    assert [got[d] for d in (5000, 5001, 5002, 6000, 6001, 9, 10)] == [0, 1, 2, 9, 9, 9, 10]
    assert sum(rows.count() for rows in sent) < 400


def test_rows_are_looked_up_by_bits_without_losing_one(spark):
    docs = spark.range(-5000, 5000).selectExpr("id AS doc_id", "'text' AS text")
    found = {r.doc_id for r in S._likely_rows(docs, docs.select("doc_id").filter("doc_id % 2 = 0")).collect()}
    assert {d for d in range(-5000, 5000) if d % 2 == 0} <= found and len(found) < 6500
    assert S._likely_rows(docs, docs.select("doc_id").limit(0)).count() == 0
