import hashlib

import numpy as np

from ledgerlake.llm.prefix_trie import build_trie, node_digest

#: All chats in this file are made up for the tests.


def brute_nodes(convs):
    """Every opening of every conversation, one by one. ``convs``: id to a list of (role, text)."""
    members = {}
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members.setdefault(tuple(convs[c][:d]), []).append(c)
    below = lambda node: [x for x in members if x[: len(node)] == node]
    leaf = lambda node: not any(len(x) == len(node) + 1 for x in below(node))
    out = set()
    for node, own in members.items():
        ends = ",".join(str(c) for c in own if len(convs[c]) == len(node))
        out.add((
            own[0], len(node), members[node[:-1]][0] if node else None, len(own),
            sum(len(x) == len(node) + 1 for x in below(node)), sum(leaf(x) for x in below(node)),
            sum((len(members[x]) - 1) * len(x[-1][1]) for x in below(node) if x), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


def found(spark, convs, extra=()):
    rows = [(c, k, r, t, 0) for c, turns in convs.items() for k, (r, t) in enumerate(turns)] + list(extra)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, owner int")
    got = [tuple(r) for r in node_digest(turns, spark.createDataFrame([(c,) for c in convs], "conv_id long")).collect()]
    assert len(set(got)) == len(got)
    return set(got)


def test_equals_brute_force(spark):
    for seed in range(6):
        rng = np.random.default_rng(seed)
        convs = {}
        for c in rng.permutation(200)[: 60]:
            base = convs[rng.choice(list(convs))] if convs and rng.random() < 0.8 else []
            convs[int(c)] = base[: rng.integers(0, len(base) + 1)] + [("ab"[int(x) % 2], "é" * int(x)) for x in rng.integers(0, 3, rng.integers(0, 6))]
        assert found(spark, convs) == brute_nodes(convs)


def test_copies_and_long_conversations(spark):
    long = [("user", f"step {k}") for k in range(700)]
    convs = {k: [("user", "hi"), ("assistant", "hello")] for k in range(300)} | {1000: long, 999: long[:650], 998: long[:3] + [("user", "bye")], 1001: long[:512]}
    got = found(spark, convs)
    assert len(got) == 1 + 2 + 700 + 1
    root = next(r for r in got if r[1] == 0)
    assert root[:7] == (0, 0, None, 304, 2, 3, 299 * 7 + sum(len(t) for _, t in long[:3]) + sum(len(t) for _, t in long[:512]) + sum(len(t) for _, t in long[:650]))
    hello = next(r for r in got if r[:2] == (0, 2))
    assert hello[3:] == (300, 0, 1, 299 * 5, hashlib.sha256(",".join(map(str, range(300))).encode()).hexdigest())


def test_nulls_repeats_and_empty_tables(spark):
    extra = [(1, None, None, None, 0), (None, 0, "user", "lost", 0), (2, 5, "user", "again", 0), (2, 5, "user", "again", 0), (3, None, "", "", None)]
    got = found(spark, {1: [], 2: [], 3: [], 4: []}, extra)
    assert got == brute_nodes({1: [("", "")], 2: [("user", "again")] * 2, 3: [("", "")], 4: []})
    assert found(spark, {}) == set()
    assert found(spark, {7: []}) == brute_nodes({7: []})
    assert build_trie(spark.createDataFrame([(1, 0, "user", "x")], "conv_id int, turn int, role string, text string")).nodes.count() == 2
