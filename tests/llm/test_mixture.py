from collections import Counter, defaultdict

import pytest

from ledgerlake.llm.mixture import mix, mixed_documents, targets, word_counts, words_taken


def test_targets_fill_small_sources_first():
    assert targets([100, 100, 100], [1, 1, 1], 450) == pytest.approx([150] * 3)
    assert targets([10, 100, 1000], [5, 2, 1], 1665) == pytest.approx([20, 200, 1445])
    assert targets([0, 0], [5, 2], 0) == [0, 0] and targets([], [], 0) == []


def rows():
    out = [(i, "w " * (1 + i % 90), "abc"[i % 3] if i % 10 else None, "x") for i in range(600)]
    return out + [(3, "again", "a", "y"), (3, "again", "a", "y"), (1000, None, "a", "n"), (1001, " ", "empty", "n"), (1002, "long " * 3000, "b", "n")]


@pytest.mark.parametrize("block", [1, 23])
def test_sources_come_near_their_targets(spark, block):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string, size string").repartition(4)
    mixture = mix(word_counts(docs).cache(), block=block)
    got = words_taken(mixture).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((d, len((t or "").split())) for d, t, *_ in rows())
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    taken, goal, size = defaultdict(int), {}, defaultdict(int)
    for r in got:
        taken[r.source_size] += r.taken
        size[r.source_size] += r.size
        goal[r.source_size] = r.target
    for source, target in goal.items():
        assert size[source] == source and abs(taken[source] - target) <= 5 * block + 5
    assert sorted(got) == sorted(words_taken(mix(word_counts(docs.repartition(7)).cache(), block=block)).collect())
    # Any stretch of the schedule holds the sources near their shares.
    early = mixture.pieces.filter("slot < 400").groupBy("number").sum("words").collect()
    whole = {r.number: r.target for r in mixture.sources.collect()}
    for r in early:
        assert abs(r[1] / sum(x[1] for x in early) - whole[r.number] / sum(whole.values())) < 0.03


def test_small_sources_get_their_targets_beside_a_large_one(spark):
    # Sizes alone say what is taken, so 60 million words need no text.
    large = [(i, "large", 1_000_000) for i in range(60)]
    small = [(100 + 10 * s + i, f"small {s}", 10 * (s + 1)) for s in range(100) for i in range(10)]
    mixture = mix(spark.createDataFrame(large + small, "doc_id long, source string, size long"))
    got = words_taken(mixture).collect()
    assert len(got) == len(large + small) and all(r.taken == 2 * r.size for r in got if r.doc_id >= 100)
    taken, target = sum(r.taken for r in got if r.doc_id < 100), next(r.target for r in got if r.doc_id < 100)
    assert abs(taken - target) < 0.001 * target
    # They are spread over the schedule.
    slots = mixture.pieces.agg({"slot": "max"}).first()[0]
    halves = mixture.pieces.filter("number > 0").selectExpr(f"slot * 2 > {slots} AS late", "words").groupBy("late").sum("words").collect()
    assert abs(halves[0][1] - halves[1][1]) < 0.1 * (halves[0][1] + halves[1][1])


def test_documents_repeat_as_the_mix_takes_them(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string, times string")
    times = Counter(r.doc_id for r in mixed_documents(docs).collect())
    assert max(v for d, v in times.items() if d != 3) == 2 and 1000 not in times
    assert mixed_documents(docs).columns == docs.columns
    assert mixed_documents(docs.limit(0)).count() == 0
