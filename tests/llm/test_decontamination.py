import random
import re

from ledgerlake.llm.decontamination import find_contamination, remove_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    own, hit, matched = split(text), set(), set()
    for item, t in items:
        w = split(t)
        n = min(window, len(w))
        wanted = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in wanted:
                hit.update(range(i, i + n))
                matched.add(item)
    return len(own), len(hit), sorted(matched)


def test_hits_equal_a_brute_force_search(spark):
    rng = random.Random(3)
    phrase = lambda n: " ".join(rng.choices(["A", "b", "c-d", "é", "7"], k=n))
    items = [(i, phrase(rng.choice([1, 3, 4, 5, 9, 12]))) for i in range(1, 25)] + [(30, None), (31, "!?"), (32, "b b b b b b")]
    items = [x for x in items if x[1] is None or len(split(x[1])) != 1] + [(33, items[0][1] + " zz yy xx ww")] * 2
    docs = [(i, phrase(rng.choice([0, 2, 10, 40])) + rng.choice(["", ". ZZ yy, xx ww"]), "x") for i in range(300)] + [(300, None, "n"), (7, "b", "again")]
    got = find_contamination(spark.createDataFrame(docs, "doc_id long, text string, items string").repartition(3), spark.createDataFrame(items, "item_id long, text string"), 4).collect()
    want = sorted((d, *brute_force(t, items, 4)) for d, t, _ in docs)
    assert sorted((r.doc_id, r.n_words, r.n_hit, list(r.items)) for r in got) == want
    assert 0 < sum(w[2] > 0 for w in want) < len(want)


def test_copied_spans_are_cut_and_copies_dropped(spark):
    item = "one two three four five six"
    docs = [(1, f"É start. {item}, and the rest goes on for many more words.", 0), (2, item, 0), (3, "clean", 5), (4, None, None), (5, "", 0)]
    out = remove_contamination(spark.createDataFrame(docs, "doc_id long, text string, n_chars long"), spark.createDataFrame([(1, item)], "item_id long, text string"), 4)
    text = {r.doc_id: r.text for r in out.collect()}
    assert text == {1: "É start. , and the rest goes on for many more words.", 3: "clean", 4: None, 5: ""}
    assert out.filter("n_chars <> length(text)").count() == 0


def test_no_items_and_no_documents(spark):
    none, docs = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [r.n_hit for r in find_contamination(docs, none).collect()] == [0]
    assert find_contamination(docs.limit(0), none).count() == 0


def test_items_without_an_id_and_with_text_ids(spark):
    shared = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"before {shared} after"), (1, f"before {shared} after"), (2, None)], "doc_id long, text string")
    for kind, ids, want in (("long", (None, 7), [7]), ("string", (None, "b"), ["b"])):
        items = spark.createDataFrame([(i, shared) for i in ids], f"item_id {kind}, text string")
        got = sorted(tuple(r) for r in find_contamination(docs, items).collect())
        assert got == [(1, 14, 12, want), (1, 14, 12, want), (2, 0, 0, [])]
