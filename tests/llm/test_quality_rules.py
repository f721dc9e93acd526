import random
import re
from collections import Counter

from ledgerlake.llm.quality_rules import judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count, lines = Counter(runs), [x for x in (text or "").split("\n") if WORD.search(x)]
    repeated = {j for i, r in enumerate(runs) if count[r] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_brute_force_count(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "a", "a a a a", " lead\ntrail ", "x\n\nx\n x\nx", "é | é | é | é #*"]
    texts += ["".join(rng.choices(["a", "b", " ", "  ", "\n", "the ", "é ", "*", "#c "], k=rng.randrange(200))) for _ in range(150)]
    rows = [(i, t, rng.choice(["en", "fr", None, "xx"]), 1) for i, t in enumerate(texts)] + [(3, "a", "en", 1)] * 2
    got = judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int").repartition(3)).collect()
    want = sorted((i, *brute_force(t)) for i, t, *_ in rows)
    assert sorted(tuple(r)[:6] for r in got) == want
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.kept and r.base_failed)


def test_texts_unlike_their_language_are_dropped(spark):
    # Made up for the test: common words between random ones, and the same with noise.
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9)))
    plain = lambda: " ".join(rng.choice(["the", "of", "and", "to", "in", word(), word(), word()]) for _ in range(300)) + "."
    docs = [(i, plain(), "en") for i in range(60)]
    docs += [(100, " ".join(w + "***" for w in plain().split()), "en"), (101, plain().upper(), "en"), (102, " ".join(word() for _ in range(300)), "en")]
    kept = {r.doc_id: r.kept for r in judge(spark.createDataFrame(docs, "doc_id long, text string, lang string")).collect()}
    assert all(kept[i] for i in range(60)) and not any(kept[i] for i in (100, 101, 102))


def test_no_documents(spark):
    assert judge(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
