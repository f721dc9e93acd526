import re
from datetime import date

from pyspark.sql import functions as F

from ledgerlake.llm.pseudonyms import permute, replace_personal_data


def luhn(number):
    digits = [int(c) for c in re.sub("[^0-9]", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, value string")
    return [r.text for r in replace_personal_data(docs, key).orderBy("doc_id").collect()]


def test_pseudonyms_keep_format_and_validity(spark):
    # All values are made up for the test.
    values = ["4111 1111 1111 1111", "4111111111111111", "5500-0000-0000-0004", "+1 (743) 555-3824", "310-555-4510", "+1 (017) 555-7713", "132.055.1352", "152.143.123.131", "2024-02-29", "an.na@mail1.example.com", "0123456789abcdef" * 2 + "01234567"]
    form = lambda v: re.sub("[0-9]", "0", v)
    first, second = replaced(spark, [f"é {v}, and {v}! {w}" for v, w in zip(values, values[::-1])], "a"), replaced(spark, values, "b")
    pseudonyms = {}
    for text, value, other in zip(first, values, values[::-1]):
        new, again, last = re.fullmatch(r"é (.*), and (.*)! (.*)", text).groups()
        assert new == again != value and pseudonyms.setdefault(value, new) == new and pseudonyms.setdefault(other, last) == last
    assert re.sub("[^0-9]", "", pseudonyms[values[0]]) == pseudonyms[values[1]] and len(set(pseudonyms.values())) == len(values)
    for value in values[:7] + values[8:9]:
        assert form(pseudonyms[value]) == form(value)
    assert all(luhn(pseudonyms[v]) for v in values[:3]) and date.fromisoformat(pseudonyms["2024-02-29"])
    assert all(int(x) < 256 for x in pseudonyms["152.143.123.131"].split(".")) and all(pseudonyms[v].startswith("+1 (") for v in (values[3], values[5]))
    assert all(a != pseudonyms[v] for a, v in zip(second, values))


def test_other_text_stays(spark):
    texts = [None, "", "4111111111111112", "2023-02-30", "version 1.2.3.4.5 of 300.1.1.1", "12345", "a@b", "x" * 200_000, "ids 123-45 \n end ", "@ @@ é@"]
    assert replaced(spark, texts) == texts


def test_permutation_reaches_every_pair_once(spark):
    pairs = spark.range(21 * 13).select(permute(F.floor(F.col("id") / 13), F.col("id") % 13, F.lit(21), F.lit(13), "k", "t").alias("p"))
    got = {(r.p.x, r.p.y) for r in pairs.collect()}
    assert len(got) == 21 * 13 and max(x for x, _ in got) == 20 and max(y for _, y in got) == 12
