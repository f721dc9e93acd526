"""Quality rules: repetition and length limits, and how far a text's character classes and common words
lie from those of its language.

All of it is built from SQL functions on arrays of a document's own words, so no text is shuffled. The
language references are sums over all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import written

#: Frequent short words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "for", "was", "with", "on", "from", "this", "it"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "des", "auf", "für", "ist", "nicht", "ein"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "para"],
}
#: Fewer words fail; so do texts of which more than half lies in repeated three-word runs.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: Jensen-Shannon distances (0 to 1) from the language beyond which a text is dropped, and the words that a
#: text needs for its common words to be judged.
MOST_CHARACTER_DISTANCE, MOST_WORD_DISTANCE, LEAST_JUDGED_WORDS = 0.3, 0.25, 200

#: Character classes: beyond ASCII, capitals, digits and punctuation, symbols, white space, all others.
CLASSES = 6
SPACE, SYMBOL = r"[\x20\x09-\x0D]+", "[#*$%&|<>]"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word runs that occur at least twice.

    Places of runs are sorted by part of the run's hash; only those that share it with a neighbour are
    compared by the whole hash. Then each repeated run adds what it covers beyond the one before.
    """
    run = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    places = F.lit((1 << 30) - 1).cast("long")
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    packed = F.sort_array(F.transform(starts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(F.bitwise_not(places)).bitwiseOR(i.cast("long"))))
    near = lambda a, b: F.coalesce(F.shiftright(a, 30) == F.shiftright(b, 30), F.lit(False))
    likely = _bound(packed, lambda s: F.filter(s, lambda x, i: near(x, F.get(s, i + 1)) | near(x, F.get(s, i - 1))))
    runs = F.sort_array(F.transform(likely, lambda x: F.struct(run(x.bitwiseAND(places).cast("int")).alias("run"), x.bitwiseAND(places).alias("at"))))
    same = lambda r, x, i: F.coalesce(x["run"] == F.get(r, i)["run"], F.lit(False))
    repeated = _bound(runs, lambda r: F.filter(r, lambda x, i: same(r, x, i + 1) | same(r, x, i - 1)))
    covers = lambda p: F.transform(p, lambda at, i: F.least(F.coalesce(F.get(p, i + 1) - at, F.lit(3)), F.lit(3)))
    return F.aggregate(_bound(F.sort_array(F.transform(repeated, lambda x: x["at"])), covers), F.lit(0).cast("long"), lambda a, b: a + b)


def measure(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, lang, text) with the counts of the rules and two
    histograms: ``characters`` by class and ``common`` words of the language, all others last."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    lists = F.create_map(*[x for lang, words in COMMON_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, words)))])
    split = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), text.alias("text"), F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE)).alias("words"))
    split = split.withColumn("listed", F.coalesce(F.try_element_at(lists, "lang"), F.array().cast("array<string>")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.char_length("text").alias("n"),
        (F.octet_length("text") - F.char_length("text")).alias("beyond_ascii"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("capitals"),
        F.regexp_count("text", F.lit("[0-9.,;:!?]")).alias("marks"),
        "listed",
        F.filter("words", lambda w: F.array_contains("listed", w)).alias("found"),
    )
    classes = [F.col(c) for c in ("beyond_ascii", "capitals", "marks", "n_symbols")] + [F.col("n") - F.col("word_chars")]
    rest = F.greatest(F.col("n") - sum(classes[1:], classes[0]), F.lit(0))
    common = F.transform("listed", lambda w: F.size(F.filter("found", lambda f: f == w)).cast("double"))
    return counted.select(
        "doc_id",
        "lang",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.array(*[c.cast("double") for c in [*classes, rest]]).alias("characters"),
        F.when(F.size("listed") > 0, F.concat(common, F.array((F.col("n_words") - F.size("found")).cast("double")))).alias("common"),
    )


def references(measured: DataFrame) -> DataFrame:
    """(lang, all_characters, all_common): the histograms of each language, every text with words counting alike."""
    places = [(name, i) for name, n in (("characters", CLASSES), ("common", 1 + max(map(len, COMMON_WORDS.values())))) for i in range(n)]
    share = lambda name, i: F.avg(F.try_divide(F.get(name, F.lit(i)), F.aggregate(name, F.lit(0.0), lambda a, b: a + b)))
    sums = measured.filter("n_words > 0").groupBy("lang").agg(*[share(name, i).alias(f"{name}_{i}") for name, i in places])
    return sums.select("lang", *[F.array(*[F.coalesce(f"{n}_{i}", F.lit(0.0)) for n, i in places if n == name]).alias(f"all_{name}") for name in ("characters", "common")])


def distance(own: str, reference: str) -> Column:
    """Jensen-Shannon distance of two histograms (base 2); null if one is null or empty."""
    total = lambda name: F.aggregate(name, F.lit(0.0), lambda a, b: a + b)
    term = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    pairs = F.transform(F.arrays_zip(F.col(own).alias("p"), F.slice(F.col(reference), F.lit(1), F.size(own)).alias("q")), lambda x: F.struct(F.try_divide(x["p"], total(own)).alias("p"), F.try_divide(x["q"], total(reference)).alias("q")))
    parts = F.transform(pairs, lambda x: term(x["p"], (x["p"] + x["q"]) / 2) + term(x["q"], (x["p"] + x["q"]) / 2))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def judge(docs: DataFrame) -> DataFrame:
    """Rule counts, distances and verdict for each row of ``docs`` (doc_id, lang, text).

    ``base_failed`` tells texts that are too short or repeat themselves; ``kept`` those that pass and lie
    near their language. Null texts have no words and fail. A language without a word list, or none, is
    judged by its characters only.
    """
    measured = written(measure(docs), "rules")
    compared = measured.join(references(measured), "lang", "left")
    compared = compared.withColumns({"character_distance": distance("characters", "all_characters"), "word_distance": distance("common", "all_common")})
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    far = (F.coalesce("character_distance", F.lit(0.0)) > MOST_CHARACTER_DISTANCE) | (F.col("n_words") >= LEAST_JUDGED_WORDS) & (F.coalesce("word_distance", F.lit(0.0)) > MOST_WORD_DISTANCE)
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & ~far).alias("kept"), "character_distance", "word_distance"
    )


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """The quality rules' counts and verdict for each of the ``documents``."""
    return judge(spark.read.parquet(f"{root}/documents.parquet"))
