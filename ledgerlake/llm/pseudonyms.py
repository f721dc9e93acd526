"""Pseudonyms for personal data that keep its format.

Card numbers, phone numbers, network addresses and dates are recognised by pattern and validity and then
permuted by a keyed Feistel network over all values of their format. The same value gets the same pseudonym in
every document, different values get different ones, a card number stays valid and a date stays a date. Mail
names and secrets, which have no such range, are replaced by keyed digests of the same kind.

Everything is made of SQL functions. Who holds the key can undo the permutations, so keep it secret.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 10
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: What is looked for, in this order where two begin at the same place.
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
SECRET = r"(?<![0-9A-Za-z])[0-9a-f]{32,64}(?![0-9A-Za-z])"
DATE = r"(?<![0-9])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9])"
ADDRESS = rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])"
PHONE = r"(?<![0-9A-Za-z])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"
ANY = "|".join([MAIL, SECRET, DATE, ADDRESS, PHONE, CARD])

#: Days of the 400-year cycle from 1800 on, as a product: dates permute within it.
FIRST_DAY, CYCLE = "1800-01-01", (189, 773)


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]).cast("binary"), 256)


def permute(left: Column, right: Column, lefts: Column, rights: Column, key: str, kind: str) -> Column:
    """Permute the pairs (left, right) with left < lefts and right < rights: a struct (x, y)."""
    start = F.struct(left.cast("long").alias("x"), right.cast("long").alias("y"), lefts.cast("long").alias("xs"), rights.cast("long").alias("ys"))
    number = lambda r, y: F.conv(F.substring(_digest(key, F.lit(kind), r, y), 1, 15), 16, 10).cast("long")
    turn = lambda s, r: F.struct(s["y"].alias("x"), ((s["x"] + number(r, s["y"]) % s["xs"]) % s["xs"]).alias("y"), s["ys"].alias("xs"), s["xs"].alias("ys"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _fill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in turn."""
    place = lambda i: F.length(_digits(F.substring(form, F.lit(1), i + 1)))
    return F.array_join(F.transform(F.split(form, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(digits, place(i), F.lit(1))).otherwise(c)), "")


def _card(value: Column, key: str) -> Column:
    """The digits but the last are permuted; the last makes the number valid again."""

    def new(digits: Column) -> Column:
        n = F.length(digits) - 1
        half = F.floor(n / 2).cast("int")
        parts = permute(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n - half), F.pow(F.lit(10), half), F.pow(F.lit(10), n - half), key, "card")
        joined = _with(parts, lambda p: F.concat(F.lpad(p["x"].cast("string"), half, F.lit("0")), F.lpad(p["y"].cast("string"), n - half, F.lit("0"))))
        return _with(joined, lambda j: F.concat(j, F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string")), lambda d: F.call_function("luhn_check", F.concat(j, d)))[0]))

    return F.when(F.call_function("luhn_check", _digits(value)), _fill(value, _with(_digits(value), new))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The last ten digits are permuted; a country code stays."""

    def new(digits: Column) -> Column:
        country = F.length(digits) - 10
        half = lambda at: F.substring(digits, country + at, F.lit(5))
        parts = permute(half(1), half(6), F.lit(100_000), F.lit(100_000), key, "phone")
        number = _with(parts, lambda p: F.concat(*[F.lpad(p[h].cast("string"), 5, "0") for h in ("x", "y")]))
        return F.concat(F.substring(digits, F.lit(1), country), number)

    return _fill(value, _with(_digits(value), new))


def _address(value: Column, key: str) -> Column:
    octet = lambda i: F.split_part(value, F.lit("."), F.lit(i)).cast("long")
    parts = permute(octet(1) * 256 + octet(2), octet(3) * 256 + octet(4), F.lit(65536), F.lit(65536), key, "address")
    return _with(parts, lambda p: F.concat_ws(".", *[x.cast("string") for h in ("x", "y") for x in (F.floor(p[h] / 256), p[h] % 256)]))


def _date(value: Column, key: str) -> Column:
    first = F.to_date(F.lit(FIRST_DAY))
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), first)
    parts = permute(F.floor(day / CYCLE[1]), day % CYCLE[1], F.lit(CYCLE[0]), F.lit(CYCLE[1]), key, "date")
    return F.when(day.isNull(), value).otherwise(_with(parts, lambda p: F.date_format(F.date_add(first, (p["x"] * CYCLE[1] + p["y"]).cast("int")), "yyyy-MM-dd")))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY``; numbers and dates that aren't valid stay."""
    name, domain = F.split_part(value, F.lit("@"), F.lit(1)), F.split_part(value, F.lit("@"), F.lit(2))
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(whole(MAIL), F.concat(F.lit("u"), F.substring(_digest(key, F.lit("mail"), F.lower(name), F.lower(domain)), 1, 16), F.lit("@"), domain))
        .when(whole(SECRET), F.substring(F.concat(_digest(key, F.lit("secret"), value)), F.lit(1), F.length(value)))
        .when(whole(DATE), _date(value, key))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(PHONE), _phone(value, key))
        .otherwise(_card(value, key))
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``. All other text and all other columns stay; null stays null."""
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    new = F.transform(found, lambda m: pseudonym(m, key))
    between = F.split("text", ANY, -1)
    joined = _with(new, lambda n: F.array_join(F.transform(between, lambda b, i: F.concat(b, F.coalesce(F.get(n, i), F.lit("")))), ""))
    return docs.withColumn("text", F.when(F.regexp_like("text", F.lit(ANY)), joined).otherwise(F.col("text")))


def document_pseudonyms(spark: SparkSession, root: str, key: str = "example key") -> DataFrame:
    """All ``documents`` (doc_id, text) with pseudonyms for personal data."""
    return replace_personal_data(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), key)
