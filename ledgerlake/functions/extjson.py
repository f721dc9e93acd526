"""Unwrapping of canonical Extended JSON values held as JSON text.

Documents are parsed once with string leaves: Spark's ``from_json`` then returns a bare scalar
as its text and an object (such as ``{"$numberDecimal": "1.5"}``) as its JSON text. The helpers
below turn such a leaf into a typed value. Anything unreadable becomes NULL; nothing raises
under ANSI mode.

Text that begins with a bracket would look like an object or array there, so ``marked`` puts a sign
before it while the document is still whole, and ``string`` takes it away again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WRAPPER = T.StructType(
    [
        T.StructField("$numberDecimal", T.StringType()),
        T.StructField("$numberDouble", T.StringType()),
        T.StructField("$numberInt", T.StringType()),
        T.StructField("$numberLong", T.StringType()),
        T.StructField("$date", T.StringType()),
    ]
)
_LONG = T.StructType([T.StructField("$numberLong", T.StringType())])

# Stands before text that begins with a bracket (a private-use character).
_MARK = "\ue000"
# A quote after a colon, comma or bracket opens a string: within one it would be escaped, and what closes
# one isn't followed by an opening bracket.
_BRACKETED_TEXT = r'([:\[,]\s*)"([\[{])'

# Millisecond values beyond this bound (about year 5000) are junk and would overflow microseconds.
_MAX_MILLIS = 100_000_000_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _is_object(c: Column) -> Column:
    return F.ltrim(c).startswith("{")


def marked(raw) -> Column:
    """A document's JSON text with a sign before each string in it that begins with a bracket."""
    c = _c(raw)
    return F.when(c.contains('"[') | c.contains('"{'), F.regexp_replace(c, _BRACKETED_TEXT, f'$1"{_MARK}$2')).otherwise(c)


def unmarked(col) -> Column:
    """A leaf of any kind without the sign."""
    c = _c(col)
    return F.when(c.startswith(_MARK), F.substring(c, 2, 2**31 - 1)).otherwise(c)


def number_text(col) -> Column:
    """The numeric text of a leaf: the wrapped value of a $number* object, else the bare text."""
    c = _c(col)
    w = F.from_json(c, _WRAPPER)
    inner = F.coalesce(w["$numberDecimal"], w["$numberDouble"], w["$numberInt"], w["$numberLong"])
    return F.when(_is_object(c), inner).otherwise(c)


def number(col) -> Column:
    """A leaf as a double (NULL when unreadable)."""
    return F.trim(number_text(col)).try_cast("double")


def decimal(col, precision: int = 18, scale: int = 2) -> Column:
    """A leaf as a decimal, for money kept in exact arithmetic."""
    return F.trim(number_text(col)).try_cast(T.DecimalType(precision, scale))


def integer(col) -> Column:
    """A leaf as a bigint when it holds a whole number (bare, $numberInt or $numberLong)."""
    n = number(col)
    return F.when((n == F.floor(n)) & (F.abs(n) < 9.0e18), n.cast("bigint"))


def boolean(col) -> Column:
    """A leaf as a boolean: JSON true/false (NULL otherwise)."""
    c = F.lower(F.trim(_c(col)))
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


def _millis_to_ts(text: Column) -> Column:
    ms = F.trim(text).try_cast("bigint")
    return F.when(F.abs(ms) < _MAX_MILLIS, F.timestamp_millis(ms))


def timestamp(col) -> Column:
    """A leaf as a UTC timestamp.

    Accepts ``{"$date": {"$numberLong": "ms"}}``, ``{"$date": "ISO"}``, ``{"$date": ms}`` and a
    bare ISO string.
    """
    c = _c(col)
    d = F.from_json(c, _WRAPPER)["$date"]
    wrapped = (
        F.when(_is_object(d), _millis_to_ts(F.from_json(d, _LONG)["$numberLong"]))
        .when(F.trim(d).rlike(r"^-?[0-9]+$"), _millis_to_ts(d))
        .otherwise(F.trim(d).try_cast("timestamp"))
    )
    return F.when(_is_object(c), wrapped).otherwise(F.trim(c).try_cast("timestamp"))


def bounded(ts: Column, low: str = "2010-01-01", high_exclusive: str = "2031-01-01") -> Column:
    """NULL for timestamps outside a plausible range of user-entered dates."""
    return F.when((ts >= F.lit(low).cast("timestamp")) & (ts < F.lit(high_exclusive).cast("timestamp")), ts)


def string(col) -> Column:
    """A leaf that should be text; objects and arrays become NULL. Text that looks like one stays."""
    c = _c(col)
    return F.when(~(c.startswith("{") | c.startswith("[")), unmarked(c))


def struct_of(col, fields: list[str]) -> Column:
    """Parse an object leaf into a struct of string leaves (NULL when it is not an object)."""
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return F.from_json(_c(col), schema)


def array_of(col, fields: list[str] | None = None) -> Column:
    """Parse an array leaf into an array of string leaves, or of structs of string leaves."""
    if fields is None:
        schema = T.ArrayType(T.StringType())
    else:
        schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in fields]))
    c = _c(col)
    found = F.when(c.startswith("["), F.from_json(c, schema))
    return F.transform(found, unmarked) if fields is None else found
