"""Store duration text (such as ``1m``, ``1y``, ``w``, ``P1M``) to days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days per duration unit letter; a month counts 31 days by default.
UNIT_DAYS = {"d": 1, "w": 7, "m": 31, "y": 365}


def duration_days(col, month_days: int = 31) -> Column:
    """First digit run (1 when none) times the unit of the first d/w/m/y letter (any case);
    NULL when the text is NULL or has no unit letter."""
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    unit = F.regexp_substr(c, F.lit("[dwmy]"))
    digits = F.regexp_substr(c, F.lit("[0-9]+"))
    count = F.coalesce(digits.try_cast("bigint"), F.lit(1).cast("bigint"))
    per_unit = (
        F.when(unit == "d", F.lit(UNIT_DAYS["d"]))
        .when(unit == "w", F.lit(UNIT_DAYS["w"]))
        .when(unit == "m", F.lit(month_days))
        .when(unit == "y", F.lit(UNIT_DAYS["y"]))
    )
    return F.when(unit.isNotNull(), count * per_unit).cast("bigint")
