"""Aggregate expressions with exact, documented semantics."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _name(col) -> str:
    return col if isinstance(col, str) else None


def lower_median(col: str) -> Column:
    """The smallest value with at least half of the rows at or below it (discrete median)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})")


def discrete_percentile(col: str, q: float) -> Column:
    """The smallest value v with at least a fraction q of rows at or below v."""
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {col})")


def linear_percentile(col: str, q: float) -> Column:
    """Percentile with linear interpolation between order statistics."""
    return F.expr(f"percentile({col}, {q})")


def latest_non_null(value: str, order: str) -> Column:
    """The value of the row with the greatest ``order`` among rows where ``value`` is set."""
    v = F.col(value)
    return F.max_by(v, F.when(v.isNotNull(), F.struct(F.col(order), v)))


def earliest_non_null(value: str, order: str) -> Column:
    v = F.col(value)
    return F.min_by(v, F.when(v.isNotNull(), F.struct(F.col(order), v)))


def order_statistics(df: DataFrame, col: str, ks: list[int], bins: int = 1024) -> list:
    """The exact ``k``-th smallest (1-based) values of ``col`` for each ``k`` in ``ks``; None for ranks out of range.

    ``col`` holds finite numbers; nulls don't count. Each step counts the values in equal parts of a range and
    goes on with the parts that hold the ranks, between the values that occur there, until one value is left. A
    step returns at most ``bins`` + 1 rows, and no task ever orders the column, however many values are equal.
    """
    values = df.select(F.col(col).alias("v")).filter("v IS NOT NULL")
    n, low, high = values.agg(F.count("*"), F.min("v"), F.max("v")).first()
    found, open_ = {}, [(low, high, 0, sorted({k for k in ks if 1 <= k <= n}))]
    while open_:
        low, high, below, wanted = open_.pop()
        if not wanted or low == high:
            found |= dict.fromkeys(wanted, low)
            continue
        part = F.floor((F.col("v") - F.lit(low)).cast("double") / F.lit(float(high - low)) * bins)
        inside = values.filter((F.col("v") >= F.lit(low)) & (F.col("v") <= F.lit(high)))
        for row in sorted(inside.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()):
            own = [k for k in wanted if below < k <= below + row.n]
            open_.append((row.low, row.high, below, own))
            below += row.n
    return [found.get(k) for k in ks]


def order_statistic(df: DataFrame, col: str, k: int, slack: float = 1 / 1024):
    """The exact ``k``-th smallest (1-based) non-null value of ``col``. ``slack`` is the part of a range that each
    step narrows it to."""
    return order_statistics(df, col, [k], bins=math.ceil(1 / slack))[0]


def average_ranks(df: DataFrame, col: str, ranges: int = 200) -> DataFrame:
    """(``col``, rank) for each distinct value: its place among all rows, equal ones sharing the mean of theirs.

    Values are counted, then ranked within ranges of about equal size, whose totals shift the later ones.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n"))
    bounds = counts.agg(F.percentile_approx(col, [k / ranges for k in range(1, ranges)])).first()[0] or []
    part = F.size(F.filter(F.array(*[F.lit(b) for b in sorted(set(bounds))]), lambda b: b <= F.col(col))) if bounds else F.lit(0)
    counts = counts.withColumn("part", part)
    before, total = {}, 0
    for row in sorted(counts.groupBy("part").agg(F.sum("n").alias("n")).collect()):
        before[row.part], total = total, total + row.n
    shift = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("part")] if before else F.lit(0)
    up_to = F.sum("n").over(Window.partitionBy("part").orderBy(col))
    return counts.select(col, (shift + up_to - (F.col("n") - 1) / 2).alias("rank"))


def rank_correlation(df: DataFrame, a: str, b: str) -> float | None:
    """Spearman's rank correlation of two columns over the rows that have both, with shared ranks for ties."""
    both = df.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a IS NOT NULL AND b IS NOT NULL")
    ranked = both.join(average_ranks(both, "a").withColumnRenamed("rank", "x"), "a").join(average_ranks(both, "b").withColumnRenamed("rank", "y"), "b")
    return ranked.agg(F.corr("x", "y")).first()[0]


def exact_median(df, col: str):
    """Median with linear interpolation between the two middle order statistics."""
    n = df.filter(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    a, b = order_statistics(df, col, [(n + 1) // 2, n // 2 + 1])
    return (a + b) / 2.0
