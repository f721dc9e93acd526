"""Connected components by alternating star contraction: every round is a few joins and sums over links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import written


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("least")), "a")


def components(links: DataFrame) -> DataFrame:
    """(a, b) for each node ``a`` that is linked to a smaller one, ``b`` being the smallest it can reach.

    ``links`` has two long columns, in any direction, repeats allowed. Smallest nodes have no row.
    """
    links = links.toDF("a", "b").filter("a <> b")
    pairs = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        # Larger neighbours move to the least neighbour; then each node ties its smaller neighbours together.
        near = _least_neighbour(pairs.union(pairs.select("b", "a")))
        pairs = near.filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        near = _least_neighbour(pairs)
        pairs = written(near.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b")).distinct(), "links")
        several = pairs.groupBy("a").count().filter("count > 1").select("a")
        if several.union(pairs.select("a").join(pairs.select(F.col("b").alias("a")), "a", "left_semi")).isEmpty():
            return pairs
