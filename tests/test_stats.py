import pandas as pd
import pytest

from ledgerlake.functions import stats as S


@pytest.fixture(scope="module")
def prices(spark):
    """A long tail and one price that half of the rows have."""
    values = [50.0] * 500 + [round(1.07**k, 2) for k in range(300)] + [-3.5, 0.0, 1e-9, 1e12] + [float(k) for k in range(196)]
    return sorted(values), spark.createDataFrame([(v,) for v in values] + [(None,)] * 7, "price double").repartition(5)


def test_order_statistics_equal_sorting(prices):
    values, df = prices
    ks = [1, 2, 3, 250, 251, 499, 500, 700, 999, 1000, 0, 1001]
    want = [values[k - 1] if 1 <= k <= 1000 else None for k in ks]
    assert S.order_statistics(df, "price", ks) == S.order_statistics(df, "price", ks, bins=2) == want
    assert S.exact_median(df, "price") == (values[499] + values[500]) / 2
    assert S.order_statistics(df.limit(0), "price", [1]) == [None] and S.exact_median(df.filter("price IS NULL"), "price") is None


def test_ranks_share_ties(spark, prices):
    values, df = prices
    want = pd.Series(values, index=values).rank().groupby(level=0).first().to_dict()
    for ranges in (1, 7, 200):
        assert {r.price: r.rank for r in S.average_ranks(df, "price", ranges).collect()} == want
    pairs = pd.DataFrame({"a": values, "b": [v % 7 for v in values]})
    want = pairs.rank().corr().loc["a", "b"]
    assert S.rank_correlation(spark.createDataFrame(pairs), "a", "b") == pytest.approx(want)
