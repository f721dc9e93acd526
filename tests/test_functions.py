from pyspark.sql import functions as F

from ledgerlake.functions.durations import duration_days
from ledgerlake.functions.keys import guid, public_id


def test_duration_days(spark):
    df = spark.createDataFrame([("1w",), ("1m",), ("1y",), ("w",), ("30",), ("P1M",), ("3d",), (None,)], "t string")
    got = [r.d for r in df.select(duration_days("t").alias("d")).collect()]
    assert got == [7, 31, 365, 7, None, 31, 3, None]


def test_public_id_by_platform(spark):
    long_id = "1234567890-" + "a" * 32 + "-" + "b" * 32
    web = "wBNDLz63fCluaNnW6BHQsrdo639d"
    df = spark.createDataFrame([(long_id, 1), (web, 3)], "p string, pl int")
    got = [r.x for r in df.select(public_id("p", "pl").alias("x")).collect()]
    assert got == [long_id[:25], web]


def test_guid_normal_form(spark):
    df = spark.createDataFrame([("AB-CD-12",)], "g string")
    assert df.select(guid("g").alias("x")).first().x == "abcd12"
    assert df.select(F.lit(1)).count() == 1


def test_order_statistics_are_exact(spark):
    import random

    from ledgerlake.functions.stats import exact_median, order_statistic

    rnd = random.Random(7)
    values = [rnd.choice([1.0, 2.0, 2.0, 3.5]) * rnd.randint(1, 500) for _ in range(3001)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    s = sorted(values)
    for k in (1, 2, 1500, 1501, 3000, 3001):
        assert order_statistic(df, "x", k, slack=0.0005) == s[k - 1]
    assert exact_median(df, "x") == s[1500]
    even = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (4.0,)], "x double")
    assert exact_median(even, "x") == 3.0
