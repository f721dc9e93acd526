import datetime as dt
import decimal


def test_unknown_time_zones_are_utc(spark):
    from ledgerlake.functions.time import known_zone

    rows = spark.createDataFrame([("Europe/Paris",), ("Mars/Base",), (None,), ("",)], "zone string")
    assert [r[0] for r in rows.select(known_zone("zone")).collect()] == ["Europe/Paris", "UTC", "UTC", "UTC"]
