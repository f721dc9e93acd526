from ledgerlake.sources import store


def test_replace_skips_unchanged_tag(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "id int, v string, ts int")
    _, wrote = store.replace_table(df, path, tag="s1")
    assert wrote
    _, wrote = store.replace_table(df, path, tag="s1")
    assert not wrote
