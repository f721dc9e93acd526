import zlib

from ledgerlake.llm.shards import assign_shards


def test_shards_are_contiguous_gapless_and_balanced(spark):
    rows = [(i * 37 % 200, "é" * (i % 50), "x") for i in range(200)] + [(5, None, "y"), (5, "same", "y"), (5, "same", "y"), (None, "no id", "z")]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(5), 7).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted((d or -1, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t, _ in rows)
    total = sum(r.size for r in got)
    ordered = sorted(got, key=lambda r: (r.shard, r.slot))
    assert [r.doc_id if r.doc_id is not None else -1 for r in ordered] == sorted(r.doc_id if r.doc_id is not None else -1 for r in got)
    for shard in range(7):
        own = [r for r in ordered if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / 7) <= 108


def test_few_large_or_no_documents(spark):
    few = assign_shards(spark.createDataFrame([(1, "a" * 100_000), (2, "b")], "doc_id long, text string"), 24).collect()
    assert all(0 <= r.shard < 24 and r.slot == 0 for r in few) and len({r.shard for r in few}) == 2
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), 24).count() == 0
