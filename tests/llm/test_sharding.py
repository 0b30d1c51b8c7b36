from collections import Counter

from ledgerlens.llm import sharding as op


def test_every_record_gets_one_place_and_shards_are_even(spark):
    texts = [None, "", "x" * 50_000] + ["same"] * 400 + [f"text {i}" for i in range(600)]
    docs = spark.createDataFrame([(i // 2 or None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, slot int")
    placed = op.shuffle_into_shards(docs, shards=7, bucket_bytes=8_000).collect()
    assert Counter((r.doc_id, r.text) for r in placed) == Counter((i // 2 or None, t) for i, t in enumerate(texts))
    counts = Counter(r.shard for r in placed)
    assert set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(n))
    again = op.shuffle_into_shards(docs, shards=7, bucket_bytes=8_000).collect()
    assert set(again) == set(placed)
    other = op.shuffle_into_shards(docs, shards=7, bucket_bytes=8_000, seed=1).collect()
    assert set(other) != set(placed)


def test_order_is_uniform(spark):
    docs = spark.range(8000).selectExpr("id as doc_id", "'t' as text")
    placed = op.shuffle_into_shards(docs, shards=8, bucket_bytes=40_000).collect()
    # Each quarter of the input should be spread evenly over the shards.
    counts = Counter((r.shard, r.doc_id // 2000) for r in placed)
    assert len(counts) == 32 and all(180 < n < 320 for n in counts.values())


def test_fewer_records_than_shards(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert sorted((r.shard, r.slot) for r in op.shuffle_into_shards(docs, shards=5).collect()) == [(0, 0), (1, 0)]
    assert op.shuffle_into_shards(docs.limit(0), shards=5).count() == 0
