import zlib
from collections import Counter

from pyspark.sql import functions as F

from pricepaths.llm.shards import assign_shards, jump_shard


def test_one_more_shard_only_takes_rows_into_itself(spark):
    rows = spark.range(20000)
    for n in (1, 2, 8, 40):
        moved = rows.select(jump_shard(F.col("id"), n).alias("a"), jump_shard(F.col("id"), n + 1).alias("b")).collect()
        assert all(r.b in (r.a, n) for r in moved)
        counts = Counter(r.b for r in moved)
        assert set(counts) == set(range(n + 1))
        assert max(counts.values()) < 1.35 * 20000 / (n + 1)


def test_slots_are_gapless_and_odd_rows_count(documents):
    rows = [(i, "word " * (i % 7)) for i in range(300)] + [(None, None), (5, None), (5, None), (6, "é"), (7, "")]
    out = assign_shards(documents(rows), shards=3, buckets=5).collect()
    assert len(out) == len(rows)
    for shard in range(3):
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(len(slots)))
    expected = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in out) == expected


def test_clashing_columns_and_no_rows(documents):
    docs = documents([(1, "a"), (2, "b")])
    for name in ("size", "shard", "slot", "key", "bucket"):
        docs = docs.withColumn(name, F.lit("x"))
    assert assign_shards(docs).count() == 2
    assert assign_shards(docs.limit(0)).count() == 0
