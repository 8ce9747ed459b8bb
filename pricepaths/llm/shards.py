"""Jump consistent hashing: documents mapped to training shards by their key.

A row's shard follows from its key and the number of shards alone; no table
of ring positions is kept.  When a shard is appended, a row either stays or
moves to the new shard, so only the necessary fraction of rows moves.

Everything is a native column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepaths.plans.workspace import materialise, new_run_dir


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of a row with this key.

    The row starts in shard 0 and jumps ahead: from shard ``b`` it moves on to
    ``floor((b + 1) / u)`` with ``u`` drawn from the key and ``b``, and stays
    at the last shard that exists.  Later shards never change earlier jumps.
    A null key counts as a key of its own.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 33) + F.lit(1)).cast("double") / float(1 << 31)
        ahead = F.floor((at + F.lit(1)).cast("double") / draw).cast("long")
        return F.when(at < shards, F.struct(at.alias("shard"), ahead.alias("next"))).otherwise(state)

    def jumps(start: Column, steps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, jump)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    # Few rows jump more than a handful of times; the rest of the worst case,
    # one jump per shard, is only evaluated for rows that still move.
    state = jumps(start, min(shards, 16))
    if shards > 16:
        state = F.when(state["next"] < shards, jumps(state, shards - 16)).otherwise(state)
    return state["shard"].cast("int")


def assign_shards(
    docs: DataFrame,
    shards: int = 8,
    key: str = "doc_id",
    text: str = "text",
    buckets: int = 4096,
) -> DataFrame:
    """Each document's shard, its place in it, and its shard once one more is appended.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, 2, ... within the shard) and ``grown_shard``.

    Slots are counted without sorting a shard in one task: each shard is cut
    into ``buckets`` by a hash of the row, rows are numbered inside their
    bucket, and the bucket's start is the number of rows before it.  The
    table of starts has at most ``shards * buckets`` rows.

    A null text has no bytes (size 1, checksum 0).  Repeated rows each get a
    slot of their own.  An empty table gives an empty result.
    """
    data = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    row_key = F.col(key)
    sized = docs.select(
        row_key.alias("key"),
        (F.octet_length(data) + F.lit(1)).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        jump_shard(row_key, shards).alias("shard"),
        jump_shard(row_key, shards + 1).alias("grown_shard"),
    ).withColumn("bucket", F.pmod(F.xxhash64("key", "size", "text_crc32"), F.lit(buckets)).cast("int"))
    placed = materialise(sized, new_run_dir(docs.sparkSession, "shards"))

    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "bucket")
        .count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy("shard", "bucket").orderBy("key", "size", "text_crc32")
    return (
        placed.withColumn("place", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), ["shard", "bucket"])
        .select(
            F.col("key").alias(key),
            "size",
            "text_crc32",
            "shard",
            (F.col("start") + F.col("place")).cast("long").alias("slot"),
            "grown_shard",
        )
    )
