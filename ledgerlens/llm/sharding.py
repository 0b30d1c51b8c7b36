"""Uniform shuffle of a corpus into shards, in two passes.

The first pass scatters the records into buckets by seeded hashes, so that a
bucket is a uniform sample of about ``bucket_bytes`` and fits in a task's
memory. The second shuffles each bucket by Fisher-Yates and writes it. The
buckets laid end to end are a uniform random order of the corpus, and a shard
is a stretch of it. Everything runs as built-in SQL functions.
"""

import math

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from ..sources.workspace import materialize, run_folder

BUCKET_BYTES = 16 << 20


def scatter_and_shuffle(docs: DataFrame, path: str, text: str = "text", bucket_bytes: int = BUCKET_BYTES,
                        seed: int = 42) -> DataFrame:
    """Write ``docs`` to ``path`` in shuffled buckets and read them back as
    ``(bucket, position, record)``.

    A record's bucket follows from its place in the input and the seed, not
    from its contents, so repeated rows and frequent keys scatter like any
    other. The input should be a stored table: its tasks then see the same
    rows in the same order when a lost executor makes them run again.
    """
    total = docs.agg(F.sum(F.octet_length(F.coalesce(F.col(f"`{text}`"), F.lit(""))) + 64)).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    records = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"),
                          F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)).alias("draw"))
    # Sorted by their draw, the records of a bucket reach the shuffle in an
    # order that does not depend on how they arrived.
    scattered = (records.withColumn("bucket", F.pmod("draw", F.lit(buckets)).cast("int"))
                 .repartition("bucket").sortWithinPartitions("bucket", "draw"))
    shuffled = (scattered.groupBy("bucket").agg(F.collect_list("record").alias("records"))
                .select("bucket", F.posexplode(F.shuffle("records", seed)).alias("position", "record")))
    return materialize(shuffled, path)


def shuffle_into_shards(docs: DataFrame, shards: int = 16, text: str = "text", bucket_bytes: int = BUCKET_BYTES,
                        seed: int = 42) -> DataFrame:
    """``docs`` in random order over ``shards`` shards: all rows and columns,
    and ``shard`` and ``slot``, the record's place in its shard from 0.

    Shards differ by at most one record. Input columns named ``shard`` or
    ``slot`` are replaced.
    """
    stored = scatter_and_shuffle(docs, f"{run_folder(docs.sparkSession, 'shards')}/buckets", text, bucket_bytes, seed)
    sizes = stored.groupBy("bucket").agg(F.count("*").alias("n"))
    count = sizes.agg(F.sum("n")).first()[0] or 0
    # One row per bucket, that is per ``bucket_bytes`` of text.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    rank = F.col("start") + F.col("position")
    # The first ``longer`` shards hold one record more than the others.
    short, longer = divmod(count, shards)
    edge = longer * (short + 1)
    shard = F.when(rank < edge, F.floor(rank / (short + 1))).otherwise(longer + F.floor((rank - edge) / max(short, 1)))
    slot = F.when(rank < edge, rank % (short + 1)).otherwise((rank - edge) % max(short, 1))
    kept = [F.col("record").getField(c).alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return stored.join(starts, "bucket").select(*kept, shard.cast("int").alias("shard"), slot.alias("slot"))
