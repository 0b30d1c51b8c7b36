"""A corpus as token ids on disk, in Simple-8b words.

Documents are encoded in ascending order of their id, each closed by an end id,
and written as segments of whole documents. A segment holds the documents' ids
and lengths and its token ids as one Simple-8b string (see ``simple8b``), whose
block offsets let a reader decode all blocks at once. Segments lie in a Parquet
folder, so Spark commits, finds and reads them on any storage.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from . import simple8b
from .tokens import encoder, read_model

#: A segment is closed once it holds this many token ids.
SEGMENT_IDS = 1 << 20

SEGMENT = "part int, segment int, keys array<string>, lengths array<long>, n_ids long, ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int, doc_id: str = "doc_id",
                      text: str = "text") -> str:
    """Encode ``docs`` and write them to the new folder ``path``.

    Order: ascending ``doc_id``, NULL first; rows that repeat an id follow each
    other in an order fixed by their texts. A NULL text is empty, and its
    document is the end id alone.
    """
    model, ending = read_model(tokenizer), np.array([end], dtype="<u4").tobytes()

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, keys, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def closed() -> pd.DataFrame:
            lengths = [len(i) // 4 for i in ids]
            data = simple8b.encode(np.frombuffer(b"".join(ids), dtype="<u4"))
            return pd.DataFrame({"part": [part], "segment": [number], "keys": [keys], "lengths": [lengths],
                                 "n_ids": [sum(lengths)], "ids": [data]})
        with encoder(model) as words:
            for batch in batches:
                for key, own in zip(batch["key"], words.encode(batch["text"])):
                    keys.append(key)
                    ids.append(own + ending)
                    size += len(own) // 4 + 1
                    if size >= SEGMENT_IDS:
                        yield closed()
                        number, keys, ids, size = number + 1, [], [], 0
        if keys:
            yield closed()

    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"),
                       F.xxhash64(F.col(f"`{text}`")).alias("tie"))
    (rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .select(F.col("doc_id").cast("string").alias("key"), "text")
     .mapInPandas(segments, SEGMENT).write.parquet(path))
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the files at
    ``path``: its id as text, how many ids all documents before it have, and
    its own ids as little-endian unsigned 32-bit integers."""
    stored = spark.read.parquet(path)
    # One row per task that wrote segments, then the segments of each task.
    totals = stored.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("total").over(before(Window.orderBy("part"))), F.lit(0)).alias("base"))
    starts = (stored.select("part", "segment", "n_ids").join(parts, "part")
              .select("part", "segment", (F.col("base") + F.coalesce(
                  F.sum("n_ids").over(before(Window.partitionBy("part").orderBy("segment"))), F.lit(0))).alias("start")))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, lengths, start, data in zip(batch["keys"], batch["lengths"], batch["start"], batch["ids"]):
                ids = simple8b.decode(data).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                begins = ends - lengths
                yield pd.DataFrame({"doc_id": keys, "start": start + begins, "n_tokens": lengths,
                                    "ids": [ids[4 * a:4 * b] for a, b in zip(begins, ends)]})

    return (stored.join(starts, ["part", "segment"]).select("keys", "lengths", "start", "ids")
            .mapInPandas(documents, "doc_id string, start long, n_tokens long, ids binary"))
