"""SimHash near-duplicates, found through Golay-code keys.

A text's fingerprint has 64 bits; a bit is 1 if it is set in over half of the
XXH64 hashes of the text's shingles. Two texts are linked if their
fingerprints differ in at most two bits.

Links are sought between distinct fingerprints only, so copies cost nothing.
The 64 bits are cut into segments of 23, 23 and 18. Two errors leave one
segment untouched, and the segment after it then holds at most two errors and
shares a Golay codeword (see ``golay``). The untouched segment together with a
codeword of the next is a key; fingerprints that share one are compared.

A key shared by more than ``MAX_PAIRED`` fingerprints, as in a large family of
near copies, is not compared pair by pair. Two fingerprints within two bits
have a common point at most one bit away from both, so the members of such
groups are gathered by these points: at most 65 fingerprints have a point in
common, and all of them are linked.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.window import Window

from ..sources.workspace import materialize, run_folder
from .components import connected_components
from .golay import near_codewords
from .texts import free_names

SEED = 42
#: Key groups up to this size are compared pair by pair; larger ones by points.
MAX_PAIRED = 32
MAX_DISTANCE = 2
#: Start and width of each segment, and of the one that is decoded with it.
SEGMENTS = ((0, 23, 23, 23), (23, 23, 46, 18), (46, 18, 0, 23))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text; 0 for NULL or a text without words.

    A-Z are lower-cased and words are separated by ASCII white space. A text of
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(shingle: int):
    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64)
            yield pd.Series(values.view(np.int64))
    return of_texts


@F.pandas_udf(T.ArrayType(T.LongType()))
def segment_keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for values in batches:
        bits = values.to_numpy(dtype=np.int64).view(np.uint64)
        keys = []
        for number, (start, width, next_start, next_width) in enumerate(SEGMENTS):
            own = (bits >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64)
            other = (bits >> np.uint64(next_start) & np.uint64((1 << next_width) - 1)).astype(np.int64)
            keys.append((number << 35 | own[:, None] << 12) | near_codewords(other))
        yield pd.Series(list(np.concatenate(keys, axis=1)))


def link_fingerprints(prints: DataFrame, folder: str) -> DataFrame:
    """Links ``(a, b)`` that connect every two fingerprints within two bits,
    directly or through others as close. ``prints`` has distinct longs ``f``."""
    keyed = materialize(prints.select("f", F.explode(F.array_distinct(segment_keys("f"))).alias("key")),
                        f"{folder}/keys")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(keyed.join(sizes, "key"), f"{folder}/shared")
    close = lambda x, y: F.bit_count(x.bitwiseXOR(y)) <= MAX_DISTANCE
    pairs = (shared.where(F.col("n") <= MAX_PAIRED).groupBy("key").agg(F.sort_array(F.collect_list("f")).alias("fs"))
             .select("fs", F.explode("fs").alias("a"))
             .select("a", F.explode(F.filter("fs", lambda b: (b < F.col("a")) & close(b, F.col("a")))).alias("b")))
    points = F.concat(F.array("f"), F.transform(F.sequence(F.lit(0), F.lit(63)),
                                                lambda i: F.col("f").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i))))
    gathered = (shared.where(F.col("n") > MAX_PAIRED).select("f").distinct()
                .select("f", F.explode(points).alias("point"))
                .groupBy("point").agg(F.collect_list("f").alias("fs")).where(F.size("fs") > 1)
                .select(F.explode("fs").alias("a"), F.array_min("fs").alias("b")).where("a != b"))
    return pairs.unionByName(gathered).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id, group, text_hash)`` for every row
    of ``docs``.

    ``fingerprint`` and ``group``, the smallest fingerprint of the group of
    near-duplicates, are longs, and so is ``text_hash``, Spark's own hash of the text; ``component_id`` is the smallest id among the
    documents reachable by links of at most two bits, the document itself
    included, or NULL if none of them has an id. NULL and empty texts have
    fingerprint zero and are linked like any other.
    """
    folder = run_folder(docs.sparkSession, "simhash")
    rows = materialize(docs.select(F.col(f"`{doc_id}`").alias("doc_id"),
                                   fingerprints(shingle)(F.col(f"`{text}`")).alias("fingerprint"),
                                   F.xxhash64(F.col(f"`{text}`")).alias("text_hash")), f"{folder}/rows")
    prints = rows.groupBy(F.col("fingerprint").alias("f")).agg(F.min("doc_id").alias("least"))
    roots = connected_components(link_fingerprints(prints.select("f"), folder))
    placed = prints.join(roots, F.col("f") == F.col("node"), "left").select("f", "least", F.coalesce("root", "f").alias("root"))
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    owner = materialize(placed.join(least, "root").select(F.col("f").alias("fingerprint"), "component_id", F.col("root").alias("group")),
                        f"{folder}/owners")
    return rows.join(owner, "fingerprint").select("doc_id", "fingerprint", "component_id", "group", "text_hash")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one
    with the smallest id; columns are unchanged.

    Exactly one row of each group stays, also where rows repeat. A row without
    an id stays only where its whole group has none.
    """
    found = near_duplicates(docs, doc_id, text, shingle)
    own, spelled, place = free_names(docs, "own_hash", "spelled_id", "place")
    spell = lambda column: F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))
    kept = (found.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
            .select(F.col("first.text_hash").alias(own), spell(F.col("first.doc_id")).alias(spelled)))
    keyed = docs.withColumns({own: F.xxhash64(F.col(f"`{text}`")), spelled: spell(F.col(f"`{doc_id}`"))})
    # Equal rows of one document are still together after the join.
    equal = Window.partitionBy(own, spelled).orderBy(own)
    return (keyed.join(kept, [own, spelled], "left_semi").withColumn(place, F.row_number().over(equal))
            .where(F.col(place) == 1).select(docs.columns))
