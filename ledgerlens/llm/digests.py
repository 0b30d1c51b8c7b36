"""Similarity digests from a text's statistically improbable byte windows.

Every window of 64 bytes gets its Shannon entropy, kept up to date by the counts
of the byte that enters and the byte that leaves. Windows are ranked by how far
their entropy lies from that of ordinary text. A window that is the rarest of
its neighbourhood in many positions is a feature. Texts that share less than
such a window still share shorter ones, so every text also gives the 32 windows
of 16 bytes with the lowest hashes. Features go into a chain of Bloom filters, a
new one after every 160, and two digests are compared by the bits their filters
share beyond chance.
"""

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.window import Window

from ..sources.workspace import materialize, run_folder
from .texts import with_results

WINDOW = 64
SHORT, SHORT_FEATURES = 16, 32
#: A feature is the rarest of at least this many of the neighbourhoods it is in.
POPULAR = 16
#: Entropy of ordinary text in bits, and what is too regular to tell texts apart.
TYPICAL, REGULAR = 4.1, 2.0
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5
#: Longer texts are searched in parts of this many bytes, which bounds memory.
PART = 1 << 20

_SCALE = 1 << 20
_counts = np.arange(WINDOW + 1)
#: n * log2(n) as whole numbers, so that sums of differences stay exact.
_WEIGHT = np.round(_counts * np.log2(np.maximum(_counts, 1)) * _SCALE).astype(np.int64)
_GAIN = np.diff(_WEIGHT)
_NONE = np.int64(np.iinfo(np.int64).max)


def rarity(data: np.ndarray) -> np.ndarray:
    """For each byte, how rare the entropy of the window ending there is: lower
    is rarer, and the largest number stands for a regular window."""
    before, after = np.zeros(len(data), dtype=np.uint8), np.zeros(len(data), dtype=np.uint8)
    for gap in range(1, WINDOW):
        same = (data[gap:] == data[:-gap]).view(np.uint8)
        before[gap:] += same
        after[:-gap] += same
    change = _GAIN[before]
    change[WINDOW:] -= _GAIN[after[:-WINDOW]]
    total = np.cumsum(change)
    stray = np.abs(total - int(WINDOW * (np.log2(WINDOW) - TYPICAL) * _SCALE))
    return np.where(total > int(WINDOW * (np.log2(WINDOW) - REGULAR) * _SCALE), _NONE, (1 << 30) - stray)


def features(parts: list[bytes]) -> list[np.ndarray]:
    """Where the features of each part end."""
    gap = bytes(WINDOW)
    data = np.frombuffer(gap.join(parts) + gap * 2, dtype=np.uint8)
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    starts = np.cumsum(sizes + WINDOW) - sizes - WINDOW
    rank = rarity(data)
    # No neighbourhood reaches from one part into another: a part's first
    # windows would start before it, and a gap follows its last.
    for start, size in zip(starts, sizes):
        rank[start:start + WINDOW - 1] = _NONE
        rank[start + size:start + size + WINDOW] = _NONE
    rank[starts[-1] + sizes[-1]:] = _NONE
    place = np.arange(len(rank))
    key = np.where(rank == _NONE, _NONE, rank << 31 | place)
    key = np.concatenate([key, np.full(-len(key) % WINDOW + WINDOW, _NONE)]).reshape(-1, WINDOW)
    forward = np.minimum.accumulate(key, axis=1).reshape(-1)
    backward = np.minimum.accumulate(key[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    rarest = np.minimum(backward[:-WINDOW + 1], forward[WINDOW - 1:])
    rarest = rarest[rarest != _NONE] & ((1 << 31) - 1)
    popular = np.flatnonzero(np.bincount(rarest, minlength=1) >= POPULAR)
    return [found - start for found, start in zip(np.split(popular, np.searchsorted(popular, starts[1:])), starts)]


def short_features(data: bytes) -> list[int]:
    """Hashes of the text's short windows, a sample that does not depend on
    where they are. Each byte ends one; the first ones reach before the text."""
    padded, lowest = bytes(SHORT - 1) + data, np.zeros(0, dtype=np.uint64)
    for at in range(0, len(data), PART):
        run = np.frombuffer(padded[at:at + PART + SHORT - 1], dtype=np.uint8).astype(np.uint64)
        for size in (1, 2, 4):
            run = run[:-size] | run[size:] << np.uint64(8 * size)
        mixed = run[:-8] * np.uint64(0x9E3779B97F4A7C15) + run[8:] * np.uint64(0xD6E8FEB86659FD93)
        mixed = np.sort((mixed ^ mixed >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F))
        fresh = mixed[np.append(True, mixed[1:] != mixed[:-1])][:SHORT_FEATURES]
        lowest = np.union1d(lowest, fresh)[:SHORT_FEATURES]
    return [xxhash.xxh3_64_intdigest(found.tobytes()) for found in lowest]


def digests(texts: list[str]) -> list[np.ndarray]:
    """The chained filters of each text, as rows of 256 bytes; none for an
    empty text."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    parts = [(number, data[at:at + PART]) for number, data in enumerate(encoded) for at in range(0, len(data), PART)]
    hashes = [short_features(data) for data in encoded]
    begin = 0
    while begin < len(parts):
        end, size = begin, 0
        while end < len(parts) and (end == begin or size + len(parts[end][1]) <= PART):
            size += len(parts[end][1]) + WINDOW
            end += 1
        for (number, data), ends in zip(parts[begin:end], features([p for _, p in parts[begin:end]])):
            hashes[number] += [xxhash.xxh3_64_intdigest(data[e - WINDOW + 1:e + 1]) for e in ends.tolist()]
        begin = end
    out = []
    for own in hashes:
        found = np.array(own, dtype=np.uint64)
        chain = np.zeros((-(-len(found) // FILTER_FEATURES), FILTER_BITS), dtype=np.uint8)
        row = np.arange(len(found)) // FILTER_FEATURES
        for k in range(HASHES):
            chain[row, (found >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = 1
        out.append(np.packbits(chain, axis=1))
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """From 0 to 1: for each filter of the shorter digest the best match in the
    other, on average. Equal digests give 1, an empty and another one 0."""
    if np.array_equal(one, other):
        return 1.0
    if not len(one) or not len(other):
        return 0.0
    if (len(one), one.tobytes()) > (len(other), other.tobytes()):
        one, other = other, one
    right = np.unpackbits(other, axis=1).astype(np.float32)
    full, best = right.sum(axis=1), []
    for row in np.array_split(one, -(-len(one) // 256)):
        left = np.unpackbits(row, axis=1).astype(np.float32)
        own = left.sum(axis=1)[:, None]
        chance, most = own * full / FILTER_BITS, np.minimum(own, full)
        best.append(np.clip((left @ right.T - chance) / np.maximum(most - chance, 1), 0, 1).max(axis=1))
    return float(np.concatenate(best).mean())


def spelled(digest: np.ndarray) -> str:
    return base64.b64encode(digest.tobytes()).decode()


def parsed(digest: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(digest), dtype=np.uint8).reshape(-1, FILTER_BITS // 8)


def fingerprint_texts(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """``docs`` with each text's digest as a string, empty for an empty or NULL
    text. An input column of that name is replaced."""
    @F.pandas_udf(T.StringType())
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([spelled(d) for d in digests([t or "" for t in texts])], dtype=object)
    return with_results(docs, {fingerprint: of_texts(F.col(f"`{text}`"))})


def spliced(text: str, following: str) -> str:
    """``text`` with its last half replaced by the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


RESULT = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(texts: list[str]) -> list[tuple]:
    """``RESULT`` for every text but the last, each with the one after it."""
    edited = [spliced(a, b) for a, b in zip(texts, texts[1:])]
    own, changed = digests(texts), digests(edited)
    return [(len(text), hashlib.sha256(new.encode("utf-8", "surrogatepass")).hexdigest(), spelled(a), spelled(b),
             likeness(a, b), likeness(a, after))
            for text, new, a, b, after in zip(texts, edited, own, changed, own[1:])]


def compare_with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How well digests hold against edits: every document beside the one that
    follows in descending order of ``doc_id``, and beside its own text spliced
    with that one's. After the last document comes the first.

    Rows without an id come last, rows that repeat one in an order fixed by
    their texts. A NULL text is empty. Texts are sorted once, by range; only the
    first and last text of each range are kept to be matched across ranges.
    """
    names = [column.split(" ")[0] for column in RESULT.split(", ")]
    edge_names = ["key", "part", "first", "last"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, first, held = TaskContext.get().partitionId(), None, None
        for batch in batches:
            for at in range(0, len(batch), 1000):
                keys, texts = list(batch["key"][at:at + 1000]), list(batch["text"][at:at + 1000])
                if held is None:
                    first = texts[0]
                else:
                    keys, texts = [held[0], *keys], [held[1], *texts]
                held = keys[-1], texts[-1]
                if len(texts) > 1:
                    rows = [(key, None, None, None, *found) for key, found in zip(keys, _compared(texts))]
                    yield pd.DataFrame(rows, columns=[*edge_names, *names])
        if held is not None:
            yield pd.DataFrame([(held[0], part, first, held[1], *[None] * len(names))], columns=[*edge_names, *names])

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, *_compared([a, b])[0]) for key, a, b in zip(batch["key"], batch["last"], batch["next"])]
            yield pd.DataFrame(rows, columns=["key", *names])

    column = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), column.alias("text"), F.xxhash64(column).alias("tie"))
    order = [F.desc_nulls_last("doc_id"), F.asc("tie")]
    stored = materialize(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).select(F.col("doc_id").cast("string").alias("key"), "text")
        .mapInPandas(compare, f"key string, part int, first string, last string, {RESULT}"),
        f"{run_folder(docs.sparkSession, 'digests')}/compared")
    # One row per range of documents.
    edges = stored.where("part is not null").select(*edge_names)
    along = Window.orderBy("part")
    start = F.first("first").over(along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    joined = edges.select("key", "last", F.coalesce(F.lead("first").over(along), start).alias("next"))
    closed = joined.mapInPandas(close, f"key string, {RESULT}")
    return (stored.where("part is null").select("key", *names).unionByName(closed)
            .select(F.col("key").cast(docs.schema[doc_id].dataType).alias("doc_id"), *names))
