"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cover a text's bytes from start to end. Wherever a token of
each ends at the same byte, the text can be cut, and the tokens between two
cuts form a group. The last tokens of a group are linked.

The ends of many texts, laid one after the other, are merged by merge-path
partitioning: binary searches on evenly spaced diagonals of the merge divide it
into pieces of equal work that do not depend on each other. Each piece emits
the ends that overlap in it; an end whose two tokens fall on both sides of a
cut is found when the pieces are stitched together.

How often two ids are linked is counted over the whole corpus. Linked tokens
end in the same bytes, so one is a suffix of the other: the table of counts has
at most as many rows as both vocabularies have bytes, however large the corpus
is, and every worker can hold it.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ..sources.workspace import materialize, run_folder
from .texts import small_batches
from .tokens import PieceEncoder, WordEncoder, encoder, read_model

#: Tokens of both sides that a piece merges.
PIECE = 1 << 16
#: Words that a worker keeps for each tokenizer.
MAX_KEPT = 350_000
#: Texts that are aligned at a time, which bounds memory.
STRIDE = 200

ALIGNED = "key string, n_a long, n_b long, n_groups long, links binary, groups string"


def split_merge(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many entries of ``a`` are among the first ``d`` of the merge of the
    sorted arrays ``a`` and ``b``, for each ``d`` of ``diagonals``. Of equal
    entries, that of ``a`` comes first."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = np.zeros(len(diagonals), dtype=bool)
        taken[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low, high = np.where(open_ & taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places of the entries that the strictly rising arrays ``a`` and ``b`` share."""
    diagonals = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    in_a = split_merge(a, b, diagonals)
    in_b = diagonals - in_a
    found = []
    for i, i_end, j, j_end in zip(in_a, in_a[1:], in_b, in_b[1:]):
        if 0 < i and j < len(b) and a[i - 1] == b[j]:  # cut in two by the diagonal
            found.append(([i - 1], [j]))
        if i < i_end and j < j_end:
            at = np.minimum(np.searchsorted(b[j:j_end], a[i:i_end]), j_end - j - 1)
            same = np.flatnonzero(b[j:j_end][at] == a[i:i_end])
            found.append((i + same, j + at[same]))
    joined = lambda side: np.concatenate([np.zeros(0, dtype=np.int64), *(f[side] for f in found)]).astype(np.int64)
    return joined(0), joined(1)


def byte_level_tokens(words: WordEncoder) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary, in which every byte
    is written as a printable character: itself, or the next free one from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {b: b for b in printable} | {256 + n: b for n, b in enumerate(others)}
    size = words.tokenizer.get_vocab_size()
    return [bytes(byte.get(ord(c), 63) for c in words.tokenizer.id_to_token(i) or "") for i in range(size)]


def piece_tokens(pieces: PieceEncoder) -> list[bytes]:
    """The bytes of each sentencepiece token."""
    model = pieces.tokenizer
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))]


class Aligner:
    """Aligns the tokens of a byte-level tokenizer (A) and a sentencepiece
    model (B), both over a text with a space before it."""

    def __init__(self, a: WordEncoder, b: PieceEncoder):
        self.encoders = a, b
        self.tokens = byte_level_tokens(a), piece_tokens(b)
        self.sizes = [np.array([len(t) for t in own], dtype=np.int64) for own in self.tokens]
        n_a, n_b = map(len, self.tokens)
        self.spelled = ([f"{i}{c}" for i in range(n_a) for c in ",|"] + [f"{i}{c}" for i in range(n_b) for c in ",;"])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray], list[str]]:
        """For each text: its tokens of A and of B, its groups, its links as
        ``id of A * size of B + id of B``, and its groups spelled out. A text
        that either tokenizer does not give back has none."""
        spaced = [" " + text if text else "" for text in texts]
        ids = [[np.frombuffer(i, dtype="<u4") for i in self.encoders[0].encode(spaced)],
               [np.frombuffer(i, dtype="<u4") for i in self.encoders[1].encode(texts)]]
        for row, text in enumerate(spaced):
            data = text.encode("utf-8", "surrogatepass")
            if any(b"".join(map(own.__getitem__, side[row].tolist())) != data for own, side in zip(self.tokens, ids)):
                ids[0][row] = ids[1][row] = np.zeros(0, dtype="<u4")
        n_a, n_b = (np.array([len(i) for i in side], dtype=np.int64) for side in ids)
        a, b = (np.concatenate(side).astype(np.int64) for side in ids)
        in_a, in_b = common_ends(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))
        groups = np.diff(np.searchsorted(in_a, np.cumsum(n_a)), prepend=0)
        links = np.split(a[in_a] * len(self.tokens[1]) + b[in_b], np.cumsum(groups)[:-1])
        # Each group's tokens of A come before its tokens of B.
        order = np.zeros(len(a) + len(b), dtype=np.int64)
        a_codes, b_codes = 2 * a, 2 * (b + len(self.tokens[0]))
        a_codes[in_a] += 1
        b_codes[in_b] += 1
        order[np.arange(len(a)) + np.repeat(np.concatenate([[0], in_b[:-1] + 1]) if len(in_b) else in_b, np.diff(in_a, prepend=-1))] = a_codes
        order[np.arange(len(b)) + np.repeat(in_a + 1, np.diff(in_b, prepend=-1))] = b_codes
        ends = np.cumsum(n_a + n_b)
        spelled = ["".join(map(self.spelled.__getitem__, order[start:end].tolist()))[:-1]
                   for start, end in zip(ends - n_a - n_b, ends)]
        return n_a, n_b, groups, links, spelled


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, digest: bool = False, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Align the tokens of the byte-level tokenizer file ``byte_level`` (A) and
    the sentencepiece model file ``pieces`` (B) in every row of ``docs``.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups and
    of links, ``n_best`` (links that are as frequent in the corpus as any of
    their id of B), ``count_sum`` (the sum of the links' frequencies), and
    ``groups``, spelled as ``a1,a2|b1;a3|b2`` or, with ``digest``, the SHA-256
    of that. Strings of special tokens are ordinary text. NULL and empty texts,
    and texts that a tokenizer does not give back byte for byte, have no tokens
    and empty ``groups``.
    """
    spark, models = docs.sparkSession, (read_model(byte_level), read_model(pieces))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with encoder(models[0], special=False, max_kept=MAX_KEPT) as a, encoder(models[1], kind=PieceEncoder, max_kept=MAX_KEPT) as b:
            aligner = Aligner(a, b)
            for batch in batches:
                for at in range(0, len(batch), STRIDE):
                    n_a, n_b, groups, links, spelled = aligner.align(list(batch["text"][at:at + STRIDE]))
                    if digest:
                        spelled = [hashlib.sha256(s.encode()).hexdigest() if s else "" for s in spelled]
                    yield pd.DataFrame({"key": batch["key"][at:at + STRIDE].to_numpy(), "n_a": n_a, "n_b": n_b, "n_groups": groups,
                                        "links": [own.astype("<u8").tobytes() for own in links], "groups": spelled})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            link, n = np.unique(np.frombuffer(b"".join(batch["links"]), dtype="<i8"), return_counts=True)
            yield pd.DataFrame({"link": link, "n": n})

    with small_batches(spark):
        rows = materialize(docs.select(F.col(f"`{doc_id}`").cast("string").alias("key"), F.col(f"`{text}`").alias("text"))
                           .mapInPandas(align, ALIGNED), f"{run_folder(spark, 'alignment')}/rows")
        counts = (rows.select("links").mapInPandas(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
                  .toPandas().sort_values("link"))
    with encoder(models[1], kind=PieceEncoder) as b:
        of_b = counts["link"] % b.tokenizer.get_piece_size()
    best = counts["n"] == counts["n"].groupby(of_b).transform("max")
    shared = spark.sparkContext.broadcast(tuple(c.to_numpy() for c in (counts["link"], counts["n"], best)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        link, n, best = shared.value
        for batch in (whole[at:at + 5 * STRIDE] for whole in batches for at in range(0, len(whole), 5 * STRIDE)):
            at = np.searchsorted(link, np.frombuffer(b"".join(batch["links"]), dtype="<i8"))
            owner, size = np.repeat(np.arange(len(batch)), batch["links"].map(len) // 8), len(batch)
            sums = np.concatenate([[0], np.cumsum(n[at])])
            ends = np.cumsum(np.bincount(owner, minlength=size))
            yield batch.drop(columns="links").assign(
                n_links=batch["n_groups"], n_best=np.bincount(owner[best[at]], minlength=size),
                count_sum=sums[ends] - np.concatenate([[0], sums[ends][:-1]]))

    kind = docs.schema[doc_id].dataType
    scored = rows.mapInPandas(score, "key string, n_a long, n_b long, n_groups long, groups string, n_links long, n_best long, count_sum long")
    return scored.select(F.col("key").cast(kind).alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
