"""Scoring texts by deleted interpolation of word n-grams.

Training texts are counted in two parts. Maximum-likelihood estimates come from
one, and expectation-maximisation on the counts of the other learns how much to
trust them. Scores then use the counts of both.

A word's probability after another mixes the share of that pair among the pairs
of its first word with the word's own probability, which mixes its share of all
tokens with a uniform share for all words, seen or not. The weight of the pairs
depends on how often the first word was seen.

All pairs of words are counted. A text's score is that of as many unseen words,
plus a gain for each of its words and pairs that were seen. Words and pairs go
by 64-bit hashes. The gains of common ones are sent to every worker; those of
all others are joined, and none of these is frequent enough to be a hot key.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from ..sources.workspace import materialize, run_folder

#: A word or pair is common if it is more than one in so many tokens, which
#: bounds how many there are.
COMMON = 1_000_000
ROUNDS = 30
#: Texts that are cut into words at a time, which bounds memory.
STRIDE = 1000
#: Stands for the end of a text; no word has a space.
END = b" "


def tokens(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word and end of the texts: the number of its text, the hash of
    the token before it, and its own. An end comes before the first word."""
    split = [[*t.encode("utf-8", "surrogatepass").lower().split(), END] for t in texts]
    sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    hashes = map(xxhash.xxh3_64_intdigest, chain.from_iterable(split))
    word = np.fromiter(hashes, dtype=np.uint64, count=sizes.sum()).view(np.int64)
    return np.repeat(np.arange(len(split)), sizes), np.roll(word, 1), word


def pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    turned = word.view(np.uint64)
    return before ^ (turned << np.uint64(1) | turned >> np.uint64(63)).view(np.int64)


def pair_hash(before: str, word: str) -> Column:
    """``pair_hashes`` as an expression."""
    return F.col(before).bitwiseXOR(F.shiftleft(word, 1).bitwiseOR(F.shiftrightunsigned(word, 63)))


def pair_counts(train: DataFrame) -> DataFrame:
    """``(before, word, kept, deleted)``: how often each pair of tokens of
    ``train(text, deleted)`` occurs in either part."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for deleted, texts in batch.groupby("deleted")["text"]:
                for at in range(0, len(texts), STRIDE):
                    _, before, word = tokens(texts[at:at + STRIDE])
                    _, first, n = np.unique(pair_hashes(before, word), return_index=True, return_counts=True)
                    yield pd.DataFrame({"before": before[first], "word": word[first],
                                        "kept": n * (not deleted), "deleted": n * bool(deleted)})

    return (train.mapInPandas(count, "before long, word long, kept long, deleted long")
            .groupBy("before", "word").agg(F.sum("kept").alias("kept"), F.sum("deleted").alias("deleted")))


def with_word_counts(pairs: DataFrame, words: DataFrame, common: Column, side: str) -> DataFrame:
    """``pairs`` with ``kept_`` and ``n_`` of the word in the column ``side``."""
    named = lambda rows: rows.select(F.col("word").alias(side), F.col("kept").alias(f"kept_{side}"), F.col("n").alias(f"n_{side}"))
    often = F.broadcast(named(words.where(common)))
    rest = pairs.join(often, side, "left_anti").join(named(words.where(~common)), side)
    return pairs.join(often, side).unionByName(rest)


def mixture(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of the columns of ``estimates`` that make ``counts`` most likely,
    by expectation-maximisation."""
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(ROUNDS):
        share = estimates * weights
        total = share.sum(axis=1, keepdims=True)
        share = np.divide(share, total, out=np.zeros_like(share), where=total > 0)
        gained = counts @ share + 1e-3
        weights = gained / gained.sum()
    return weights


def pair_trust(paired: DataFrame, single: Column) -> list[float]:
    """Weight of the pairs after a word seen ``2 ** i`` times or more, for each
    ``i``. ``single`` is the estimate for the second word alone."""
    # Only the ratio of both estimates matters. In steps of an eighth of a
    # power of two it has few values, whatever the size of the corpus.
    ratio = F.when(F.col("kept") > 0, F.round(8 * F.log2(F.col("kept") / F.col("kept_before") / single)))
    falls = (paired.where("deleted > 0 and kept_before > 0")
             .groupBy(F.floor(F.log2("kept_before")).alias("size"), ratio.alias("ratio"))
             .agg(F.sum("deleted").alias("n")).toPandas())
    if falls.empty:
        return [0.5] * 64
    falls["ratio"] = np.exp2(falls["ratio"].astype(float) / 8).fillna(0.0)
    learned = {size: mixture(np.stack([own["ratio"], np.ones(len(own))], axis=1), own["n"].to_numpy(dtype=float))[0]
               for size, own in falls.groupby("size")}
    return np.interp(np.arange(64), list(learned), list(learned.values())).tolist()


def score_texts(docs: DataFrame, train: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row of ``docs`` with a model of the texts of ``train``.

    Returns ``doc_id``, ``n_tokens`` and ``n_known`` (tokens seen in training;
    the end of the text is a token), ``train_tokens``, ``base_score`` (log10
    probability with single-word counts, each raised by one half) and
    ``score`` (that of the interpolated model). NULL is an empty text.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "scoring")
    column = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    # A fifth of the training texts is deleted from the estimates. Equal texts
    # are on the same side.
    train = train.select(column.alias("text"), (F.pmod(F.xxhash64(column), F.lit(5)) == 0).alias("deleted"))
    pairs = materialize(pair_counts(train), f"{folder}/pairs")
    words = materialize(pairs.groupBy("word").agg(F.sum("kept").alias("kept"), F.sum("deleted").alias("deleted"))
                        .withColumn("n", F.col("kept") + F.col("deleted")), f"{folder}/words")
    falls = words.groupBy("kept").agg(F.sum("deleted").alias("deleted"), F.count("*").alias("types")).toPandas()
    types, kept = int(falls["types"].sum()), max(int((falls["kept"] * falls["types"]).sum()), 1)
    total = int((falls["kept"] * falls["types"] + falls["deleted"]).sum())
    seen, uniform = mixture(np.stack([falls["kept"] / kept, np.full(len(falls), 1 / (types + 1))], axis=1),
                            falls["deleted"].to_numpy(dtype=float)).tolist() if types else (0.0, 1.0)
    unseen = uniform / (types + 1)

    common = lambda n: n * COMMON > total
    paired = pairs
    for side in ("before", "word"):
        paired = with_word_counts(paired, words, common(F.col("n")), side)
    trust = pair_trust(paired, seen / kept * F.col("kept_word") + unseen)
    trusted = lambda n: F.get(F.array(*map(F.lit, trust)), F.floor(F.log2(n)).cast("int"))
    alone = lambda n: seen / max(total, 1) * F.col(n) + unseen
    both, weight = F.col("kept") + F.col("deleted"), trusted("n_before")
    # Every token but the last is also the one before another, and an end is
    # before the first: what a pair owes to its first word alone is counted there.
    gains = materialize(
        words.select(F.col("word").alias("term"), "n", F.log10((1 - trusted("n")) * alone("n") / unseen).alias("gain"),
                     common(F.col("n")).alias("common"))
        .unionByName(paired.select(
            pair_hash("before", "word").alias("term"), F.lit(0).cast("long").alias("n"),
            F.log10(1 + weight * both / F.col("n_before") / ((1 - weight) * alone("n_word"))).alias("gain"),
            common(both).alias("common"))), f"{folder}/gains")
    often = gains.where("common").select("term", "n", "gain").toPandas().sort_values("term")
    # The last entry adds nothing and stands for all larger hashes.
    shared = spark.sparkContext.broadcast((np.append(often["term"].to_numpy(dtype=np.int64), np.iinfo(np.int64).max),
                                           np.append(often["n"].to_numpy(dtype=np.int64), 0),
                                           np.append(often["gain"].to_numpy(dtype=float), 0.0)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, counts, gain = shared.value
        base = np.log10(2 * counts + 1)
        for batch in batches:
            for at in range(0, len(batch), STRIDE):
                part = batch[at:at + STRIDE]
                row, before, word = tokens(part["text"])
                own = np.stack([word, pair_hashes(before, word)], axis=1).reshape(-1)
                of = np.repeat(row, 2)
                place = np.searchsorted(terms, own)
                found = terms[place] == own
                add = lambda values: np.bincount(of[found], values[place[found]], len(part))
                ends = np.cumsum(np.bincount(of[~found], minlength=len(part)))[:-1]
                yield pd.DataFrame({
                    "key": part["key"].to_numpy(), "n_tokens": np.bincount(row, minlength=len(part)),
                    "n_known": add(counts > 0).astype(np.int64), "base_score": add(base), "score": add(gain),
                    "terms": np.split(own[~found], ends)})

    kind = docs.schema[doc_id].dataType
    scored = materialize(
        docs.select(F.col(f"`{doc_id}`").cast("string").alias("key"), column.alias("text"))
        .mapInPandas(score, "key string, n_tokens long, n_known long, base_score double, score double, terms array<long>")
        .withColumn("row", F.monotonically_increasing_id()), f"{folder}/scored")
    rest = (scored.select("row", F.explode("terms").alias("term")).join(gains.where("not common"), "term")
            .groupBy("row").agg(F.count_if(F.col("n") > 0).alias("more_known"), F.sum(F.log10(2 * F.col("n") + 1)).alias("more_base"),
                                F.sum("gain").alias("more")))
    add = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    base = float(np.log10(0.5 / (total + 0.5 * (types + 1))))
    return scored.drop("terms").join(rest, "row", "left").select(
        F.col("key").cast(kind).alias("doc_id"), "n_tokens", add("n_known", "more_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("n_tokens") * base + add("base_score", "more_base")).alias("base_score"),
        (F.col("n_tokens") * float(np.log10(unseen)) + add("score", "more")).alias("score"))
