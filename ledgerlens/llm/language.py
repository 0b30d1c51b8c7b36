"""Language identification with character language models.

Every language gets an interpolated Kneser-Ney model of its words' characters,
with word boundaries as characters. The n-grams of all languages lie in one
sorted array of hashes per order, beside a column of probabilities for each
language. A text belongs to the language with the lowest cross-entropy per
character. Labelled texts left out of training calibrate the confidence and
the entropy above which a text is rejected.
"""

from collections.abc import Iterable, Iterator
from copy import copy
from functools import reduce

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, functions as F, types as T

from ..sources.workspace import materialize, run_folder
from .texts import free_names, with_results

#: Labelled documents per language, as expected number, that the models and
#: their calibration are fitted on.
SAMPLE_DOCS = 1000
ORDER = 4
#: Words whose scores a worker keeps; results never depend on it.
MAX_KEPT = 300_000
STRIDE = 500
UNDETERMINED = "und"
#: Rejection limits are set for lengths from each power of two to the next.
BANDS = 32

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Grams:
    """The characters of some words, each between two boundaries, and the hash
    of the ``order`` characters that end at each place."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        self.sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.place = np.arange(len(self.codes)) - np.repeat(self.starts, self.sizes)
        self.hashes = [np.zeros(len(self.codes), dtype=np.uint64)]

    def of(self, order: int) -> np.ndarray:
        while len(self.hashes) <= order:
            longer = (self.codes + np.uint64(1)) * _BASE
            longer[1:] += self.hashes[-1][:-1] * np.uint64(0xD6E8FEB86659FD93)
            self.hashes.append(longer ^ longer >> np.uint64(29))
        return self.hashes[order]

    def context(self, order: int) -> np.ndarray:
        """Hash of the ``order - 1`` characters before each place."""
        before = np.zeros(len(self.codes), dtype=np.uint64)
        before[1:] = self.of(order - 1)[:-1]
        return before


def kneser_ney(words: list[str], counts: np.ndarray, order: int) -> list[tuple[np.ndarray, ...]]:
    """Per order from 1: n-gram hashes with their discounted probability, and
    context hashes with the weight of the next lower order."""
    grams, tables = Grams(words), []
    weight = np.repeat(counts, grams.sizes)
    for n in range(1, order + 1):
        there = grams.place >= max(n - 1, 1)
        hashes, contexts = grams.of(n)[there], grams.context(n)[there]
        if n < order:
            # Count the different characters before an n-gram; one that starts
            # its word has none, and keeps its own count.
            longer, first = np.unique(grams.of(n + 1)[there & (grams.place >= n)], return_index=True)
            inner = grams.of(n)[there & (grams.place >= n)][first]
            inner_context = grams.context(n)[there & (grams.place >= n)][first]
            edge = there & (grams.place == n - 1)
            hashes = np.concatenate([inner, grams.of(n)[edge]])
            contexts = np.concatenate([inner_context, grams.context(n)[edge]])
            values = np.concatenate([np.ones(len(inner)), weight[edge]])
        else:
            values = weight[there].astype(float)
        keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        totals = np.bincount(inverse, values, len(keys))
        once, twice = (totals == 1).sum(), (totals == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        of, group = np.unique(contexts[first], return_inverse=True)
        mass = np.bincount(group, totals, len(of))
        spared = np.bincount(group, np.minimum(totals, discount), len(of)) / mass
        tables.append((keys, np.maximum(totals - discount, 0) / mass[group], of, spared))
    return tables


def merged(tables: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
    """One sorted hash array, with a column of values per language. A last row
    stands for hashes that are not there."""
    keys = reduce(np.union1d, [k for k, _ in tables])
    values = np.full((len(keys) + 1, len(tables)), missing, dtype=np.float32)
    for column, (own, value) in enumerate(tables):
        values[np.searchsorted(keys, own), column] = value
    return keys, values


def look_up(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    keys, values = table
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return values[np.where(keys[at] == hashes, at, len(keys))]


def excerpts(text: str) -> list[str]:
    """The text's words, and up to four runs each of one, two, four and so on
    of them."""
    words, size = WORD.findall(text.lower()), 1
    found = [" ".join(words)]
    while size < len(words):
        found += [" ".join(words[at:at + size]) for at in range(0, min(len(words) - size + 1, 4 * size), size)]
        size *= 2
    return found


def band(sizes: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(sizes, 1)).astype(int), BANDS - 1)


class LanguageModels:
    """Character models of several languages. ``limits`` and ``sharpness`` come
    from ``calibrate``."""

    def __init__(self, words: dict[str, tuple[list[str], np.ndarray]], order: int = ORDER):
        self.languages = sorted(words)
        fitted = [kneser_ney(*words[name], order) for name in self.languages]
        self.tables = [(merged([f[n][:2] for f in fitted], 0.0), merged([f[n][2:] for f in fitted], 1.0))
                       for n in range(order)] if fitted else []
        self.limits = np.full((len(self.languages), BANDS), np.inf)
        self.sharpness = 10.0
        self.kept: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages)), dtype=np.float32)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"kept": {}, "scores": self.scores[:0]}

    def word_bits(self, words: list[str]) -> np.ndarray:
        """Bits that each language needs for each word and its end."""
        grams = Grams(words)
        chance = np.full((len(grams.codes), len(self.languages)), 1 / 0x110000)
        for n, (gains, spared) in enumerate(self.tables, 1):
            there = np.flatnonzero(grams.place >= max(n - 1, 1))
            chance[there] = (look_up(gains, grams.of(n)[there])
                             + look_up(spared, grams.context(n)[there]) * chance[there])
        chance[grams.starts] = 1
        return -np.add.reduceat(np.log2(chance), grams.starts, axis=0)

    def entropies(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text in each language, and how many
        characters and word ends it has; texts without letters have none."""
        split = [WORD.findall((text or "").lower()) for text in texts]
        every = set().union(*split)
        new = list(every.difference(self.kept))
        if len(self.kept) + len(new) > MAX_KEPT:
            stay = [w for w in every if w in self.kept]
            self.scores = self.scores[[self.kept[w] for w in stay]]
            self.kept = {w: i for i, w in enumerate(stay)}
        if new:
            self.kept.update(zip(new, range(len(self.kept), len(self.kept) + len(new))))
            self.scores = np.concatenate([self.scores, *(self.word_bits(new[i:i + 50_000]).astype(np.float32)
                                                         for i in range(0, len(new), 50_000))])
        bits, sizes = np.zeros((len(split), len(self.languages))), np.zeros(len(split), dtype=np.int64)
        for row, words in enumerate(split):
            if words:
                own = np.fromiter(map(self.kept.__getitem__, words), dtype=np.int64, count=len(words))
                bits[row] = self.scores[own].sum(axis=0, dtype=float)
                sizes[row] = sum(map(len, words)) + len(words)
        return bits / np.maximum(sizes, 1)[:, None], sizes

    def calibrate(self, texts: list[str], languages: list[str]) -> None:
        """Fit the rejection limits and the confidence on labelled texts."""
        entropy, sizes = self.entropies(texts)
        truth = np.array([self.languages.index(name) for name in languages])
        parts = [self.entropies(excerpts(text)) for text in texts]
        for column in range(len(self.languages)):
            own = [part for part, true in zip(parts, truth) if true == column]
            if not own:
                continue
            bits, length = np.concatenate([e[:, column] for e, _ in own]), np.concatenate([n for _, n in own])
            for at in range(BANDS):
                there = bits[(length > 0) & (band(length) == at)]
                if len(there) >= 10:
                    # Up to a tenth of the texts may be noisy or wrongly
                    # labelled without moving the limit. Four times the usual
                    # stray and one bit leave room for unusual clean ones.
                    middle, high = np.quantile(there, (0.5, 0.9), method="lower")
                    self.limits[column, at] = middle + 4 * (high - middle) + 1
                elif at:
                    self.limits[column, at] = self.limits[column, at - 1]
        if (sizes > 0).any():
            entropy, truth = entropy[sizes > 0], truth[sizes > 0]
            loss = lambda sharp: -np.log(np.maximum(confidence(entropy, sharp)[np.arange(len(truth)), truth], 1e-9)).mean()
            self.sharpness = min((1.0, 2.0, 4.0, 8.0, 16.0, 32.0), key=loss)

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        entropy, sizes = self.entropies(texts)
        if not self.languages:
            lettered = [bool(WORD.search(text or "")) for text in texts]
            return pd.DataFrame({"language": UNDETERMINED, "confidence": 0.0, "rejected": np.logical_not(lettered)})
        best, rows = entropy.argmin(axis=1), np.arange(len(sizes))
        lettered = sizes > 0
        return pd.DataFrame({
            "language": np.where(lettered, np.array(self.languages, dtype=object)[best], UNDETERMINED),
            "confidence": np.where(lettered, confidence(entropy, self.sharpness)[rows, best], 0.0),
            "rejected": ~lettered | (entropy[rows, best] > self.limits[best, band(sizes)])})


def confidence(entropy: np.ndarray, sharpness: float) -> np.ndarray:
    """Each language's share, from how much less entropy it leaves than others."""
    share = np.exp2(-sharpness * (entropy - entropy.min(axis=1, keepdims=True)))
    return share / share.sum(axis=1, keepdims=True)


def train_language_models(labelled: DataFrame, text: str = "text", language: str = "lang",
                          sample_docs: int = SAMPLE_DOCS, order: int = ORDER, seed: int = 42) -> LanguageModels:
    """Models of all languages in ``labelled``; rows without text or language
    are left out. They are fitted on the whole texts of about ``sample_docs``
    documents per language and calibrated on a fifth as many others."""
    rows = (labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").cast("string").alias("lang"))
            .where("text is not null and lang is not null"))
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    wanted = {name: min(1.0, 1.2 * sample_docs / n) for name, n in sizes.items()}
    sample = materialize(rows.sampleBy("lang", wanted, seed).withColumn("check", F.rand(seed) < 1 / 6),
                         f"{run_folder(labelled.sparkSession, 'language')}/sample")
    counted = (sample.where("not check").select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD.pattern), F.lit(0))).alias("word"))
               .groupBy("lang", "word").count().toArrow().to_pandas())
    models = LanguageModels({name: (list(own["word"]), own["count"].to_numpy(dtype=float))
                             for name, own in counted.sort_values(["lang", "word"]).groupby("lang")}, order)
    check = sample.where(F.col("check") & F.col("lang").isin(models.languages)).select("text", "lang").toArrow().to_pandas()
    if len(check):
        models.calibrate(list(check["text"]), list(check["lang"]))
    return models


PREDICTION = T.StructType([T.StructField("language", T.StringType()), T.StructField("confidence", T.DoubleType()),
                           T.StructField("rejected", T.BooleanType())])


def label_languages(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """``docs`` with ``language``, ``confidence`` from 0 to 1 and ``rejected``.

    A text that is NULL or has no letter is ``und`` and rejected; one that
    resembles no known language keeps the nearest one and is rejected. Of
    languages that are equally near, the first by name is taken. Models of no
    language make every text ``und`` and reject only those without letters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf(PREDICTION)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = copy(shared.value)  # the words it keeps go when the task ends
        for texts in batches:
            # Texts cut into words take many times their memory.
            parts = [own.predict(list(texts[at:at + STRIDE])) for at in range(0, max(len(texts), 1), STRIDE)]
            yield pd.concat(parts, ignore_index=True)

    (found,) = free_names(docs, "found")
    return with_results(docs.withColumn(found, predict(F.col(f"`{text}`"))), {
        name: F.col(found)[name] for name in PREDICTION.names}).drop(found)
