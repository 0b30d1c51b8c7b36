"""Documents that share most of their word n-grams, by a grouped prefix join.

Two documents are linked if the Jaccard similarity of their sets of n-grams is
at least a threshold. All sets are sorted by one order, rarest n-grams first.
Similar sets must then share some n-grams among their first few, their prefixes.

* Equal sets are one class. Classes of one size and with the same prefix form a
  group, and the groups that hold an n-gram in their prefix are found together.
* Pairs of groups are filtered by size and by the number of n-grams that their
  prefixes share, then expanded to their members, whose whole sets are compared.

Links are sought in two steps, since a large family of near copies has far more
links than are needed to connect it. First each group meets the most typical
group of each of its n-grams. Then members that are not connected yet are
compared if the rarest n-gram they share comes early enough in both sets, as it
must in similar ones, so no link between components is lost. Edits make rare
n-grams, so copies that differ too much seldom meet.

An n-gram's place in the order comes from its expected frequency: its own count
if it is common, else the product of the shares of its words. An entry of a set
is one integer, the frequency class above a 56-bit hash.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from ..sources.workspace import materialize, run_folder
from .components import connected_components
from .texts import small_batches

#: A word or n-gram is common if it is more than one in so many, which bounds
#: how many there are.
COMMON = 1_000_000
#: N-grams that the prefixes of similar sets share, unless the sets are smaller.
#: Prefixes grow with it, while fewer pairs meet by chance.
SHARED = 12
#: Frequency classes to each doubling, and the rarest share that has its own.
STEPS, RAREST = 4, 2.0 ** -21
#: Texts that are cut into words at a time, which bounds memory.
STRIDE = 250
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))

ROWS = "key string, mark long, n long, digest binary, stem binary, typical long, sketch binary, prefix array<long>"


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order is random."""
    values = (values ^ values >> np.uint64(31)) * _MIX[1]
    return values ^ values >> np.uint64(29)


class Shingles:
    """The n-grams of ``size`` words of some texts; a text of fewer words is one."""

    def __init__(self, texts: list[str | None], size: int):
        split = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
        lengths = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
        self.words = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(split)), dtype=np.uint64, count=lengths.sum())
        self.numbers = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
        ends = np.cumsum(self.numbers)
        starts = np.repeat(np.cumsum(lengths) - lengths, self.numbers) + np.arange(self.numbers.sum()) - np.repeat(ends - self.numbers, self.numbers)
        width = np.repeat(np.minimum(lengths, size), self.numbers)
        # Words of each n-gram, by place; short texts have fewer.
        self.places = [(np.flatnonzero(width > i), starts[width > i] + i) for i in range(size)]
        self.hashes = width.astype(np.uint64)
        for at, word in self.places:
            self.hashes[at] = mixed(self.hashes[at] * _MIX[0] + self.words[word])
        self.ends = ends

    def entries(self, shares: tuple[np.ndarray, np.ndarray]) -> Iterator[np.ndarray]:
        """Each text's set, in the common order."""
        rank = np.zeros(len(self.hashes), dtype=np.int64)
        lowest = int(STEPS * np.log2(RAREST))
        of_word = look_up(shares, mixed(self.words), lowest)
        for at, word in self.places:
            rank[at] += of_word[word]
        rank = np.maximum(rank, look_up(shares, self.hashes, -256)) + 255
        placed = np.clip(rank, 0, 255).astype(np.uint64) << np.uint64(56) | self.hashes >> np.uint64(8)
        return map(np.unique, np.split(placed, self.ends[:-1]))


def look_up(shares: tuple[np.ndarray, np.ndarray], hashes: np.ndarray, missing: int) -> np.ndarray:
    keys, classes = shares
    at = np.searchsorted(keys, hashes)
    at[at == len(keys)] = 0
    return np.where(keys[at] == hashes, classes[at], missing) if len(keys) else np.full(len(hashes), missing)


def common_shares(texts: DataFrame, size: int, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the common words and n-grams of ``texts(text)``, sorted, and
    the class of each one's share.

    Any such table gives right results; this one leaves out what occurs once
    in every thousand texts, which keeps the counts that are added up few.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), STRIDE):
                shingles = Shingles(list(batch["text"][at:at + STRIDE]), size)
                keys, n = np.unique(np.concatenate([shingles.hashes, mixed(shingles.words)]), return_counts=True)
                # The row of hash 0 carries the number of words.
                yield pd.DataFrame({"hash": np.append(keys[n > 1].view(np.int64), 0), "n": np.append(n[n > 1], len(shingles.words))})

    with small_batches(texts.sparkSession):
        counted = materialize(texts.mapInPandas(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")), folder)
    total = (counted.where("hash = 0").agg(F.sum("n")).first()[0] or 0)
    often = counted.where((F.col("hash") != 0) & (F.col("n") * COMMON > total)).toPandas()
    keys = often["hash"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    classes = np.floor(STEPS * np.log2(often["n"].to_numpy(dtype=float) / max(total, 1))).astype(np.int64)
    return keys[order], classes[order]


def prefix_size(n: int, percent: int) -> int:
    """Entries of a set of ``n`` that hold the first ``SHARED`` of those that it
    has in common with any similar set."""
    least = -(-percent * n // 100)
    return n - least + min(SHARED, least)


def enough_left(n_a: Column, place_a: Column, n_b: Column, place_b: Column, percent: int) -> Column:
    """Whether two sets can be similar if the first entry that they have in
    common is at these places."""
    return F.least(n_a - place_a, n_b - place_b) * (100 + percent) >= percent * (n_a + n_b)


def needed(n_a: Column, n_b: Column, percent: int) -> Column:
    """How many entries the prefixes of two similar sets share, at least."""
    return F.least(F.lit(SHARED), F.ceil(F.least(n_a, n_b) * percent / 100))


def similar(n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether two sets can be similar, by their sizes."""
    return (100 * n_a >= percent * n_b) & (100 * n_b >= percent * n_a)


def sketched(entries: np.ndarray) -> bytes:
    """About one bit for each entry of a set: which of as many slots hold an odd
    number of them. Two sketches differ in no more bits than their sets do in
    entries."""
    slots = 1 << max(len(entries).bit_length() - 1, 3)
    held = np.bincount((entries & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits(held & 1, bitorder="little").tobytes()


def least_difference(one: bytes, other: bytes) -> int:
    """How many entries are in only one of two sets, at least, by their sketches."""
    one, other = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    # Slots go by the last bits of an entry, so a longer sketch folds onto a shorter one.
    other = np.bitwise_xor.reduce(other.reshape(-1, len(one)), axis=0)
    return int(np.bitwise_count(one ^ other).sum())


def verified(pairs: DataFrame, rows: DataFrame, whole_sets: Callable[[DataFrame], DataFrame], percent: int,
             folder: str) -> DataFrame:
    """The distinct ``(a, b)`` of ``pairs`` whose whole sets are similar.

    Pairs are screened first by the sketches of their sets. Whole sets are far
    larger than the texts, so they are not stored with ``rows``: ``whole_sets``
    makes those of the pairs that are similar or nearly so from their texts.
    """
    def both_sides(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        of = lambda side: sets.select(*[F.col(c).alias(side if c == "row" else f"{c}_{side}") for c in sets.columns])
        return pairs.join(of("a"), "a").join(of("b"), "b")

    def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = np.fromiter(map(least_difference, batch["sketch_a"], batch["sketch_b"]), dtype=np.int64, count=len(batch))
            yield batch.loc[apart * (100 + percent) <= (100 - percent) * (batch["n_a"] + batch["n_b"]), ["a", "b"]]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["whole_a"], batch["whole_b"]):
                one, other = np.frombuffer(one, dtype="<u8"), np.frombuffer(other, dtype="<u8")
                place = np.minimum(np.searchsorted(other, one), len(other) - 1)
                both = int((other[place] == one).sum())
                linked.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.loc[linked, ["a", "b"]]

    with small_batches(rows.sparkSession):
        pairs = materialize(both_sides(pairs.distinct(), rows.select("row", "n", "sketch")).mapInPandas(screen, "a long, b long"), f"{folder}/pairs")
        ends = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
        wanted = materialize(rows.select("row", "mark", "digest").join(ends, "row", "left_semi"), f"{folder}/wanted")
        # Rows that occur several times in the table have one mark.
        sets = materialize(whole_sets(wanted.select("mark").distinct()).dropDuplicates(["digest"])
                           .join(wanted.select("row", "digest"), "digest").select("row", "whole"), f"{folder}/sets")
        return materialize(both_sides(pairs, sets).mapInPandas(compare, "a long, b long"), f"{folder}/links")


def similar_documents(docs: DataFrame, percent: int = 80, shingle: int = 5, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Documents are linked if their sets of n-grams have a Jaccard similarity of
    ``percent`` hundredths or more. A-Z are lower-cased and words are separated
    by ASCII white space; a text of fewer words than ``shingle`` is one n-gram.
    ``component_id`` is the smallest id that links lead to, the document's own
    included; NULL ids are left out. A NULL text or one without words has an
    empty set and no links.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "jaccard")
    texts = (docs.select(F.col(f"`{doc_id}`").cast("string").alias("key"), F.col(f"`{text}`").alias("text"))
             .withColumn("mark", F.xxhash64("key", "text")))
    shares = spark.sparkContext.broadcast(common_shares(texts.select("text"), shingle, f"{folder}/counts"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), STRIDE):
                part, out = batch[at:at + STRIDE], []
                for key, mark, own in zip(part["key"], part["mark"], Shingles(list(part["text"]), shingle).entries(shares.value)):
                    data, head = own.astype("<u8").tobytes(), prefix_size(len(own), percent)
                    out.append((key, mark, len(own), xxhash.xxh3_128_digest(data), xxhash.xxh3_128_digest(data[:8 * head], len(own)),
                                int(own[head - 1] >> np.uint64(1)) if head else 0, sketched(own), own[:head].view(np.int64)))
                yield pd.DataFrame(out, columns=["key", "mark", "n", "digest", "stem", "typical", "sketch", "prefix"])

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), STRIDE):
                own = [e.astype("<u8").tobytes() for e in Shingles(list(batch["text"][at:at + STRIDE]), shingle).entries(shares.value)]
                yield pd.DataFrame({"digest": list(map(xxhash.xxh3_128_digest, own)), "whole": own})

    whole_sets = lambda marks: (texts.join(marks, "mark", "left_semi").select("text")
                                .mapInPandas(whole, "digest binary, whole binary"))

    with small_batches(spark):
        rows = materialize(texts.mapInPandas(sets, ROWS).withColumn("row", F.monotonically_increasing_id()), f"{folder}/rows")
    classes = materialize(rows.where("n > 0").groupBy("digest").agg(F.min(F.struct("row", "n", "stem", "typical")).alias("own"))
                          .select("digest", "own.*"), f"{folder}/classes")
    groups = materialize(classes.groupBy("stem").agg(F.min(F.struct("row", "n", "typical")).alias("own"))
                         .select("stem", F.col("own.row").alias("group"), "own.n", "own.typical"), f"{folder}/groups")
    members = materialize(classes.join(groups, "stem").select("row", "group"), f"{folder}/members")
    held = (rows.select(F.col("row").alias("group"), "prefix").join(groups.select("group"), "group")
            .select("group", F.posexplode("prefix").alias("place", "gram")))
    # Most n-grams of prefixes are rare and lie in no other group's. A group is
    # out if it shares too few even for the smallest set that may be similar.
    smallest = F.ceil(F.col("n") * percent / 100)
    again = materialize(held.groupBy("gram").count().where("count > 1").select("gram"), f"{folder}/again")
    shared = materialize(held.join(again, "gram").groupBy("group").agg(F.collect_list(F.struct("gram", "place")).alias("own"))
                         .select("group", F.col("own.gram").alias("grams"), F.col("own.place").alias("places"))
                         .join(groups.drop("stem"), "group").where(F.size("grams") >= needed(smallest, smallest, percent)), f"{folder}/shared")
    listed = shared.select("group", F.explode("grams").alias("gram"))

    def meeting(pairs: DataFrame) -> DataFrame:
        """Pairs of groups whose prefixes share enough for their size."""
        of = lambda s: shared.select(F.col("group").alias(f"group_{s}"), F.col("n").alias(f"n_{s}"), F.col("grams").alias(f"grams_{s}"))
        n_a, n_b = F.col("n_a"), F.col("n_b")
        return (pairs.join(of("a"), "group_a").join(of("b"), "group_b")
                .where(similar(n_a, n_b, percent) & (F.size(F.array_intersect("grams_a", "grams_b")) >= needed(n_a, n_b, percent)))
                .drop("n_a", "n_b", "grams_a", "grams_b"))

    first = materialize(shared.select("group", "n", "typical", F.explode("grams").alias("gram"))
                        .groupBy("gram").agg(F.max(F.struct("typical", "n", "group")).alias("first"))
                        .select("gram", F.col("first.group").alias("group_b")), f"{folder}/first")
    pairs = (meeting(listed.select("gram", F.col("group").alias("group_a")).join(first, "gram")
                     .where("group_a != group_b").select("group_a", "group_b").distinct())
             .select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
             .unionByName(members.where("row != group").select(F.col("row").alias("a"), F.col("group").alias("b"))))
    links = verified(pairs, rows, whole_sets, percent, f"{folder}/typical")
    roots = connected_components(links)

    # Members of one group and component stay together from here on.
    placed = materialize(members.join(roots, F.col("row") == F.col("node"), "left")
                         .select("row", "group", F.coalesce("root", "row").alias("part")), f"{folder}/placed")
    units = placed.select("group", "part").distinct()
    split = units.join(units.groupBy("group").count().where("count > 1").select("group"), "group")
    # Where the other set is the smallest that can be similar, and where it is no smaller.
    n, place = F.col("n"), F.col("place")
    late, early = enough_left(n, place, smallest, F.lit(0), percent), enough_left(n, place, n, F.lit(0), percent)
    placed_grams = shared.select("group", "n", F.explode(F.arrays_zip(F.col("grams").alias("gram"), F.col("places").alias("place"))).alias("own"))
    met = materialize(placed_grams.select("group", "n", "own.*").where(late).join(units, "group").select("gram", "group", "part", "n", "place")
                      .unionByName(split.select(F.col("group").alias("gram"), "group", "part", F.lit(0).cast("long").alias("n"),
                                                F.lit(0).alias("place"))), f"{folder}/met")
    # Of two members in different components, one at least is outside the
    # largest component that holds the n-gram.
    main = materialize(met.groupBy("gram", "part").agg(F.count("*").alias("size"))
                       .groupBy("gram").agg(F.max(F.struct("size", "part")).alias("main"), F.count("*").alias("parts"))
                       .where("parts > 1").select("gram", F.col("main.part").alias("main")), f"{folder}/main")
    mixed_grams = materialize(met.join(main, "gram").withColumn("outside", F.col("part") != F.col("main")), f"{folder}/mixed")
    side = lambda rows, s: rows.select("gram", *[F.col(c).alias(f"{c}_{s}") for c in ("n", "group", "part", "place")])
    smaller, larger, outside = mixed_grams.where(early), mixed_grams, F.col("outside")
    order = lambda s: F.struct(*[F.col(f"{c}_{s}") for c in ("n", "group", "part")])
    apart = None
    for a, b in ((smaller.where(outside), larger), (smaller.where(~outside), larger.where(outside))):
        a, b = side(a, "a").alias("a"), side(b, "b").alias("b")
        pairs = a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("part_a") != F.col("part_b")) & (order("a") < order("b"))
                       & enough_left(*map(F.col, ("n_a", "place_a", "n_b", "place_b")), percent)).select("group_a", "part_a", "group_b", "part_b")
        apart = pairs if apart is None else apart.unionByName(pairs)
    apart = materialize(apart.distinct(), f"{folder}/apart")
    units = meeting(apart.where("group_a != group_b")).unionByName(apart.where("group_a = group_b"))
    of = lambda s: placed.select(F.col("row").alias(s), F.col("group").alias(f"group_{s}"), F.col("part").alias(f"part_{s}"))
    rest = units.join(of("a"), ["group_a", "part_a"]).join(of("b"), ["group_b", "part_b"]).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    roots = connected_components(links.unionByName(verified(rest, rows, whole_sets, percent, f"{folder}/rest")))

    rooted = (classes.join(roots, F.col("row") == F.col("node"), "left").select("digest", F.coalesce("root", "row").alias("root")))
    kind = docs.schema[doc_id].dataType
    named = materialize(rows.select(F.col("key").cast(kind).alias("doc_id"), "n", "digest").join(rooted, "digest", "left"), f"{folder}/named")
    least = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return named.join(least, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))

