"""Packing documents into training sequences with a grouping genetic algorithm.

Documents are encoded and cut into pieces of at most ``capacity`` ids. The
pieces are dealt at random into cells of about ``CELL_PIECES``, each a packing
problem of bounded size, so their number grows with the corpus and nothing
else does.

Every cell is solved on several islands. An island keeps a small population of
packings. A child takes one parent's packing and injects well-filled sequences
of the other; sequences that held the same pieces are dissolved, and the pieces
left over go where they fit best, longest first. Between epochs each island's
elite also moves to the next island. The packing with the fewest sequences wins.
"""

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ..sources.workspace import materialize, run_folder
from .tokens import encoder, read_model

CELL_PIECES = 8192
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 12
POPULATION = 4

Packing = list[list[int]]


def place(items: list[int], lengths: list[int], packing: Packing, capacity: int) -> Packing:
    """Best fit: put each item into the fullest sequence with room for it."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0  # bit r is set while some sequence has r places left
    for number, group in enumerate(packing):
        left = capacity - sum(lengths[i] for i in group)
        room[left].append(number)
        free |= 1 << left
    for item in items:
        length = lengths[item]
        fitting = free >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            number = room[left].pop()
            if not room[left]:
                free ^= 1 << left
            packing[number].append(item)
        else:
            left, number = capacity, len(packing)
            packing.append([item])
        room[left - length].append(number)
        free |= 1 << (left - length)
    return packing


def crossover(one: Packing, other: Packing, lengths: list[int], capacity: int, rng: random.Random) -> Packing:
    """``one`` with a share of the fullest sequences of ``other`` injected."""
    fill = lambda group: sum(lengths[i] for i in group)
    ranked = sorted(other, key=fill, reverse=True)
    share = ranked[:max(1, int(len(ranked) * rng.uniform(0.2, 0.8)))]
    injected = [group for group in share if fill(group) == capacity] or share
    taken = {i for group in injected for i in group}
    kept, displaced = [], []
    for group in one:
        if taken.isdisjoint(group):
            kept.append(group)
        else:
            displaced += [i for i in group if i not in taken]
    # The emptiest sequences are given up too, so that their pieces can fill gaps.
    kept.sort(key=fill, reverse=True)
    for group in kept[max(1, int(len(kept) * 0.9)):]:
        displaced += group
    kept = kept[:max(1, int(len(kept) * 0.9))]
    displaced.sort(key=lengths.__getitem__, reverse=True)
    return place(displaced, lengths, [list(g) for g in (*injected, *kept)], capacity)


def merit(packing: Packing, lengths: list[int]) -> tuple[int, int]:
    """Fewer sequences first, then fuller ones."""
    return len(packing), -sum(sum(lengths[i] for i in group) ** 2 for group in packing)


def evolve(population: list[Packing], lengths: list[int], capacity: int, seed: int) -> list[Packing]:
    """One epoch on one island; returns its population, best first."""
    rng, least = random.Random(seed), -(-sum(lengths) // capacity)
    order = sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True)
    if not population:
        population = [place(order, lengths, [], capacity)]
    while len(population) < POPULATION and len(population[0]) > least:
        shaken = sorted(order, key=lambda i: -lengths[i] * rng.uniform(0.9, 1.1))
        population.append(place(shaken, lengths, [], capacity))
    population.sort(key=lambda p: merit(p, lengths))
    for _ in range(GENERATIONS):
        if len(population[0]) <= least:
            break
        one, other = rng.sample(population, 2)
        population.append(crossover(one, other, lengths, capacity, rng))
        population.sort(key=lambda p: merit(p, lengths))
        del population[POPULATION:]
    return population


def _epoch(capacity: int, seed: int):
    """Evolve one island of one cell; its rows are packings, given as the
    sequence number of each piece."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        lengths = [int(n) for n in first["lengths"]]
        population = []
        for sequence in rows["sequence"]:
            if sequence is not None:
                packing: Packing = [[] for _ in range(max(sequence) + 1)]
                for item, number in enumerate(sequence):
                    packing[number].append(item)
                population.append(packing)
        best = evolve(population, lengths, capacity, hash((seed, int(first["cell"]), int(first["island"]))))
        out = []
        for packing in best[:2]:
            sequence, offset = [0] * len(lengths), [0] * len(lengths)
            for number, group in enumerate(packing):
                at = 0
                for item in group:
                    sequence[item], offset[item] = number, at
                    at += lengths[item]
            out.append((int(first["cell"]), int(first["island"]), lengths, sequence, offset, len(packing)))
        return pd.DataFrame(out, columns=["cell", "island", "lengths", "sequence", "offset", "n"])
    return run


STATE = "cell long, island int, lengths array<int>, sequence array<int>, offset array<int>, n int"


def pack(pieces: DataFrame, capacity: int, seed: int = 42) -> DataFrame:
    """``(id, sequence_id, offset)`` for every row ``(id, length)`` of
    ``pieces``, a stored table with distinct ids and lengths of 1 to
    ``capacity``. Places in a sequence follow each other without gaps."""
    folder = run_folder(pieces.sparkSession, "packing")
    cells = -(-pieces.count() // CELL_PIECES) or 1
    # A piece that fills a sequence needs no packing.
    full = pieces.where(F.col("length") == capacity).select("id", (-F.col("id") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    dealt = materialize(
        pieces.where(F.col("length") < capacity)
        .groupBy(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(cells)).alias("cell"))
        .agg(F.sort_array(F.collect_list(F.struct("id", F.col("length").cast("int").alias("length")))).alias("pieces")),
        f"{folder}/cells")
    state = dealt.select("cell", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                         F.col("pieces.length").alias("lengths"), F.lit(None).cast("array<int>").alias("sequence"))
    for epoch in range(EPOCHS):
        state = materialize(state.groupBy("cell", "island").applyInPandas(_epoch(capacity, seed + epoch), STATE),
                            f"{folder}/epoch{epoch}")
        moved = state.withColumn("island", (F.col("island") + 1) % ISLANDS)
        best, state = state, state.unionByName(moved).select("cell", "island", "lengths", "sequence")
    best = best.groupBy("cell").agg(F.min_by(F.struct("sequence", "offset"), F.struct("n", "island")).alias("best"))
    packed = (dealt.join(best, "cell")
              .select("cell", F.inline(F.arrays_zip(F.col("pieces.id").alias("id"), F.col("best.sequence").alias("sequence"),
                                                    F.col("best.offset").alias("offset"))))
              .select("id", (F.shiftleft("cell", 32) + F.col("sequence")).alias("sequence_id"), F.col("offset").cast("long").alias("offset")))
    return packed.unionByName(full)


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int, doc_id: str = "doc_id", text: str = "text",
               with_ids: bool = True) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, ids)``: each document's ids
    and the ``end`` id, cut after every ``capacity`` of them.

    ``ids`` are little-endian unsigned 32-bit integers, or NULL if they are
    not asked for. A NULL text is empty and gives one piece, the end id.
    """
    model, ending = read_model(tokenizer), np.array([end], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with encoder(model) as words:
            for batch in batches:
                rows = []
                for key, ids in zip(batch["key"], words.encode(batch["text"])):
                    ids += ending
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
                yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32", "ids"])

    # The id travels as text, so that it may be of any type and NULL.
    kind = docs.schema[doc_id].dataType
    return (docs.select(F.col(f"`{doc_id}`").cast("string").alias("key"), F.col(f"`{text}`").alias("text"))
            .mapInPandas(cut, "key string, piece int, start long, length long, ids_crc32 long, ids binary")
            .select(F.col("key").cast(kind).alias("doc_id"), "piece", "start", "length", "ids_crc32", "ids"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, doc_id: str = "doc_id",
                   text: str = "text", with_ids: bool = True, seed: int = 42) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``."""
    cut = cut_pieces(docs, tokenizer, capacity, end, doc_id, text, with_ids)
    pieces = materialize(cut.withColumn("id", F.monotonically_increasing_id()),
                         f"{run_folder(docs.sparkSession, 'packing')}/pieces")
    return pieces.join(pack(pieces.select("id", "length"), capacity, seed), "id").drop("id")
