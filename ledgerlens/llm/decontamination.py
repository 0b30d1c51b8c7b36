"""Benchmark decontamination: find benchmark passages inside training texts.

A benchmark item is normalised to words (A-Z lower-cased, separated by ASCII
characters other than letters and digits) and cut into windows of
``window`` consecutive words; a shorter item is one window. A training word is
hit if it lies inside any occurrence of a window.

The scan does not build every window of every document. A window of L words
always covers one whole aligned block of (L + 1) // 2 words, so only the
aligned blocks of a document, a fifth as many as its words, are looked up in
the hash set of all benchmark grams of that length. Where a block is found,
the windows that can contain it are cut from it and its two neighbours and
compared word for word. Everything runs as built-in SQL functions.
"""

from pyspark.sql import Column, DataFrame, functions as F

from ..sources.workspace import materialize, run_folder
from .texts import ascii_lower, free_names, merged_spans, text_key, with_results

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word in either case with what separates it from the word before.
PIECE = r"(?s)[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*(?:[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|\z)"

#: Benchmark grams that may be broadcast: about 100 bytes each. A larger
#: benchmark is joined by shuffling, with the same result.
MAX_BROADCAST_GRAMS = 500_000


def normalised(text: Column) -> Column:
    """The words of ``text``, each followed by one space; NULL has no words."""
    words = F.ltrim(F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS, " "))
    return F.when(words == "", "").when(words.endswith(" "), words).otherwise(F.concat(words, F.lit(" ")))


def count_words(words: Column) -> Column:
    """Number of words in a ``normalised`` text."""
    return (F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))).cast("long")


def benchmark_windows(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """Distinct ``(item, size, gram)``: every window of every item."""
    words = F.split(F.rtrim(normalised(F.col(f"`{text}`"))), " ")
    items = (benchmark.select(F.col(f"`{item}`").cast("string").alias("item"), words.alias("words"))
             .where(F.element_at("words", 1) != ""))
    size = F.least(F.size("words"), F.lit(window))
    return (items.withColumn("size", size)
            .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
            .select("item", "size", F.array_join(F.slice("words", F.col("start"), F.col("size")), " ").alias("gram"))
            .distinct())


def _grams_within(windows: DataFrame, block: int) -> DataFrame:
    """Every run of ``block`` words inside the windows, spelled like a block
    of a normalised text."""
    words = F.split("gram", " ")
    return (windows.select(words.alias("words"))
            .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - block + 1)))
            .select(F.concat(F.array_join(F.slice("words", F.col("start"), F.lit(block)), " "), F.lit(" ")).alias("seed"))
            .distinct())


def find_windows(docs: DataFrame, text: str, grams: DataFrame) -> DataFrame:
    """Occurrences of benchmark windows: distinct ``(text_key, start, size,
    gram)``, with ``start`` counted in words from 0.

    ``grams`` holds distinct ``(size, gram)`` and should be a stored table.
    """
    sizes = sorted(r["size"] for r in grams.select("size").distinct().collect())
    found = None
    for block in sorted({(size + 1) // 2 for size in sizes}):
        lengths = [s for s in sizes if (s + 1) // 2 == block]
        own = grams.where(F.col("size").isin(lengths))
        seeds = _grams_within(own, block)
        if seeds.count() <= MAX_BROADCAST_GRAMS:
            seeds, own = F.broadcast(seeds), F.broadcast(own)
        blocks = F.regexp_extract_all("words", F.lit("(?:[^ ]+ ){1,%d}" % block), F.lit(0))
        around = F.concat(*[F.coalesce(F.get("blocks", F.col("k") + d), F.lit("")) for d in (-1, 0, 1)])
        near = (docs.select(normalised(F.col(f"`{text}`")).alias("words"), text_key(F.col(f"`{text}`")).alias("text_key"))
                .select("text_key", blocks.alias("blocks"))
                .select("text_key", "blocks", F.posexplode("blocks").alias("k", "seed"))
                .select("text_key", "seed", around.alias("around"),
                        (F.greatest(F.col("k") - 1, F.lit(0)) * block).alias("base"))
                .join(seeds, "seed", "left_semi")
                .select("text_key", "base", F.split(F.rtrim("around"), " ").alias("near")))
        for size in lengths:
            cut = (near.where(F.size("near") >= size)
                   .select("text_key", "base", "near",
                           F.explode(F.sequence(F.lit(0), F.size("near") - size)).alias("at"))
                   .select("text_key", (F.col("base") + F.col("at")).alias("start"),
                           F.array_join(F.slice("near", F.col("at") + 1, F.lit(size)), " ").alias("gram"))
                   .join(own.where(F.col("size") == size), "gram"))
            found = cut if found is None else found.unionByName(cut)
    if found is None:
        return docs.sparkSession.createDataFrame([], "text_key string, start int, size int, gram string")
    return found.select("text_key", "start", "size", "gram").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = 10) -> DataFrame:
    """One row per distinct contaminated text: ``text_key``, ``spans`` (word
    positions, end exclusive) and ``items`` (ids of the benchmark items with an
    occurring window, as sorted strings; an item without id is not listed).
    """
    folder = run_folder(docs.sparkSession, "decontamination")
    windows = materialize(benchmark_windows(benchmark, item, item_text, window), f"{folder}/windows")
    grams = materialize(windows.select("size", "gram").distinct(), f"{folder}/grams")
    found = materialize(find_windows(docs, text, grams), f"{folder}/found")
    spans = merged_spans(found.select("text_key", "start", (F.col("start") + F.col("size")).alias("end")))
    items = (found.select("text_key", "gram").distinct().join(windows, "gram")
             .groupBy("text_key").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return spans.join(items, "text_key")


def label_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                        item_text: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``hit_spans``.

    Every input row is kept. A text without words, or NULL, has no hits.
    """
    key, hits = free_names(docs, "text_key", "hits")
    words = count_words(normalised(F.col(f"`{text}`")))
    found = (contamination(docs, benchmark, text, item, item_text, window)
             .select(F.col("text_key").alias(key), F.struct("spans", "items").alias(hits)))
    joined = (with_results(docs, {"n_words": words, key: text_key(F.col(f"`{text}`"))})
              .join(found, key, "left"))
    spans = F.coalesce(F.col(hits)["spans"], F.array().cast("array<struct<start:int,end:int>>"))
    return with_results(joined, {
        "n_hit": F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]),
        "items": F.coalesce(F.col(hits)["items"], F.array().cast("array<string>")),
        "hit_spans": spans,
    }).drop(key, hits)


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans`` and what separates them from
    the word before."""
    pieces = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.size(pieces)))
    kept = F.zip_with(starts, ends, lambda a, b: F.slice(pieces, a + 1, b - a))
    return F.array_join(F.flatten(kept), "")


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = 10, remove: str = "documents") -> DataFrame:
    """``docs`` without benchmark passages, with unchanged columns.

    ``remove="documents"`` drops every document with a hit;
    ``remove="spans"`` keeps it and cuts the hit words out of its text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    key, spans = free_names(docs, "text_key", "hit_spans")
    found = (contamination(docs, benchmark, text, item, item_text, window)
             .select(F.col("text_key").alias(key), F.col("spans").alias(spans)))
    keyed = docs.withColumn(key, F.coalesce(text_key(F.col(f"`{text}`")), F.lit("")))
    if remove == "documents":
        return keyed.join(found.select(key), key, "left_anti").select(docs.columns)
    cut = F.when(F.col(spans).isNull(), F.col(f"`{text}`")).otherwise(without_spans(F.col(f"`{text}`"), F.col(spans)))
    return keyed.join(found, key, "left").withColumn(text, cut).select(docs.columns)
