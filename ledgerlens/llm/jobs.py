"""The corpus operations run over the stored tables.

Every job takes the session and the folder with the tables
(``<root>/documents.parquet`` and so on) and covers the whole table. Jobs that
encode texts look for the tokenizer's file in the folder ``tokenizers``, by
default the one that the environment variable ``TOKENIZER_DIR`` names.
"""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import table_path
from ..sources.workspace import run_folder
from . import alignment, decontamination, digests, extraction, jaccard, language, packing, ranking, scoring, secrets, sharding, simhash, token_files
from .texts import fold


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words inside benchmark passages of ten words and a
    digest of the benchmark items they come from."""
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    labelled = decontamination.label_contamination(documents(spark, root).select("doc_id", "text"), benchmark)
    return labelled.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its 64-bit fingerprint over three-word shingles and the
    smallest document id in its group of near-duplicates."""
    found = simhash.near_duplicates(documents(spark, root))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the secrets of each kind and where all of them lie."""
    labelled = secrets.label_secrets(documents(spark, root).select("doc_id", "text"))
    named = {k.name for k in secrets.KINDS}
    count = lambda name: F.size(F.filter("secrets", lambda s: s["kind"] == name)).cast("long")
    spelled = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return labelled.select(
        "doc_id", *[count(name).alias(f"n_{name}") for name in (k.name for k in secrets.KINDS)],
        F.sha2(spelled(F.filter("secrets", lambda s: s["kind"].isin(*named))), 256).alias("base_sha256"),
        spelled(F.col("secrets")).alias("spans"))


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """Where the seeded shuffle puts each document among 16 shards whose
    document counts are at most one apart."""
    placed = sharding.shuffle_into_shards(documents(spark, root).select("doc_id", "text"), shards=16)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048
    token ids."""
    packed = packing.pack_documents(documents(spark, root), tokenizer_file(tokenizers, "word_bpe_49k.json"),
                                    capacity=2048, end=0, with_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_file_index(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus as token files, read them back, and list where each
    document starts, its length and a checksum of its ids."""
    docs = documents(spark, root)
    path = token_files.write_token_files(docs, f"{run_folder(spark, 'token_files')}/segments",
                                         tokenizer_file(tokenizers, "byte_bpe_50k.json"), end=2)
    stored = token_files.read_token_files(spark, path)
    return stored.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "start", "n_tokens",
                         F.crc32("ids").alias("ids_crc32"))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, by models of the labelled documents in
    four of five folds; the fifth, ``held_out``, shows how well they do."""
    docs = documents(spark, root).select("doc_id", "text", "lang").withColumn("held_out", fold(F.col("doc_id")) == 0)
    models = language.train_language_models(docs.where("not held_out"))
    labelled = language.label_languages(docs.select("doc_id", "text", "held_out"), models)
    return labelled.select("doc_id", "held_out", F.col("language").alias("lang_pred"), F.col("confidence").alias("score"),
                           "rejected")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a model of the documents in four of
    five folds; the fifth is ``held_out``."""
    docs = documents(spark, root).select("doc_id", "text")
    scored = scoring.score_texts(docs, docs.where(fold(F.col("doc_id")) != 1))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def digest_stability(spark: SparkSession, root: str) -> DataFrame:
    """Every document's similarity digest, and how near it is to that of the
    half-replaced text and of the next document."""
    return digests.compare_with_next(documents(spark, root))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every stored web page, as text."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url", "html")
    return extraction.extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    return ranking.rank_documents(documents(spark, root), benchmark, k=20, query_id="item_id").withColumnRenamed("query_id", "item_id")


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its number of distinct three-word shingles and the
    smallest document id in its group of documents that share 90% of them."""
    return jaccard.similar_documents(documents(spark, root), percent=90, shingle=3)


def token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in
    each document, and how usual its pairs of tokens are in the corpus."""
    aligned = alignment.align_tokens(documents(spark, root), tokenizer_file(tokenizers, "byte_bpe_50k.json"),
                                     tokenizer_file(tokenizers, "piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
