"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder
with the stored tables. Its result is written as Parquet before the next stage
reads it. All stages but the last return the columns of ``documents``.
"""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.llm import decontamination, language, packing, secrets, simhash
from ledgerlens.sources.tables import table_path
from ledgerlens.sources.workspace import materialize, run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or unlike every labelled language."""
    models = language.train_language_models(docs)
    labelled = language.label_languages(docs, models)
    return labelled.where("not rejected").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item.

    A shorter item may be a common phrase: only its words are cut out of the
    texts, and all documents stay.
    """
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    size = decontamination.count_words(decontamination.normalised(F.col("text")))
    short = benchmark.where((size > 0) & (size < 10))
    clean = decontamination.decontaminate(docs, benchmark.where(size >= 10))
    return clean if short.isEmpty() else decontamination.decontaminate(clean, short, remove="spans")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay."""
    return secrets.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2048 token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
