"""The stored vector collection: ``doc_id, text, embedding, model`` rows in
Parquet, optionally with ``added_at`` for an append-only collection."""

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..schemas import SUMMARY_VECTORS
from .workspace import path_exists


def save_vector_table(vectors: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Store ``vectors`` at ``path`` and return the number of rows stored.

    The count is taken from the stored files, so it reports what was
    written even if the input plan is not deterministic.
    """
    vectors.write.mode(mode).parquet(path)
    return vectors.sparkSession.read.parquet(path).count()


def load_vector_table(spark: SparkSession, path: str, schema=SUMMARY_VECTORS) -> DataFrame:
    """The collection at ``path``; a missing collection reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def append_new_documents(spark: SparkSession, collection_path: str, documents: DataFrame,
                         added_at=None) -> tuple[DataFrame, int]:
    """Append documents whose ``doc_id`` is not yet anywhere in the
    collection, whatever its model or version; stored rows are never
    rewritten. A missing collection counts as empty.

    The new rows are first written to their own folder beside the
    collection (``<collection>_appends/<run id>``), which keeps a record of
    what each run added and means the anti-join never reads the folder being
    written. Returns the appended rows and their number.
    """
    existing = load_vector_table(spark, collection_path).select("doc_id").distinct()
    fresh = (documents.join(existing, "doc_id", "left_anti")
                      .withColumn("added_at", added_at if added_at is not None else F.current_timestamp())
                      .select("doc_id", "text", "embedding", "model", "added_at"))
    record = f"{collection_path.rstrip('/')}_appends/{uuid.uuid4().hex}"
    fresh.write.mode("errorifexists").parquet(record)
    appended = spark.read.parquet(record)
    appended.write.mode("append").parquet(collection_path)
    return appended, appended.count()
