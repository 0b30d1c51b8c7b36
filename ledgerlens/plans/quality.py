"""Data-quality jobs over the invoice table."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import quality
from ..sources.tables import read_table
from ..sources.workspace import materialize, run_folder


def _invoices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "invoices")


def invoice_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.invoice_duplicates(_invoices(spark, root))


def latest_invoice_versions(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the invoice table reduced to each invoice's latest
    extraction."""
    return materialize(quality.latest_invoice_versions(_invoices(spark, root)),
                       run_folder(spark, "latest_invoices"))


def invoice_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(_invoices(spark, root))


def invoice_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.total_mismatch(_invoices(spark, root))


def customer_identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.identity_conflicts(_invoices(spark, root))


def quarantine_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Split the invoice table into a clean table and a quarantine table.

    One write partitioned by ``is_valid`` puts every row in exactly one of
    the two folders (``is_valid=true`` is the clean table,
    ``is_valid=false`` the quarantine); the labelled rows are returned.
    """
    labelled = quality.validate_invoices(_invoices(spark, root), read_table(spark, root, "plan_tiers"))
    folder = run_folder(spark, "invoice_validation")
    labelled.write.mode("overwrite").partitionBy("is_valid").parquet(folder)
    # The declared schema also reads a table without rows, which has no files.
    stored = spark.read.schema(labelled.schema).parquet(folder)
    return stored.select("invoice_id", "extracted_at", "source_path",
                         F.col("is_valid").cast("boolean").alias("is_valid"), "reasons")
