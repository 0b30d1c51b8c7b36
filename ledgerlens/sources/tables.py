"""Reading the stored tables with their declared types."""

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``.

    Known tables come back with their declared column types, so later
    arithmetic and comparisons never depend on what a writer inferred.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = TABLES.get(name)
    return conform(df, schema) if schema is not None else df
