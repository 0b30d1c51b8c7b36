"""Small text expressions and row handling shared by the corpus operations."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def text_key(text: Column) -> Column:
    """Digest under which equal texts meet; results that depend on the text
    alone are computed once per digest and joined back."""
    return F.sha2(text, 256)


def fold(doc_id: Column, parts: int = 5) -> Column:
    """Which of ``parts`` folds a document belongs to, from its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def with_results(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """``df`` plus the result columns. An input column that has a result's
    name is replaced by the result."""
    taken = {name.lower() for name in results}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in results.items()])


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Names for working columns that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    return [next(n for n in (name + "_" * i for i in range(len(taken) + 1)) if n.lower() not in taken)
            for name in names]


def merged_spans(found: DataFrame) -> DataFrame:
    """``(text_key, spans)``: overlapping ``(start, end)`` rows of a text merged
    into an ordered array of disjoint spans."""
    order = Window.partitionBy("text_key").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(before >= F.col("start"), 0).otherwise(1)
    return (found.withColumn("fresh", fresh)
            .withColumn("island", F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("text_key", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))


@contextmanager
def small_batches(spark: SparkSession, size: int = 2 << 20) -> Iterator[None]:
    """Jobs run inside hand rows to Python workers about ``size`` bytes at a
    time, however long the texts are. Spark's own default is up to 64 MB."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)
