"""The invoice table as CSV with a header, read back with declared types."""

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..functions.text import blank_to_null, strip_low_chars
from ..schemas import INVOICES

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
}


def write_invoices_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace ``path`` with the table as CSV with a header.

    ``single_file`` writes exactly one part file through a final one-task
    exchange; the work before it keeps its parallelism, which a plain
    ``coalesce(1)`` would collapse into that one task.
    """
    out = df.repartition(1) if single_file else df
    (out.write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        # A file with line breaks in its values is read by one task.
        .option("maxRecordsPerFile", 0 if single_file else 500_000)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path))


def read_invoices_csv(spark: SparkSession, path: str, schema: T.StructType = INVOICES) -> DataFrame:
    """Read every part file under ``path`` and return the declared columns
    with their declared types.

    Columns are matched by header name, so both the legacy eight-column
    layout and the full table read; a declared column missing from the files
    is NULL. Strings lose leading and trailing characters at or below
    U+0020 and an empty string becomes NULL, so values read back the same
    whether or not a writer padded them. Quoted values may hold commas,
    quotes and line breaks.
    """
    raw = (spark.read.options(**_CSV_OPTIONS)
                .option("multiLine", "true")
                .option("inferSchema", "false")
                .csv(path))
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        value = blank_to_null(strip_low_chars(F.col(f.name)))
        if isinstance(f.dataType, T.StringType):
            cols.append(value.alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(F.try_to_timestamp(value, F.lit(TIMESTAMP_FORMAT)).alias(f.name))
        else:
            cols.append(value.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


_CITY_TOTALS = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("total_users", T.LongType()),
    T.StructField("total_revenue", T.DecimalType(28, 2)), T.StructField("n_billed", T.LongType()),
    T.StructField("avg_bill", T.DoubleType())])
_CUSTOMER_REVENUE = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("total_paid", T.DecimalType(28, 2)),
    T.StructField("avg_monthly_bill", T.DoubleType()), T.StructField("active_months", T.LongType()),
    T.StructField("max_bill", T.DecimalType(18, 2)), T.StructField("min_bill", T.DecimalType(18, 2))])
# Names come back as they are, spaces at their ends included.
_SUMMARY_OPTIONS = {**_CSV_OPTIONS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_summaries_csv(city_totals: DataFrame, customer_revenue: DataFrame, city_path: str,
                        customer_path: str) -> None:
    """Store both summaries as CSV with a header, each in a new folder. Cities
    keep ``n_billed``, so that their averages can be printed exactly."""
    for df, schema, path in ((city_totals, _CITY_TOTALS, city_path),
                             (customer_revenue, _CUSTOMER_REVENUE, customer_path)):
        (df.select(*schema.names).write.options(**_SUMMARY_OPTIONS)
           .option("maxRecordsPerFile", 500_000).csv(path))


def read_summaries_csv(spark: SparkSession, city_path: str, customer_path: str) -> tuple[DataFrame, DataFrame]:
    """The city and customer summaries of ``write_summaries_csv``, ready for
    ``retrieval.city_documents`` and ``retrieval.customer_documents``.

    CSV does not tell an empty text from a missing one. Summaries have no row
    for a missing city or customer, so a blank name is an empty one.
    """
    reader = spark.read.options(**_SUMMARY_OPTIONS).option("multiLine", "true")
    named = lambda df, name: df.withColumn(name, F.coalesce(name, F.lit("")))
    return (named(reader.schema(_CITY_TOTALS).csv(city_path), "city"),
            named(reader.schema(_CUSTOMER_REVENUE).csv(customer_path), "customer_id"))
