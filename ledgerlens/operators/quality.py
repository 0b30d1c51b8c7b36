"""Data-quality checks on the invoice table."""

from pyspark.sql import DataFrame, functions as F, types as T

from ..functions import periods
from ..functions.text import blank_to_null, strip_low_chars
from ..schemas import INVOICE_COLUMNS, MONEY_DIFF


def invoice_duplicates(invoices: DataFrame) -> DataFrame:
    """Rows stored more than once, identical in every column (NULL equals
    NULL), with their number of copies."""
    return (invoices.groupBy(*INVOICE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
                    .where(F.col("copies") > 1))


def latest_invoice_versions(invoices: DataFrame) -> DataFrame:
    """One row per invoice id: its latest extraction, with the number of
    rows stored for the id. ``max_by`` picks a whole row and reduces inside
    each map task before the shuffle."""
    others = [c for c in INVOICE_COLUMNS if c != "invoice_id"]
    return (invoices.groupBy("invoice_id")
                    .agg(F.max_by(F.struct(*others), F.col("extracted_at")).alias("_row"),
                         F.count(F.lit(1)).alias("n_rows"))
                    .select("invoice_id", *[F.col(f"_row.{c}").alias(c) for c in others], "n_rows"))


def null_profile(invoices: DataFrame) -> DataFrame:
    """Per column: rows, NULLs and, for strings, blank values (only
    characters at or below U+0020). One pass over the table."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    fields = [f for f in invoices.schema.fields if f.name in INVOICE_COLUMNS]
    for f in fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"{f.name}__null"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.col(f.name).rlike(r"^[\x00-\x20]*\z")).alias(f"{f.name}__blank"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{f.name}__blank"))
    wide = invoices.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              F.col(f"{f.name}__null").alias("n_null"),
                              F.col(f"{f.name}__blank").alias("n_blank")) for f in fields])
    return wide.select(F.col("_rows").alias("n_rows"), F.inline(rows)).select(
        "column_name", "n_rows", "n_null", "n_blank")


def total_mismatch(invoices: DataFrame) -> DataFrame:
    """Rows whose computed and printed totals are both present and differ."""
    bill, printed = F.col("bill_due"), F.col("printed_total")
    return (invoices.where(bill.isNotNull() & printed.isNotNull() & (bill != printed))
                    .select("invoice_id", "extracted_at", "customer_id", "bill_due",
                            "printed_total", (printed - bill).cast(MONEY_DIFF).alias("difference")))


def validate_invoices(invoices: DataFrame, plan_tiers: DataFrame) -> DataFrame:
    """Every row with ``reasons`` it is unusable for analytics, in order:
    ``no_customer``, ``bad_period``, ``unknown_plan``, ``missing_amount``;
    ``is_valid`` when there is none."""
    tiers = plan_tiers.select(F.col("plan").alias("_known_plan"))
    joined = invoices.join(tiers, invoices["plan"] == tiers["_known_plan"], "left")
    month = periods.month_number(periods.month_name(F.col("billing_month")))
    year = periods.billing_year(F.col("billing_month"))
    checks = [
        ("no_customer", F.col("customer_id").isNull()),
        ("bad_period", F.col("billing_month").isNull() | year.isNull() | month.isNull()),
        ("unknown_plan", F.col("_known_plan").isNull()),
        ("missing_amount", F.col("bill_due").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda r: r.isNotNull())
    return (joined.withColumn("reasons", reasons)
                  .withColumn("is_valid", F.size("reasons") == 0)
                  .drop("_known_plan"))


def identity_conflicts(invoices: DataFrame) -> DataFrame:
    """Customers whose invoices carry more than one name or city, after
    trimming control characters and spaces; values listed in code-point
    order."""
    rows = invoices.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        blank_to_null(strip_low_chars(F.col("customer_name"))).alias("name"),
        blank_to_null(strip_low_chars(F.col("city"))).alias("city"))
    grouped = rows.groupBy("customer_id").agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.array_sort(F.collect_set("city")).alias("cities"))
    return grouped.where((F.size("names") > 1) | (F.size("cities") > 1))
