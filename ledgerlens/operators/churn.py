"""Recency and churn by the data's own clock.

The clock is the latest billed month in the table, never today's date, so a
rerun over the same data gives the same labels.
"""

from pyspark.sql import Column, DataFrame, functions as F

CHURN_GAP_MONTHS = 6


def data_clock(events: DataFrame) -> Column:
    """The greatest ``time_index`` over all rows, as a scalar subquery."""
    return events.select(F.max("time_index")).scalar()


def label_churn(df: DataFrame, last_seen: str, clock: Column,
                gap_months: int = CHURN_GAP_MONTHS) -> DataFrame:
    """Add ``months_since_last_seen``, ``is_churned`` and
    ``churn_confidence`` from the ``last_seen`` column and the clock.

    A customer with no dated month has no gap: not churned, no confidence.
    The clock is added once as a column, so its subquery runs once.
    """
    since = F.col("months_since_last_seen")
    ratio = since.cast("double") / F.lit(float(gap_months))
    return (df.withColumn("months_since_last_seen", (clock - F.col(last_seen)).cast("int"))
              .withColumns({
                  "is_churned": F.coalesce(since >= F.lit(gap_months), F.lit(False)),
                  "churn_confidence": F.when(
                      since.isNotNull(), F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0))),
              }))


def last_activity(events: DataFrame) -> DataFrame:
    """Each customer's greatest ``time_index`` as ``last_seen_time``."""
    return (events.where(F.col("customer_id").isNotNull())
                  .groupBy("customer_id")
                  .agg(F.max("time_index").cast("int").alias("last_seen_time")))


def customer_churn(events: DataFrame, gap_months: int = CHURN_GAP_MONTHS) -> DataFrame:
    """One churn record per customer.

    ``events`` needs ``customer_id`` and ``time_index`` for every dated row,
    rows without a customer included, since they move the clock.
    """
    return label_churn(last_activity(events), "last_seen_time", data_clock(events), gap_months)


def attach_churn(df: DataFrame, churn: DataFrame) -> DataFrame:
    """Put each customer's churn record on every one of its rows (a
    many-to-one left join; rows without a customer get NULLs).

    ``events.invoice_events`` carries these columns through its history
    window instead, so it needs no join; this is for tables built elsewhere.
    """
    cols = ["last_seen_time", "months_since_last_seen", "is_churned", "churn_confidence"]
    joined = df.drop(*[c for c in cols if c in df.columns]).join(
        churn.select("customer_id", *cols), "customer_id", "left")
    return joined.withColumn("is_churned", F.coalesce(F.col("is_churned"), F.lit(False)))
