"""Bills far above what a customer usually pays."""

from pyspark.sql import DataFrame, Window, functions as F

BEFORE = 3
_BILL = ["invoice_id", "extracted_at", "bill_due"]


def latest_bills(bills: DataFrame, n: int = BEFORE) -> DataFrame:
    """The last ``n`` bills of every customer, by extraction time, then invoice id."""
    newest = Window.partitionBy("customer_id").orderBy(F.desc("extracted_at"), F.desc("invoice_id"))
    return bills.withColumn("_back", F.row_number().over(newest)).where(F.col("_back") <= n).drop("_back")


def bill_shocks(bills: DataFrame, factor: int = 2, before: int = BEFORE) -> DataFrame:
    """The bills above ``factor`` times the mean of the customer's ``before``
    bills just before them; customers with fewer are never compared.

    ``bills`` has ``customer_id, invoice_id, extracted_at, bill_due``, none NULL,
    and ``known``: true for bills that only serve for comparison. Each hour
    of a customer is compared on its own, after the last bills of the hours
    before were handed to it, so an account with a large part of all bills is
    spread over many tasks.
    """
    hourly = bills.withColumn("_hour", F.floor(F.unix_seconds("extracted_at") / 3600))
    order = ["extracted_at", "invoice_id"]
    own = Window.partitionBy("customer_id", "_hour")
    ends = (hourly.withColumn("_back", F.row_number().over(own.orderBy(*map(F.desc, order))))
                  .where(F.col("_back") <= before))
    # Ends are at most a few rows per customer and hour.
    along = Window.partitionBy("customer_id").orderBy(*order)
    handed = (ends.withColumns({"_earlier": F.collect_list(F.struct(*_BILL)).over(along.rowsBetween(-before, -1)),
                                "_first": ~F.lag("_hour").over(along).eqNullSafe(F.col("_hour"))})
                  .where("_first").select("customer_id", "_hour", F.explode("_earlier").alias("_b"))
                  .select("customer_id", "_hour", *[F.col(f"_b.{c}") for c in _BILL], F.lit(True).alias("known")))
    previous = own.orderBy(*order).rowsBetween(-before, -1)
    compared = hourly.unionByName(handed).withColumns({
        "_sum": F.sum("bill_due").over(previous), "_n": F.count("bill_due").over(previous)})
    # Multiplied out, so that nothing is rounded.
    shock = (F.col("_n") == before) & (F.col("bill_due") * before > F.col("_sum") * factor)
    return compared.where(~F.col("known") & shock).select(
        "invoice_id", "customer_id", "extracted_at", "bill_due", (F.col("_sum").cast("double") / before).alias("usual_bill"))
