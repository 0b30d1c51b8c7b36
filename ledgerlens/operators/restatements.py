"""How reported revenue changes after a month has closed."""

from pyspark.sql import DataFrame, Window, functions as F

from ..functions import periods
from ..schemas import MONEY_SUM


def revenue_restatements(invoices: DataFrame) -> DataFrame:
    """Each billing month's revenue as known at the start (UTC) of every later
    calendar month: ``billing_year, month_num, months_after, n_invoices,
    revenue, restated``.

    A report counts every invoice by its latest extraction so far; of rows
    extracted at the same time the one with the latest billing month, then the
    greatest amount. The first report of January is that of 1 March, and the
    last one is the first that no extraction follows. ``restated`` is the change
    from the report before.

    An extraction adds its amount to its month when it is first reported and
    takes it away when a later one replaces it. These changes are summed up over
    the reports, so invoices are not read once for each report.
    """
    name = periods.month_name(F.col("billing_month"))
    extracted = periods.utc_date(F.col("extracted_at"))
    rows = invoices.select(
        "invoice_id", "extracted_at", "bill_due",
        periods.time_index(periods.billing_year(F.col("billing_month")), periods.month_number(name)).alias("billed"),
        (periods.time_index(F.year(extracted), F.month(extracted)) + 1).alias("report"))
    counted = (rows.groupBy("invoice_id", "report").agg(F.max(F.struct("extracted_at", "billed", "bill_due")).alias("_row"))
                   .select("invoice_id", "report", "_row.billed", F.coalesce("_row.bill_due", F.lit(0)).alias("amount")))
    replaced = F.lead("report").over(Window.partitionBy("invoice_id").orderBy("report"))
    change = lambda report, sign: F.struct(F.col(report).alias("report"), F.lit(sign).alias("n"), (F.col("amount") * sign).alias("amount"))
    changes = (counted.withColumn("replaced", replaced).where("billed is not null")
                      .select("billed", F.explode(F.array(change("report", 1), change("replaced", -1))).alias("_c"))
                      .select("billed", "_c.*").where("report is not null"))
    after = F.greatest(F.col("report") - F.col("billed") - 1, F.lit(1))
    monthly = changes.groupBy("billed", after.alias("months_after")).agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    # From here on there is at most one row per billing month and report.
    last = rows.agg(F.max("report")).scalar()
    grid = (rows.where("billed is not null").select("billed").distinct()
                .withColumn("months_after", F.explode(F.sequence(F.lit(1), F.greatest(last - F.col("billed") - 1, F.lit(1))))))
    so_far = Window.partitionBy("billed").orderBy("months_after")
    amount = F.coalesce("amount", F.lit(0))
    return grid.join(monthly, ["billed", "months_after"], "left").select(
        F.floor((F.col("billed") - 1) / 12).cast("int").alias("billing_year"),
        (F.pmod(F.col("billed") - 1, F.lit(12)) + 1).cast("int").alias("month_num"), F.col("months_after").cast("int"),
        F.sum(F.coalesce("n", F.lit(0))).over(so_far).alias("n_invoices"), F.sum(amount).over(so_far).cast(MONEY_SUM).alias("revenue"),
        F.when(F.col("months_after") > 1, amount).otherwise(0).cast(MONEY_SUM).alias("restated"))
