"""Revenue summaries over dated invoices.

Distinct customer counts are computed in two levels: first one row per
group and customer (a partial aggregate that collapses a large account's
many invoices before any shuffle), then one row per group. This avoids the
row expansion Spark uses for a distinct aggregate mixed with plain ones,
and a hot city or customer never sends its raw rows to one task.
"""

from pyspark.sql import DataFrame, Window, functions as F

from ..schemas import MONEY, MONEY_SUM


def _money_sum(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def _mean(total: F.Column, count: F.Column) -> F.Column:
    return F.when(count > 0, total.cast("double") / count.cast("double"))


# Name fragments the legacy money-column lookup searches for, in order.
MEASURE_HINTS = ("amount", "bill", "revenue", "paid")


def select_measure(df: DataFrame, measure: str = "auto") -> DataFrame:
    """Add ``amount``: the named column, or with ``"auto"`` the first column
    whose lowercase name contains one of the hints. On the events table that
    is ``gst_amount``, which is why legacy yearly figures summed tax.
    Raises ``ValueError`` when no column qualifies."""
    if measure == "auto":
        found = [c for c in df.columns if any(h in c.lower() for h in MEASURE_HINTS)]
        if not found:
            raise ValueError("no money column found")
        measure = found[0]
    return df.withColumn("amount", F.col(measure))


def customer_revenue(dated: DataFrame) -> DataFrame:
    """Per customer over ``bill_due``: total, mean, billed count, max, min.

    ``active_months`` counts non-NULL bills, not distinct months; a
    customer whose bills are all missing has total 0.00 and NULL mean.
    """
    g = (dated.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(_money_sum("bill_due").alias("total_paid"),
                   F.count("bill_due").alias("active_months"),
                   F.max("bill_due").cast(MONEY).alias("max_bill"),
                   F.min("bill_due").cast(MONEY).alias("min_bill")))
    return g.select("customer_id", "total_paid",
                    _mean(F.col("total_paid"), F.col("active_months")).alias("avg_monthly_bill"),
                    "active_months", "max_bill", "min_bill")


def _by_group_and_customer(dated: DataFrame, keys: list[str]) -> DataFrame:
    return (dated.groupBy(*keys, "customer_id")
                 .agg(F.count(F.lit(1)).alias("_rows"),
                      F.sum("bill_due").alias("_total"),
                      F.count("bill_due").alias("_billed")))


def _group_totals(per_customer: DataFrame, keys: list[str]) -> DataFrame:
    return (per_customer.groupBy(*keys)
                        .agg(F.sum("_rows").alias("n_invoices"),
                             F.count("customer_id").alias("total_users"),
                             _money_sum("_total").alias("total_revenue"),
                             F.sum("_billed").alias("n_billed"))
                        .withColumn("avg_bill", _mean(F.col("total_revenue"), F.col("n_billed"))))


def city_totals(dated: DataFrame) -> DataFrame:
    """Per city: invoices, distinct customers, revenue, billed count, mean."""
    cities = dated.where(F.col("city").isNotNull())
    return _group_totals(_by_group_and_customer(cities, ["city"]), ["city"])


def city_summary(dated: DataFrame) -> DataFrame:
    """Per city: distinct customers, total revenue and average bill."""
    return city_totals(dated).select("city", "total_users", "total_revenue", "avg_bill")


def city_year_revenue(dated: DataFrame) -> DataFrame:
    """Per city and billing year: invoices, customers, revenue, mean bill."""
    cities = dated.where(F.col("city").isNotNull())
    keys = ["city", "billing_year"]
    return (_group_totals(_by_group_and_customer(cities, keys), keys)
            .select("city", F.col("billing_year").cast("int").alias("billing_year"),
                    F.col("n_invoices").cast("bigint").alias("n_invoices"),
                    "total_users", "total_revenue", "avg_bill"))


def customer_year_revenue(dated: DataFrame) -> DataFrame:
    """Per customer and billing year: total paid, billed invoices, mean."""
    g = (dated.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id", "billing_year")
              .agg(_money_sum("bill_due").alias("total_paid"),
                   F.count("bill_due").alias("active_months")))
    return g.select("customer_id", F.col("billing_year").cast("int").alias("billing_year"),
                    "total_paid", "active_months",
                    _mean(F.col("total_paid"), F.col("active_months")).alias("avg_bill"))


def revenue_by_year(dated: DataFrame, measure: str = "bill_due",
                    alias: str = "total_revenue") -> DataFrame:
    """Sum of ``measure`` per billing year; 0.00 when all are NULL."""
    return (dated.groupBy("billing_year")
                 .agg(_money_sum(measure).alias(alias))
                 .select(F.col("billing_year").cast("int").alias("billing_year"), alias))


def revenue_in_year(dated: DataFrame, year: int, measure: str = "bill_due") -> DataFrame:
    """One row: ``year`` and its revenue, 0.00 for a year without rows."""
    return (dated.where(F.col("billing_year") == F.lit(year))
                 .agg(_money_sum(measure).alias("total_revenue"))
                 .select(F.lit(year).cast("int").alias("billing_year"), "total_revenue"))


def peak_revenue_year(yearly: DataFrame) -> DataFrame:
    """The year with the greatest total; the earliest year wins a tie."""
    return yearly.orderBy(F.desc("total_revenue"), F.asc("billing_year")).limit(1)


def top_customers(customer_totals: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` customers with the greatest ``total_paid``, lowest id first
    on ties."""
    return (customer_totals.orderBy(F.desc("total_paid"), F.asc("customer_id"))
                           .limit(k).select("customer_id", "total_paid"))


def top_customers_by_city(dated: DataFrame, k: int = 3) -> DataFrame:
    """Per city, the ``k`` customers who paid the most there.

    The row-number filter lets Spark cut each city to ``k`` rows inside
    every map task before the shuffle, so a city holding a third of all
    customers still ships only ``k`` rows per task.
    """
    paid = (dated.where(F.col("city").isNotNull() & F.col("customer_id").isNotNull())
                 .groupBy("city", "customer_id")
                 .agg(_money_sum("bill_due").alias("paid")))
    w = Window.partitionBy("city").orderBy(F.desc("paid"), F.asc("customer_id"))
    return (paid.withColumn("rank", F.row_number().over(w))
                .where(F.col("rank") <= k)
                .select("city", F.col("rank").cast("int").alias("rank"), "customer_id", "paid"))


def list_cities(dated: DataFrame) -> DataFrame:
    """One row: the distinct non-NULL cities in code-point order, joined by
    ``", "``; the empty string when there are none."""
    distinct = dated.where(F.col("city").isNotNull()).select("city").distinct()
    return distinct.agg(
        F.coalesce(F.array_join(F.sort_array(F.collect_list("city")), ", "), F.lit(""))
        .alias("cities"))


def monthly_revenue(dated: DataFrame) -> DataFrame:
    """Revenue per calendar month with the change from the month before.

    The monthly series has at most twelve rows per year, so the previous
    month is found by a join of that small table with itself.
    """
    months = (dated.where(F.col("month_num").isNotNull())
                   .groupBy("billing_year", "month_num")
                   .agg(F.count(F.lit(1)).alias("n_invoices"),
                        _money_sum("bill_due").alias("total_revenue"))
                   .withColumn("_t", F.col("billing_year") * 12 + F.col("month_num")))
    prev = months.select((F.col("_t") + 1).alias("_t"), F.col("total_revenue").alias("_prev"))
    return (months.join(prev, "_t", "left")
                  .select(F.col("billing_year").cast("int").alias("billing_year"),
                          F.col("month_num").cast("int").alias("month_num"),
                          "n_invoices", "total_revenue",
                          (F.col("total_revenue") - F.col("_prev")).cast(MONEY_SUM)
                          .alias("change_from_prev")))


def monthly_active_by_plan(dated: DataFrame) -> DataFrame:
    """Distinct customers and invoices per month and exact plan string."""
    rows = dated.where(F.col("month_num").isNotNull() & F.col("plan").isNotNull())
    keys = ["billing_year", "month_num", "plan"]
    per_customer = rows.groupBy(*keys, "customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    return (per_customer.groupBy(*keys)
                        .agg(F.count("customer_id").alias("n_customers"),
                             F.sum("_rows").alias("n_invoices"))
                        .select(F.col("billing_year").cast("int").alias("billing_year"),
                                F.col("month_num").cast("int").alias("month_num"),
                                "plan", "n_customers", "n_invoices"))


def city_users_approx(dated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per city: estimated distinct customers (HyperLogLog++) and exact
    revenue, for histories too large for exact distinct counts.

    The sketch keeps a few kilobytes per city whatever the number of
    customers, so no per-customer rows are shuffled.
    """
    return (dated.where(F.col("city").isNotNull())
                 .groupBy("city")
                 .agg(F.approx_count_distinct("customer_id", rsd).alias("total_users_approx"),
                      _money_sum("bill_due").alias("total_revenue")))


def plan_revenue_by_year(dated: DataFrame, plan_tiers: DataFrame) -> DataFrame:
    """Per billing year and plan of the ladder: invoices, distinct customers,
    revenue, mean bill and the plan's list fee, for pricing reviews. Plan
    strings not on the ladder are left out."""
    tiers = plan_tiers.select("plan", "tier_rank", "monthly_fee")
    rows = dated.join(tiers, "plan", "inner")
    keys = ["billing_year", "plan", "tier_rank", "monthly_fee"]
    per_customer = _by_group_and_customer(rows, keys)
    return (_group_totals(per_customer, keys)
            .select(F.col("billing_year").cast("int").alias("billing_year"), "plan",
                    F.col("tier_rank").cast("int").alias("tier_rank"),
                    F.col("n_invoices").cast("bigint").alias("n_invoices"),
                    F.col("total_users").alias("n_customers"), "total_revenue", "avg_bill",
                    "monthly_fee"))


def customer_plan_tenure(dated: DataFrame) -> DataFrame:
    """Per customer and plan (exact string): first and last billed month as
    ``time_index``, the number of distinct billed months and of invoices on
    that plan.

    Months are made distinct per customer and plan before counting, so a
    busy account's many invoices per month collapse map-side.
    """
    rows = dated.where(F.col("customer_id").isNotNull() & F.col("plan").isNotNull())
    per_month = (rows.groupBy("customer_id", "plan", "time_index")
                     .agg(F.count(F.lit(1)).alias("_rows")))
    return (per_month.groupBy("customer_id", "plan")
                     .agg(F.min("time_index").cast("int").alias("first_time_index"),
                          F.max("time_index").cast("int").alias("last_time_index"),
                          F.count("time_index").alias("n_months"),
                          F.sum("_rows").cast("bigint").alias("n_invoices")))
