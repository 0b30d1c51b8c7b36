"""Jobs over the invoice table: events, churn, revenue summaries, reports."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import periods
from ..operators import churn as churn_ops
from ..operators import events as event_ops
from ..operators import lifecycle, reports, restatements, summaries
from ..sources.tables import read_table
from ..sources.workspace import materialize, run_folder

FLAGSHIP_YEAR = 2023
LATE_AFTER_DAYS = 45


def _dated(spark: SparkSession, root: str) -> DataFrame:
    return event_ops.dated_invoices(read_table(spark, root, "invoices"))


def _events(spark: SparkSession, root: str) -> DataFrame:
    return event_ops.invoice_events(read_table(spark, root, "invoices"),
                                    read_table(spark, root, "plan_tiers"))


def build_invoice_events(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the events table; rows without a year are left out."""
    return materialize(_events(spark, root), run_folder(spark, "invoice_events"))


def customer_churn(spark: SparkSession, root: str) -> DataFrame:
    """One churn record per customer by the data's own clock."""
    return churn_ops.customer_churn(_dated(spark, root))


def customer_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the per-customer revenue summary."""
    return materialize(summaries.customer_revenue(_dated(spark, root)),
                       run_folder(spark, "customer_revenue"))


def city_summary(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the per-city summary."""
    return materialize(summaries.city_summary(_dated(spark, root)),
                       run_folder(spark, "city_summary"))


def city_users_approx(spark: SparkSession, root: str) -> DataFrame:
    return summaries.city_users_approx(_dated(spark, root))


def city_year_revenue(spark: SparkSession, root: str) -> DataFrame:
    return summaries.city_year_revenue(_dated(spark, root))


def customer_year_revenue(spark: SparkSession, root: str) -> DataFrame:
    return summaries.customer_year_revenue(_dated(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return summaries.monthly_revenue(_dated(spark, root))


def monthly_active_by_plan(spark: SparkSession, root: str) -> DataFrame:
    return summaries.monthly_active_by_plan(_dated(spark, root))


def revenue_by_year(spark: SparkSession, root: str) -> DataFrame:
    return summaries.revenue_by_year(_dated(spark, root))


def revenue_by_year_tax(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sum of the tax column, the legacy yearly "revenue"
    figure, kept for compatibility."""
    return summaries.revenue_by_year(_dated(spark, root), "gst_amount", "total_gst")


def revenue_in_year(spark: SparkSession, root: str, year: int = FLAGSHIP_YEAR) -> DataFrame:
    return summaries.revenue_in_year(_dated(spark, root), year)


def peak_revenue_year(spark: SparkSession, root: str) -> DataFrame:
    return summaries.peak_revenue_year(summaries.revenue_by_year(_dated(spark, root)))


def top_customer(spark: SparkSession, root: str) -> DataFrame:
    return summaries.top_customers(summaries.customer_revenue(_dated(spark, root)), 1)


def top_customers_by_city(spark: SparkSession, root: str) -> DataFrame:
    return summaries.top_customers_by_city(_dated(spark, root), 3)


def list_cities(spark: SparkSession, root: str) -> DataFrame:
    return summaries.list_cities(_dated(spark, root))


def _years(spark: SparkSession, root: str) -> DataFrame:
    return reports.billing_years(_dated(spark, root))


def plan_move_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.plan_move_counts(_events(spark, root), "one", _years(spark, root))


def plan_move_counts_any_steps(spark: SparkSession, root: str) -> DataFrame:
    return reports.plan_move_counts(_events(spark, root), "any", _years(spark, root))


def transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.transition_counts(_events(spark, root), "one", _years(spark, root))


def plan_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.plan_transition_matrix(_events(spark, root))


def silver_to_gold_upgrades(spark: SparkSession, root: str,
                            year: int = FLAGSHIP_YEAR) -> DataFrame:
    """How many one-tier upgrades from Silver to Gold happened in ``year``."""
    counted = reports.count_transition(_events(spark, root), "upgrade", "silver", "gold", year)
    return counted.select(F.lit(year).cast("int").alias("billing_year"),
                          "n_events", "n_customers")


def customer_current_plan(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_current_plan(_events(spark, root))


def invoice_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.invoice_gaps(_events(spark, root))


def churn_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate per city of each customer's latest invoice."""
    return reports.churn_rate_by(_dated(spark, root), "city", True)


def churn_by_last_plan(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate per plan of each customer's latest invoice."""
    return reports.churn_rate_by(_dated(spark, root), "plan", False)


def plan_revenue_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and customers per plan tier and billing year."""
    return summaries.plan_revenue_by_year(_dated(spark, root), read_table(spark, root, "plan_tiers"))


def customer_plan_tenure(spark: SparkSession, root: str) -> DataFrame:
    """How long each customer was billed on each plan."""
    return summaries.customer_plan_tenure(_dated(spark, root))


def plan_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's consecutive runs on one plan, with their length."""
    from ..operators import history
    ranked = history.rank_plans(_dated(spark, root), read_table(spark, root, "plan_tiers"))
    return reports.plan_runs(history.order_history(ranked, with_runs=True))


def late_invoice_report(spark: SparkSession, root: str) -> DataFrame:
    """Per billing month and city: invoices, those extracted 45 days or more
    after the month closed, and the longest delay in days."""
    year, month = F.col("billing_year"), F.col("month_num")
    rows = (_dated(spark, root)
            .where(month.isNotNull() & F.col("city").isNotNull())
            .withColumns({
                "_late": F.col("extracted_at") >= periods.late_cutoff(year, month, LATE_AFTER_DAYS),
                "_delay": periods.days_after_close(F.col("extracted_at"), year, month)}))
    return (rows.groupBy("billing_year", "month_num", "city")
                .agg(F.count(F.lit(1)).alias("n_invoices"),
                     F.count_if(F.col("_late")).alias("n_late"),
                     F.max("_delay").alias("max_delay_days"))
                .select(F.col("billing_year").cast("int"), F.col("month_num").cast("int"), "city",
                        "n_invoices", "n_late", "max_delay_days"))


def monthly_revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue change, split by new, returning, growing,
    shrinking and lapsed customers."""
    return lifecycle.revenue_bridge(_dated(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention and revenue of the customers first billed in each month."""
    return lifecycle.cohort_retention(_dated(spark, root))


def churn_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Which customers will churn in the next six months, with a backtest."""
    return lifecycle.churn_forecast(_dated(spark, root))


def customer_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    """What each current customer will pay in the next six months, with a
    backtest."""
    dated = _dated(spark, root)
    months = materialize(lifecycle.customer_months(dated), run_folder(spark, "customer_months"))
    return lifecycle.value_forecast(months, churn_ops.data_clock(dated).cast("int"))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each month's reported revenue changed after its close."""
    return restatements.revenue_restatements(read_table(spark, root, "invoices"))
