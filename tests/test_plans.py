"""Plan checks: properties that keep the jobs fast on large tables."""

import os

import pytest

from ledgerlens.plans import analytics, retrieval


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


ANALYTICS = ["customer_churn", "city_summary", "city_year_revenue", "customer_year_revenue",
             "monthly_revenue", "monthly_active_by_plan", "revenue_by_year", "peak_revenue_year",
             "top_customer", "top_customers_by_city", "list_cities", "plan_move_counts",
             "transition_counts", "plan_transition_matrix", "silver_to_gold_upgrades",
             "customer_current_plan", "invoice_gaps", "churn_by_city", "plan_revenue_by_year",
             "customer_plan_tenure", "late_invoice_report", "plan_runs"]


@pytest.mark.parametrize("name", ANALYTICS)
def test_analytics_stay_in_the_jvm_without_pair_joins(spark, data_dir, name):
    plan = executed_plan(getattr(analytics, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_top_k_per_city_cuts_before_the_shuffle(spark, data_dir):
    plan = executed_plan(analytics.top_customers_by_city(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["nearest_summaries", "retrieve_question_context", "question_contexts", "question_prompts"])
def test_retrieval_never_joins_all_pairs(spark, data_dir, name):
    plan = executed_plan(getattr(retrieval, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_events_read_invoices_rows_once(spark, data_dir):
    from ledgerlens.operators import events
    from ledgerlens.sources.tables import read_table
    root = os.path.join(data_dir, "sf0.001")
    built = events.invoice_events(read_table(spark, root, "invoices"), read_table(spark, root, "plan_tiers"))
    plan = built._jdf.queryExecution().executedPlan().toString()
    full_width = [line for line in plan.splitlines()
                  if "FileScan parquet" in line and "printed_total" in line]
    assert len(full_width) == 1


@pytest.mark.parametrize("name", ["churn_by_city", "churn_by_last_plan"])
def test_churn_rates_build_no_history(spark, data_dir, name):
    assert "Window" not in executed_plan(getattr(analytics, name)(spark, os.path.join(data_dir, "sf0.001")))
