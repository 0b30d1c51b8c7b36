import os

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators import lifecycle
from ledgerlens.plans import analytics


def dated(spark, rows):
    bills = spark.createDataFrame(rows, "customer_id string, time_index int, bill_due int")
    return bills.withColumn("bill_due", bills.bill_due.cast("decimal(18,2)"))


def test_bridge_parts_add_up_on_every_month(spark, data_dir):
    months = analytics.monthly_revenue_bridge(spark, os.path.join(data_dir, "odd")).orderBy("billing_year", "month_num").collect()
    closing = 0
    for m in months:
        assert m.opening == closing
        assert m.opening + m.new_revenue + m.returning_revenue + m.expansion + m.contraction + m.lapsed_revenue == m.closing
        closing = m.closing


def test_bridge_keeps_months_without_customers(spark):
    rows = [("a", 24001, 5), ("a", 24001, None), ("b", 24001, None), ("a", 24004, 7), ("b", 24005, 1), (None, 24009, 3), ("c", None, 3)]
    found = lifecycle.revenue_bridge(dated(spark, rows)).orderBy("billing_year", "month_num").collect()
    assert [(r.month_num, int(r.opening), int(r.new_revenue), int(r.returning_revenue), int(r.lapsed_revenue), int(r.closing), r.n_new,
             r.n_returning, r.n_lapsed) for r in found] == [
        (1, 0, 5, 0, 0, 5, 2, 0, 0), (2, 5, 0, 0, -5, 0, 0, 0, 2), (3, 0, 0, 0, 0, 0, 0, 0, 0), (4, 0, 0, 7, 0, 7, 0, 1, 0),
        (5, 7, 0, 1, -7, 1, 0, 1, 1)]
    assert lifecycle.revenue_bridge(dated(spark, [])).count() == 0


def test_cohorts_reach_the_latest_month_of_all_rows(spark):
    found = lifecycle.cohort_retention(dated(spark, [("a", 24001, 5), ("b", 24001, 1), ("a", 24003, 2), (None, 24004, 9)]))
    assert [(r.months_since, r.n_customers, r.n_active, int(r.revenue)) for r in found.orderBy("months_since").collect()] == [
        (0, 2, 2, 6), (1, 2, 0, 0), (2, 2, 1, 2), (3, 2, 0, 0)]
    assert lifecycle.cohort_retention(dated(spark, [])).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_forecast_tells_who_churned(spark, data_dir, dataset):
    rows = analytics.churn_forecast(spark, os.path.join(data_dir, dataset)).toPandas()
    assert not rows.duplicated(["as_of", "customer_id"]).any() and rows["churn_probability"].between(0, 1).all()
    past = rows[rows["as_of"] == rows["as_of"].min()]
    p, churned = past["churn_probability"].to_numpy(), past["churned"].to_numpy(dtype=bool)
    assert rows.loc[rows["as_of"] > past["as_of"].iloc[0], "churned"].isna().all()
    ranks = pd.Series(p).rank().to_numpy()
    lost, stayed = churned.sum(), (~churned).sum()
    assert (ranks[churned].sum() - lost * (lost + 1) / 2) / (lost * stayed) >= 0.85
    error = np.mean((p - churned) ** 2)
    assert error <= 0.5 * churned.mean() * (1 - churned.mean())
    assert error < np.mean((past["months_since_last_seen"].to_numpy() / 6 - churned) ** 2)


def test_earlier_forecast_uses_nothing_that_came_later(spark):
    rng = np.random.default_rng(3)
    rows = [(f"c{c}", 24000 + t, 1) for c in range(60) for t in range(int(rng.integers(8, 40))) if rng.random() < 0.9] + [("x", 24040, 1)]
    backtest = lambda r: {x.customer_id: (x.months_since_last_seen, x.churn_probability) for x in
                          lifecycle.churn_forecast(dated(spark, r)).where("as_of = 24034").collect()}
    known = [r for r in rows if r[1] <= 24034] + [("x", 24040, 1)]
    assert backtest(rows) == backtest(known) != {}
    assert lifecycle.churn_forecast(dated(spark, [])).count() == 0
