"""Restated revenue and forecast customer value, against plain Python."""

import collections
import datetime
import os
import re
from decimal import Decimal

import numpy as np
import pytest

from ledgerlens.functions.periods import MONTH_NUMBERS
from ledgerlens.operators import lifecycle, restatements
from ledgerlens.plans import analytics
from ledgerlens.schemas import INVOICES
from tests.compare import duckdb_rows


def billed_month(text):
    year, name = re.search("[0-9]{4}", text or ""), re.search("[A-Za-z]+", text or "")
    month = MONTH_NUMBERS.get(name.group()) if name else None
    return int(year.group()) * 12 + month if year and month else None


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_restatements_match_a_report_at_every_cutoff(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    _, rows = duckdb_rows(root, "SELECT invoice_id, extracted_at AT TIME ZONE 'UTC', billing_month, bill_due FROM invoices")
    rows = [(i, at, billed_month(m), due) for i, at, m, due in rows]
    latest = max(at for _, at, _, _ in rows)
    last, months = latest.year * 12 + latest.month + 1, {m for _, _, m, _ in rows if m}
    rank = lambda r: (r[1], r[2] is not None, r[2] or 0, r[3] is not None, r[3] or 0)
    want = {}
    for cutoff in range(min(months) + 2, max(last, max(months) + 2) + 1):
        first = datetime.datetime((cutoff - 1) // 12, (cutoff - 1) % 12 + 1, 1)
        counted = {}
        for row in rows:
            if row[1] < first and (row[0] not in counted or rank(row) > rank(counted[row[0]])):
                counted[row[0]] = row
        n, revenue = collections.Counter(), collections.Counter()
        for _, _, month, due in counted.values():
            n[month] += 1
            revenue[month] += due or 0
        for month in months:
            after = cutoff - month - 1
            if after == 1 or 1 < after and cutoff <= last:
                before = want[month, after - 1][1] if after > 1 else revenue[month]
                want[month, after] = n[month], revenue[month], revenue[month] - before
    found = {(r.billing_year * 12 + r.month_num, r.months_after): (r.n_invoices, r.revenue, r.restated)
             for r in analytics.revenue_restatements(spark, root).collect()}
    assert found == want and any(r[2] for r in want.values())


def test_restatements_without_rows(spark):
    assert restatements.revenue_restatements(spark.createDataFrame([], INVOICES)).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
def test_value_forecast_beats_the_same_revenue_again(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    rows = analytics.customer_value_forecast(spark, root).toPandas()
    assert not rows.duplicated(["as_of", "customer_id"]).any() and (rows["expected_revenue"] >= 0).all()
    _, invoices = duckdb_rows(root, "SELECT customer_id, billing_month, coalesce(bill_due, 0) FROM invoices")
    bills = [(c, billed_month(m), due) for c, m, due in invoices]
    now = max(m for _, m, _ in bills if m)
    for as_of, group in rows.groupby("as_of"):
        recent, later, total = (collections.defaultdict(Decimal) for _ in range(3))
        billed = collections.defaultdict(set)
        for c, m, due in bills:
            if c is None or m is None:
                continue
            if m > as_of:
                later[c] += due if m <= as_of + 6 else 0
                continue
            total[c] += due
            billed[c].add(m)
            if m > as_of - 6:
                recent[c] += due
        assert dict(zip(group["customer_id"], group["recent_revenue"])) == recent
        if as_of == now:
            assert group["actual_revenue"].isna().all()
            continue
        assert as_of == now - 6
        assert all(later[c] == a for c, a in zip(group["customer_id"], group["actual_revenue"]))
        rate = np.array([float(total[c]) / len(billed[c]) for c in group["customer_id"]])
        error = lambda guess: np.mean(((guess - group["actual_revenue"].astype(float)) / rate)[rate > 0] ** 2)
        assert error(group["expected_revenue"]) <= 0.95 * error(group["recent_revenue"].astype(float))


def test_value_forecast_without_history(spark):
    months = spark.createDataFrame([("a", 24001, 5), ("b", 24001, 0), ("c", 24001, -3)], "customer_id string, time_index int, amount int")
    months = months.withColumn("amount", months.amount.cast("decimal(28,2)"))
    clock = lambda m: m.agg({"time_index": "max"}).scalar()
    found = {(r.as_of, r.customer_id): r.expected_revenue for r in lifecycle.value_forecast(months, clock(months)).collect()}
    assert found == {(24001, "a"): 5.0, (24001, "b"): 0.0, (24001, "c"): 0.0}
    assert lifecycle.value_forecast(months.limit(0), clock(months.limit(0))).count() == 0
