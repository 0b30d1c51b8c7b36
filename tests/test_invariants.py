"""Edge cases and invariants: empty inputs, and results that must not depend
on how the input is partitioned."""

import os

import pytest

from ledgerlens.operators import events, summaries
from ledgerlens.sources.tables import read_table
from tests.compare import assert_same_rows

UNSUPPORTED = "This analytical question is not supported yet."


@pytest.mark.parametrize("job", [summaries.customer_revenue, summaries.city_summary,
                                 summaries.city_year_revenue, summaries.monthly_revenue,
                                 summaries.top_customers_by_city, summaries.list_cities,
                                 summaries.customer_plan_tenure])
def test_summaries_do_not_depend_on_partitioning(spark, data_dir, job):
    inv = read_table(spark, os.path.join(data_dir, "odd"), "invoices")
    one = job(events.dated_invoices(inv.coalesce(1))).collect()
    many = job(events.dated_invoices(inv.repartition(13, "customer_name"))).collect()
    assert_same_rows(many, one, list(one[0].asDict()) if one else [])


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_utc_month_start_ignores_the_session_zone(spark, zone):
    import datetime
    from pyspark.sql import functions as F
    from ledgerlens.functions.periods import utc_month_start
    instants = [datetime.datetime(2024, 3, 1, 2, 0, tzinfo=datetime.timezone.utc),
                datetime.datetime(2024, 2, 29, 23, 59, tzinfo=datetime.timezone.utc),
                datetime.datetime(2024, 11, 1, 0, 0, tzinfo=datetime.timezone.utc)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(i,) for i in instants], "ts timestamp")
        got = [r.m for r in df.select(F.unix_seconds(utc_month_start(F.col("ts"))).alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = [int(datetime.datetime(i.year, i.month, 1, tzinfo=datetime.timezone.utc).timestamp())
            for i in instants]
    assert got == want
