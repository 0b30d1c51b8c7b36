"""Inputs that jobs meet rarely: missing ids, empty tables, unusual characters
and vectors."""

import os
import shutil

import numpy as np
from pyspark.sql import functions as F
from ledgerlens.operators import retrieval
from ledgerlens.plans import analytics, quality
from ledgerlens.sources.tables import read_table


def _copy_with_invoices(spark, data_dir, folder, invoices):
    root = os.path.join(data_dir, "sf0.001")
    shutil.copy(f"{root}/plan_tiers.parquet", f"{folder}/plan_tiers.parquet")
    invoices(read_table(spark, root, "invoices")).write.parquet(f"{folder}/invoices.parquet")
    return folder


def test_plan_runs_keep_invoices_without_an_id(spark, data_dir, scratch_dir):
    root = _copy_with_invoices(spark, data_dir, scratch_dir, lambda rows: rows.where(
        "customer_id is not null and plan is not null").limit(40).withColumn("invoice_id", F.lit(None).cast("long")))
    expected = read_table(spark, root, "invoices").select("customer_id").distinct().count()
    assert analytics.plan_runs(spark, root).select("customer_id").distinct().count() == expected


def test_quarantine_of_an_empty_table(spark, data_dir, scratch_dir):
    root = _copy_with_invoices(spark, data_dir, scratch_dir, lambda rows: rows.limit(0))
    assert quality.quarantine_invoices(spark, root).count() == 0


def test_an_empty_hit_text_is_a_context(spark):
    questions = spark.createDataFrame([(1,), (2,), (3,)], "question_id long")
    hits = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "question_id long, rank int, doc_id string")
    texts = spark.createDataFrame([("a", ""), ("b", None)], "doc_id string, text string")
    rows = {r.question_id: (r.context, r.n_hits) for r in retrieval.assemble_context(questions, hits, texts).collect()}
    assert rows == {1: ("", 1), 2: (retrieval.NO_CONTEXT, 1), 3: (retrieval.NO_CONTEXT, 0)}


def test_no_plan_deals_rows_by_core_count(spark, data_dir):
    plan = analytics.revenue_by_year(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().toString()
    assert "RoundRobin" not in plan and "REPARTITION_BY_NUM" not in plan
