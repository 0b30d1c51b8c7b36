"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
MONEY_DIFF = T.DecimalType(19, 2)

INVOICE_COLUMNS = [
    "invoice_id", "source_path", "extracted_at", "customer_id", "customer_name",
    "city", "plan", "billing_month", "usage_charges", "gst_amount", "bill_due",
    "printed_total",
]

INVOICES = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("plan", T.StringType()),
    T.StructField("billing_month", T.StringType()),
    T.StructField("usage_charges", MONEY),
    T.StructField("gst_amount", MONEY),
    T.StructField("bill_due", MONEY),
    T.StructField("printed_total", MONEY),
])

INVOICE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

PLAN_TIERS = T.StructType([
    T.StructField("plan", T.StringType()),
    T.StructField("tier_rank", T.IntegerType()),
    T.StructField("monthly_fee", MONEY),
])

QUESTIONS = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("question", T.StringType()),
])

QUESTION_VECTORS = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

SUMMARY_VECTORS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("model", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

VECTOR_INDEX = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("model", T.StringType()),
])

EVENT_COLUMNS = [
    "invoice_id", "extracted_at", "customer_id", "customer_name", "city", "plan",
    "usage_charges", "gst_amount", "bill_due", "printed_total", "billing_month",
    "billing_year", "month_num", "plan_rank", "prev_plan", "prev_plan_rank",
    "plan_change", "movement_type", "transition", "time_index", "last_seen_time",
    "months_since_last_seen", "is_churned", "churn_confidence",
]

TABLES = {
    "invoices": INVOICES,
    "invoice_files": INVOICE_FILES,
    "plan_tiers": PLAN_TIERS,
    "questions": QUESTIONS,
    "question_vectors": QUESTION_VECTORS,
    "summary_vectors": SUMMARY_VECTORS,
}
