"""Erasing customers from every stored table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.pdf_text import printed_pages
from ..operators import churn, ingest, mentions
from ..operators import events as event_ops
from ..sources.tables import table_path
from ..sources.workspace import materialize, run_folder
from .ingestion import spread_documents

#: Tables of documents and what reads their pages.
DOCUMENT_TABLES = {"invoice_files": None, "invoice_pdfs": printed_pages}
LAPSED_MONTHS = 36


def _documents(table: DataFrame, name: str) -> DataFrame:
    """Whose bill each document is and for which month. Documents go by a digest
    of their content from here on."""
    read = ingest.extract_invoice_fields(ingest.extract_document_text(spread_documents(table), DOCUMENT_TABLES[name]))
    return read.select(F.lit(name).alias("table"), _digest().alias("digest"), "customer_id", "billing_month")


def _digest():
    return F.sha2("content", 256)


def lapsed_customers(bills: DataFrame, months: int = LAPSED_MONTHS) -> DataFrame:
    """The customers whose latest bill is at least ``months`` older than the
    latest of all. ``bills`` has ``customer_id`` and ``billing_month``; customers
    without a readable month are kept."""
    dated = event_ops.dated_invoices(bills)
    return churn.last_activity(dated).where(churn.data_clock(dated) - F.col("last_seen_time") >= months).select("customer_id")


def erase_lapsed_customers(spark: SparkSession, root: str, target: str | None = None, months: int = LAPSED_MONTHS) -> DataFrame:
    """Write the invoices, both kinds of documents, questions and both vector
    tables to folder ``target``, which must not hold them yet, without
    anything about customers not billed for ``months``.

    With a customer go its invoices and documents, its summaries, the questions
    that name it and their vectors. All other rows and columns are kept as they
    are. Returns one row per erased customer with the number of rows erased
    because of it; a question that names two of them counts for both.
    """
    work = run_folder(spark, "customer_erasure")
    target = (target or f"{work}/tables").rstrip("/")
    names = ["invoices", *DOCUMENT_TABLES, "questions", "question_vectors", "summary_vectors"]
    stored = {name: spark.read.parquet(table_path(root, name)) for name in names}
    documents = materialize(reduce(DataFrame.unionByName, [_documents(stored[n], n) for n in DOCUMENT_TABLES]), f"{work}/documents")
    bills = stored["invoices"].select("customer_id", "billing_month").unionByName(documents.select("customer_id", "billing_month"))
    lapsed = materialize(lapsed_customers(bills, months), f"{work}/lapsed")

    texts = stored["questions"].where("question is not null").groupBy("question").agg(F.count("*").alias("_asked"))
    named = materialize(mentions.find_names(texts.withColumn("_text", F.col("question")), lapsed.withColumn("name", F.col("customer_id"))),
                        f"{work}/named")
    asked = materialize(stored["questions"].join(named.withColumnRenamed("_text", "question"), "question")
                        .select("question_id", "customer_id").distinct(), f"{work}/asked")
    summaries = lapsed.select("customer_id", F.concat(F.lit("customer:"), "customer_id").alias("doc_id"))

    def erased(rows: DataFrame, column: str, number=F.count("*")) -> DataFrame:
        return rows.groupBy("customer_id").agg(number.alias(column))

    # Rows are counted per key before they meet the customers, so that a key
    # with very many rows stays one row.
    per_id = stored["question_vectors"].groupBy("question_id").agg(F.count("*").alias("_n"))
    per_doc = stored["summary_vectors"].groupBy("doc_id").agg(F.count("*").alias("_n"))
    vectors = asked.join(per_id, "question_id").select("customer_id", "_n").unionByName(
        summaries.join(per_doc, "doc_id").select("customer_id", "_n"))
    counts = [erased(stored["invoices"], "n_invoices"), erased(documents, "n_documents"),
              erased(named, "n_questions", F.sum("_asked")), erased(vectors, "n_vectors", F.sum("_n"))]
    proof = reduce(lambda left, right: left.join(right, "customer_id", "left"), counts, lapsed).na.fill(0)
    proof = materialize(proof, f"{work}/proof")

    keep = {"invoices": stored["invoices"].join(lapsed, "customer_id", "left_anti"),
            "questions": stored["questions"].join(named.select(F.col("_text").alias("question")), "question", "left_anti"),
            "question_vectors": stored["question_vectors"].join(asked, "question_id", "left_anti"),
            "summary_vectors": stored["summary_vectors"].join(summaries, "doc_id", "left_anti")}
    gone = documents.join(lapsed, "customer_id", "left_semi")
    for name in DOCUMENT_TABLES:
        digests = gone.where(F.col("table") == name).select(F.col("digest").alias("_digest"))
        keep[name] = stored[name].withColumn("_digest", _digest()).join(digests, "_digest", "left_anti")
    for name, rows in keep.items():
        rows.select(*stored[name].columns).write.mode("errorifexists").parquet(table_path(target, name))
    return proof
