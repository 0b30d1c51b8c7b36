"""Jobs for the retrieval side: summary documents, vector index, nearest
documents, contexts, prompts and generated answers."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import answers, approx_neighbors, mentions, retrieval, summaries
from ..operators import events as event_ops
from ..sources.csv_io import read_summaries_csv, write_summaries_csv
from ..sources.tables import read_table
from ..sources.snapshots import current_snapshot, publish_snapshot, read_current
from ..sources.vector_store import append_new_documents
from ..sources.workspace import materialize, report, run_folder
from .ingestion import merge_extracted_invoices

STORED_MODEL = "enc-a"
K = 5


def _dated(spark: SparkSession, root: str) -> DataFrame:
    return event_ops.dated_invoices(read_table(spark, root, "invoices"))


def _corpus(spark: SparkSession, root: str) -> DataFrame:
    return corpus_of(_dated(spark, root))


def corpus_of(dated: DataFrame) -> DataFrame:
    return retrieval.document_corpus(
        retrieval.city_documents(summaries.city_totals(dated)),
        retrieval.customer_documents(summaries.customer_revenue(dated)))


def document_corpus(spark: SparkSession, root: str) -> DataFrame:
    """One summary sentence per city and per customer."""
    return _corpus(spark, root)


def vector_index_rows(spark: SparkSession, root: str) -> DataFrame:
    """The corpus embedded with the offline encoder: ``doc_id, text,
    embedding, model``."""
    return _index_rows(spark, root)


def _index_rows(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.embed_with_hash_encoder(_corpus(spark, root)).select(
        "doc_id", "text", "embedding", "model")


def _stored_index(rows: DataFrame, target: str) -> DataFrame:
    """Make ``rows`` the index at ``target`` in one step and report their number."""
    publish_snapshot(rows, target)
    stored = read_current(rows.sparkSession, target)
    report(f"stored {stored.count()} documents in {target}")
    return stored


def build_vector_index(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Embed the corpus with the offline encoder and store it at ``target``,
    by default a new folder, in place of any earlier index there. Reports the
    number of stored rows and returns them."""
    return _stored_index(_index_rows(spark, root), target or run_folder(spark, "vector_index"))


def refresh_vector_index(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge newly uploaded documents into the invoices and bring the index at
    ``target`` up to date; only new and changed sentences are embedded.

    The index is built first if ``target`` holds none. Afterwards it equals a
    full rebuild over the merged invoices. Returns the changes: ``doc_id,
    change, old_text, new_text, embedding``.
    """
    work = run_folder(spark, "vector_index_refresh")
    target = target or run_folder(spark, "vector_index")
    if current_snapshot(spark, target) is None:
        build_vector_index(spark, root, target)
    stored = read_current(spark, target)
    merged = merge_extracted_invoices(spark, root)
    corpus = materialize(corpus_of(event_ops.dated_invoices(merged)), f"{work}/corpus")
    changes = materialize(retrieval.index_changes(stored, corpus), f"{work}/changes")
    fresh = materialize(retrieval.embed_with_hash_encoder(changes.where("change != 'removed'"), "new_text")
                        .select("doc_id", F.col("new_text").alias("text"), "embedding", "model"), f"{work}/embedded")
    kept = stored.join(changes.select("doc_id"), "doc_id", "left_anti")
    if not changes.isEmpty():
        _stored_index(kept.select(*fresh.columns).unionByName(fresh), target)
    return changes.join(fresh.select("doc_id", "embedding"), "doc_id", "left")


def index_stored_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Store the city and customer summaries as CSV and build the index from
    those files alone; returns the stored rows."""
    dated, folder = _dated(spark, root), run_folder(spark, "stored_summaries")
    paths = f"{folder}/cities", f"{folder}/customers"
    write_summaries_csv(summaries.city_totals(dated), summaries.customer_revenue(dated), *paths)
    cities, customers = read_summaries_csv(spark, *paths)
    corpus = retrieval.document_corpus(retrieval.city_documents(cities), retrieval.customer_documents(customers))
    rows = retrieval.embed_with_hash_encoder(corpus).select("doc_id", "text", "embedding", "model")
    return materialize(rows, f"{folder}/index")


def append_vector_index(spark: SparkSession, root: str, collection_path: str) -> DataFrame:
    """Append newly built documents to the collection at
    ``collection_path``; documents already in it are left as they are, even
    when their stored text is stale. Returns the appended rows and reports
    their number."""
    appended, n = append_new_documents(spark, collection_path, vector_index_rows(spark, root))
    report(f"appended {n} documents to {collection_path}")
    return appended


def current_summary_vectors(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.current_vectors(read_table(spark, root, "summary_vectors"))


def vector_quality(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.vector_quality(read_table(spark, root, "summary_vectors"), "summary_vectors") \
        .unionByName(retrieval.vector_quality(read_table(spark, root, "question_vectors"),
                                              "question_vectors"))


def _stored_search(spark: SparkSession, root: str):
    queries = retrieval.query_vectors(read_table(spark, root, "question_vectors"), STORED_MODEL)
    corpus = retrieval.current_vectors(
        read_table(spark, root, "summary_vectors").where(F.col("model") == STORED_MODEL))
    return queries, corpus


def nearest_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest stored summaries of every question with a stored
    vector, by exact squared Euclidean distance."""
    queries, corpus = _stored_search(spark, root)
    return retrieval.nearest_documents(queries, corpus, K)


def nearest_summaries_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximately the five nearest stored summaries of every question,
    from a list index that aims at 95% recall."""
    queries, corpus = _stored_search(spark, root)
    return approx_neighbors.approximate_nearest_neighbors(queries, corpus, K)


def _stored_contexts(spark: SparkSession, root: str, questions: DataFrame | None = None) -> DataFrame:
    """Contexts of the given questions, by default of all; only theirs are searched."""
    queries, corpus = _stored_search(spark, root)
    if questions is None:
        questions = read_table(spark, root, "questions")
    else:
        queries = queries.join(questions.select("question_id"), "question_id", "left_semi")
    hits = retrieval.nearest_documents(queries, corpus, K)
    return retrieval.assemble_context(questions, hits, corpus)


def question_contexts(spark: SparkSession, root: str) -> DataFrame:
    return _stored_contexts(spark, root).select("question_id", "context", "n_hits")


def _prompts(spark: SparkSession, root: str) -> DataFrame:
    questions = read_table(spark, root, "questions").where(F.col("question").isNotNull())
    contexts = _stored_contexts(spark, root).select("question_id", "context")
    return retrieval.build_prompts(questions.join(contexts, "question_id", "left"))


def question_prompts(spark: SparkSession, root: str) -> DataFrame:
    return _prompts(spark, root).select("question_id", "messages")


def generate_rag_answers(spark: SparkSession, root: str, generator=None) -> DataFrame:
    """One completion per question prompt, by ``generator`` (see
    ``retrieval.generate_answers``) or the offline one."""
    return retrieval.generate_answers(_prompts(spark, root), generator)


def _distinct_texts(questions: DataFrame) -> DataFrame:
    """Each question text once, under the smallest id that asked it. The same
    few questions are asked again and again."""
    return questions.where(F.col("question").isNotNull()).groupBy("question").agg(F.min("question_id").alias("question_id"))


def search_corpus(questions: DataFrame, corpus: DataFrame, encoder, folder: str) -> DataFrame:
    """Contexts of ``questions`` from a stored corpus embedded by the same
    ``encoder``; each distinct text is embedded and searched once."""
    texts = materialize(retrieval.embed_texts(_distinct_texts(questions), "question", encoder)
                        .select("question_id", "question", "embedding"), f"{folder}/question_vectors")
    # Stored vectors are floats: equal distances agree to about six decimals.
    hits = retrieval.nearest_documents(texts, corpus, K, rank_digits=6)
    contexts = retrieval.assemble_context(texts, hits, corpus)
    by_text = texts.select("question_id", "question").join(contexts, "question_id").drop("question_id")
    return questions.select("question_id", "question").join(by_text, "question", "left").select(
        "question_id", F.coalesce("context", F.lit(retrieval.NO_CONTEXT)).alias("context"),
        F.coalesce("top_doc_ids", F.array().cast("array<string>")).alias("top_doc_ids"))


def _embedded_corpus(spark: SparkSession, root: str, encoder, folder: str) -> DataFrame:
    # Stored once and then read by every later step, so that the encoder never
    # runs twice for the same text.
    return materialize(retrieval.embed_texts(_corpus(spark, root), encoder=encoder), f"{folder}/index")


def retrieve_question_context(spark: SparkSession, root: str, encoder=None) -> DataFrame:
    """Embed questions and the corpus with ``encoder`` (see
    ``retrieval.embed_texts``; offline by default) and return each question's
    five nearest documents and their joined texts."""
    folder = run_folder(spark, "question_retrieval")
    found = search_corpus(read_table(spark, root, "questions"), _embedded_corpus(spark, root, encoder, folder), encoder, folder)
    return found.select("question_id", "top_doc_ids", "context")


def retrieval_quality(spark: SparkSession, root: str, encoder=None) -> DataFrame:
    """How often a question that names a city or a customer has that summary
    among its five nearest documents: one row per ``kind``, with the share
    NULL if no question names one."""
    folder = run_folder(spark, "retrieval_quality")
    questions = read_table(spark, root, "questions")
    corpus = _embedded_corpus(spark, root, encoder, folder)
    texts = materialize(_distinct_texts(questions), f"{folder}/texts")
    named = mentions.find_names(texts, mentions.document_names(corpus))
    hits = search_corpus(texts, corpus, encoder, folder).select(
        "question_id", F.explode("top_doc_ids").alias("doc_id"), F.lit(1).alias("_hit"))
    judged = (named.join(hits, ["question_id", "doc_id"], "left").groupBy("question_id", "kind")
                   .agg(F.coalesce(F.max("_hit"), F.lit(0)).alias("_hit")))
    asked = questions.groupBy("question").agg(F.count("*").alias("_asked"))
    counts = (judged.join(texts, "question_id").join(asked, "question").groupBy("kind")
                    .agg(F.sum("_asked").alias("n_questions"), F.sum(F.col("_asked") * F.col("_hit")).alias("n_found")))
    kinds = spark.range(1).select(F.explode(F.array(F.lit("city"), F.lit("customer"))).alias("kind"))
    n, found = (F.coalesce(c, F.lit(0)) for c in ("n_questions", "n_found"))
    return kinds.join(counts, "kind", "left").select(
        "kind", n.alias("n_questions"), found.alias("n_found"), F.try_divide(found, n).alias("hit_rate"))


def answer_named_questions(spark: SparkSession, root: str, generator=None) -> DataFrame:
    """Answer open questions that name cities or customers from exactly those
    summaries, which the nearest vectors often miss.

    ``generator`` (see ``retrieval.generate_answers``) is asked once for each
    distinct text. Questions that name nobody have no row.
    """
    folder = run_folder(spark, "named_questions")
    tagged = answers.tag_questions(read_table(spark, root, "questions")).where("intent = 'RAG'").select("question_id", "question")
    corpus = materialize(_corpus(spark, root), f"{folder}/corpus")
    texts = materialize(_distinct_texts(tagged), f"{folder}/texts")
    named = mentions.find_names(texts, mentions.document_names(corpus)).join(corpus.select("doc_id", "text"), "doc_id")
    # A text holds no more names than it has runs of words.
    docs = named.groupBy("question_id").agg(F.array_sort(F.collect_list(F.struct("doc_id", "text"))).alias("_docs"))
    contexts = materialize(texts.join(docs, "question_id").select(
        "question_id", "question", F.col("_docs.doc_id").alias("doc_ids"), F.array_join("_docs.text", "\n").alias("context")),
        f"{folder}/contexts")
    generated = materialize(retrieval.generate_answers(retrieval.build_prompts(contexts), generator), f"{folder}/answers")
    answered = contexts.join(generated, "question_id").drop("question_id")
    return tagged.join(answered, "question").select("question_id", "doc_ids", "context", "answer")


def hosted_embeddings(spark: SparkSession, root: str, encoder=retrieval.hash_encoder,
                      model: str = "hash-256") -> DataFrame:
    """Embed summary sentences and questions with one batch encoder.

    A hosted model client plugs in as ``encoder`` with its ``model`` name; the
    offline hash encoder is the default, called through the same batched path.
    """
    docs = _corpus(spark, root).select(F.col("doc_id").alias("item_id"),
                                       F.lit("document").alias("kind"), "text")
    qs = read_table(spark, root, "questions").select(
        F.col("question_id").cast("string").alias("item_id"), F.lit("question").alias("kind"),
        F.col("question").alias("text"))
    return retrieval.embed_texts(docs.unionByName(qs), "text", encoder=encoder,
                                 model=model).select("item_id", "kind", "embedding", "model")


def _answered(spark: SparkSession, root: str, compat: bool, generator, encoder) -> DataFrame:
    invoices = read_table(spark, root, "invoices")
    questions = read_table(spark, root, "questions")
    tagged = answers.tag_questions(questions, compat)
    events = event_ops.invoice_events(invoices, read_table(spark, root, "plan_tiers"))
    analytical = answers.answer_analytical_questions(
        tagged, events, event_ops.dated_invoices(invoices), compat).select(
        "question_id", F.lit("ANALYTICAL").alias("intent"), F.col("answer").alias("computed_answer"), "answer")
    rag = tagged.where(F.col("intent") == "RAG").select("question_id", "question")
    if encoder is None:
        contexts = _stored_contexts(spark, root, rag)
    else:
        folder = run_folder(spark, "question_answers")
        contexts = search_corpus(rag, _embedded_corpus(spark, root, encoder, folder), encoder, folder)
    prompts = retrieval.build_prompts(rag.join(contexts.select("question_id", "context"), "question_id", "left"))
    none = F.lit(None).cast("string")
    generated = retrieval.generate_answers(prompts, generator).select(
        "question_id", F.lit("RAG").alias("intent"), none.alias("computed_answer"), "answer")
    unasked = tagged.where(F.col("intent").isNull()).select(
        "question_id", none.alias("intent"), none.alias("computed_answer"), none.alias("answer"))
    return analytical.unionByName(generated).unionByName(unasked)


def answer_question_table(spark: SparkSession, root: str, generator=None, encoder=None) -> DataFrame:
    """One answer per question: analytical questions from aggregates, the
    others from retrieved context and ``generator`` (offline by default).

    Context comes from the stored vectors, or from the current summaries
    embedded together with the questions by ``encoder`` if one is given."""
    return _answered(spark, root, False, generator, encoder).drop("computed_answer")


def answer_question_table_compat(spark: SparkSession, root: str, generator=None, encoder=None) -> DataFrame:
    """The same with the legacy routing, slots, wording and tax-based yearly
    revenue. ``computed_answer`` is NULL for questions left to ``generator``."""
    return _answered(spark, root, True, generator, encoder)
