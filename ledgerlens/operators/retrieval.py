"""Retrieval: summary documents, their vectors, nearest documents for each
question, the assembled context and the chat prompt."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

from ..functions import vectors as vec
from ..functions.money import exact_mean_cents, or_na, plain_money
from . import neighbors

NO_CONTEXT = "No relevant context found."
_BUCKETS = vec.HASH_BUCKETS
#: Vectors that the offline encoder holds in a task.
VECTORS_AT_ONCE = 500
SYSTEM_PROMPT = ("You are a telecom analytics assistant. Answer using ONLY the given context. "
                 "If the answer is not in the context, say so.")


def city_documents(city_totals: DataFrame) -> DataFrame:
    """One sentence per city: users, total revenue and average bill.

    Expects ``city``, ``total_users``, ``total_revenue`` and ``n_billed``
    (the number of bills in the average), so that the average is printed
    from exact decimal arithmetic, rounded half up to cents.
    """
    avg = exact_mean_cents(F.col("total_revenue"), F.col("n_billed"))
    text = F.concat(
        F.lit("City "), F.col("city"), F.lit(" has "), or_na(F.col("total_users").cast("string")),
        F.lit(" users, generated total revenue "), or_na(plain_money(F.col("total_revenue"))),
        F.lit(", with an average bill of "),
        or_na(F.when(F.col("n_billed") > 0, plain_money(avg))), F.lit("."))
    return city_totals.select(F.concat(F.lit("city:"), F.col("city")).alias("doc_id"),
                              F.lit("city").alias("kind"), text.alias("text"))


def customer_documents(customer_totals: DataFrame) -> DataFrame:
    """One sentence per customer: id, total, average, billed count, largest
    and smallest bill."""
    avg = exact_mean_cents(F.col("total_paid"), F.col("active_months"))
    text = F.concat(
        F.lit("Customer with ID "), F.col("customer_id"), F.lit(" paid a total of "),
        or_na(plain_money(F.col("total_paid"))), F.lit(", had an average monthly bill of "),
        or_na(F.when(F.col("active_months") > 0, plain_money(avg))),
        F.lit(", was active for "), or_na(F.col("active_months").cast("string")),
        F.lit(" months, with a max bill of "), or_na(plain_money(F.col("max_bill"))),
        F.lit(" and min bill of "), or_na(plain_money(F.col("min_bill"))), F.lit("."))
    return customer_totals.select(F.concat(F.lit("customer:"), F.col("customer_id")).alias("doc_id"),
                                  F.lit("customer").alias("kind"), text.alias("text"))


def document_corpus(city_docs: DataFrame, customer_docs: DataFrame) -> DataFrame:
    """Both kinds of sentence in one table with stable ids."""
    return city_docs.unionByName(customer_docs)


class TokenBuckets(dict):
    """The bucket of each token. The first ``limit`` tokens are remembered, which
    are mostly the common ones, so that a task's memory does not grow with the
    numbers and ids in its texts."""

    def __init__(self, limit: int = 50_000):
        self.limit = limit

    def __missing__(self, token: str) -> int:
        import hashlib
        bucket = int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % _BUCKETS
        if len(self) < self.limit:
            self[token] = bucket
        return bucket


def _hash_encoder_udf():
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import re
        token, bucket_of = re.compile(r"[a-z0-9]+"), TokenBuckets()
        # Vectors take far more room than their texts, so they leave in small pieces.
        for series in (batch.iloc[at:at + VECTORS_AT_ONCE] for batch in batches for at in range(0, len(batch), VECTORS_AT_ONCE)):
            out = []
            for t in series:
                if t is None:
                    out.append(None)
                    continue
                ids = [bucket_of[tok] for tok in token.findall(t.lower())]
                counts = np.bincount(np.asarray(ids, dtype=np.int64), minlength=_BUCKETS).astype(np.float64)
                norm = np.sqrt((counts * counts).sum())
                out.append((counts / norm if norm > 0 else counts).astype(np.float32))
            yield pd.Series(out, dtype=object)

    return encode


def embed_with_hash_encoder(docs: DataFrame, text: str = "text") -> DataFrame:
    """The default offline encoder over a table, in Arrow batches.

    Each task remembers the buckets of the first tokens it has hashed, so common
    words and numbers are hashed once per task rather than once per use.
    ``vectors.hashed_token_vector`` computes the same vectors with built-in
    expressions only, but Spark evaluates its per-token lambdas without code
    generation, which is several times slower on long texts.
    """
    return docs.withColumns({"embedding": _hash_encoder_udf()(F.col(text)),
                             "model": F.lit(vec.HASH_ENCODER_NAME)})


def hash_encoder(texts: list[str]) -> list[list[float]]:
    """The default encoder as a Python function of a batch of texts, for
    code paths that call a batch encoder (such as a hosted model client)."""
    import hashlib
    import re
    out = []
    for t in texts:
        counts = np.zeros(_BUCKETS)
        for tok in re.findall(r"[a-z0-9]+", (t or "").lower()):
            counts[int(hashlib.md5(tok.encode()).hexdigest()[:8], 16) % _BUCKETS] += 1
        norm = np.sqrt((counts * counts).sum())
        out.append((counts / norm if norm > 0 else counts).astype(np.float32).tolist())
    return out


def embed_texts(df: DataFrame, text: str = "text",
                encoder: Callable[[list[str]], list[list[float]]] | None = None,
                batch_size: int = 256, model: str | None = None) -> DataFrame:
    """Add ``embedding`` (and ``model``) for every row's text.

    ``encoder`` maps a list of strings to vectors, for example a hosted
    embedding client. It is called once per batch of at most ``batch_size``
    texts inside each task, never with the whole table, and the same encoder
    must embed documents and questions. Without one, the offline hash
    encoder runs as built-in expressions. A NULL text gets a NULL vector.
    Callers should store the result before reusing it, since a retried task
    calls the encoder again.
    """
    if encoder is None:
        return embed_with_hash_encoder(df, text)
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            values = [None] * len(series)
            present = [i for i, t in enumerate(series) if t is not None]
            for s in range(0, len(present), batch_size):
                idx = present[s:s + batch_size]
                for i, v in zip(idx, encoder([series.iat[j] for j in idx])):
                    values[i] = [float(x) for x in v]
            yield pd.Series(values, dtype=object)

    return df.withColumns({"embedding": encode(F.col(text)),
                           "model": F.lit(model or getattr(encoder, "__name__", "custom"))})


def current_vectors(collection: DataFrame, dims: int = vec.DEFAULT_DIMENSIONS) -> DataFrame:
    """The latest usable version of each document for each encoder.

    A newer unusable row never hides an older usable one. ``max_by`` keeps
    one whole row per document and model and reduces before the shuffle.
    """
    usable = collection.where(vec.is_usable(F.col("embedding"), dims))
    return (usable.groupBy("doc_id", "model")
                  .agg(F.max_by(F.struct("text", "embedding", "added_at"), F.col("added_at")).alias("_r"))
                  .select("doc_id", "model", "_r.text", "_r.embedding", "_r.added_at"))


def index_changes(stored: DataFrame, corpus: DataFrame) -> DataFrame:
    """How an index has to change to hold ``corpus``: one row per document that
    is ``added``, ``removed`` or ``updated``, with its text before and after.
    Both tables have one row per ``doc_id``."""
    old = stored.select("doc_id", F.col("text").alias("old_text"), F.lit(True).alias("_old"))
    new = corpus.select("doc_id", F.col("text").alias("new_text"), F.lit(True).alias("_new"))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
               .when(~F.col("old_text").eqNullSafe(F.col("new_text")), "updated"))
    return (old.join(new, "doc_id", "full").withColumn("change", change).where("change is not null")
               .select("doc_id", "change", "old_text", "new_text"))


def vector_quality(vectors: DataFrame, source: str, dims: int = vec.DEFAULT_DIMENSIONS,
                   tolerance: float = 1e-3) -> DataFrame:
    """Counts of missing, wrong-length, bad-valued, zero and non-unit
    vectors per encoder; each row lands in at most one class."""
    e = F.col("embedding")
    right_len = e.isNotNull() & (F.size(e) == dims)
    bad = right_len & vec.has_bad_value(e)
    zero = right_len & ~vec.has_bad_value(e) & vec.is_all_zero(e)
    not_unit = (right_len & ~vec.has_bad_value(e) & ~vec.is_all_zero(e)
                & (F.abs(vec.l2_norm(e) - F.lit(1.0)) > tolerance))
    return (vectors.groupBy("model")
                   .agg(F.count(F.lit(1)).alias("n_rows"),
                        F.count_if(e.isNull()).alias("n_null"),
                        F.count_if(e.isNotNull() & (F.size(e) != dims)).alias("n_wrong_length"),
                        F.count_if(bad).alias("n_bad_value"),
                        F.count_if(zero).alias("n_zero"),
                        F.count_if(not_unit).alias("n_not_unit"))
                   .select(F.lit(source).alias("source"), "model", "n_rows", "n_null",
                           "n_wrong_length", "n_bad_value", "n_zero", "n_not_unit"))


def query_vectors(stored: DataFrame, model: str, dims: int = vec.DEFAULT_DIMENSIONS) -> DataFrame:
    """One usable vector per question for ``model``: repeated rows count
    once, and a question with two different usable vectors is left out."""
    usable = (stored.where((F.col("model") == model) & vec.is_usable(F.col("embedding"), dims))
                    .select("question_id", "embedding").distinct())
    return (usable.groupBy("question_id")
                  .agg(F.count(F.lit(1)).alias("_n"), F.first("embedding").alias("embedding"))
                  .where(F.col("_n") == 1).drop("_n"))


def nearest_documents(queries: DataFrame, corpus: DataFrame, k: int = 5,
                      query_key: str = "question_id", rank_digits: int | None = None) -> DataFrame:
    """The ``k`` nearest documents of every query by squared L2 distance; those
    that agree to ``rank_digits`` decimals, if given, rank by document id."""
    return neighbors.nearest_neighbors(queries, corpus, k, query_key, "doc_id", rank_digits=rank_digits)


def assemble_context(questions: DataFrame, hits: DataFrame, texts: DataFrame,
                     query_key: str = "question_id") -> DataFrame:
    """Per question: the non-NULL hit texts joined by newlines in rank
    order, or the fallback sentence, and the number of hits.

    A question has at most ``k`` hits, so collecting them per question is
    bounded.
    """
    with_text = hits.join(texts.select("doc_id", "text"), "doc_id", "left")
    per_q = (with_text.groupBy(query_key)
                      .agg(F.array_sort(F.collect_list(F.struct("rank", "text", "doc_id"))).alias("_hits")))
    joined = questions.select(query_key).join(per_q, query_key, "left")
    joined_text = F.array_join(F.transform(F.col("_hits"), lambda h: h["text"]), "\n")
    has_text = F.coalesce(F.exists("_hits", lambda h: h["text"].isNotNull()), F.lit(False))
    context = F.when(has_text, joined_text).otherwise(F.lit(NO_CONTEXT))
    return joined.select(query_key, context.alias("context"),
                         F.coalesce(F.array_size("_hits"), F.lit(0)).cast("int").alias("n_hits"),
                         F.coalesce(F.transform(F.col("_hits"), lambda h: h["doc_id"]),
                                    F.array().cast("array<string>")).alias("top_doc_ids"))


def build_prompts(df: DataFrame, question: str = "question", context: str = "context",
                  system: str = SYSTEM_PROMPT) -> DataFrame:
    """A system message confining the model to the context, then the user
    message with context and question."""
    user = F.concat(F.lit("Context:\n"), F.col(context), F.lit("\n\nQuestion:\n"), F.col(question))
    return df.withColumn("messages", F.array(
        F.struct(F.lit("system").alias("role"), F.lit(system).alias("content")),
        F.struct(F.lit("user").alias("role"), user.alias("content"))))


def first_context_line(messages: list[dict]) -> str:
    """The offline stand-in for a language model: the first line of the
    context in the user message."""
    user = messages[-1]["content"]
    body = user.split("Context:\n", 1)[-1].split("\n\nQuestion:\n", 1)[0]
    return body.split("\n", 1)[0]


def generate_answers(prompts: DataFrame, generator: Callable[[list], list[str]] | None = None,
                     key: str = "question_id", batch_size: int = 32) -> DataFrame:
    """One completion per prompt, ``key, answer``.

    ``generator`` maps a list of chat prompts to answer strings, for example
    a hosted model client; it is created and called inside each task on
    bounded batches. The default returns each prompt's first context line.
    Store the result before reusing it: a retried task calls the model again.
    """
    gen = generator or (lambda batch: [first_context_line(m) for m in batch])
    schema = T.StructType([prompts.schema[key], T.StructField("answer", T.StringType())])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            answers = []
            msgs = [[{"role": m["role"], "content": m["content"]} for m in ms] for ms in frame["messages"]]
            for s in range(0, len(msgs), batch_size):
                answers.extend(gen(msgs[s:s + batch_size]))
            yield pd.DataFrame({key: frame[key], "answer": answers})

    return prompts.select(key, "messages").mapInPandas(run, schema)


# Functions of this module run inside Python workers. Shipping the module by
# value means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
