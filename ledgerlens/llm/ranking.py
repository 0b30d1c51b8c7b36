"""Ranked lexical search of a table of queries over all documents.

A term weighs more the fewer documents hold it, and counts more in a document
where it is frequent for the length. A document's score for a query is the sum
over the query's terms; all arithmetic after the term weights is in integers.

Documents are indexed in shards of one Arrow batch, with postings for the terms
of the queries only. A shard answers a query term by term, rarest first. A new
document gets an accumulator only while the terms still to come could lift it
to the shard's k-th partial score. After that, frequent terms only update the
accumulators there are, which is exact: no other document can enter the top k.
The best of each shard then meet in one ranking per query.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from ..sources.workspace import materialize, run_folder

#: Distinct terms of queries that are answered together, about; more queries
#: take more passes.
BLOCK_TERMS = 500_000

#: Lower-cases A-Z and turns ASCII characters other than letters and digits to spaces.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

INDEX = "ids binary, missing binary, sizes binary, counts array<int>, docs binary, tfs binary, n_docs long, n_terms long"


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters outside ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def query_terms(queries: DataFrame, query_id: str, text: str) -> DataFrame:
    """``(query, query_id, term, n)``: each query row's terms with their number."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(query, key, term, n) for query, key, own in zip(batch["query"], batch["key"], batch["text"])
                    for term, n in Counter(terms(own)).items()]
            yield pd.DataFrame(rows, columns=["query", "key", "term", "n"])

    kind = queries.schema[query_id].dataType
    return (queries.select(F.monotonically_increasing_id().alias("query"), F.col(f"`{query_id}`").cast("string").alias("key"),
                           F.col(f"`{text}`").alias("text"))
            .mapInPandas(cut, "query long, key string, term binary, n long")
            .withColumn("query_id", F.col("key").cast(kind)).drop("key"))


def index_shards(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """One row per shard of ``docs(doc_id, text)``: its documents, and the
    postings of each term of ``vocabulary`` in turn."""
    shared = docs.sparkSession.sparkContext.broadcast({term: number for number, term in enumerate(vocabulary)})

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value
        for batch in batches:
            sizes, found, owner = np.zeros(len(batch), dtype="<i8"), [], []
            for row, text in enumerate(batch["text"]):
                own = terms(text)
                sizes[row] = len(own)
                own = [n for n in map(number.get, own) if n is not None]
                found.append(np.array(own, dtype=np.int64))
                owner.append(len(own))
            keys, tfs = np.unique(np.concatenate([*found, np.zeros(0, dtype=np.int64)]) * len(batch)
                                  + np.repeat(np.arange(len(batch)), owner), return_counts=True)
            missing = batch["doc_id"].isna().to_numpy()
            yield pd.DataFrame({
                "ids": [batch["doc_id"].fillna(0).to_numpy().astype("<i8").tobytes()], "missing": [missing.tobytes()],
                "sizes": [sizes.tobytes()], "counts": [np.bincount(keys // max(len(batch), 1), minlength=len(number))],
                "docs": [(keys % max(len(batch), 1)).astype("<u4").tobytes()], "tfs": [tfs.astype("<u4").tobytes()],
                "n_docs": [(sizes > 0).sum()], "n_terms": [sizes.sum()]})

    return docs.mapInPandas(index, INDEX)


def best_documents(query: list[tuple[int, int]], starts: np.ndarray, docs: np.ndarray, impacts: np.ndarray,
                   most: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Add up ``scores`` of a shard's documents for one query and return those
    that may be in its top ``k``.

    ``query`` has ``(term, weight)``, rarest first. The postings of a term lie
    from ``starts[term]`` to the next start; ``most`` is its highest impact.
    """
    bounds = np.array([weight * most[term] for term, weight in query], dtype=np.int64)
    coming = bounds[::-1].cumsum()[::-1]
    live = None
    for (term, weight), left in zip(query, coming):
        own = slice(starts[term], starts[term + 1])
        if live is None and np.count_nonzero(scores) >= k and np.partition(scores, -k)[-k] > left:
            live = np.flatnonzero(scores)
        if live is None:
            scores[docs[own]] += weight * impacts[own]
        elif own.start < own.stop:
            at = np.minimum(np.searchsorted(docs[own], live), own.stop - own.start - 1) + own.start
            there = docs[at] == live
            scores[live[there]] += weight * impacts[at[there]]
    return np.flatnonzero(scores) if live is None else live


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
                   query_id: str = "query_id", query_text: str = "text") -> DataFrame:
    """``(query_id, rank, doc_id, score)``: the ``k`` best documents for each
    row of ``queries``, from rank 1; equal scores by ascending id, NULL last.

    Only scores above 0 count, so a query without terms, or whose terms no
    document holds, has no rows. Ids of documents are integers. Rows that
    repeat are documents, or queries, of their own.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "ranking")
    asked = materialize(query_terms(queries, query_id, query_text), f"{folder}/queries")
    blocks = -(-asked.count() // BLOCK_TERMS) or 1
    source = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    ranked = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "term", "n").toPandas()
        found = _rank_block(source, own, k, f"{folder}/{block}")
        ranked = found if ranked is None else ranked.unionByName(found)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = asked.select("query", "query_id").distinct()
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(names, "query").select("query_id", "rank", F.col("doc_id").cast(docs.schema[doc_id].dataType).alias("doc_id"), "score"))


def _rank_block(docs: DataFrame, asked: pd.DataFrame, k: int, folder: str) -> DataFrame:
    """``(query, doc_id, score)``: the best ``k`` of every shard."""
    numbers, vocabulary = pd.factorize(asked["term"].map(bytes), sort=True)
    shards = materialize(index_shards(docs, list(vocabulary)), folder)
    total = shards.agg(F.coalesce(F.sum("n_docs"), F.lit(0)).alias("docs"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    held = np.zeros(len(vocabulary), dtype=np.int64)
    for row in shards.select(F.posexplode("counts")).where("col > 0").groupBy("pos").agg(F.sum("col").alias("n")).collect():
        held[row.pos] = row.n
    weight = np.floor(1000 * np.log((2 * total.docs + 2) / (2 * held + 1))).astype(np.int64)
    asked = asked.assign(number=numbers, weight=asked["n"].to_numpy() * weight[numbers], held=held[numbers])
    asked = asked[asked["held"] > 0].sort_values(["query", "held", "number"])
    shared = docs.sparkSession.sparkContext.broadcast(
        {int(query): list(zip(own["number"].tolist(), own["weight"].tolist())) for query, own in asked.groupby("query")})

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples():
                ids, sizes = np.frombuffer(shard.ids, dtype="<i8"), np.frombuffer(shard.sizes, dtype="<i8")
                missing = np.frombuffer(shard.missing, dtype=bool)
                held = np.frombuffer(shard.docs, dtype="<u4").astype(np.int64)
                tfs = np.frombuffer(shard.tfs, dtype="<u4").astype(np.int64)
                starts = np.concatenate([[0], np.cumsum(shard.counts, dtype=np.int64)])
                length = 75 + 25 * sizes * total.docs // max(total.terms, 1)
                impacts = 1_000_000_000 * tfs // (1000 * tfs + 12 * length[held])
                most, full = np.zeros(len(starts) - 1, dtype=np.int64), np.flatnonzero(np.diff(starts))
                if len(full):
                    most[full] = np.maximum.reduceat(impacts, starts[full])
                out = []
                for query, own in shared.value.items():
                    scores = np.zeros(len(ids), dtype=np.int64)
                    live = best_documents(own, starts, held, impacts, most, scores, k)
                    live = live[scores[live] > 0]
                    first = live[np.lexsort([ids[live], missing[live], -scores[live]])[:k]]
                    out.append(pd.DataFrame({"query": query, "doc_id": pd.array(ids[first], dtype="Int64"), "score": scores[first]}))
                    out[-1].loc[missing[first], "doc_id"] = pd.NA
                if out:
                    yield pd.concat(out)

    return (shards.select("ids", "missing", "sizes", "counts", "docs", "tfs")
            .mapInPandas(rank, "query long, doc_id long, score long"))
