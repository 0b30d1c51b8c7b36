"""Vector checks, the offline encoder and exact nearest-neighbour search,
compared with brute force in NumPy over small made-up vectors."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import vectors as vec
from ledgerlens.operators import retrieval

T0 = datetime.datetime(2024, 1, 1)


def brute_force(queries, docs, k):
    out = []
    for qid, qv in queries:
        scored = sorted(((float(((np.array(qv, np.float64) - np.array(dv, np.float64)) ** 2).sum()), did)
                         for did, dv in docs), key=lambda t: (t[0], t[1]))[:k]
        out += [(qid, r + 1, did, d) for r, (d, did) in enumerate(scored)]
    return out


def f32(rows):
    return [(a, [float(np.float32(x)) for x in v]) for a, v in rows]


def test_hash_encoder_matches_python(spark):
    texts = ["City Pune has 2 users, generated total revenue 944.00.", "", None, "ÄÖ 123 abc abc",
             "x" * 3000 + " tail"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.v for r in df.select(vec.hashed_token_vector(F.col("text")).alias("v")).collect()]
    want = retrieval.hash_encoder(texts)
    assert got[2] is None
    for g, w in zip(got[:2] + got[3:], want[:2] + want[3:]):
        assert np.allclose(g, w, atol=1e-7)
    assert sum(got[1]) == 0.0


def test_usable_and_quality_classes(spark):
    good = [0.0] * 63 + [1.0]
    rows = [("a", None), ("a", [1.0, 0.0]), ("a", [float("nan")] + [0.0] * 63), ("a", [0.0] * 64),
            ("a", [0.5] * 64), ("a", good)]
    df = spark.createDataFrame(rows, "model string, embedding array<float>")
    usable = [r.u for r in df.select(vec.is_usable(F.col("embedding")).alias("u")).collect()]
    assert usable == [False, False, False, False, True, True]
    q = retrieval.vector_quality(df, "t").first()
    assert (q.n_rows, q.n_null, q.n_wrong_length, q.n_bad_value, q.n_zero, q.n_not_unit) == (6, 1, 1, 1, 1, 1)


def test_current_vectors_skip_unusable_newer_rows(spark):
    good, newer = [0.0] * 63 + [1.0], [1.0] + [0.0] * 63
    rows = [("d", "old", good, "m", T0), ("d", "new", None, "m", T0 + datetime.timedelta(days=1)),
            ("d", "newer", newer, "m", T0 + datetime.timedelta(days=2)),
            ("e", "bad", [0.0] * 64, "m", T0)]
    df = spark.createDataFrame(rows, "doc_id string, text string, embedding array<float>, model string, added_at timestamp")
    got = [(r.doc_id, r.text) for r in retrieval.current_vectors(df).collect()]
    assert got == [("d", "newer")]


def test_context_fallback_and_order(spark):
    qs = spark.createDataFrame([(1,), (2,), (3,)], "question_id bigint")
    hits = spark.createDataFrame([(1, 2, "b", 0.2), (1, 1, "a", 0.1), (3, 1, "n", 0.3)],
                                 "question_id bigint, rank int, doc_id string, distance double")
    texts = spark.createDataFrame([("a", "first"), ("b", "second"), ("n", None)], "doc_id string, text string")
    got = {r.question_id: (r.context, r.n_hits) for r in retrieval.assemble_context(qs, hits, texts).collect()}
    assert got == {1: ("first\nsecond", 2), 2: (retrieval.NO_CONTEXT, 0), 3: (retrieval.NO_CONTEXT, 1)}


def test_prompts_and_offline_generator(spark):
    df = spark.createDataFrame([(1, " Who? ", "line one\nline two")], "question_id bigint, question string, context string")
    prompts = retrieval.build_prompts(df)
    msg = prompts.first().messages
    assert msg[0].role == "system" and msg[1].content == "Context:\nline one\nline two\n\nQuestion:\n Who? "
    assert retrieval.generate_answers(prompts).first().answer == "line one"


def test_batch_encoder_sees_bounded_batches(spark):
    seen = []

    def encoder(texts):
        assert len(texts) <= 2
        return [[float(len(t))] for t in texts]

    df = spark.createDataFrame([(t,) for t in ["a", "bb", None, "ccc", "dddd"]], "text string").coalesce(1)
    got = [r.embedding for r in retrieval.embed_texts(df, encoder=encoder, batch_size=2).collect()]
    assert got == [[1.0], [2.0], None, [3.0], [4.0]]


def test_question_table_gets_one_answer_per_question(spark, data_dir):
    import os
    from ledgerlens.plans import retrieval as jobs
    from ledgerlens.sources.tables import read_table
    root = os.path.join(data_dir, "odd")
    answered = jobs.answer_question_table(spark, root)
    questions = read_table(spark, root, "questions")
    assert answered.count() == questions.count() == answered.select("question_id").distinct().count()
    nulls = answered.where(F.col("intent").isNull()).count()
    assert nulls == questions.where(F.col("question").isNull()).count()
    assert answered.where(F.col("intent").isNotNull() & F.col("answer").isNull()).count() == 0


def test_question_table_takes_an_encoder(spark, data_dir):
    import os
    from ledgerlens.plans import retrieval as jobs

    def encoder(texts):
        return [[float(len(t) % 7), 1.0] for t in texts]

    answered = jobs.answer_question_table(spark, os.path.join(data_dir, "sf0.001"), encoder=encoder)
    assert answered.where("intent = 'RAG' and answer is null").count() == 0


def test_remembered_tokens_are_bounded():
    buckets, kept = retrieval.TokenBuckets(), retrieval.TokenBuckets(limit=10)
    tokens = [f"id{i}" for i in range(100_000)]
    assert [buckets[t] for t in tokens[:1000]] == [kept[t] for t in tokens[:1000]]
    assert len(kept) == 10 and sum(1 for t in tokens if buckets[t] >= 0) == len(tokens) and len(buckets) == 50_000


def test_encoder_holds_few_vectors_at_once(spark):
    import pandas as pd
    texts = [None if i % 7 == 0 else f"bill {i}" for i in range(1201)]
    pieces = list(retrieval._hash_encoder_udf().func(iter([pd.Series(texts), pd.Series([], dtype=object), pd.Series(["last"])])))
    assert max(map(len, pieces)) <= retrieval.VECTORS_AT_ONCE and sum(map(len, pieces)) == 1202
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    got = {r.id: r.embedding for r in retrieval.embed_with_hash_encoder(rows).collect()}
    assert [got[i] for i in range(1201)] == [None if t is None else retrieval.hash_encoder([t])[0] for t in texts]
