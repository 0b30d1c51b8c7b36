"""Jobs without reference SQL, checked against plain Python or NumPy over
the stored test tables."""

import collections
import hashlib
import os
import re

import duckdb
import numpy as np
import pytest
from ledgerlens.operators.retrieval import NO_CONTEXT, hash_encoder
from ledgerlens.plans import analytics, retrieval
from tests.compare import duckdb_rows


def _root(data_dir, name):
    return os.path.join(data_dir, name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_city_users_approx_within_five_percent(spark, data_dir, dataset):
    root = _root(data_dir, dataset)
    approx = {r.city: (r.total_users_approx, r.total_revenue)
              for r in analytics.city_users_approx(spark, root).collect()}
    exact = {r.city: (r.total_users, r.total_revenue) for r in analytics.city_summary(spark, root).collect()}
    assert set(approx) == set(exact)
    for city, (n, rev) in exact.items():
        assert abs(approx[city][0] - n) <= 0.05 * n
        assert approx[city][1] == rev


def test_customer_current_plan_is_last_event(spark, data_dir):
    root = _root(data_dir, "odd")
    events = analytics.build_invoice_events(spark, root)
    last = {}
    for r in events.where("customer_id is not null").collect():
        key = (r.billing_year, r.month_num if r.month_num is not None else 13, r.invoice_id, r.extracted_at)
        cur = last.get(r.customer_id)
        if cur is None or key > cur[0]:
            last[r.customer_id] = (key, [r])
        elif key == cur[0]:
            cur[1].append(r)
    got = {r.customer_id: r for r in analytics.customer_current_plan(spark, root).collect()}
    assert set(got) == set(last)
    counts = collections.Counter(r.customer_id for r in events.where("customer_id is not null").collect())
    for cid, (_, rows) in last.items():
        g = got[cid]
        assert (g.plan, g.city, g.billing_year, g.month_num, g.movement_type) in {
            (r.plan, r.city, r.billing_year, r.month_num, r.movement_type) for r in rows}
        assert g.n_invoices == counts[cid]


def test_retrieve_question_context_matches_numpy(spark, data_dir):
    root = _root(data_dir, "sf0.001")
    corpus = retrieval.document_corpus(spark, root).collect()
    doc_ids = [r.doc_id for r in corpus]
    D = np.array(hash_encoder([r.text for r in corpus]), dtype=np.float64)
    texts = {r.doc_id: r.text for r in corpus}
    _, qs = duckdb_rows(root, "SELECT question_id, question FROM questions")
    got = {r.question_id: (r.top_doc_ids, r.context) for r in
           retrieval.retrieve_question_context(spark, root).collect()}
    assert set(got) == {q for q, _ in qs}
    for qid, text in qs:
        if text is None:
            assert got[qid] == ([], NO_CONTEXT)
            continue
        v = np.array(hash_encoder([text])[0], dtype=np.float64)
        dist = ((D - v) ** 2).sum(1).round(6)
        order = sorted(range(len(doc_ids)), key=lambda i: (dist[i], doc_ids[i]))[:5]
        assert got[qid][0] == [doc_ids[i] for i in order], qid
        assert got[qid][1] == "\n".join(texts[doc_ids[i]] for i in order)


def test_hash_encoder_rule(spark):
    text = "Total 12 GOLD gold"
    vec = np.array(hash_encoder([text])[0])
    buckets = [int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % 256
               for t in re.findall(r"[a-z0-9]+", text.lower())]
    counts = np.bincount(buckets, minlength=256)
    assert np.allclose(vec, counts / np.sqrt((counts ** 2).sum()), atol=1e-7)
