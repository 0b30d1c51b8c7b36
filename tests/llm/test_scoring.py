import itertools
import math
import random
from collections import Counter

from ledgerlens.llm import scoring as op


def tokens(text):
    return (text or "").encode().lower().split() + [None]


def test_base_score_equals_a_direct_count(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(4000)]
    weights = [1 / (i + 1) for i in range(4000)]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 150))) for _ in range(300)]
    texts += [None, "", " \t", "Été ÉTÉ Tail", texts[0]]
    train = texts[:200]
    docs = spark.createDataFrame([(i, t, 5.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    rows = {r.doc_id: r for r in op.score_texts(docs, docs.where("doc_id < 200")).collect()}
    counts = Counter(t for text in train for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        own = tokens(text)
        assert rows[i].n_tokens == len(own) and rows[i].train_tokens == n
        assert rows[i].n_known == sum(t in counts for t in own)
        expected = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)
        assert math.isclose(rows[i].base_score, expected, rel_tol=1e-9)
        assert rows[i].score < 0


def test_context_makes_held_out_texts_more_likely(spark):
    rng = random.Random(6)
    follow = {f"w{i}": [f"w{rng.randrange(300)}" for _ in range(3)] for i in range(300)}

    def walk():
        word, out = "w0", []
        for _ in range(200):
            word = rng.choice(follow[word])
            out.append(word)
        return " ".join(out)
    docs = spark.createDataFrame([(i, walk()) for i in range(200)], "doc_id long, text string")
    rows = op.score_texts(docs.where("doc_id >= 150"), docs.where("doc_id < 150")).collect()
    assert all(r.score > r.base_score + 50 for r in rows)


def test_probabilities_add_up(spark):
    rng = random.Random(2)
    train = [(i, " ".join(rng.choices("aab", k=rng.choice((0, 0, 1, 1, 2))))) for i in range(400)]
    # All texts of up to seven words, with "z" for the words never seen.
    every = [" ".join(words) for n in range(8) for words in itertools.product("abz", repeat=n)]
    docs = spark.createDataFrame(list(enumerate(every)), "doc_id long, text string")
    rows = op.score_texts(docs, spark.createDataFrame(train, "doc_id long, text string")).collect()
    assert 0.98 < sum(10 ** r.score for r in rows) < 1.0001


def test_context_counts_for_rare_words_too(spark, monkeypatch):
    rng = random.Random(7)
    chains = [[f"c{i}x{j}" for j in range(10)] for i in range(600)]
    train = [" ".join(" ".join(c) for c in rng.sample(chains, 30)) for _ in range(200)]
    swapped = [c[:4] + [c[5], c[4]] + c[6:] for c in chains]
    docs = spark.createDataFrame([(i, " ".join(c)) for i, c in enumerate(chains + swapped)], "doc_id long, text string")
    model = spark.createDataFrame(list(enumerate(train)), "doc_id long, text string")
    sent = {r.doc_id: r for r in op.score_texts(docs, model).collect()}
    assert all(sent[i].score > sent[i + 600].score + 3 for i in range(600))
    assert all(math.isclose(sent[i].base_score, sent[i + 600].base_score) for i in range(600))
    # Joined gains equal those that are sent to the workers.
    monkeypatch.setattr(op, "COMMON", 900)
    for r in op.score_texts(docs, model).collect():
        assert r.n_known == sent[r.doc_id].n_known
        assert math.isclose(r.score, sent[r.doc_id].score) and math.isclose(r.base_score, sent[r.doc_id].base_score)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    rows = op.score_texts(docs, docs.limit(0)).collect()
    assert len(rows) == 2 and all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in rows)
    assert op.score_texts(docs.limit(0), docs).count() == 0
