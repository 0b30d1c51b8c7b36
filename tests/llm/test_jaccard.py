import itertools
import random

import numpy as np
import pytest

from ledgerlens.llm import jaccard


def shingles(text, size):
    words = (text or "").translate({i: i + 32 for i in range(65, 91)}).translate({i: 32 for i in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def brute_force(docs, percent, size):
    """Compare all pairs of documents."""
    sets, root = [shingles(t, size) for _, t in docs], list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, j in itertools.combinations(range(len(docs)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            root[find(j)] = find(i)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        least.setdefault(find(i), []).extend([] if doc_id is None else [doc_id])
    return [(doc_id, len(sets[i]), min(least[find(i)], default=None)) for i, (doc_id, _) in enumerate(docs)]


def edited(rng, words, changes, vocabulary):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(vocabulary)
    return " ".join(words)


@pytest.mark.parametrize("percent, size", [(90, 3), (80, 5)])
def test_groups_equal_those_of_all_pairs(spark, percent, size):
    rng = random.Random(percent)
    vocabulary = [f"v{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    prose = lambda n: rng.choices(vocabulary, weights=weights, k=n)
    texts = [" ".join(prose(rng.randint(1, 150))) for _ in range(120)]
    passage = prose(60)
    texts += [" ".join(prose(20) + passage + prose(rng.randint(0, 30))) for _ in range(60)]  # one passage, different texts
    family = prose(130)
    texts += [edited(rng, family, rng.randint(0, 6), vocabulary) for _ in range(80)]  # many near copies of one text
    drift = prose(120)
    for _ in range(25):  # each near the one before it
        drift = edited(rng, drift, 2, vocabulary).split(" ")
        texts.append(" ".join(drift))
    texts += ["A b", "a  B", "a b c", "a", None, None, "", " \n", "é É x y", "é é x y", " ".join(family).upper(), "long " * 30000]
    ids = rng.sample(range(1000), len(texts))
    docs = [*zip(ids, texts), (None, texts[0]), (ids[3], texts[3]), (ids[3], texts[5]), (None, "nobody else")]
    frame = spark.createDataFrame([(i, t, 0, 0, 0) for i, t in docs], "doc_id long, text string, n long, row int, component_id int")
    found = jaccard.similar_documents(frame.repartition(3), percent, size)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    key = lambda r: [(v is None, v or 0) for v in r]
    assert sorted(map(tuple, found.collect()), key=key) == sorted(brute_force(docs, percent, size), key=key)


def test_copies_that_differ_too_much_are_not_compared_pair_by_pair(spark, monkeypatch):
    # Made-up texts: copies of one text, each with its own new words.
    family, texts = [f"word{i}" for i in range(302)], []
    for i in range(60):
        words = list(family)
        for place in range(20, 300, 40):
            words[place] = f"own{i}x{place}"
        texts.append((i, " ".join(words)))
    compared, verified = [], jaccard.verified
    monkeypatch.setattr(jaccard, "verified", lambda pairs, *rest: compared.append(pairs.distinct().count()) or verified(pairs, *rest))
    found = jaccard.similar_documents(spark.createDataFrame(texts, "doc_id long, text string"), 90, 3)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i for i in range(60)}
    assert sum(compared) <= 2 * len(texts)


def test_empty_table(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rare_ngrams_come_first(spark, scratch_dir):
    texts = spark.createDataFrame([("of the and " * 20 + f"rare{i} word{i} pair{i}",) for i in range(50)], "text string")
    shares = jaccard.common_shares(texts, 3, f"{scratch_dir}/counts")
    own = next(jaccard.Shingles(["of the and of rare1 word1 pair1"], 3).entries(shares))
    common = set(next(jaccard.Shingles(["of the and of"], 3).entries(shares)).tolist())
    assert len(own) == 5 and set(own[-2:].tolist()) == common


def test_sketches_differ_no_more_than_their_sets():
    rng = np.random.default_rng(3)
    for n in (1, 5, 40, 700, 9000):
        one = np.unique(rng.integers(0, 2 ** 63, n, dtype=np.uint64))
        for share in (0, 0.01, 0.08, 0.5, 1):
            new = rng.integers(0, 2 ** 63, int(share * n), dtype=np.uint64)
            other = np.unique(np.append(one[:len(one) - len(new) // 2], new))
            apart, seen = len(np.setxor1d(one, other)), jaccard.least_difference(jaccard.sketched(one), jaccard.sketched(other))
            assert seen <= apart and (seen > min(apart, n) / 4 or apart < 8)


def test_whole_sets_are_stored_only_for_pairs_that_may_be_linked(spark, monkeypatch):
    # Made-up texts: those of a family share over half of their words, and only two are near copies.
    texts = [" ".join([f"rare{family}x{i}" for i in range(150)] + [f"own{family}x{j}x{i}" for i in range(100)])
             for family in range(20) for j in range(4)]
    texts += [texts[0] + " more"]
    stored, calls, materialize, verified = {}, [], jaccard.materialize, jaccard.verified
    monkeypatch.setattr(jaccard, "materialize", lambda df, path: stored.setdefault(path, materialize(df, path)))
    monkeypatch.setattr(jaccard, "verified", lambda *own: calls.append(own) or verified(*own))
    jaccard.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 90, 3)
    _, rows, *others, folder = calls[0]
    ids = rows.select("row")  # all pairs of rows are candidates
    pairs = ids.withColumnRenamed("row", "a").crossJoin(ids.withColumnRenamed("row", "b")).where("a < b")
    assert verified(pairs, rows, *others, f"{folder}-all").count() == 1
    assert stored[f"{folder}-all/sets"].count() == 2
    # The first entries of each set are all that is kept of the others.
    assert rows.selectExpr("max(size(prefix))").first()[0] < 50 and "rest" not in rows.columns
