import hashlib
import math
import random
from collections import Counter

import numpy as np

from ledgerlens.llm import digests as op


def prose(seed, words=300):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlucmfwyp", k=rng.randint(1, 9))) for _ in range(words))


def test_rarity_follows_the_entropy_of_every_window():
    data = (prose(1) + "a" * 100 + prose(2, 20)).encode()
    found = op.rarity(np.frombuffer(data, dtype=np.uint8))
    for end in range(op.WINDOW - 1, len(data), 7):
        window = data[end - op.WINDOW + 1:end + 1]
        entropy = -sum(c / 64 * math.log2(c / 64) for c in Counter(window).values())
        if entropy < op.REGULAR - 1e-3:
            assert found[end] == np.iinfo(np.int64).max
        elif entropy > op.REGULAR + 1e-3:
            assert abs(((1 << 30) - found[end]) / (64 << 20) - abs(entropy - op.TYPICAL)) < 1e-4


def test_digest_does_not_depend_on_neighbours():
    texts = [prose(i, n) for i, n in enumerate((1, 9, 12, 15, 100, 1000))] + ["", "x", "ab" * 500, "é" * 64]
    alone = [op.spelled(op.digests([t])[0]) for t in texts]
    assert alone == [op.spelled(d) for d in op.digests(texts)]
    assert list(reversed(alone)) == [op.spelled(d) for d in op.digests(texts[::-1])]
    assert all(alone[i] for i, t in enumerate(texts) if t) and alone[6] == ""


def test_likeness_orders_edits():
    text, other = prose(1, 2000), prose(2, 2000)
    own, small, half, foreign = op.digests([text, text.replace("the", "a", 3) + " end", op.spliced(text, other), other])
    assert op.likeness(own, own) == 1
    assert op.likeness(own, small) > 0.8 > op.likeness(own, half) > 0.25 > 0.15 > op.likeness(own, foreign)
    assert op.likeness(own, half) == op.likeness(half, own)
    assert np.array_equal(op.parsed(op.spelled(own)), own)


def test_short_texts_keep_their_common_part():
    for size in (2, 5, 16, 31, 40, 64, 100, 126):
        text, other = prose(3)[:size], prose(4)[:size]
        own, half, foreign = op.digests([text, op.spliced(text, other), other])
        assert op.likeness(own, half) > 0.2 > op.likeness(own, foreign)


def test_every_document_meets_the_next(spark):
    texts = {i: prose(i, 20 + i) for i in range(60)} | {60: None, 61: "", 62: "x", 63: "日本語" * 50}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: r for r in op.compare_with_next(docs).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        text, following = text or "", texts[i - 1 if i else 63] or ""
        edited = op.spliced(text, following)
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b, c = op.digests([text, edited, following])
        assert (rows[i].fingerprint, rows[i].edited_fingerprint) == (op.spelled(a), op.spelled(b))
        assert rows[i].near_edited == op.likeness(a, b) and rows[i].near_next == op.likeness(a, c)
    assert op.compare_with_next(docs.limit(0)).count() == 0
    one = op.compare_with_next(docs.where("doc_id = 5")).collect()
    assert [r.near_next for r in one] == [1.0]
    odd = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b"), (None, None)], "doc_id long, text string")
    assert op.compare_with_next(odd).count() == 4
    assert [bool(r.fingerprint) for r in op.fingerprint_texts(odd.orderBy("text")).collect()] == [False, True, True, True]
