import itertools
import random

import numpy as np
import xxhash

from ledgerlens.llm import simhash as op
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.golay import near_codewords


def groups(values):
    """Brute force: the smallest index reachable by links of at most two bits."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, j in itertools.combinations(range(len(values)), 2):
        if (values[i] ^ values[j]).bit_count() <= 2:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [find(i) for i in range(len(values))]


def test_words_within_two_bits_share_a_codeword():
    # By linearity it is enough to look at one word per coset.
    flips = [0] + [1 << i for i in range(23)] + [1 << i | 1 << j for i, j in itertools.combinations(range(23), 2)]
    for word in random.Random(1).sample(range(1 << 23), 3000):
        keys = near_codewords(np.array([word ^ f for f in flips]))
        own = set(keys[0])
        assert all(own & set(k) for k in keys)


def test_fingerprint_counts_repeated_shingles():
    text = "The cat\tsat on the mat the cat sat on the cat sat"
    words = text.lower().replace("\t", " ").split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert op.fingerprint(text) == expected
    assert op.fingerprint(None) == op.fingerprint(" \n") == 0
    assert op.fingerprint("Two words") == xxhash.xxh64_intdigest(b"two words", 42)


def test_links_join_the_same_groups_as_all_pairs(spark, scratch_dir):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(150)]
    for start in values[:20]:  # chains that drift away from their start
        for _ in range(5):
            start ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.append(start)
    hub = rng.getrandbits(64)  # a family larger than what is compared by pairs
    values += [hub ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(250)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    frame = spark.createDataFrame([(v,) for v in values], "f long")
    roots = {r.node: r.root for r in connected_components(op.link_fingerprints(frame, scratch_dir + "/x")).collect()}
    expected = groups([v % (1 << 64) for v in values])
    assert [roots.get(v, v) for v in values] == [values[i] for i in expected]


def test_one_document_of_each_group_stays(spark):
    base = " ".join(f"word{i}" for i in range(400))
    near = next(t for i in range(999) if (op.fingerprint(t := f"{base} more{i}") ^ op.fingerprint(base)).bit_count() in (1, 2))
    texts = [(5, base), (3, base), (3, base), (7, near), (9, "alone"), (None, base), (None, None), (4, ""),
             (None, "no id"), (None, "no id"), (3, "other text of three")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts],
                                 "doc_id long, text string, fingerprint string, place int")
    found = {(r.doc_id, r.fingerprint): r.component_id for r in op.near_duplicates(docs).collect()}
    assert found[5, op.fingerprint(base) - (1 << 64) * (op.fingerprint(base) >> 63)] == 3
    kept = op.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text or "") for r in kept.collect()) == sorted(
        [("3", base), ("9", "alone"), ("4", ""), ("None", "no id"), ("3", "other text of three")])
    assert op.drop_near_duplicates(docs.limit(0)).count() == 0


def test_long_chains_meet_in_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert {roots[i] for i in range(301)} == {0} and roots[1001] == 1000
