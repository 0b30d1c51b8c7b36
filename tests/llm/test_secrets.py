import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.llm import secrets as op

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", re.A)

# All credentials here are made up for the tests.
RANDOM_KEY = "q7Zp2LxW9vKd4TnB8sRj"
TEXTS = [
    None, "", "no secrets at all", "password=hunter2, token: abc", "é" * 5 + 'API_KEY = "abcdefgh" tail',
    "secret=token: abcdef1", "AKIA" + "Q" * 16 + " AKIAQQ " + "AKIA" * 6, "0123456789abcdef" * 2 + "g" + "ab" * 11,
    "passwd:" + "ab" * 12 + ".", "日本𝒳 Token='Zz9.-_/+=' PASSWORD:x", f"key {RANDOM_KEY}.",
    "averyveryverylongwordwithoutanydigits", "id 123e4567-e89b-42d3-a456-426614174000", "x" * 200_000 + " token=abcdef",
]


def base(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_spans_equal_the_patterns_run_one_by_one(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, text_key string")
    rows = {r.doc_id: r for r in op.label_secrets(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert [(s.kind, s.start, s.end) for s in rows[i].secrets if s.kind != "entropy"] == base(text), text
    entropy = {i: [(s.start, s.end) for s in r.secrets if s.kind == "entropy"] for i, r in rows.items()}
    assert entropy[10] == [(4, 24)] and not entropy[11] and not entropy[12] and not entropy[2]


def test_keys_are_found_but_names_and_paths_are_not(spark):
    # The keys are made up for the test.
    keys = ["qHzpLxWvKdRTnBsYjRmC", "vKdTnBsRjqZpLxWgHcFyMwQa", "bQxTzpLmWvkRdNsjGhYcfKqP/aZ",
            "ghp_3fA9c07Be1D24aF86b5C0e9dA713", "9Bd04eF1a76C3f28Eb5D"]
    names = ["getHTTPResponseCodeForUser", "thisIsAVeryLongVariableName", "XMLHttpRequestEventTarget",
             "ALL_CAPS_CONSTANT_NAME_HERE", "some_joined-words/andMore", "thequickbrownfoxjumpsoverthelazydog", "-" * 40,
             "/usr/lib/python3/dist-packages/numpy", "com/google/android/gms2/location3Services", "order_20260112345678901234"]
    docs = spark.createDataFrame([(s, f"see {s} here") for s in keys + names], "name string, text string")
    found = {r.name: [(s.kind, s.start, s.end) for s in r.secrets] for r in op.label_secrets(docs).collect()}
    assert found == {s: [("entropy", 4, 4 + len(s))] for s in keys} | {s: [] for s in names}


def test_sliding_entropy_equals_a_recount_of_every_window(spark):
    rng = random.Random(3)
    alphabet = op.CLASSES[-1][0]
    strings = ["".join(rng.choices(alphabet[:k], k=n)) for k, n in ((5, 20), (60, 21), (66, 90), (1, 40), (66, 19))]

    def peak(s):
        windows = [s[i:i + op.WINDOW] for i in range(len(s) - op.WINDOW + 1)]
        return max((-sum(c / op.WINDOW * math.log2(c / op.WINDOW) for c in Counter(w).values()) for w in windows), default=0)
    rows = (spark.createDataFrame([(s,) for s in strings], "s string")
            .select("s", op.peak_entropy(F.col("s"), alphabet).alias("peak")).collect())
    for r in rows:
        assert abs(r.peak - peak(r.s)) < 1e-9


def test_redaction_replaces_secrets_only(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r.doc_id: r.text for r in op.redact_secrets(docs).collect()}
    assert rows[0] is None and rows[1] == "" and rows[2] == TEXTS[2] and rows[11] == TEXTS[11]
    assert rows[3] == "[secret], token: abc"
    assert rows[4] == "ééééé[secret]\" tail"
    assert rows[8] == "[secret]"
    assert rows[10] == "key [secret]."
    assert op.redact_secrets(docs.limit(0)).count() == 0
