"""Names found in question texts, against plain Python over the stored tables."""

import collections
import os
import re

import pytest

from ledgerlens.operators import mentions


def words(text):
    return re.findall("[a-z0-9]+", (text or "").lower())


def named_in(text, names):
    """Documents whose name's words stand in the text, by looking at every place."""
    has, found = words(text), set()
    for doc_id, name in names.items():
        if name and any(has[i:i + len(name)] == name for i in range(len(has))):
            found.add(doc_id)
    return found


def test_names_match_whole_words_in_order(spark):
    texts = spark.createDataFrame([(1, "Is NEW--delhi dear?"), (2, "delhi new"), (3, None), (4, ""), (5, "new delhis"), (6, "delhi")],
                                  "question_id long, question string")
    names = spark.createDataFrame([("a", "New Delhi"), ("b", "new  delhi "), ("c", "!?"), ("d", "Delhi"), ("e", None)], "doc_id string, name string")
    found = sorted((r.question_id, r.doc_id) for r in mentions.find_names(texts, names).collect())
    assert found == [(1, "a"), (1, "b"), (1, "d"), (2, "d"), (6, "d")]
    assert mentions.find_names(texts, names.where("false")).count() == 0
