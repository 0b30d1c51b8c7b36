import itertools
import random
from collections import Counter

import numpy as np

from ledgerlens.llm import language as op

SYLLABLES = {"aa": "ka lo mi tu ren sha", "bb": "ör ång skt ej vil pa", "cc": "при да не ст ово мир"}


def speak(name, rng, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[name].split(), k=rng.randint(1, 4))) for _ in range(words))


def test_probabilities_of_a_context_add_up():
    words = ["abab", "abba", "bab", "aab"]
    model = op.LanguageModels({"x": (words, np.array([3.0, 1.0, 2.0, 1.0]))}, order=3)
    # All strings of up to twelve characters over the alphabet, with their ends,
    # hold nearly all the probability; the rest goes to unseen characters.
    every = ["".join(c) for n in range(0, 13) for c in itertools.product("ab", repeat=n)]
    total = np.exp2(-model.word_bits(every)[:, 0]).sum()
    assert 0.85 < total <= 1.0001


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(1)
    texts = [(name, speak(name, rng)) for name in SYLLABLES for _ in range(60)]
    labelled = spark.createDataFrame(texts + [(None, "ka lo"), ("aa", None)], "lang string, text string")
    models = op.train_language_models(labelled, sample_docs=50)
    held = [(name, speak(name, rng, words=n)) for name in SYLLABLES for n in (3, 10, 100) for _ in range(10)]
    odd = [(op.UNDETERMINED, t) for t in (None, "", "12 34 !?", "\n")] + [("aa", speak("aa", rng, 20_000))]
    docs = spark.createDataFrame([(*r, "clash") for r in held + odd], "lang string, text string, found string")
    rows = op.label_languages(docs, models).collect()
    assert len(rows) == len(docs.collect())
    right = Counter(r.lang == r.language for r in rows)
    assert right[False] <= 1
    assert all(0 <= r.confidence <= 1 and r.found == "clash" for r in rows)
    assert {r.text for r in rows if r.rejected} >= {None, "", "12 34 !?", "\n"}
    assert sum(r.rejected for r in rows) == 4
    strange = spark.createDataFrame([("qzx wvq xzqj " * 30,)], "text string")
    assert op.label_languages(strange, models).first().rejected


def test_noisy_labelled_text_does_not_switch_rejection_off():
    rng = random.Random(5)
    known = {name: Counter(" ".join(speak(name, rng) for _ in range(100)).split()) for name in ("aa", "bb")}
    models = op.LanguageModels({name: (list(n), np.array(list(n.values()), dtype=float)) for name, n in known.items()})
    labelled = [(speak(name, rng), name) for name in known for _ in range(40)]
    # The noise is made up for the test.
    noise = " ".join("".join(rng.choices("qxzjwvyøłß", k=8)) for _ in range(2000))
    models.calibrate(*map(list, zip(*labelled, (noise, "aa"), (noise, "bb"))))
    foreign = [speak("cc", rng, words=n) for n in (5, 40, 400)]
    assert models.predict(foreign)["rejected"].all()
    assert not models.predict([speak(name, rng, words=n) for name in known for n in (5, 40, 400)])["rejected"].any()


def test_without_labels_only_texts_without_letters_are_rejected(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "123 !", None), (3, None, None)], "doc_id int, text string, lang string")
    labelled = op.label_languages(docs, op.train_language_models(docs)).collect()
    assert [(r.language, r.confidence, r.rejected) for r in sorted(labelled)] == [("und", 0.0, False), ("und", 0.0, True), ("und", 0.0, True)]
