import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import packing, simple8b, token_files
from ledgerlens.llm.tokens import PieceEncoder, WordEncoder, read_model

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
TEXTS = [(3, "Hello  wörld,\n it's <|endoftext|> fine. "), (1, None), (2, ""), (None, "no id"), (7, "tail " * 3000),
         (7, "same id"), (5, " lead"), (5, " lead"), (6, "日本語   text\t x \x1c y")]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain(name, text):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, dtype="<u4").tobytes()


@pytest.fixture(scope="module")
def encoders():
    models = {name: read_model(tokenizer_path(name)) for name in FILES}
    pieces = read_model(tokenizer_path("piece_bpe_32k.model"))
    return [kind(model, special) for special in (True, False) for kind, model in
            [*((WordEncoder, m) for m in models.values()), (PieceEncoder, pieces)]]


@settings(max_examples=300, deadline=None)
@given(parts=st.lists(st.one_of(
    st.sampled_from([*"aB é'.1 \n\t\u0301İ", "<|endoftext|>", "<|startoftext|>", "</s>", " word", " Mot", "x y"]),
    st.characters(exclude_categories=["Cs"], exclude_characters="\u2581"))))
def test_ids_equal_those_of_the_whole_text(encoders, parts):
    text = "".join(parts)
    for encoder in encoders:
        assert encoder.encode([text]) == [encoder._plain(text)]


def test_special_tokens_are_found_like_the_library_finds_them(encoders):
    for name, words in zip(FILES, encoders):
        assert words.encode(["hi <|endoftext|> you<|endoftext|>"]) == [plain(name, "hi <|endoftext|> you<|endoftext|>")]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=2500))
def test_simple8b_round_trip(values):
    values = np.array(values, dtype=np.uint64)
    assert np.array_equal(simple8b.decode(simple8b.encode(values)), values)


def test_simple8b_is_compact():
    ids = np.random.default_rng(0).integers(0, 50_257, 100_000)
    assert len(simple8b.encode(ids)) < 2.8 * len(ids)
    assert len(simple8b.encode(np.ones(60_000, dtype=np.uint64))) < 10_000


def test_token_files_give_back_every_document_in_order(spark, scratch_dir):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    path = token_files.write_token_files(docs, scratch_dir + "/t", tokenizer_path(FILES[1]), end=2)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, "1", "2", "3", "5", "5", "6", "7", "7"]
    at, end = 0, np.array([2], dtype="<u4").tobytes()
    texts = defaultdict(list)
    for r in rows:
        assert r.start == at and len(r.ids) == 4 * r.n_tokens
        at += r.n_tokens
        texts[r.doc_id].append(bytes(r.ids))
    for key, text in TEXTS:
        assert plain(FILES[1], text) + end in texts[None if key is None else str(key)]
    empty = token_files.write_token_files(docs.limit(0), scratch_dir + "/none", tokenizer_path(FILES[1]), end=2)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_packed_pieces_are_whole_and_fill_sequences(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    rows = packing.pack_documents(docs, tokenizer_path(FILES[0]), capacity=64).collect()
    sequences, texts = defaultdict(list), defaultdict(dict)
    for r in rows:
        assert 0 < r.length <= 64 and zlib.crc32(bytes(r.ids)) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id, r.start].setdefault(r.piece, []).append(bytes(r.ids))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(r.length for r in rows)
    assert total == sum(len(plain(FILES[0], t)) // 4 + 1 for _, t in TEXTS)
    assert len(sequences) <= -(-total // 64) + 1
    assert packing.pack_documents(docs.limit(0), tokenizer_path(FILES[0])).count() == 0


def test_islands_need_no_more_sequences_than_best_fit():
    rng = np.random.default_rng(2)
    lengths = [int(n) for n in rng.integers(300, 1200, 600)]
    order = sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True)
    start = packing.place(order, lengths, [], 2048)
    best = packing.evolve([], lengths, 2048, seed=1)[0]
    assert sorted(i for g in best for i in g) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in g) <= 2048 for g in best)
    assert len(best) < len(start)
