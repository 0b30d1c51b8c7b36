import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlens.llm import alignment, jobs


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


FILES = [tokenizer_path(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(0, 120)), st.sets(st.integers(0, 120)), st.integers(1, 40))
def test_pieces_find_the_ends_that_both_have(a, b, piece):
    a, b = (np.array(sorted(s), dtype=np.int64) for s in (a, b))
    in_a, in_b = alignment.common_ends(a, b, piece)
    both = sorted(set(a.tolist()) & set(b.tolist()))
    assert a[in_a].tolist() == both == b[in_b].tolist()


def brute_force(texts):
    """Walk through each text's tokens, one byte range after the other."""
    plain = Tokenizer.from_file(FILES[0])
    plain.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=FILES[1])
    shown = {c: b for b, c in plain_bytes()}
    rows, links = [], Counter()
    for text in texts:
        a = plain.encode(" " + (text or ""), add_special_tokens=False)
        b = model.encode(text or "")
        a_bytes = [bytes(shown[c] for c in t) for t in a.tokens]
        b_bytes = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, model.id_to_piece(i)) for i in b)]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            rows.append((0, 0, [], []))
            continue
        ends = [{sum(map(len, side[:i + 1])): i for i in range(len(side))} for side in (a_bytes, b_bytes)]
        groups, own, i, j = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            x, y = ends[0][end], ends[1][end]
            groups.append((a.ids[i:x + 1], b[j:y + 1]))
            own.append((a.ids[x], b[y]))
            i, j = x + 1, y + 1
        links.update(own)
        rows.append((len(a.ids), len(b), groups, own))
    most = Counter()
    for (_, y), n in links.items():
        most[y] = max(most[y], n)
    return [(n_a, n_b, len(groups), len(own), sum(links[p] == most[p[1]] for p in own), sum(links[p] for p in own),
             ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)) for n_a, n_b, groups, own in rows]


def plain_bytes():
    """Each byte and the character that stands for it in byte-level vocabularies."""
    free = 256
    for b in range(256):
        if 33 <= b < 127 or 161 <= b < 173 or 174 <= b:
            yield b, chr(b)
        else:
            yield b, chr(free)
            free += 1


def test_alignment_matches_a_walk_through_each_text(spark):
    texts = ["Hello wörld, internationalization!", "Hello  again\n\nand\nagain ", " lead", None, "", " ", "日本語 text 🙂 done",
             "a ▁ b", "hi <|endoftext|> you</s>", "tab\there \x00 end", "Hello wörld", "Hello wörld", "unbelievable " * 9000]
    docs = spark.createDataFrame([(i if i != 5 else None, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id int, text string, n_a int, links string")
    spelled = alignment.align_tokens(docs.repartition(3), *FILES)
    key = lambda r: (r[0] is None, r[0] or 0)
    want = sorted([(i if i != 5 else None, *row) for i, row in enumerate(brute_force(texts))], key=key)
    assert sorted(map(tuple, spelled.collect()), key=key) == want
    digests = alignment.align_tokens(docs, *FILES, digest=True)
    assert sorted(map(tuple, digests.collect()), key=key) == [
        (*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else "") for row in want]
    assert alignment.align_tokens(docs.limit(0), *FILES).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_job_covers_every_document(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    texts = [r.text for r in jobs.documents(spark, root).collect()]
    found = jobs.token_alignment(spark, root).drop("doc_id").collect()
    want = [(*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else "") for row in brute_force(texts[:40])]
    assert len(found) == len(texts)
    assert {r[0] for r in want} <= {r.n_a for r in found} and {r[-1] for r in want} <= {r.groups_sha256 for r in found}
