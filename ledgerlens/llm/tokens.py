"""Encoding texts with a public tokenizer file, word by word.

Byte-pair encoding never merges across a single space or line break between
two other characters, so a text's ids are those of its words. The words of a
corpus repeat far more than its texts: each worker encodes a word once and
keeps its ids, packed as little-endian unsigned 32-bit integers.
"""

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, filterfalse, pairwise
from threading import Timer

import numpy as np

#: Words whose ids a worker keeps, at about 200 bytes each. When half as many are
#: new, those not used since the last time are let go; ids never depend on it.
MAX_KEPT = 800_000
STRIDE = 500
#: Words that are encoded as one text.
JOINED = 200
#: Seconds for which a worker keeps an encoder after a task, for the next one.
IDLE = 1.0

#: A space, or the place before a line break, between two characters that are
#: not white space; a space and a line break beside other white space.
BOUNDARY = re.compile(r"(?<=\S) (?=\S)|(?<=\S)(?=\n\S)")
CROWDED = re.compile(r" (?:\s|(?<=\s ))")
CROWDED_BREAK = re.compile(r"\n(?:\s|(?<=\s\n))")


def words_of(text: str) -> list[str]:
    """``text`` cut at its boundaries. The spaces there are left out; a line
    break starts the word after it."""
    if text[:1].isspace() or text[-1:].isspace() or CROWDED.search(text) or CROWDED_BREAK.search(text):
        return BOUNDARY.split(text)
    return text.replace("\n", " \n").split(" ")


def packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class WordEncoder:
    """Encodes texts like the tokenizer itself.

    ``special`` says whether the strings of special tokens in a text stand for
    those tokens, as the library has it, or are ordinary text. ``lead`` is what
    a word after a space starts with: the space, for tokenizers that keep it.
    ``max_kept`` is the number of words whose ids are kept."""

    def __init__(self, model: bytes, special: bool = True, max_kept: int = MAX_KEPT):
        self.max_kept = max_kept
        self.kept: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self._load(model, special)

    def _load(self, model: bytes, special: bool) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenizer.encode_special_tokens = not special
        self.lead = " " if self._plain("a b") != self._plain("a") + self._plain("b") else ""
        self.marks = {mark: self._plain(mark) for mark in ".,!?"}
        # Which tokens are the first or the last of a word.
        vocabulary = self.tokenizer.get_vocab()
        edge = self.tokenizer.encode(" a", add_special_tokens=False).tokens[0].strip("a")
        is_edge = str.startswith if self.lead else str.endswith
        self.edges = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.edges[[number for token, number in vocabulary.items() if edge and is_edge(token, edge)]] = True

    def _plain(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _many(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The ids of each word. Words of letters are encoded many at a time,
        which is faster, and their ids cut where words begin or end."""
        lettered = [w for w in words if w.isalpha()]
        single = [w for w in words if not w.isalpha()]
        groups = [lettered[at:at + JOINED] for at in range(0, len(lettered), JOINED)]
        found = self.tokenizer.encode_batch_fast([self.lead + " ".join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, found):
            ids = np.array(encoding.ids, dtype="<u4")
            cuts = np.flatnonzero(self.edges[ids])
            if len(cuts) != len(group):
                single += group
                continue
            data, cuts = ids.tobytes(), 4 * cuts
            bounds = [*cuts.tolist(), len(data)] if self.lead else [0, *(cuts + 4).tolist()]
            yield from zip(group, (data[a:b] for a, b in pairwise(bounds)))
        found = self.tokenizer.encode_batch_fast([w if w[:1] == "\n" else self.lead + w for w in single], add_special_tokens=False)
        yield from zip(single, (packed(e.ids) for e in found))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; none for NULL. A few hundred texts at a time are
        cut into words, which take many times the memory of their text."""
        texts = list(texts)
        return [ids for at in range(0, len(texts), STRIDE) for ids in self._encode(texts[at:at + STRIDE])]

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        split = [words_of(text or "") for text in texts]
        if len(self.kept) > self.max_kept // 2:
            self.earlier, self.kept = self.kept, {}
        new = set(filterfalse(self.kept.__contains__, chain.from_iterable(split)))
        known = new & self.earlier.keys()
        self.kept.update((w, self.earlier[w]) for w in known)
        self._learn(new - known)
        ids = self.kept.__getitem__
        return [self._plain(words[0]) + b"".join(map(ids, words[1:])) for words in split]

    def _learn(self, words: set[str]) -> None:
        """Encode new words. A mark after a letter or digit is never merged with
        it, so a word that ends in one is its stem and the mark."""
        marked = {w for w in words if w[-1:] in self.marks and w[-2:-1].lower().isalnum()}
        stems = [w for w in (words - marked) | {w[:-1] for w in marked} if w not in self.kept]
        self.kept.update(self._many(stems))
        self.kept.update([(w, self.kept[w[:-1]] + self.marks[w[-1]]) for w in marked])


class PieceEncoder(WordEncoder):
    """The same for a sentencepiece model, which starts every text with a space."""

    def _load(self, model: bytes, special: bool) -> None:
        from sentencepiece import SentencePieceProcessor

        self.tokenizer, self.marks = SentencePieceProcessor(model_proto=model), {}
        pieces = [self.tokenizer.id_to_piece(i) for i in range(self.tokenizer.get_piece_size())]
        # Words are independent if no piece reaches over a space or a line break.
        self.whole = any("\u2581" in piece.lstrip("\u2581") or "\n" in piece for piece in pieces)

    def _plain(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, num_threads=1))

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        return [self._plain(text or "") for text in texts] if self.whole else super()._encode(texts)

    def _many(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        # The space before a line break is not in the text.
        return ((w, packed(ids[w[:1] == "\n":])) for w, ids in zip(words, self.tokenizer.encode(words, num_threads=1)))


_idle: dict[tuple, tuple[WordEncoder, Timer]] = {}


@contextmanager
def encoder(model: bytes, special: bool = True, kind: type[WordEncoder] = WordEncoder,
            max_kept: int = MAX_KEPT) -> Iterator[WordEncoder]:
    """The worker's encoder for a tokenizer file's contents. It is let go soon
    after the last task that uses it, so that later stages have its memory."""
    key = (kind, special, max_kept, model)
    own, timer = _idle.pop(key, (None, None))
    if timer:
        timer.cancel()
    own = own or kind(model, special, max_kept)
    try:
        yield own
    finally:
        timer = Timer(IDLE, _idle.pop, (key, None))
        timer.daemon = True
        _idle[key] = own, timer
        timer.start()


def read_model(path: str) -> bytes:
    """Contents of a tokenizer file, which travel to the workers with the code."""
    with open(path, "rb") as file:
        return file.read()
