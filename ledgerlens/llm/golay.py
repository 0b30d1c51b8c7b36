"""Keys of 23-bit words under the binary Golay code.

The [23,12,7] code is perfect: every 23-bit word lies within three bits of
exactly one codeword. ``near_codewords`` gives a word its codeword and, where
the word lies three bits away, the five codewords at distance four as well.
Any two words that differ in at most two bits then share at least one key.
"""

from functools import lru_cache
from itertools import combinations

import numpy as np

BITS = 23
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
KEYS = 6


def _remainder(word: int) -> int:
    for bit in range(BITS - 1, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of each single bit, and per syndrome the error patterns
    that lead to the nearest codewords (repeated where there is only one)."""
    syndromes = np.array([_remainder(1 << bit) for bit in range(BITS)], dtype=np.int64)
    patterns: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(BITS), weight):
            syndrome = int(np.bitwise_xor.reduce(syndromes[list(bits)])) if bits else 0
            patterns[syndrome].append(sum(1 << b for b in bits))
    full = [p if len(p) == KEYS else p[:1] * KEYS for p in patterns]
    return syndromes, np.array(full, dtype=np.int64)


def near_codewords(words: np.ndarray) -> np.ndarray:
    """For int64 ``words`` below 2**23, an (n, 6) array of codeword numbers
    below 2**12; a word with one key repeats it."""
    syndromes, patterns = _tables()
    syndrome = np.zeros(len(words), dtype=np.int64)
    for bit in range(BITS):
        syndrome ^= (words >> bit & 1) * syndromes[bit]
    return (words[:, None] ^ patterns[syndrome]) >> 11
