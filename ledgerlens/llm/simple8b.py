"""Simple-8b coding of integers into 64-bit words, on whole arrays.

The top four bits of a word select how many values of which width fill the
other 60. A value of more than 60 bits is written raw in the word after an
escape. Values are coded in blocks, and the word at which each block starts is
stored, so that all blocks are coded and decoded side by side.
"""

import numpy as np

#: Values per word and bits per value, by selector. The last selector is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 64])
ESCAPE = len(COUNTS) - 1
BLOCK = 1024
#: A block in memory, with room for a word that reaches past its end.
ROW = BLOCK + int(COUNTS[0])
HEADER = np.dtype([("values", "<u8"), ("blocks", "<u8")])


def _all_of_next(flags: np.ndarray, count: int) -> np.ndarray:
    """Whether each flag and those after it, ``count`` in all, are set."""
    done = 1
    while done < count:
        step = min(done, count - done)
        flags = flags[:, :-step] & flags[:, step:]
        done += step
    return flags


def encode(values: np.ndarray) -> bytes:
    """``values`` (unsigned) as header, block offsets and words."""
    values = np.asarray(values, dtype=np.uint64)
    n, blocks = len(values), -(-len(values) // BLOCK)
    if not n:
        return np.zeros(1, HEADER).tobytes()
    # Each block is padded with zeros, which take no width of their own.
    padded = np.zeros((blocks, ROW), dtype=np.uint64)
    padded[:, :BLOCK] = np.append(values, np.zeros(blocks * BLOCK - n, dtype=np.uint64)).reshape(blocks, BLOCK)
    choice = np.full((blocks, BLOCK), ESCAPE, dtype=np.int8)
    for selector in range(ESCAPE - 1, -1, -1):
        fits = _all_of_next(padded < np.uint64(1 << int(WIDTHS[selector])), int(COUNTS[selector]))
        np.copyto(choice, selector, where=fits[:, :BLOCK])
    ends = np.full(blocks, BLOCK)
    ends[-1] = n - (blocks - 1) * BLOCK
    at, live, coded = np.zeros(blocks, dtype=np.int64), np.arange(blocks), np.zeros((blocks, BLOCK), dtype=bool)
    while len(live):
        coded[live, at] = True
        at = at + COUNTS[choice[live, at]]
        more = at < ends[live]
        live, at = live[more], at[more]
    start = np.flatnonzero(coded)
    chosen, block = choice.reshape(-1)[start], start // BLOCK
    start += block * (ROW - BLOCK)
    flat = padded.reshape(-1)
    size = 1 + (chosen == ESCAPE)
    place = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), dtype=np.uint64)
    words[place] = np.uint64(ESCAPE << 60)
    for selector in np.unique(chosen):
        mine = chosen == selector
        if selector == ESCAPE:
            words[place[mine] + 1] = flat[start[mine]]
            continue
        first, word = start[mine], np.full(int(mine.sum()), int(selector) << 60, dtype=np.uint64)
        for k in range(COUNTS[selector]):
            word |= flat[first + k] << np.uint64(k * WIDTHS[selector])
        words[place[mine]] = word
    offsets = place[np.searchsorted(block, np.arange(blocks))].astype("<u8")
    return np.array([(n, blocks)], HEADER).tobytes() + offsets.tobytes() + words.astype("<u8").tobytes()


def decode(data: bytes) -> np.ndarray:
    """The values of ``encode``, as unsigned 64-bit integers."""
    n, blocks = (int(x) for x in np.frombuffer(data, HEADER, 1)[0])
    if not n:
        return np.zeros(0, dtype=np.uint64)
    offsets = np.frombuffer(data, "<u8", blocks, HEADER.itemsize).astype(np.int64)
    words = np.frombuffer(data, "<u8", offset=HEADER.itemsize + 8 * blocks).astype(np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    # Raw words can only be told apart by walking through the blocks.
    place = _coded_words(selector, offsets) if (selector >= ESCAPE).any() else np.arange(len(words))
    chosen = selector[place]
    block = np.searchsorted(offsets, place, side="right") - 1
    counts = COUNTS[chosen]
    before = np.cumsum(counts) - counts
    first = np.searchsorted(place, offsets)
    start = before - before[first][block] + block * ROW
    out = np.zeros(blocks * ROW, dtype=np.uint64)
    for kind in np.unique(chosen):
        mine = chosen == kind
        if kind == ESCAPE:
            out[start[mine]] = words[place[mine] + 1]
            continue
        mask, first, word = np.uint64((1 << int(WIDTHS[kind])) - 1), start[mine], words[place[mine]]
        for k in range(COUNTS[kind]):
            out[first + k] = word >> np.uint64(k * WIDTHS[kind]) & mask
    return out.reshape(blocks, ROW)[:, :BLOCK].reshape(-1)[:n]


def _coded_words(selector: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places of the words that are not raw values."""
    ends = np.append(offsets[1:], len(selector))
    at, live, found = offsets.copy(), np.arange(len(offsets)), []
    while len(live):
        found.append(at[live])
        at[live] += 1 + (selector[at[live]] == ESCAPE)
        live = live[at[live] < ends[live]]
    return np.sort(np.concatenate(found))
