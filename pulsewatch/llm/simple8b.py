"""Simple-8b coding of whole numbers into 64-bit words, in blocks that decode by themselves.

The top four bits of a word select how many values it holds and of how many bits; the
other sixty hold the values, the first one lowest. A value of over sixty bits is an
escape: selector 0, and its place in a list of escaped values. Each block codes the same
count of values (the last one fewer), and a table gives its first word, so that blocks
are coded and decoded side by side with array operations, a bounded number at a time.
"""

from __future__ import annotations

import numpy as np

#: Selector (1 to 15): how many values a word holds. Each has 60 // count bits.
COUNTS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60], np.int64)
BITS = np.array([64, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0], np.int64)
BLOCK = 1024
_PAD = 60
#: Blocks that are coded side by side; their arrays take many times the values' memory.
_BLOCKS_AT_ONCE = 64


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    length = np.zeros(len(values), np.uint8)
    for bits in (32, 16, 8, 4, 2, 1):
        large = (values >> (length + np.uint8(bits)).astype(np.uint64)) > 0
        length += np.uint8(bits) * large
    return length + (values > 0)


def encode(values: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of `values` (unsigned), the first word of each block, the escaped values."""
    words, offsets, escaped = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    n_words = n_escaped = 0
    for start in range(0, len(values), _BLOCKS_AT_ONCE * block):
        own, first, large = _encode_blocks(values[start : start + _BLOCKS_AT_ONCE * block], block, n_escaped)
        words.append(own)
        offsets.append(first + n_words)
        escaped.append(large)
        n_words, n_escaped = n_words + len(own), n_escaped + len(large)
    return np.concatenate(words), np.concatenate(offsets), np.concatenate(escaped)


def _encode_blocks(values: np.ndarray, block: int, escapes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``encode`` for some blocks, with `escapes` escaped values before them."""
    blocks = -(-len(values) // block)
    row = block + _PAD
    padded = np.zeros((blocks, row), np.uint64)
    filled = np.zeros(blocks * block, np.uint64)
    filled[: len(values)] = values
    padded[:, :block] = filled.reshape(blocks, block)
    padded = np.append(padded.ravel(), np.zeros(_PAD, np.uint64))
    lengths = _bit_lengths(padded)

    # The fullest selector at every position: the one for which the next values are short enough.
    selector = np.zeros(blocks * row, np.uint8)
    widest, span = lengths, 1
    for code in range(1, 16):
        while span < COUNTS[code]:
            step = min(span, int(COUNTS[code]) - span)
            widest = np.maximum(widest[: len(widest) - step], widest[step:])
            span += step
        np.copyto(selector, code, where=widest[: len(selector)] <= BITS[code])

    # Walk all blocks at once, a word at a time.
    taken = np.where(selector == 0, 1, COUNTS[selector])
    at = np.arange(blocks, dtype=np.int64) * row
    stop, starts = at + np.minimum(block, len(values) - np.arange(blocks) * block), []
    while len(at):
        starts.append(at)
        at = at + taken[at]
        open_ = at < stop
        at, stop = at[open_], stop[open_]
    first = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    codes = selector[first]
    words = codes.astype(np.uint64) << np.uint64(60)
    for code in np.unique(codes):
        own = np.nonzero(codes == code)[0]
        if code == 0:
            words[own] = np.arange(escapes, escapes + len(own), dtype=np.uint64)
            continue
        for k in range(COUNTS[code] if BITS[code] else 0):
            words[own] |= padded[first[own] + k] << np.uint64(k * BITS[code])
    return words, np.searchsorted(first, np.arange(blocks) * row), padded[first[codes == 0]]


def decode(
    words: np.ndarray, offsets: np.ndarray, escaped: np.ndarray, count: int, block: int = BLOCK
) -> np.ndarray:
    """The `count` values for which ``encode`` gave these words, block offsets and escaped values."""
    out, stops = np.zeros(count, np.uint64), np.append(offsets, len(words))
    for k in range(0, len(offsets), _BLOCKS_AT_ONCE):
        own = offsets[k : k + _BLOCKS_AT_ONCE]
        part = out[k * block : (k + len(own)) * block]
        part[:] = _decode_blocks(words[own[0] : stops[k + len(own)]], own - own[0], escaped, len(part), block)
    return out


def _decode_blocks(
    words: np.ndarray, offsets: np.ndarray, escaped: np.ndarray, count: int, block: int
) -> np.ndarray:
    """``decode`` for some blocks, whose offsets count from the first of these words."""
    codes = (words >> np.uint64(60)).astype(np.int64)
    size = np.where(codes == 0, 1, COUNTS[codes])
    own = np.searchsorted(offsets, np.arange(len(words)), "right") - 1
    before = np.cumsum(size) - size
    start = before - before[offsets][own] + own * (block + _PAD)
    out = np.zeros(len(offsets) * (block + _PAD), np.uint64)
    for code in np.unique(codes):
        mine = np.nonzero(codes == code)[0]
        if code == 0:
            out[start[mine]] = escaped[words[mine].astype(np.int64)]
            continue
        mask = np.uint64((1 << int(BITS[code])) - 1)
        for k in range(COUNTS[code] if BITS[code] else 0):
            out[start[mine] + k] = (words[mine] >> np.uint64(k * BITS[code])) & mask
    return out.reshape(len(offsets), block + _PAD)[:, :block].ravel()[:count]
