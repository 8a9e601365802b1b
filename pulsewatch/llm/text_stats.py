"""Counts that describe a text's form, for quality rules and classifiers."""

from __future__ import annotations

SYMBOLS = b"#*$%&|<>"

#: Counts of each text, all long.
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_same_next",
    "n_upper",
    "n_digits",
    "n_marks",
    "n_lines",
)
_NOT_SPACE = bytes(range(9)) + bytes(range(14, 32)) + bytes(range(33, 256))
_CONTINUATION = bytes(range(128, 192))
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WINDOW = 8


def _without(content: bytes, kinds: bytes) -> int:
    """How many bytes of `content` are among `kinds`."""
    return len(content) - len(content.translate(None, kinds))


def repeated(words: list[bytes]) -> tuple[int, int]:
    """Words in 8-word windows that occur twice or more, and words equal to the one before."""
    import numpy as np

    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    same = int((codes[1:] == codes[:-1]).sum())
    windows = len(words) - _WINDOW + 1
    if windows < 2:
        return 0, same
    mixed = np.zeros(windows, np.uint64)
    for k in range(_WINDOW):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + windows]
        mixed ^= mixed >> np.uint64(32)
    order = np.argsort(mixed, kind="stable")
    equal = mixed[order[1:]] == mixed[order[:-1]]
    if not equal.any():
        return 0, same
    steps = np.zeros(len(words) + 1, np.int64)
    found = np.union1d(order[1:][equal], order[:-1][equal])
    steps[found] += 1
    steps[found + _WINDOW] -= 1
    return int((np.cumsum(steps) > 0).sum()), same


def text_counts(text: str | None) -> tuple[int, ...]:
    """The COUNTS of one text. Words are runs without ASCII white space; a null text has none."""
    content = (text or "").encode()
    words = content.split()
    if not words:
        return (0,) * len(COUNTS)
    lines = [line for line in content.split(b"\n") if line and not line.isspace()]
    word_bytes = _without(content, _NOT_SPACE)
    return (
        len(words),
        word_bytes - _without(content, _CONTINUATION),
        _without(content, SYMBOLS),
        len(lines) - len(set(lines)),
        *repeated(words),
        _without(content, _UPPER),
        _without(content, b"0123456789"),
        _without(content, b"!?:;="),
        len(lines),
    )

