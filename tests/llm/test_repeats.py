"""Suffix arrays against sorted suffixes, and cut passages against a count of every string."""

from collections import Counter

import numpy as np
import pytest

from pulsewatch.llm import repeated_text
from pulsewatch.llm.repeated_text import cut_repeats, repeated_strings
from pulsewatch.llm.suffix_groups import suffix_orders


def test_suffix_orders_equal_sorted_suffixes():
    random = np.random.default_rng(1)
    for _ in range(200):
        texts = [random.integers(1, random.integers(2, 6), random.integers(0, 40)).tolist() for _ in range(5)]
        texts = sorted((t * int(random.integers(1, 4)) + [0] for t in texts), key=len, reverse=True)
        order, start = suffix_orders(np.concatenate(texts), np.array([len(t) for t in texts])), 0
        for text in texts:
            own = order[start : start + len(text)] - start
            assert own.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
            start += len(text)


def test_repeats_stay_within_their_group():
    flags = repeated_strings([[b"xabcy", b"zabc"], [b"abc", b"q"], [b"aaaaa"]], 3)
    assert [f.tolist() for f in flags] == [[False, True, False], [False, True], [False], [], [True] * 3]


def _plain(texts, length):
    every = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if every[text[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = np.nonzero(np.diff(np.concatenate([[False], gone, [False]])))[0].reshape(-1, 2)
        found.append((spans.tolist(), bytes(np.frombuffer(text, np.uint8)[~gone])))
    return found


def _made_up_texts():
    random = np.random.default_rng(5)
    word = lambda: "".join(random.choice(list("abcdeé "), random.integers(1, 9)))  # noise with shared passages
    passages = ["".join(word() for _ in range(12)) for _ in range(6)]
    texts = ["".join(passages[random.integers(6)] if random.random() < 0.3 else word() for _ in range(30)) for _ in range(120)]
    texts += [passages[0] + word() for _ in range(60)] + [word() + passages[1] for _ in range(60)]
    return [*texts, texts[0], texts[1], None, "", "a", "ab" * 300, "x" * 500, "long " * 20_000 + texts[2]]


@pytest.mark.parametrize("at_once", [5, 1000])
def test_cut_passages_equal_a_full_count(spark, monkeypatch, at_once):
    monkeypatch.setattr(repeated_text, "STRETCHES_AT_ONCE", at_once)
    texts = _made_up_texts()
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(7)
    found = sorted(cut_repeats(table, 24).collect())
    plain = _plain([(t or "").encode() for t in texts], 24)
    for row, text, (spans, kept) in zip(found, texts, plain, strict=True):
        assert [list(r) for r in row.removed] == spans, row.doc_id
        assert (bytes(row.kept), row.n_bytes) == (kept, len((text or "").encode()))


def test_repeated_and_null_ids(spark):
    rows = [(None, "ab" * 9 + "c"), (None, "z" + "ab" * 4), (1, "once only"), (1, "once only"), (1, "another")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r.doc_id), bytes(r.kept)) for r in cut_repeats(table, 8).collect())
    assert found == [("1", b""), ("1", b""), ("1", b"another"), ("None", b"c"), ("None", b"z")]
    assert cut_repeats(table.limit(0), 8).count() == 0


def test_passages_that_repeat_only_within_themselves(spark):
    texts = ["x" * 250, "ab" * 110, "q" * 200, "once " + "0123456789" * 25 + " only", "-" * 201, "=" * 301]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [([list(s) for s in r.removed], bytes(r.kept)) for r in sorted(cut_repeats(table).collect())]
    assert found == _plain([t.encode() for t in texts], 200)
    assert [kept for _, kept in found] == [b"", b"", b"q" * 200, b"once  only", b"", b""]
