"""Token ids, token files, packing and segmentation: exact round trips and brute force."""

import itertools
import os
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from pulsewatch.llm import simple8b
from pulsewatch.llm.packing import cut, fullest, pack_documents, plan_sequences
from pulsewatch.llm.segmentation import SPACE, Segmenter, StreamingViterbi
from pulsewatch.llm.token_files import pack_file, read_token_digests, unpack_file, write_token_files
from pulsewatch.llm.tokens import ByteLevelEncoder, read_vocabulary, tokenizer_path

ODD_TEXTS = [
    "", " ", "\n\n", "a", "a  b \n c", "tab\there", "x y  z", "it's 'll", "<|endoftext|> a", "Grüße 漢字 🙂", "a\x1c!\x1c b",
]


def test_encoder_agrees_with_the_library():
    """A plain tokenizer beside it, on odd texts and on every short mix of white space, words and special tokens."""
    path = tokenizer_path()
    encoder, plain = ByteLevelEncoder(read_vocabulary(path)), Tokenizer.from_file(path)
    mixes = ["".join(p) for n in range(1, 7) for p in itertools.product([" ", "\n", "a's"], repeat=n)]
    mixes += ["".join(p) for p in itertools.product(["<|endoftext|>", " ", "\t", "b,"], repeat=4)]
    texts = ODD_TEXTS + ["the cat, the hat.\nThe end"] * 2 + mixes
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def _peak_bytes(work) -> int:
    """The most memory that `work` holds at once."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_encoding_many_texts_takes_little_memory():
    """Short words repeat, so that neither the ids nor what the encoder remembers take much."""
    encoder = ByteLevelEncoder(read_vocabulary(tokenizer_path()))
    texts = [" ".join(["the", "hat"] * 500)] * 600
    assert _peak_bytes(lambda: encoder.encode(texts)) < 3 * 4 * 1000 * len(texts)


def test_coding_many_values_takes_little_memory():
    values = np.random.default_rng(2).integers(0, 50_000, 2_000_000).astype("<u4")
    coded = simple8b.encode(values)
    assert _peak_bytes(lambda: simple8b.encode(values)) < 8 * len(values)
    assert _peak_bytes(lambda: simple8b.decode(*coded, len(values))) < 16 * len(values)


@pytest.mark.parametrize("bits", [0, 1, 7, 16, 33, 60, 61, 64])
@pytest.mark.parametrize("count", [0, 1, 59, 1024, 1025, 5000])
def test_coding_round_trip(bits, count):
    random = np.random.default_rng(bits)
    values = random.integers(0, 2**64 - 1, count, dtype=np.uint64)
    values = values >> np.uint64(64 - bits) if bits else values * np.uint64(0)
    values[::7] = 3
    assert (simple8b.decode(*simple8b.encode(values), count) == values).all()


def test_file_round_trip():
    texts = [np.arange(n, dtype="<u4").tobytes() for n in (3, 0, 2000)]
    keys, lengths, ids = unpack_file(pack_file([4, None, -1], texts))
    assert keys == [4, None, -1] and lengths.tolist() == [3, 0, 2000] and ids.tobytes() == b"".join(texts)


def test_token_files_of_a_table(spark, scratch_dir):
    rows = [(3, "the end"), (1, None), (2, "a b"), (2, "a b"), (None, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    path = os.path.join(scratch_dir, "tokens")
    manifest = write_token_files(documents, path, tokenizer_path(), 2, ids_per_file=4)
    read = read_token_digests(spark, path).join(manifest.select("file", "ids_before"), "file")
    found = sorted((r["ids_before"] + r["offset"], r["doc_id"], r["n_tokens"]) for r in read.collect())
    assert [f[1] for f in found] == [None, 1, 2, 2, 3]
    assert [f[0] for f in found] == np.cumsum([0, *(f[2] for f in found)])[:-1].tolist()


def test_fullest_combination_is_the_best():
    random = np.random.default_rng(2)
    for _ in range(60):
        items = random.integers(1, 30, 9).tolist()
        sums = {0}
        for n in items:
            sums |= {s + n for s in sums}
        room = int(random.integers(1, 80))
        chosen = fullest({n: items.count(n) for n in items}, room)
        assert all(c <= items.count(n) for n, c in chosen.items())
        assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= room)


def test_plan_uses_every_piece_once():
    histogram = {1: 7, 40: 3, 60: 5, 100: 2}
    used = {}
    for times, chosen in plan_sequences(histogram, 100):
        assert sum(n * c for n, c in chosen.items()) <= 100
        for n, c in chosen.items():
            used[n] = used.get(n, 0) + times * c
    assert used == histogram


def test_only_long_documents_are_cut():
    pieces = [(start, length) for start, length, _ in cut(bytes(4 * 25), 10)]
    assert pieces == [(0, 5), (5, 10), (15, 10)]
    assert [p[1] for p in cut(bytes(4 * 20), 10)] == [10, 10]


def test_packed_sequences_have_no_gaps(spark):
    rows = [(i % 40, "word " * (i * 7 % 90)) for i in range(80)] + [(None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as length", "2 as row")
    sequences = {}
    for r in pack_documents(documents, tokenizer_path(), capacity=64).collect():
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(places))])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64
    assert pack_documents(documents.limit(0), tokenizer_path()).count() == 0


@pytest.fixture(scope="module")
def segmenter():
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        return Segmenter(file.read())


def _best_score(vocabulary, text):
    best = [0.0] + [-float("inf")] * len(text)
    for end in range(1, len(text) + 1):
        for begin in range(max(0, end - vocabulary.longest), end):
            if piece := vocabulary.pieces.get(text[begin:end]):
                best[end] = max(best[end], best[begin] + piece[1])
    return best[-1]


def test_streamed_search_is_as_good_as_a_full_one(segmenter):
    text = SPACE + "thereinationaloferthhe" * 30
    search = StreamingViterbi(segmenter.vocabulary)
    ids = [i for at in range(0, len(text), 5) for i in search.feed(text[at : at + 5])] + search.finish()
    scores = {p[0][0]: p[1] for p in segmenter.vocabulary.pieces.values() if p}
    assert sum(scores[i] for i in ids) == _best_score(segmenter.vocabulary, text)
    assert search.held < len(text) / 2


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_segments_decode_to_the_text(segmenter, text):
    assert segmenter.decode(segmenter.encode(text)) == text
