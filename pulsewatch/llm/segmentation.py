"""SentencePiece pieces of whole texts by a Viterbi search that never looks back further than a piece.

The search keeps the best path to each of the last positions that a piece can still start from.
Whenever all these paths pass through one boundary, the pieces before it are final and leave.
So a text of any length takes the memory of its longest undecided stretch.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pulsewatch.llm.common import configure_text
from pulsewatch.sources.tables import read_table

SPACE = "▁"
_REMEMBERED = 300_000
#: Pieces' kinds in the model file.
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]*")


class Vocabulary(NamedTuple):
    """Pieces as ((id,), score), with () for what only begins a piece; the ids of single bytes; ids' texts."""

    pieces: dict[str, tuple]
    byte_ids: list[int]
    texts: dict[int, bytes]
    longest: int
    unknown: float


def _fields(message: bytes):
    """(number, value) of each field of a protocol-buffer message."""
    at = 0

    def varint():
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(tag & 7)
        size = varint() if size is None else size
        yield tag >> 3, message[at : at + size]
        at += size


def parse_model(content: bytes) -> Vocabulary:
    """The vocabulary in a SentencePiece model file, which must have a piece for every byte.

    An unknown character is spelt in bytes, each costing 10 more than the lowest score.
    """
    pieces, bytes_, texts = {}, [0] * 256, {}
    for index, message in enumerate(value for number, value in _fields(content) if number == 1):
        fields = dict(_fields(message))
        text, kind = fields[1].decode(), fields.get(3, _NORMAL)
        if kind in (_NORMAL, _USER_DEFINED):
            pieces[text] = ((index,), struct.unpack("<f", fields.get(2, b"\0\0\0\0"))[0])
            texts[index] = text.replace(SPACE, " ").encode()
        elif kind == _BYTE:
            bytes_[int(text[3:5], 16)] = index
            texts[index] = bytes([int(text[3:5], 16)])
    if not all(bytes_):
        raise ValueError("the model has no pieces for single bytes")
    lowest = min(score for _, score in pieces.values())
    begun = {piece[:n]: () for piece in pieces for n in range(1, len(piece))}
    return Vocabulary(begun | pieces, bytes_, texts, max(map(len, pieces)), lowest - 10)


class StreamingViterbi:
    """Segments a text that comes in parts into the pieces with the largest sum of scores.

    Of equal sums the one with the longer last piece wins. A character that no piece ends with
    here is spelt in bytes.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._text = ""  # from the last committed boundary on
        self._at = 0  # every piece that starts before here has been tried
        self._score, self._back, self._ids = [0.0], [0], [()]
        self.held = 0

    def _advance(self, stop: int) -> None:
        """Try all pieces that start before `stop`."""
        text, known, size = self._text, self._vocabulary.pieces, len(self._text)
        score, back, ids = self._score, self._back, self._ids
        for begin in range(self._at, stop):
            base = score[begin]
            for end in range(begin + 1, size + 1):
                piece = known.get(text[begin:end])
                if piece is None:
                    break
                if piece and base + piece[1] > score[end]:
                    score[end], back[end], ids[end] = base + piece[1], begin, piece[0]
            if not ids[begin + 1]:
                spelt = tuple(self._vocabulary.byte_ids[b] for b in text[begin].encode("utf-8", "surrogatepass"))
                score[begin + 1] = base + len(spelt) * self._vocabulary.unknown
                back[begin + 1], ids[begin + 1] = begin, spelt
        self._at = stop

    def _path(self, end: int) -> list[int]:
        found = []
        while end:
            found.append(self._ids[end])
            end = self._back[end]
        return [i for ids in reversed(found) for i in ids]

    def _commit(self) -> list[int]:
        """Ids up to the last boundary that every path still open passes through."""
        open_ = {p for p in range(self._at, len(self._score)) if p == self._at or self._ids[p]}
        while len(open_) > 1:
            last = max(open_)
            open_.remove(last)
            open_.add(self._back[last])
        boundary = open_.pop()
        ids = self._path(boundary)
        if boundary:
            base = self._score[boundary]
            self._text, self._at = self._text[boundary:], self._at - boundary
            self._score = [s - base for s in self._score[boundary:]]
            self._back = [max(0, b - boundary) for b in self._back[boundary:]]
            self._ids = [(), *self._ids[boundary + 1 :]]
        return ids

    def feed(self, part: str) -> list[int]:
        """The ids that are final once `part` has followed what came before."""
        longest, final = self._vocabulary.longest, []
        for at in range(0, len(part), 8 * longest):
            more = part[at : at + 8 * longest]
            self._text += more
            self._score += [-float("inf")] * len(more)
            self._back += [0] * len(more)
            self._ids += [()] * len(more)
            self.held = max(self.held, len(self._text))
            if len(self._text) > 4 * longest:
                self._advance(len(self._text) - longest)
                final += self._commit()
        return final

    def finish(self) -> list[int]:
        """The ids of the rest."""
        self._advance(len(self._text))
        return self._path(len(self._text))


class Segmenter:
    """Encodes and decodes whole texts, remembering words.

    Where no piece has a space sign after another character, all paths meet before
    each word, so words are segmented by themselves.
    """

    def __init__(self, content: bytes):
        self.vocabulary = parse_model(content)
        self._by_word = all(SPACE not in p.lstrip(SPACE) for p in self.vocabulary.pieces)
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _search(self, text: str) -> bytes:
        search = StreamingViterbi(self.vocabulary)
        ids = search.feed(text) + search.finish()
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers; spaces become signs, one is put in front."""
        if not text:
            return b""
        marked = SPACE + text.replace(" ", SPACE)
        if not self._by_word:
            return self._search(marked)
        if len(self._known) > _REMEMBERED:
            self._known, self._older = {}, self._known
        known, words = self._known, _WORDS.findall(marked)
        for word in words:
            if word not in known:
                known[word] = self._older.get(word) or self._search(word)
        return b"".join([known[w] for w in words])

    def decode(self, ids: bytes) -> str:
        """The text of ``encode``'s ids."""
        import numpy as np

        texts = self.vocabulary.texts
        content = b"".join([texts[i] for i in np.frombuffer(ids, "<u4").tolist()])
        return content[1:].replace(SPACE.encode(), b" ").decode("utf-8", "surrogatepass")


@lru_cache(maxsize=2)
def segmenter(content: bytes) -> Segmenter:
    """One segmenter for each worker process."""
    return Segmenter(content)


def segment_texts(documents: DataFrame, model: str) -> DataFrame:
    """Per document: doc_id, its ids, their number and checksum, and whether they decode to the text.

    A null text is an empty one and has no ids. A space sign (U+2581) in a text reads as a space, as
    the model cannot tell them apart. Repeated rows are segmented each; other columns are not used.
    """
    configure_text(documents.sparkSession)
    with open(model, "rb") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())

    def segment(batches):
        import numpy as np
        import pyarrow as pa

        own = segmenter(content.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = [own.encode(t) for t in texts]
            offsets = np.cumsum([0, *(len(i) // 4 for i in ids)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(
                        pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))
                    ),
                    pa.array(np.diff(offsets), pa.int64()),
                    pa.array([zlib.crc32(i) for i in ids], pa.int64()),
                    pa.array([own.decode(i) == t.replace(SPACE, " ") for i, t in zip(ids, texts)], pa.bool_()),
                ],
                ["doc_id", "ids", "n_tokens", "ids_crc32", "restored"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        segment, "doc_id long, ids array<int>, n_tokens long, ids_crc32 long, restored boolean"
    )


def segmented_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """The pieces of every document, with a check that they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segment_texts(read_table(spark, tables_root, "documents", ("doc_id", "text")), model)
