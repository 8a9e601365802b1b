"""Find and cut passages that occur more than once anywhere in a collection, to the byte.

A passage is a string of a fixed number of bytes. Every string of that length has a fingerprint: the
smallest hash of the windows half as long in it. Equal strings have equal fingerprints, so only the
stretches of text with one fingerprint need comparing. Copies of a stretch are counted, not kept; the
different stretches of a fingerprint are put into one suffix array (see ``suffix_groups``), where equal
strings are neighbours.

Texts are read three times and never held together. A fingerprint that very many different
stretches share, as around a passage found in a large part of all documents, is resolved by counting
each single string of these stretches instead, so no suffix array grows with the collection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.common import configure_text, stored
from pulsewatch.sources.tables import read_table

PASSAGE_BYTES = 200
#: Different stretches of one fingerprint that go into a suffix array; more are resolved string by string.
STRETCHES_AT_ONCE = 1_000
#: Bytes sorted at a time, in as many suffix arrays as there are fingerprints.
_BYTES_AT_ONCE = 1_500_000
#: Strings of a text looked at together.
_CHUNK = 1 << 15
_FACTOR = 0x9E3779B97F4A7C15


def _mixed(values):
    import numpy as np

    values = values ^ values >> np.uint64(32)
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(29)


class Fingerprints:
    """Cuts texts into stretches of one fingerprint."""

    def __init__(self, length: int):
        import numpy as np

        self.length, self.window = length, max(1, length // 2)
        size = _CHUNK + length + 1
        self.bytes = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
        factors = np.array([[_FACTOR], [pow(_FACTOR, -1, 1 << 64)]], np.uint64).repeat(size, 1)
        factors[:, 0] = 1
        self.powers, self.inverses = np.multiply.accumulate(factors, axis=1)

    def _least(self, hashes, width: int):
        """The smallest of each `width` neighbours."""
        import numpy as np

        padded = np.full(-(-len(hashes) // width) * width, 2**64 - 1, np.uint64)
        padded[: len(hashes)] = hashes
        blocks = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(hashes) - width + 1
        return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])

    def _periodic(self, windows, width: int, start, stop):
        """Whether a string may start twice in a stretch, which has at most `width` strings.

        The windows of such a string come again less than `width` bytes later. One in `width` of them is
        looked for, so no string is missed.
        """
        import numpy as np

        padded = np.zeros(-(-len(windows) // width) * width, np.uint64)
        padded[: len(windows)] = windows
        blocks = padded.reshape(-1, width)
        again = np.nonzero((blocks[:, 1:] == blocks[:, :1]).any(1))[0] * width
        return np.searchsorted(again, start) < np.searchsorted(again, stop + width - 1)

    def stretches(self, text: bytes):
        """(fingerprint, hash, start, strings, periodic) of each stretch; `strings` begin in it, one at each byte.

        Where a string may start twice within a stretch, it is `periodic`.
        """
        import numpy as np

        found = []
        for begin in range(0, len(text) - self.length + 1, _CHUNK):
            part = np.frombuffer(text, np.uint8)[begin : begin + _CHUNK + self.length - 1]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(self.bytes[part] * self.powers[: len(part)], out=sums[1:])
            windows = _mixed((sums[self.window :] - sums[: -self.window]) * self.inverses[: len(part) - self.window + 1])
            width = self.length - self.window + 1
            least = self._least(windows, width)
            edges = np.concatenate([[0], np.nonzero(least[1:] != least[:-1])[0] + 1, [len(least)]])
            if np.diff(edges).max() > width:  # the same few bytes over and over
                edges = np.concatenate([*(np.arange(a, b, width) for a, b in zip(edges, edges[1:])), edges[-1:]])
            start, strings = edges[:-1], np.diff(edges)
            content = (sums[edges[1:] + self.length - 1] - sums[start]) * self.inverses[start]
            periodic = self._periodic(windows, width, start, edges[1:])
            found.append((least[start], _mixed(content + strings.astype(np.uint64)), start + begin, strings, periodic))
        return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.uint64)] * 5


def _stretch_rows(length: int):
    def rows(batches):
        import numpy as np
        import pyarrow as pa

        fingerprints = Fingerprints(length)
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = [fingerprints.stretches(t or b"") for t in texts]
            counts = [len(f[0]) for f in found]
            key, content, start, strings, periodic = (np.concatenate(c) for c in zip(*found))
            of = pa.array(np.repeat(np.arange(len(batch)), counts))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(of),
                    batch.column("text_mark").take(of),
                    pa.array(key.view(np.int64)),
                    pa.array(content.view(np.int64)),
                    pa.array(start.astype(np.int32)),
                    pa.array(strings.astype(np.int32)),
                    pa.array(periodic.astype(bool)),
                ],
                ["doc_id", "text_mark", "fingerprint", "content", "start", "strings", "periodic"],
            )

    return rows


def _stretch_bytes(length: int):
    """The bytes of the stretches that a document is asked for."""

    def rows(batches):
        import pyarrow as pa

        for batch in batches:
            found = [
                (s["fingerprint"], s["content"], text[s["start"] : s["start"] + s["strings"] + length - 1])
                for text, asked in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("asked").to_pylist())
                for s in asked
            ]
            arrays = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.binary()))]
            if arrays:
                yield pa.RecordBatch.from_arrays(arrays, ["fingerprint", "content", "bytes"])

    return rows


def repeated_strings(groups: list[list[bytes]], length: int):
    """For each stretch, group after group, which of its strings also starts elsewhere in its group."""
    import numpy as np

    from pulsewatch.llm.suffix_groups import suffix_orders

    sizes = np.array([sum(map(len, g)) + len(g) for g in groups])
    ranked = np.argsort(-sizes, kind="stable")
    text = np.frombuffer(b"".join(s + b"\0" for g in ranked for s in groups[g]), np.uint8)
    lengths = np.array([len(s) + 1 for g in ranked for s in groups[g]])
    ends = np.cumsum(lengths) - 1
    symbols = text.astype(np.int64) + 2
    symbols[ends] = 1  # between the stretches of a group
    symbols[np.cumsum(sizes[ranked]) - 1] = 0
    whole = np.arange(len(text)) + length <= np.repeat(ends, lengths)
    order = suffix_orders(symbols, sizes[ranked])
    order = order[whole[order]]
    strings, repeated = np.lib.stride_tricks.sliding_window_view(text, length), np.zeros(len(text), bool)
    group = np.repeat(np.arange(len(ranked)), sizes[ranked])
    for at in range(0, len(order) - 1, 1 << 16):
        a, b = order[at : at + (1 << 16)], order[at + 1 : at + 1 + (1 << 16)]
        a = a[: len(b)]
        same = (group[a] == group[b]) & (strings[a] == strings[b]).all(1)
        repeated[a[same]] = repeated[b[same]] = True
    flags = np.split(repeated, ends[:-1] + 1)
    flags = iter([f[: max(0, len(f) - length)] for f in flags])
    by_group = {g: [next(flags) for _ in groups[g]] for g in ranked.tolist()}
    return [f for g in range(len(groups)) for f in by_group[g]]


def _sorted_groups(length: int):
    """Covered ranges of stretches, which come in the order of their fingerprints."""

    def compare(fingerprints, contents, stretches):
        import numpy as np
        import pyarrow as pa

        cuts = [i for i in range(1, len(fingerprints)) if fingerprints[i] != fingerprints[i - 1]]
        groups = [stretches[a:b] for a, b in zip([0, *cuts], [*cuts, len(stretches)])]
        found = []
        for key, content, flags in zip(fingerprints, contents, repeated_strings(groups, length)):
            edges = np.nonzero(np.diff(np.concatenate([[False], flags, [False]])))[0].reshape(-1, 2)
            found += [(key, content, first, last + length - 1) for first, last in edges.tolist()]
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        columns = zip(*found) if found else [[]] * 4
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        return pa.RecordBatch.from_arrays(arrays, ["fingerprint", "content", "first", "last"])

    def rows(batches):
        held, size = ([], [], []), 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("fingerprint", "content", "bytes"))):
                if size > _BYTES_AT_ONCE and row[0] != held[0][-1]:
                    yield compare(*held)
                    held, size = ([], [], []), 0
                for column, value in zip(held, row):
                    column.append(value)
                size += len(row[2])
        if size:
            yield compare(*held)

    return rows


def _single_strings(length: int):
    """Every string of a stretch by a 128-bit hash."""

    def rows(batches):
        import pyarrow as pa
        from xxhash import xxh3_128_digest

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("fingerprint", "content", "bytes"))
            found = [
                (key, content, at, xxh3_128_digest(stretch[at : at + length]))
                for key, content, stretch in zip(*columns)
                for at in range(len(stretch) - length + 1)
            ]
            if found:
                arrays = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(arrays, ["fingerprint", "content", "first", "string"])

    return rows


def _merged(ranges: str) -> Column:
    """A stretch's few ranges (first, last) in order, with those that touch made one."""

    def add(done: Column, own: Column) -> Column:
        before = F.try_element_at(done, F.lit(-1))
        longer = F.struct(before["first"].alias("first"), F.greatest(before["last"], own["last"]).alias("last"))
        touches = F.coalesce(before["last"] >= own["first"], F.lit(False))
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(own))
        )

    return F.aggregate(F.array_sort(ranges), F.slice(ranges, 1, 0), add)


def _covered_stretches(texts: DataFrame, repeated: DataFrame, length: int) -> DataFrame:
    """(fingerprint, content, ranges): the bytes covered in each of a fingerprint's different stretches."""
    stretches = stored(
        repeated.groupBy("fingerprint", "content").agg(
            F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_mark", "start", "strings")).alias("at")
        ),
        "stretches",
    )
    asked = stretches.groupBy(F.col("at.doc_id").alias("_id"), F.col("at.text_mark").alias("_mark")).agg(
        F.collect_list(F.struct("fingerprint", "content", "at.start", "at.strings")).alias("asked")
    )
    found = texts.join(asked, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_mark") == F.col("_mark")))
    contents = stored(
        found.select("text", "asked").mapInArrow(_stretch_bytes(length), "fingerprint long, content long, bytes binary"),
        "stretch-bytes",
    )
    crowded = contents.groupBy("fingerprint").count().where(F.col("count") > STRETCHES_AT_ONCE).select("fingerprint")
    ranges = "fingerprint long, content long, first int, last int"
    compared = (
        contents.join(crowded, "fingerprint", "left_anti")
        .repartition("fingerprint")
        .sortWithinPartitions("fingerprint")
        .mapInArrow(_sorted_groups(length), ranges)
    )
    strings = contents.join(crowded, "fingerprint", "left_semi").mapInArrow(
        _single_strings(length), "fingerprint long, content long, first int, string binary"
    )
    often = strings.groupBy("string").count().where("count > 1").select("string")
    counted = strings.join(often, "string").withColumn("last", F.col("first") + length)
    copied = stretches.where("copies > 1").select(
        "fingerprint", "content", F.lit(0).alias("first"), (F.col("at.strings") + length - 1).alias("last")
    )
    ranges = compared.union(counted.select(compared.columns)).union(copied)
    of_stretch = ranges.groupBy("fingerprint", "content").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    return of_stretch.withColumn("ranges", _merged("ranges"))


def repeated_spans(texts: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """(doc_id, text_mark, spans) of the texts with strings of `length` bytes that start anywhere else too.

    `texts` has doc_id, text and text_mark, which tells texts with one doc_id apart. The spans are
    (first, last) byte offsets, `last` exclusive; they may overlap and are in no order.
    """
    stretches = stored(
        texts.mapInArrow(
            _stretch_rows(length),
            "doc_id long, text_mark long, fingerprint long, content long, start int, strings int, periodic boolean",
        ),
        "fingerprints",
    )
    shared = (
        stretches.groupBy("fingerprint")
        .agg(
            F.count("*").alias("n"),
            (F.min("content") != F.max("content")).alias("differ"),
            F.max("periodic").alias("periodic"),
        )
        .where("n > 1 or periodic")
        .select("fingerprint", F.expr("differ or n = 1 AS compare"))
    )
    repeated = stored(stretches.drop("periodic").join(shared, "fingerprint"), "shared-fingerprints")
    alike = repeated.where("not compare").select(
        "doc_id", "text_mark", F.col("start").alias("first"), (F.col("start") + F.col("strings") + length - 1).alias("last")
    )
    compared = repeated.where("compare").drop("compare")
    covered = (
        compared.join(_covered_stretches(texts, compared, length), ["fingerprint", "content"])
        .select("doc_id", "text_mark", "start", F.inline("ranges"))
        .select("doc_id", "text_mark", F.expr("start + first AS first"), F.expr("start + last AS last"))
    )
    return alike.union(covered).groupBy("doc_id", "text_mark").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def _cut(batches):
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        kept, runs, sizes = [], [], []
        for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
            text, merged = text or b"", []
            for first, last in sorted((s["first"], s["last"]) for s in spans or ()):
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(last, merged[-1][1])
                else:
                    merged.append([first, last])
            edges = np.array([0, *(e for run in merged for e in run), len(text)]).reshape(-1, 2)
            kept.append(b"".join(text[a:b] for a, b in edges))
            runs.append([{"first": a, "last": b} for a, b in merged])
            sizes.append(len(text))
        spans = pa.array(runs, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), spans, pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"],
        )


def cut_repeats(documents: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Per document: doc_id, n_bytes, the `removed` byte ranges and the `kept` bytes.

    A byte goes if a string of `length` bytes over it also starts elsewhere, in the same text or
    another, all copies alike; matches never reach over the end of a text. Repeated rows are copies
    of each other. Null texts are empty. Columns other than doc_id and text are not used. The kept
    bytes need not be valid UTF-8, as a cut can fall inside a character.
    """
    configure_text(documents.sparkSession)
    texts = documents.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_mark"))
    spans = stored(repeated_spans(texts, length), "repeated-spans").toDF("_id", "_mark", "spans")
    marked = texts.join(
        spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_mark") == F.col("_mark")), "left"
    )
    return marked.select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, removed array<struct<first: int, last: int>>, kept binary"
    )


def documents_without_repeats(spark: SparkSession, tables_root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once."""
    cut = cut_repeats(read_table(spark, tables_root, "documents", ("doc_id", "text")))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
