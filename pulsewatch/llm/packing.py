"""Pack tokenized documents into training sequences with as little slack as possible.

Only the number of pieces of each length matters for a plan, and there are no more
lengths than a sequence has tokens. So the plan is made from that small histogram:
starting from the longest length left, a bitset of reachable sums finds the fullest
combination of the lengths left, and it is taken as often as their counts allow. Spark then numbers the
pieces of each length and places each one where the plan has that number.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.common import configure_text, number_within, stored
from pulsewatch.llm.tokens import encoder, read_vocabulary, tokenizer_path
from pulsewatch.sources.tables import read_table

SEQUENCE_TOKENS = 2048
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Of the available lengths, a combination with the largest sum that is at most `room`."""
    sums, steps, goal = 1, [], 1 << room
    within = (goal << 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not sums & goal:
            take = min(take, left)
            steps.append((sums, length, take))
            sums |= (sums << length * take) & within
            left, take = left - take, 2 * take
        if sums & goal:
            break
    at, chosen = sums.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + take
            at -= length * take
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """How to pack pieces of these lengths: (times, {length: pieces}) one after another.

    Lengths must be from 1 to `capacity`.
    """
    counts, plan = {n: c for n, c in histogram.items() if c}, []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest({n: c for n, c in counts.items() if c}, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[n] // c for n, c in chosen.items())
        plan.append((times, chosen))
        for n, c in chosen.items():
            counts[n] -= times * c
            if not counts[n]:
                del counts[n]
    return plan


def _placements(plan: list[tuple[int, dict[int, int]]]):
    """The plan as arrays sorted by (length, first number): length, first, pieces, sequence, offset."""
    import numpy as np

    rows, used, sequence = [], {}, 0
    for times, chosen in plan:
        offset = 0
        for length, pieces in sorted(chosen.items(), reverse=True):
            rows.append((length, used.get(length, 0), pieces, sequence, offset))
            used[length] = used.get(length, 0) + times * pieces
            offset += length * pieces
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int, unique: list[str]) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` of 1 to `capacity`.

    `pieces` must be a stored table and `unique` the columns that tell its rows apart.
    The offsets of a sequence are gapless from 0. What travels over the driver is a count
    for each length, whatever the number of pieces.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    numbered = number_within(pieces, "length", unique, "_number", sum(histogram.values()))
    places = pieces.sparkSession.sparkContext.broadcast(_placements(plan_sequences(histogram, capacity)))

    def place(frames):
        import numpy as np

        plan = places.value
        order = plan[:, 0] << 48 | plan[:, 1]
        for frame in frames:
            length, number = frame["length"].to_numpy(), frame.pop("_number").to_numpy()
            row = plan[np.searchsorted(order, length << 48 | number, "right") - 1]
            number = number - row[:, 1]
            yield frame.assign(
                sequence_id=row[:, 3] + number // row[:, 2], offset=row[:, 4] + number % row[:, 2] * length
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.select(*pieces.columns, "_number").mapInPandas(place, f"{fields}, sequence_id long, offset long")


def cut(ids: bytes, capacity: int) -> list[tuple[int, int, int]]:
    """(start, length, crc32) of the pieces of a document's ids: all full but for the first one."""
    total = len(ids) // 4
    starts = [0, *range(total % capacity or capacity, total, capacity)]
    return [(a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for a, b in zip(starts, [*starts[1:], total])]


def _cutter(vocabulary, end_id: int, capacity: int):
    def pieces(batches):
        import pyarrow as pa

        encode, end = encoder(vocabulary.value).encode, end_id.to_bytes(4, "little")
        for batch in batches:
            ids = encode([t or "" for t in batch.column("text").to_pylist()])
            rows = [
                (doc_id, k, *piece)
                for doc_id, tokens in zip(batch.column("doc_id").to_pylist(), ids)
                for k, piece in enumerate(cut(tokens + end, capacity))
            ]
            columns = zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows))
            kinds = {"piece": pa.int32()}
            yield pa.RecordBatch.from_pydict({c: pa.array(v, kinds.get(c, pa.int64())) for c, v in columns})

    return pieces


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Tokenize `text` (null: empty), end each document with `end_id`, and pack them.

    Documents longer than a sequence are cut into full sequences, the first piece
    being what is left. Repeated rows and ids are documents of their own; other columns are
    not used. An empty table gives an empty table.
    """
    spark = configure_text(documents.sparkSession)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(tokenizer))
    pieces = documents.select("doc_id", "text").mapInArrow(_cutter(vocabulary, end_id, capacity), _PIECE)
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    return pack_pieces(pieces, capacity, ["row"]).drop("row")


def packed_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, tables_root, "documents", ("doc_id", "text")), tokenizer_path())
