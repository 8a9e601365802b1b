"""Split a table into shards of nearly equal bytes by sampled splitters.

Rows are ordered by a hash of their text, so equal texts lie side by side and
usually share a shard. A size-weighted sample of that order gives the splitters of
many narrow ranges; a range that turns out overfull is split again from a
denser sample of its own rows; the ranges then go, largest first, to the emptiest shard.
All of it is DataFrame functions over rows without their text.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.common import configure_text, number_within, stored
from pulsewatch.sources.tables import read_table

_POINT = "struct<key:bigint,row:bigint>"

#: Ranges a shard is made of, sampled rows a range, and how full a range may get.
RANGES_PER_SHARD = 128
SAMPLED_PER_RANGE = 16
OVERFULL = 2.0
_MAX_PASSES = 8


def _literal(values: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), kind)


def range_of(point: Column, splitters: list[tuple[int, int]]) -> Column:
    """How many of the ascending `splitters` are at or below `point`.

    The splitters stand in rows of about the square root of their number, so a lookup
    compares one splitter a row and then one row's splitters.
    """
    if not splitters:
        return F.lit(0)
    width = max(1, int(len(splitters) ** 0.5))
    points = [{"key": key, "row": row} for key, row in splitters]
    rows = [points[i : i + width] for i in range(0, len(points), width)]
    heads = _literal([r[0] for r in rows], f"array<{_POINT}>")
    table = _literal(rows, f"array<array<{_POINT}>>")
    row = F.size(F.filter(heads, lambda s: s <= point))
    within = F.size(F.filter(F.element_at(table, F.greatest(row, F.lit(1))), lambda s: s <= point))
    return F.when(row == 0, 0).otherwise((row - 1) * width + within)


def _sampled_splitters(rows: DataFrame, bytes_per_range: float, seed: int) -> list[tuple[int, int]]:
    """A point for every SAMPLED_PER_RANGE draws of a sample that takes rows in proportion to their size.

    A row larger than a draw's share counts as several. The number drawn follows the
    number of ranges, not the number of rows.
    """
    draws = F.col("size") * SAMPLED_PER_RANGE / F.lit(bytes_per_range)
    chance = F.pmod(F.xxhash64("key", "row", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(chance < draws).select("key", "row", F.greatest(draws, F.lit(1.0)).alias("draws"))
    splitters, drawn = [], 0.0
    for r in sample.orderBy("key", "row").collect():
        if drawn >= SAMPLED_PER_RANGE:
            splitters.append((r["key"], r["row"]))
            drawn = 0.0
        drawn += r["draws"]
    return splitters


def shard_by_size(rows: DataFrame, shards: int) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (gapless from 0 in its shard).

    `rows` needs the columns `key` (long, the order), `row` (long, unique) and `size`
    (long, over 0), and must be a stored table, as it is read several times. Shards
    differ by less than a range, or than the largest row where a row is larger. An empty table gives an empty table.
    """
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    full = max(1.0, total / (shards * RANGES_PER_SHARD))
    point = F.struct("key", "row")
    splitters = _sampled_splitters(rows, full, 0)
    for seed in range(1, _MAX_PASSES):
        ranges = (
            rows.groupBy(range_of(point, splitters).alias("range"))
            .agg(F.sum("size").alias("bytes"), F.max("size").alias("largest"))
            .collect()
        )
        overfull = [r["range"] for r in ranges if r["bytes"] - r["largest"] > OVERFULL * full]
        if not overfull or seed == _MAX_PASSES - 1:
            break
        inside = rows.where(range_of(point, splitters).isin(overfull))
        splitters = sorted({*splitters, *_sampled_splitters(inside, full / 2**seed, seed)})
    shard_of = [0] * (len(splitters) + 1)
    held = [(0, k) for k in range(shards)]
    for r in sorted(ranges, key=lambda r: (-r["bytes"], r["range"])):
        size, shard = heapq.heappop(held)
        shard_of[r["range"]] = shard
        heapq.heappush(held, (size + r["bytes"], shard))
    shard = F.element_at(_literal(shard_of, "array<int>"), range_of(point, splitters) + 1)
    return number_within(rows.withColumn("shard", shard), "shard", ["key", "row"], "slot", count)


def document_shards(spark: SparkSession, tables_root: str, shards: int = 16) -> DataFrame:
    """Every document's shard and place, so that the shards hold nearly equal bytes.

    A text counts its UTF-8 bytes plus 1, a null text 1. Repeated rows and repeated
    ids are rows of their own; other columns of the table are not read.
    """
    configure_text(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        read_table(spark, tables_root, "documents", ("doc_id", "text")).select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard-rows",
    )
    return shard_by_size(rows, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
