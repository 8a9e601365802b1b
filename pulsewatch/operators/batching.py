"""Pack readings into batch files the way ingest flushes them.

Ingest closes a file after ``bin_seconds`` of arrivals or ``max_records``
records, whichever comes first. Here every delivery gets its clock-aligned
arrival bin, its batch number within the bin and its line in that batch.

Numbering rows within a bin is a rank over the arrival order. A plain
``row_number`` partitioned by bin would put a hot bin into one task, so the
rank is computed the distributed way: range-partition on (bin, arrival, id),
sort within partitions, number rows inside each partition, then add the
counts of the same bin in earlier partitions (a table of at most
bins + partitions rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch import schema as S
from pulsewatch.functions.time import floor_time

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def assign_batches(
    df: DataFrame,
    arrival_col: str = "received_at",
    order_col: str = "delivery_id",
    bin_seconds: int = S.FLUSH_SECONDS,
    max_records: int = S.FLUSH_RECORDS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add bin_start, batch_no (0-based) and position (1-based line in the file).

    The input is checkpointed once after the range sort, so the per-partition
    numbering and the correction table come from the same materialized rows.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["bin_start", arrival_col, order_col]
    ordered = (
        df.withColumn("bin_start", floor_time(arrival_col, bin_seconds))
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    ordered = ordered.checkpoint(eager=True)
    ordered = ordered.withColumns(
        {
            "_part": F.shiftright("_row_id", _LOCAL_BITS),
            "_local": F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    earlier_parts = Window.partitionBy("bin_start").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    segments = (
        ordered.groupBy("_part", "bin_start")
        .agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier_parts), F.lit(0)))
        .select("_part", "bin_start", "_first", "_before")
    )
    # The offset table has at most (bins + partitions) rows; adaptive execution
    # broadcasts it when its measured size allows.
    segments = segments.checkpoint(eager=True)
    rank0 = F.col("_local") - F.col("_first") + F.col("_before")
    return (
        ordered.join(segments, ["_part", "bin_start"])
        .withColumns(
            {
                "batch_no": F.floor(rank0 / F.lit(max_records)).cast("int"),
                "position": (F.pmod(rank0, F.lit(max_records)) + F.lit(1)).cast("int"),
            }
        )
        .drop("_row_id", "_part", "_local", "_first", "_before")
    )
