"""The previous row of the same key in a time order, without a task per key.

``lag`` over a window partitioned by key sends each key to one task, so a
device that sends a third of all readings would load one task with a third
of the data. Here rows are range-partitioned on (key, order), which splits a
hot key over several partitions; each partition finds previous rows in one
sorted pass, and the first row of a key in a partition takes the last row of
the nearest earlier partition when that row has the same key. The table of
partition tails has one row per partition, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType


def _previous_in_partition(key: str, carry: list[str], prev_names: list[str]):
    """mapInPandas function: previous row's `carry` values within the sorted partition."""

    def run(batches):
        last_key, last_values = None, None
        for frame in batches:
            if frame.empty:
                continue
            keys = frame[key]
            shifted = frame[carry].shift(1)
            same = keys.eq(keys.shift(1))
            if last_key is not None:
                same.iloc[0] = keys.iloc[0] == last_key
                for c in carry:
                    shifted.loc[shifted.index[0], c] = last_values[c]
            out = frame.copy()
            for c, p in zip(carry, prev_names):
                out[p] = shifted[c].where(same, None)
            out["_first"] = ~same
            if last_key is None:
                out.loc[out.index[0], "_first"] = True
            last_key = keys.iloc[-1]
            last_values = frame.iloc[-1][carry].to_dict()
            yield out

    return run


def with_previous(
    df: DataFrame,
    key: str,
    order: list[str],
    carry: list[str],
    prefix: str = "previous_",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``<prefix><col>`` for each `carry` column: its value in the previous row of the same key.

    Rows are ordered by `order` within `key` (NULL order values first); the
    first row of a key gets NULLs. `df` must not hold NULL keys.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    prev_names = [prefix + c for c in carry]
    ordered = (
        df.repartitionByRange(n, key, *order)
        .sortWithinPartitions(key, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    fields = {f.name: f for f in ordered.schema.fields}
    out_schema = StructType(
        list(ordered.schema.fields)
        + [StructField(p, fields[c].dataType, True) for c, p in zip(carry, prev_names)]
        + [StructField("_first", BooleanType(), True)]
    )
    local = ordered.mapInPandas(_previous_in_partition(key, carry, prev_names), out_schema)
    # Last row of every partition, and the last row of the nearest earlier partition.
    tail_value = F.struct(*[F.col(c) for c in [key, *carry]])
    tails = (
        ordered.groupBy("_part")
        .agg(F.max_by(tail_value, F.struct(key, *order)).alias("_tail"))
        .withColumn("_before", F.lag("_tail").over(Window.orderBy("_part")))
        .select("_part", "_before")
    )
    joined = local.join(F.broadcast(tails), "_part", "left")
    continues = F.col("_first") & (F.col(f"_before.{key}") == F.col(key))
    return joined.select(
        *[c for c in df.columns],
        *[F.when(continues, F.col(f"_before.{c}")).otherwise(F.col(p)).alias(p) for c, p in zip(carry, prev_names)],
    )
