"""What the text operators share: session settings, stored intermediate tables, numbering."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import pulsewatch
from pulsewatch.session import configure, new_output_dir

#: ASCII letters to lower case, every other byte unchanged.
ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

#: Size of an Arrow batch: texts can be long, and a batch is held in memory as a whole.
BATCH_BYTES = "4m"


def configure_text(spark: SparkSession) -> SparkSession:
    """Session settings for jobs that hand whole texts to Python workers.

    Workers also look for this package where the session's own process found it, so that it
    need not be installed where that folder is shared.
    """
    configure(spark)
    environment, home = spark.sparkContext.environment, os.path.dirname(os.path.dirname(pulsewatch.__file__))
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if home not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, home])
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """`df` written once as Parquet into the shared folder and read back.

    Later steps read these files, so a lost executor repeats a scan, not the work
    before it, and values that depend on row placement are fixed.
    """
    path = new_output_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_within(df: DataFrame, group: str, order: list[str], index: str, rows: int) -> DataFrame:
    """Number the rows of each group from 0 without a gap, in a new column `index`.

    A group may hold any share of the rows, so it is dealt by hash into slices of
    about half a million rows at most, each numbered by itself and shifted by the
    sizes of the slices before it. `order` must tell rows apart except for rows that
    are equal in all of it, which are interchangeable. `rows` is the row count.
    """
    slices = max(1, -(-rows // 500_000))
    dealt = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    sizes = dealt.groupBy(group, "_slice").count()
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(
        F.col(group).alias("_group"),
        F.col("_slice").alias("_of"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"),
    )
    inside = Window.partitionBy(group, "_slice").orderBy(*order)
    return (
        dealt.withColumn("_row", F.row_number().over(inside).cast("long"))
        .join(shifts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_of")))
        .withColumn(index, F.col("_row") - 1 + F.col("_shift"))
        .drop("_slice", "_row", "_group", "_of", "_shift")
    )


#: A table of at most so many rows of a few numbers is small enough to be sent to all executors.
BROADCAST_ROWS = 2_000_000


def sent_if_small(df: DataFrame) -> DataFrame:
    """`df`, a stored table of a few numbers a row, marked for broadcast if it is proven small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
