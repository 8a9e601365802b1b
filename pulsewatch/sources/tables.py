"""Parquet tables under one root folder, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    columns: tuple[str, ...] | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Read table `name` under `root`, keeping only `columns` so the scan prunes the rest.

    With `schema`, the table is read with that explicit schema instead of the
    one stored in its files.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
