"""Folders of stored history in Parquet, where every row still has the time its file was committed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from pulsewatch import schema as S
from pulsewatch.sources.lines import lines_to_readings

_FILE = [StructField("file_name", StringType()), StructField("committed_at", TimestampType())]

#: Readings, as the six-field schema reads them.
READINGS = StructType([*_FILE, *S.READING_SCHEMA.fields])
#: Lines of batch files, as they were written.
LINES = StructType([*_FILE, StructField("line_no", IntegerType()), StructField("line", StringType())])


def stream_archived_readings(spark: SparkSession, path: str) -> DataFrame:
    """Readings of an archive folder; each of its files is read once."""
    return spark.readStream.schema(READINGS).parquet(path)


def stream_archived_lines(spark: SparkSession, path: str) -> DataFrame:
    """Readings of an archive folder that holds the lines of batch files."""
    return lines_to_readings(spark.readStream.schema(LINES).parquet(path), keep=("committed_at",))
