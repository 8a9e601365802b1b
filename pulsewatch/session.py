"""Session settings every job relies on, and the shared folder for job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the results depend on.

    Device times are UTC and window bounds are printed as UTC text, so the
    session time zone is UTC. Adaptive execution stays on so joins against
    small per-batch tables become broadcasts only when their measured size
    allows, and skewed shuffle partitions are split. A JSON object that repeats a
    key is read with the last value everywhere.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def configure_small_files(spark: SparkSession) -> SparkSession:
    """Session settings for folders of very many small files, on top of ``configure``.

    Left alone, Spark lists the files of a micro-batch in a task each and reads about 30 in a task. Here
    every core gets a few tasks, whatever the number of files.
    """
    configure(spark)
    tasks = 4 * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks))
    spark.conf.set("spark.sql.files.openCostInBytes", str(64 * 1024))
    return spark


_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure_streaming(spark: SparkSession) -> SparkSession:
    """Session settings for the stateful streams, on top of ``configure``.

    Window state holds about (window + watermark) / slide rows per patient, so
    it is kept in RocksDB (off the JVM heap) unless the session already names a
    state store. A query keeps the store its checkpoint was started with.
    """
    configure(spark)
    if not spark.conf.get(_STATE_STORE_CONF, None):
        spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent on a local session (tests, a laptop), a fresh
    scratch folder is made and registered; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of an executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get(_CHECKPOINT_CONF, None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs on a cluster"
        )
    local = tempfile.mkdtemp(prefix="pulsewatch-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder for one run's output under the shared folder."""
    root = _strip_scheme(checkpoint_dir(spark))
    return os.path.join(root, "pulsewatch", f"{purpose}-{uuid.uuid4().hex}")
