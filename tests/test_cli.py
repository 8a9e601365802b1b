"""The command-line runner lists every job and writes a job's result as Parquet."""

from __future__ import annotations

import os

from pulsewatch import __main__ as cli


def test_a_job_writes_its_result(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "summary")
    cli.main(["patient_summary", "--tables", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
