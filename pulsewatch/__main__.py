"""Run one job from the command line and store its result as Parquet.

    python -m pulsewatch window_profile --tables /data/tables --out /data/out/window_profile
    python -m pulsewatch --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pulsewatch.plans import ingestion, monitoring, storage, streams


def jobs() -> dict:
    """Every job of the form (spark, tables_root) -> DataFrame, by name."""
    found = {}
    for module in (monitoring, ingestion, storage, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pulsewatch", description="Run a pulsewatch job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder with the Parquet tables")
    parser.add_argument("--out", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry or not args.tables or not args.out:
        parser.error("give a known job, --tables and --out")
    spark = SparkSession.builder.appName(f"pulsewatch-{args.job}").getOrCreate()
    registry[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
