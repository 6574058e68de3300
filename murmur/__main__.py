"""Run a job from the command line.

    python -m murmur --list
    python -m murmur feed_quality_report /data/landed
    python -m murmur newest_posts_per_community /data/landed --out /data/reports/newest

A job reads the landed tables under the given folder. Without ``--out`` the first
rows are shown; with it the whole result is written as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from murmur.plans import feed_jobs, market_jobs, ops_jobs, post_jobs

JOB_MODULES = (feed_jobs, post_jobs, market_jobs, ops_jobs)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the form ``job(spark, tables_dir, ...)``."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m murmur", description="Run a murmur job over landed tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the landed Parquet tables")
    parser.add_argument("--out", help="write the whole result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in registry.items():
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if fn.__doc__ else ""
            print(f"{name:32} {summary}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.tables_dir:
        parser.error("tables_dir is required")
    spark = SparkSession.builder.appName(f"murmur {args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
