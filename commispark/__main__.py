"""Run one job over a table folder and save its result.

    python -m commispark JOB TABLE_ROOT OUTPUT [--format parquet|csv] [--conf KEY=VALUE ...]

``TABLE_ROOT`` holds the ``<table>.parquet`` inputs; the result is written
to ``OUTPUT`` (which must not exist yet). ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from commispark.plans.catalog import JOBS
from commispark.session import build_session


def run(spark: SparkSession, job: str, root: str, output: str, fmt: str = "parquet") -> None:
    """Run ``job`` over ``root`` and write its result to ``output``."""
    if job not in JOBS:
        raise SystemExit(f"unknown job {job!r}; use --list to see the jobs")
    writer = JOBS[job](spark, root).write.mode("errorifexists")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m commispark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return
    if not (args.job and args.root and args.output):
        parser.error("JOB, TABLE_ROOT and OUTPUT are required")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(conf=conf)
    try:
        run(spark, args.job, args.root, args.output, args.format)
    finally:
        spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
