"""Command line: run one report over a table folder.

    python -m doccorpus REPORT FOLDER [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the report is written
as Parquet to PATH (replacing what is there). ``python -m doccorpus --list``
names the reports.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _reports() -> dict:
    from doccorpus.plans import reports

    return {
        name: fn
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == reports.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m doccorpus", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--master", help="Spark master when not submitted with spark-submit (default local[*])")
    args = parser.parse_args(argv)
    available = _reports()
    if args.list or not args.report:
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.report not in available or not args.folder:
        parser.error(f"unknown report {args.report!r} or missing folder; see --list")
    from pyspark import SparkConf
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"doccorpus-{args.report}")
    if args.master or not SparkConf().contains("spark.master"):
        builder = builder.master(args.master or "local[*]")
    spark = builder.getOrCreate()
    df = available[args.report](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
