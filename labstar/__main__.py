"""Run one job from the command line: ``python -m labstar QUERY TABLE_FOLDER [--rows N] [--out PATH]``.

Without ``--out`` the first rows are printed; with it the whole result is
written as Parquet to PATH (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from labstar import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "base"]
    }


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m labstar", description="Run one labstar job over a folder of tables.")
    parser.add_argument("query", choices=sorted(registry))
    parser.add_argument("base", help="folder holding {table}.parquet for each input table")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the whole result as Parquet to this new path")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"labstar-{args.query}").getOrCreate()
    result = registry[args.query](spark, args.base)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
