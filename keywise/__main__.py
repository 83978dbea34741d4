"""Run a job from the command line.

    python -m keywise --list
    python -m keywise JOB TABLES_DIR [--rows N] [--output FOLDER]

``TABLES_DIR`` holds the input tables as ``<table>.parquet``.  The job's rows
are printed (``--rows``, default 20), or written as Parquet to ``--output``,
which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from keywise.plans import activity, encounters, exam_history, exams, laptops, messages, metrics, movies, search, upkeep, upsert

MODULES = [exams, exam_history, upsert, laptops, metrics, messages, search, movies, encounters, activity, upkeep]


def jobs() -> dict[str, Callable]:
    """Every job taking ``(spark, tables_dir)``, by function name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and not name.startswith("_"):
                if name not in ("feed", "readings", "catalogue"):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m keywise", description="Run a keywise job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and stop")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--output")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            summary = " ".join((inspect.getdoc(fn) or "").split("\n\n")[0].split())
            print(f"{name:36s} {summary}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error("give a job from --list and the folder holding the tables")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"keywise {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
