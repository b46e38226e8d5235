"""Command-line runner: ``python -m ledgerlens ANALYSIS --tables DIR --out DIR``.

Runs one analysis (any function of :mod:`ledgerlens.jobs`) over a folder of
``{table}.parquet`` exports and writes the result as Parquet. ``--list``
prints the available analyses.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerlens import jobs


def available() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("analysis", nargs="?", help="analysis to run")
    parser.add_argument("--tables", help="folder holding {table}.parquet exports")
    parser.add_argument("--out", help="folder to write the result to (Parquet)")
    parser.add_argument("--folder", help="state of a stream or registry, to go on from an earlier run")
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    parser.add_argument("--describe", action="store_true", help="list the analyses with what they compute")
    args = parser.parse_args(argv)
    if args.describe:
        for name in available():
            doc = (getattr(jobs, name).__doc__ or "").strip().split("\n")[0]
            print(f"{name}: {doc}")
        return 0
    if args.list or not args.analysis:
        print("\n".join(available()))
        return 0
    if args.analysis not in available():
        parser.error(f"unknown analysis {args.analysis!r}; see --list")
    if not args.tables or not args.out:
        parser.error("--tables and --out are required")
    job = getattr(jobs, args.analysis)
    if args.folder and "folder" not in inspect.signature(job).parameters:
        parser.error(f"{args.analysis} keeps no state, so it takes no --folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ledgerlens-{args.analysis}").getOrCreate()
    result = job(spark, args.tables, **({"folder": args.folder} if args.folder else {}))
    result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
