"""Run one named job from the command line.

    python -m strata --list
    python -m strata delivery_banks /data/extracts --out /data/out/delivery_banks
    spark-submit strata/__main__.py delivery_banks /data/extracts --out /data/out/delivery_banks

Without ``--out`` the first rows are printed. The session comes from the
environment (``spark-submit`` settings or a local default); no master is
chosen here.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from strata import jobs


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="strata", description="Run a strata job over the extract tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet for each extract")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return
    if args.job not in table or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root")
    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()
    df = table[args.job](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
