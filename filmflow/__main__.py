"""Run one report from the command line.

    python -m filmflow <report> <base_dir> [--out PATH] [--show N]

``base_dir`` holds the service's Parquet tables.  With ``--out`` the result is
written there as Parquet (the folder must not exist); otherwise the first
``N`` rows are printed.  ``--list`` prints the available reports.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from filmflow import jobs


def reports() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    available = reports()
    parser = argparse.ArgumentParser(prog="python -m filmflow", description="Run one filmflow report.")
    parser.add_argument("report", nargs="?", choices=sorted(available))
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(sorted(available)))
        return
    if not args.base_dir:
        parser.error("base_dir is required")
    spark = SparkSession.builder.appName(f"filmflow-{args.report}").getOrCreate()
    result = available[args.report](spark, args.base_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
