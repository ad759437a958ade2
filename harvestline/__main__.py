"""Command line: run one job over a folder of input tables and write its result.

    spark-submit --py-files harvestline.zip -m harvestline region_month_mart \\
        /data/food_prices /warehouse/region_month_mart

    python -m harvestline --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from harvestline.plans import jobs

_INPUTS = {"prices", "weather_responses", "cpi_responses", "price_feed_lines"}


def available_jobs() -> dict:
    """Every public ``(spark, data_dir, ...)`` job in ``harvestline.plans.jobs``."""
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _INPUTS
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="harvestline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode (default errorifexists)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.list:
        for name in sorted(found):
            doc = (inspect.getdoc(found[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.data_dir and args.output) or args.job not in found:
        parser.print_usage(sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"harvestline {args.job}").getOrCreate()
    found[args.job](spark, args.data_dir).write.format(args.format).mode(args.mode).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
