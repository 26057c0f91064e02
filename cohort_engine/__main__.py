"""Run one job over a folder of tables: ``python -m cohort_engine JOB FOLDER``.

The result is shown, or written as parquet with ``--output``. ``--list``
prints the job names. Spark settings come from the usual places
(``spark-submit``, ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from cohort_engine.plans.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohort_engine", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder of <table>.parquet tables")
    parser.add_argument("--output", help="write the result as parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list:
        for name in sorted(catalog):
            doc = (catalog[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog or not args.folder:
        parser.error("give a job name (see --list) and a folder of tables")
    builder = SparkSession.builder.appName(f"cohort_engine {args.job}")
    if SparkConf().get("spark.ui.enabled") is None:
        # A batch run needs no web UI; set spark.ui.enabled to have one.
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = catalog[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
