"""Run one batch job by name and store its result.

    spark-submit --py-files carlytics.zip carlytics/plans/run_job.py \\
        make_model_summary /data/listings /data/out/make_model_summary

The job name is a function of `cleaning_jobs`, `report_jobs` or
`export_jobs` taking `(spark, data_dir)`. The result is written as Parquet
(or headed CSV with `--csv`, for jobs without array columns), replacing
earlier output.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from carlytics.plans import cleaning_jobs, export_jobs, report_jobs
from carlytics.sources.csv_files import write_csv
from carlytics.sources.parquet_files import write_parquet

MODULES = (cleaning_jobs, report_jobs, export_jobs)


def find_job(name: str):
    """The job function called `name`, or None."""
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    return None


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(description="Run one listing job and store its result.")
    parser.add_argument("job", help="job name, such as make_model_summary or city_year_band_report")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="folder for the result (replaced)")
    parser.add_argument("--csv", action="store_true", help="write headed CSV instead of Parquet")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job: {args.job}")
    spark = SparkSession.builder.appName(f"listings-{args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    (write_csv if args.csv else write_parquet)(result, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
