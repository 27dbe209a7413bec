"""Run one streaming job as an application.

    spark-submit --py-files carlytics.zip carlytics/plans/run_stream.py \\
        make_model_summary /landing/listings /out/summary /checkpoints/summary --every "5 minutes"

The job name is a `stream_<name>` function of `carlytics.streaming`
(`clean_listings`, `make_model_summary`, `band_report`, `daily_counts`,
`current_listings`, `price_events`, `export_band_report`, `dealer_changes`,
`dealer_visits`, `silence_alerts`, `offers_after_sale`). Without `--every`
the query processes the files present and stops; with it the query keeps
running at that interval. `offers_after_sale` reads the output of `price_events`
and, from the folder that `--listings` names, the raw listings.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from carlytics.streaming import dealers, export_files, listings, price_events, silence, sold_offers, visits

MODULES = (listings, price_events, export_files, dealers, visits, silence, sold_offers)


def find_stream(name: str):
    for module in MODULES:
        job = getattr(module, f"stream_{name}", None)
        if callable(job):
            return job
    return None


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(description="Run one listing stream.")
    parser.add_argument("job", help="stream name, such as make_model_summary or price_events")
    parser.add_argument("source", help="folder where input files arrive")
    parser.add_argument("output", help="folder for the kept result")
    parser.add_argument("checkpoint", help="checkpoint folder of the query (progress and state)")
    parser.add_argument("--every", help="keep running, triggering at this interval (e.g. '1 minute')")
    parser.add_argument("--files-per-batch", type=int, default=100, help="files read per micro-batch")
    parser.add_argument("--listings", help="folder where raw listings arrive (offers_after_sale only)")
    args = parser.parse_args(argv)
    job = find_stream(args.job)
    if job is None:
        parser.error(f"unknown stream: {args.job}")
    spark = SparkSession.builder.appName(f"listings-stream-{args.job}").getOrCreate()
    options = {"files_per_batch": args.files_per_batch}
    if args.every:
        options["trigger"] = {"processingTime": args.every}
    if args.listings:
        options["listings_dir"] = args.listings
    listings.finish(job(spark, args.source, args.output, args.checkpoint, **options))
    return 0


if __name__ == "__main__":
    sys.exit(main())
