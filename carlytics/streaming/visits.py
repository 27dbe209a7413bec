"""The crawler's visits to dealers, kept while scrapes arrive in any order.

A visit ends when nothing of the dealer is scraped for more than 24 hours. Scrapes of one
calendar day are never further apart, so a day's first and last scrape are all that is
needed to tell visits apart. Each micro-batch stores them by dealer, day and listing, and
visits are derived when they are read. So a late scrape can close the gap between two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carlytics.streaming.batches import read_batches, store_batches
from carlytics.streaming.listings import read_listing_stream

DAY = ("dealer_id", "day")


def _daily_scrapes(raw: DataFrame) -> DataFrame:
    return raw.groupBy("dealer_id", F.to_date("scraped_at").alias("day"), "listing_id").agg(
        F.count("*").alias("scrapes"), F.min("scraped_at").alias("first"), F.max("scraped_at").alias("last")
    )


def stream_dealer_visits(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int = 100,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Store what `read_dealer_visits` needs of the arriving scrapes of dealers."""
    raw = read_listing_stream(spark, source_dir, files_per_batch).select("dealer_id", "listing_id", "scraped_at")
    return store_batches(raw.where("dealer_id is not null"), output_dir, checkpoint_dir, trigger, reduce=_daily_scrapes)


def dealer_visits(daily: DataFrame) -> DataFrame:
    """Visits from the first and last scrape and their number per dealer, day and listing."""
    in_time = Window.partitionBy("dealer_id").orderBy("day")
    days = daily.groupBy(*DAY).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("scrapes").alias("scrapes")
    )
    gap = F.col("first") - F.lag("last").over(in_time)
    begins = F.when(gap <= F.expr("interval '24' hour"), 0).otherwise(1)
    days = days.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(in_time))
    visits = days.groupBy("dealer_id", "visit").agg(
        F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("scrapes").alias("scrapes")
    )
    seen = daily.select(*DAY, "listing_id").join(days.select(*DAY, "visit"), [*DAY])
    listings = seen.groupBy("dealer_id", "visit").agg(F.count_distinct("listing_id").alias("listings"))
    return visits.join(listings, ["dealer_id", "visit"]).drop("visit")


def read_dealer_visits(spark: SparkSession, output_dir: str) -> DataFrame:
    """The visits as of the last micro-batch of `stream_dealer_visits`."""
    return dealer_visits(read_batches(spark, output_dir))
