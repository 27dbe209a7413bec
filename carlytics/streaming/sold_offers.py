"""Cars that are still, or again, on offer after their sale, found while both feeds stream in.

The events come from the table of `stream_price_events`, which holds each one once, the
scrapes from the folder where listings arrive. Spark keeps rows of either side until no
match can come any more, and then forgets them. How far a side has come is told by the
times of its rows, or by their arrival where a time lies in the future, so a single wrong
date cannot make the stream forget too early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carlytics.functions.columns import micros_between, strip_space
from carlytics.operators.latest import EPOCH
from carlytics.sources.tables import PRICE_EVENT_SCHEMA
from carlytics.streaming.batches import read_batches, store_batches
from carlytics.streaming.listings import read_listing_stream

DAYS = 30  # a scrape counts so long after a sale, and a row arriving later than this after its own time doesn't
SLACK_DAYS = 1  # how far a row's time may lie ahead of its arrival


def _days(n: int) -> Column:
    return F.expr(f"interval '{n * 24}' hour")


def _in_time(rows: DataFrame, own: str, arrival: str, clock: str) -> DataFrame:
    """Rows that don't arrive too late, with the column that tells how far the stream has come."""
    clock_time = F.timestamp_micros(micros_between(F.expr(EPOCH), F.least(own, arrival)))
    return (
        rows.where(F.col(arrival) <= F.col(own) + _days(DAYS))
        .withColumn(clock, clock_time)
        .withWatermark(clock, f"{DAYS + SLACK_DAYS} days")
    )


def stream_offers_after_sale(
    spark: SparkSession, events_dir: str, output_dir: str, checkpoint_dir: str, listings_dir: str,
    files_per_batch: int = 100, trigger: dict | None = None,
) -> StreamingQuery:
    """Match every sale with the scrapes of its listing within the 30 days after it.

    `events_dir` is the table of `stream_price_events`, `listings_dir` the folder of raw
    listings. Either side may come first or run ahead of the other.
    """
    events = (
        spark.readStream.schema(PRICE_EVENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("ignoreMissingFiles", True)  # a batch of events that ran again has replaced its files
        .parquet(events_dir)
    )
    sales = _in_time(events.where(F.lower(strip_space("event_type")) == "sold"), "event_time", "received_at", "sale_clock")
    scrapes = read_listing_stream(spark, listings_dir, files_per_batch).select(
        F.col("listing_id").alias("offered_id"), "scraped_at", "ingested_at"
    )
    scrapes = _in_time(scrapes, "scraped_at", "ingested_at", "scrape_clock")
    after_sale = (F.col("scraped_at") > F.col("event_time")) & (F.col("scraped_at") <= F.col("event_time") + _days(DAYS))
    # The same in terms of the clocks, from which Spark learns what it can forget.
    remembered = F.expr(
        f"scrape_clock >= sale_clock - interval {SLACK_DAYS} days and "
        f"scrape_clock <= sale_clock + interval {DAYS + SLACK_DAYS} days"
    )
    matches = sales.join(scrapes, (F.col("listing_id") == F.col("offered_id")) & after_sale & remembered)
    found = matches.select("event_id", "listing_id", F.col("event_time").alias("sold_at"), "scraped_at", "received_at")
    return store_batches(found, output_dir, checkpoint_dir, trigger, reduce=DataFrame.distinct)


def read_offers_after_sale(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per sale and time at which its listing was seen on offer afterwards."""
    first_copy = F.min(F.struct("received_at", "listing_id", "sold_at")).alias("sale")
    found = read_batches(spark, output_dir).groupBy("event_id", "scraped_at").agg(first_copy)
    return found.select("event_id", "sale.listing_id", "sale.sold_at", "scraped_at")
