"""How many listings are on offer at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlytics.operators.events import ACTIVE_TYPES, typed_events


def daily_stock(events: DataFrame, raw: DataFrame, current: DataFrame) -> DataFrame:
    """Listings of each make on offer when a day ends, for every day up to the last scrape.

    `events` hold each event once, `current` one row per listing. A scrape, a price change
    or a relisting shows a listing on offer, a sale or delisting off offer, until the next
    of these. At equal times an event outranks a scrape, and then the greater event_id.

    A listing counts only on the days when its state changes, as +1 or -1 for its make.
    Their running total is then spread over the calendar, so the days without any change
    cost one row for each make and not one for each listing.
    """
    feed = typed_events(events).select(
        "listing_id", F.col("event_time").alias("at"), "event_id", F.col("kind").isin(*ACTIVE_TYPES).alias("offered")
    )
    # Without an event_id, which sorts before any other, a scrape gives way to events.
    scrapes = raw.select(
        "listing_id", F.col("scraped_at").alias("at"), F.lit(None).cast("bigint").alias("event_id"), F.lit(True).alias("offered")
    )
    last_day = raw.agg(F.max("scraped_at").cast("date")).scalar()
    ends_of_days = (
        feed.unionByName(scrapes)
        .withColumn("day", F.col("at").cast("date"))
        .where(F.col("day") <= last_day)
        .groupBy("listing_id", "day")
        .agg(F.max(F.struct("at", "event_id", "offered"))["offered"].cast("int").alias("offered"))
    )
    before = F.lag("offered", 1, 0).over(Window.partitionBy("listing_id").orderBy("day"))
    changes = ends_of_days.withColumn("change", F.col("offered") - before).where("change <> 0")
    per_make = (
        changes.join(current.select("listing_id", "make_name"), "listing_id")
        .groupBy("make_name", "day")
        .agg(F.sum("change").alias("change"))
    )
    calendar = Window.partitionBy("make_name").orderBy("day")
    periods = per_make.select(
        "make_name",
        "day",
        F.sum("change").over(calendar).alias("listings"),
        F.coalesce(F.date_sub(F.lead("day").over(calendar), 1), last_day).alias("until"),
    )
    return periods.where("listings > 0").select(
        F.explode(F.sequence("day", "until")).alias("day"), "make_name", "listings"
    )
