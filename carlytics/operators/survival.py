"""How long listings stay unsold, counting also those whose sale was never seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlytics.functions.columns import micros_between
from carlytics.operators.events import typed_events

DAY = 86_400_000_000  # microseconds


def share_still_unsold(events: DataFrame, raw: DataFrame, current: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share unsold after each number of days, per make.

    A listing is followed from its first scrape to its first sale or delisting from then on,
    or else to the latest scrape of all. Only a sale counts as sold; the others leave the
    count of listings at risk after the days for which they were followed.

    `events` hold each event once, `current` one row per listing. Listings are reduced to
    counts per make and number of days, and only those are summed up in order.
    """
    latest = raw.agg(F.max("scraped_at")).scalar()
    first_seen = raw.groupBy("listing_id").agg(F.min("scraped_at").alias("first_seen"))
    # Of a sale and a delisting at the same time, the sale counts.
    ends = typed_events(events).where(F.col("kind").isin("sold", "delisted"))
    ends = ends.select("listing_id", F.struct("event_time", (F.col("kind") != "sold").alias("unsold")).alias("end"))
    followed = (
        current.select("listing_id", "make_name")
        .join(first_seen, "listing_id")
        .join(ends, "listing_id", "left")
        .groupBy("listing_id", "make_name", "first_seen")
        .agg(F.min(F.when(F.col("end.event_time") >= F.col("first_seen"), F.col("end"))).alias("end"))
    )
    days = F.floor(micros_between("first_seen", F.coalesce("end.event_time", latest)) / DAY)
    per_day = (
        followed.groupBy("make_name", days.alias("days"))
        .agg(F.count("*").alias("n"), F.count_if(~F.col("end.unsold")).alias("sold"))
    )
    longest_first = Window.partitionBy("make_name").orderBy(F.col("days").desc())
    sales = per_day.withColumn("at_risk", F.sum("n").over(longest_first)).where("sold > 0")
    so_far = Window.partitionBy("make_name").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    kept = F.collect_list(1 - F.col("sold") / F.col("at_risk")).over(so_far)
    share = F.aggregate(kept, F.lit(1.0), lambda left, part: left * part)
    return sales.select("make_name", "days", "at_risk", "sold", share.alias("share_unsold"))
