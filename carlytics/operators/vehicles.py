"""Vehicles followed by VIN: relisted cars and odometers that went back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlytics.functions.columns import micros_between, null_if_sentinel, valid_decimal
from carlytics.operators.asof import with_latest_fact
from carlytics.operators.latest import EPOCH

# A whole number of at most nine digits, plain or in groups of three, with or without its unit.
MILEAGE_PATTERN = r"^(?=(?:,?[0-9]){1,9}(?: mi)?\z)(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)(?: mi)?\z"


def vin_relisting_groups(raw: DataFrame) -> DataFrame:
    """Per VIN carried by two or more listing ids: the ids and the scrape span.

    Rows are first reduced to distinct (vin, listing_id) pairs with their
    scrape span, so repeated scrapes of one listing never travel further.
    """
    pairs = (
        raw.where(F.col("vin").isNotNull())
        .groupBy("vin", "listing_id")
        .agg(F.min("scraped_at").alias("first_scraped"), F.max("scraped_at").alias("last_scraped"))
    )
    per_vin = pairs.groupBy("vin").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sort_array(F.collect_list("listing_id")).alias("listing_ids"),
        F.min("first_scraped").alias("first_scraped"),
        F.max("last_scraped").alias("last_scraped"),
    )
    return per_vin.where(F.col("listings") >= 2)


def relisting_price_change(raw: DataFrame) -> DataFrame:
    """Per vehicle offered again under a new listing id: the price before and after.

    The old listing is the vehicle's one that ended last before the new one began (ties
    to the greater id), so offers that overlap in time are not paired. Of several scrapes
    at the same time, the old price is from the one taken in last, the new price from the
    first; then the lowest price counts, NULL first.
    """
    since = {c: F.expr(EPOCH) - F.col(c) for c in ("scraped_at", "ingested_at")}
    listings = (
        raw.select("listing_id", "scraped_at", "ingested_at", null_if_sentinel("vin").alias("vin"), valid_decimal("price").alias("price"))
        .where(F.col("vin").isNotNull())
        .groupBy("vin", "listing_id")
        .agg(
            F.min(F.struct("scraped_at", "ingested_at", "price")).alias("begin"),
            F.max("scraped_at").alias("ended"),
            F.min(F.struct(since["scraped_at"].alias("s"), since["ingested_at"].alias("i"), "price")).alias("end"),
        )
    )
    fact = F.struct("listing_id", F.col("ended").alias("at"), F.col("end.price").alias("price"))
    no_begin = F.lit(None).cast(listings.schema["begin"].dataType)
    begins_and_ends = F.array(
        # An end at the very time of a beginning sorts after it, as it is not before it.
        F.struct(F.col("begin.scraped_at").alias("at"), F.lit(0).alias("is_end"), "begin", F.when(F.lit(False), fact).alias("fact")),
        F.struct(F.col("ended").alias("at"), F.lit(1).alias("is_end"), no_begin.alias("begin"), fact.alias("fact")),
    )
    timeline = listings.select("vin", "listing_id", F.inline(begins_and_ends))
    paired = with_latest_fact(timeline, "vin", "at", ("is_end", "listing_id"))
    return paired.where(F.col("begin").isNotNull() & F.col("fact").isNotNull()).select(
        "vin",
        F.col("listing_id").alias("new_listing_id"),
        F.col("fact.listing_id").alias("old_listing_id"),
        F.col("fact.at").alias("old_last_scraped"),
        F.col("begin.scraped_at").alias("new_first_scraped"),
        F.col("fact.price").alias("old_price"),
        F.col("begin.price").alias("new_price"),
        (F.col("begin.price") - F.col("fact.price")).alias("price_change"),
    )


def mileage_rollbacks(raw: DataFrame) -> DataFrame:
    """Readings of a vehicle's mileage that are lower than one taken earlier, under any listing.

    Readings taken at the same moment never count against each other. Each day of a vehicle
    is searched by itself against the highest mileage of the days before, so a VIN that very
    many rows share is spread over as many tasks as it has days.
    """
    mileage = F.when(F.col("mileage").rlike(MILEAGE_PATTERN), F.regexp_replace("mileage", "[^0-9]", "").cast("bigint"))
    readings = (
        raw.select(null_if_sentinel("vin").alias("vin"), "listing_id", "scraped_at", mileage.alias("mileage"))
        .where("vin is not null and mileage is not null")
        .distinct()
        .withColumn("day", F.to_date("scraped_at"))
    )
    days_before = Window.partitionBy("vin").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = readings.groupBy("vin", "day").agg(F.max("mileage").alias("highest"))
    days = days.select("vin", "day", F.max("highest").over(days_before).alias("highest_before_day"))
    earlier_that_day = Window.partitionBy("vin", "day").orderBy("since").rangeBetween(Window.unboundedPreceding, -1)
    return (
        readings.withColumn("since", micros_between(F.expr(EPOCH), F.col("scraped_at")))
        .withColumn("highest_that_day", F.max("mileage").over(earlier_that_day))
        .join(days, ["vin", "day"])
        .withColumn("highest_before", F.greatest("highest_before_day", "highest_that_day"))
        .where(F.col("mileage") < F.col("highest_before"))
        .select(
            "vin", "listing_id", "scraped_at", "mileage", "highest_before",
            (F.col("highest_before") - F.col("mileage")).alias("rolled_back"),
        )
    )
