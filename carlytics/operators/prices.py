"""Asking prices compared with the market, and as last known before a sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlytics.functions.columns import valid_decimal, words
from carlytics.operators.asof import with_latest_fact
from carlytics.operators.events import ACTIVE_TYPES, typed_events

CAR = ("make_name", "model_name", "year")


def market_price_check(current: DataFrame) -> DataFrame:
    """Each priced listing beside the exact median price of its make, model and year.

    The median comes from the distinct prices of a group with their counts, so a
    popular model does not bring all its listings into one task.
    """
    cars = current.where(F.col("price").isNotNull() & F.col("year").isNotNull()).select("listing_id", *CAR, "price")
    group = Window.partitionBy(*CAR)
    lower = group.orderBy("price").rowsBetween(Window.unboundedPreceding, -1)
    prices = (
        cars.groupBy(*CAR, "price")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("cheaper", F.coalesce(F.sum("_n").over(lower), F.lit(0)))
        .withColumn("comparables", F.sum("_n").over(group))
    )
    # The middle places, counted from 0; they differ when the number of prices is even.
    middles = [F.floor((F.col("comparables") - 1) / 2), F.floor(F.col("comparables") / 2)]
    at_middles = [F.max(F.when(F.col("cheaper") <= place, F.col("price"))).over(group) for place in middles]
    median = prices.withColumn("median_price", (at_middles[0] + at_middles[1]) / 2).drop("_n")
    return cars.join(median, [*CAR, "price"]).select(
        "listing_id", *CAR, "price", "comparables", "median_price",
        F.try_divide("price", "median_price").alias("price_ratio"), "cheaper",
    )


def word_price_premium(current: DataFrame) -> DataFrame:
    """How much dearer listings with a word are than all others, each against its own market.

    A listing's price is taken relative to the median of its make, model and year, where that
    has two listings at least. What listings without a word cost follows from the totals, so
    no word is looked up in the texts of others.
    """
    checked = market_price_check(current).where("comparables >= 2 and price_ratio is not null").select("listing_id", "price_ratio")
    rated = checked.join(current.select("listing_id", "description"), "listing_id")
    everyone = rated.agg(F.struct(F.count("*").alias("n"), F.sum("price_ratio").alias("total"))).scalar()
    with_word = (
        rated.select("price_ratio", F.explode(F.array_distinct(words("description"))).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("listings"), F.sum("price_ratio").alias("total"))
        .withColumn("everyone", everyone)
    )
    others = F.col("everyone.n") - F.col("listings")
    compared = with_word.select(
        "word",
        "listings",
        (F.col("total") / F.col("listings")).alias("ratio_with"),
        F.try_divide(F.col("everyone.total") - F.col("total"), others).alias("ratio_without"),
    )
    return compared.withColumn("premium", F.try_divide("ratio_with", "ratio_without"))


def sales_ledger(events: DataFrame, raw: DataFrame, current: DataFrame) -> DataFrame:
    """Every sale with its car and the last asking price known by then.

    `events` hold each event once, `current` one row per listing. Prices come from
    scrapes and from offers in the feed. At equal times an event outranks a scrape; then
    the greater event_id or the later scrape taken in counts, then the lower price.
    """
    feed = typed_events(events)
    no_time, no_id = F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("bigint")
    offered = F.col("kind").isin(*ACTIVE_TYPES) & F.col("price").isNotNull()
    offers = feed.where(offered).select(
        "listing_id", F.col("event_time").alias("at"), F.lit(1).alias("rank"), "event_id", no_time.alias("ingested_at"), "price"
    )
    sales = feed.where(F.col("kind") == "sold").select(
        "listing_id", F.col("event_time").alias("at"), F.lit(2).alias("rank"), "event_id", no_time.alias("ingested_at"),
        F.lit(None).cast("double").alias("price"),
    )
    scrapes = raw.select(
        "listing_id", F.col("scraped_at").alias("at"), F.lit(0).alias("rank"), no_id.alias("event_id"), "ingested_at",
        valid_decimal("price").alias("price"),
    ).where(F.col("price").isNotNull())
    priced = F.when(F.col("price").isNotNull(), F.struct("price", "at"))
    timeline = offers.unionByName(sales).unionByName(scrapes).withColumn("fact", priced)
    timeline = timeline.withColumn("cheapness", -F.col("price")).drop("price")
    sold = with_latest_fact(timeline, "listing_id", "at", ("rank", "event_id", "ingested_at", "cheapness")).where("rank = 2")
    cars = current.select("listing_id", *CAR, "city")
    return sold.join(cars, "listing_id", "left").select(
        "event_id", "listing_id", F.col("at").alias("sold_at"), *CAR, "city",
        F.col("fact.price").alias("asking_price"), F.col("fact.at").alias("priced_at"),
    )
