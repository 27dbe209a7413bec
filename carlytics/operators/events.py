"""The listing event feed: redeliveries removed, current state, price history.

Events may be delivered again later and whole rows may repeat. One event is
the copy with the earliest `received_at`, ties to the least (event_type,
new_price, source) with NULLs first. Event types are read trimmed and
lower-cased; unknown types are ignored by the derived tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlytics.functions.columns import strip_space, valid_decimal
from carlytics.operators.latest import least_per_key

EVENT_TYPES = ("price_change", "relisted", "sold", "delisted")
# Event types after which a listing is on offer at its latest price.
ACTIVE_TYPES = ("price_change", "relisted")


# Of the copies of an event, the least by these columns is kept.
COPY_ORDER = ("received_at", "event_type", "new_price", "source")


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event_id: its first delivered copy, all columns unchanged."""
    return least_per_key(events, "event_id", COPY_ORDER)


def typed_events(events: DataFrame) -> DataFrame:
    """Events with a known type, the type normalized and the price validated."""
    kind = F.lower(strip_space("event_type"))
    return (
        events.withColumn("kind", kind)
        .where(F.col("kind").isin(*EVENT_TYPES))
        .withColumn("price", valid_decimal("new_price"))
    )


def state_parts(typed: DataFrame) -> DataFrame:
    """Per listing: latest event, latest priced offer and number of events.

    Both 'latest' values are maxima of structs ordered by (event_time, event_id), so
    Spark combines them before the shuffle.
    """
    priced = F.col("kind").isin(*ACTIVE_TYPES) & F.col("price").isNotNull()
    return typed.groupBy("listing_id").agg(
        F.max(F.struct("event_time", "event_id", "kind")).alias("last_event"),
        F.max(F.when(priced, F.struct("event_time", "event_id", "price"))).alias("last_offer"),
        F.count(F.lit(1)).alias("events"),
    )


def finish_state(state: DataFrame) -> DataFrame:
    """Readable current state: status, current price, last event time, events."""
    kind = F.col("last_event.kind")
    return state.select(
        "listing_id",
        F.when(kind.isin(*ACTIVE_TYPES), "active").otherwise(kind).alias("status"),
        F.col("last_offer.price").alias("current_price"),
        F.col("last_event.event_time").alias("last_event_time"),
        F.col("events").cast("bigint").alias("events"),
    )


def listing_current_state(events: DataFrame) -> DataFrame:
    """Current status and asking price per listing from the whole feed."""
    return finish_state(state_parts(typed_events(dedup_events(events))))


def listing_price_history(events: DataFrame) -> DataFrame:
    """Per listing: offered prices by event time (ties by id), and how often they fell."""
    offers = typed_events(dedup_events(events)).where(
        F.col("kind").isin(*ACTIVE_TYPES) & F.col("price").isNotNull()
    )
    per = offers.groupBy("listing_id").agg(
        F.sort_array(F.collect_list(F.struct("event_time", "event_id", "price"))).alias("_offers"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    prices = F.transform(F.col("_offers"), lambda o: o["price"])
    pairs = F.arrays_zip(F.slice(prices, 1, F.size(prices) - 1), F.slice(prices, 2, F.size(prices) - 1))
    return per.select(
        "listing_id",
        prices.alias("prices"),
        F.size(F.filter(pairs, lambda p: p["1"] < p["0"])).cast("bigint").alias("drops"),
        "first_event_time",
        "last_event_time",
    )


def sold_at(events: DataFrame) -> DataFrame:
    """Per listing, the earliest time it was reported sold."""
    sold = typed_events(dedup_events(events)).where(F.col("kind") == "sold")
    return sold.groupBy("listing_id").agg(F.min("event_time").alias("sold_at"))
