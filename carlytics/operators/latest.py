"""One row per listing: its latest scrape.

A listing is scraped many times; reports that count listings rather than
scrapes keep the scrape with the greatest `scraped_at`, then the greatest
`ingested_at`, then the least (price, daysonmarket, description) with NULLs
first, so exact copies collapse to one.

The choice is a single `min` over a struct, not a window: it is
combined partially on the map side, so a listing scraped millions of times
never reaches one task as a block of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEWER = ("scraped_at", "ingested_at")
TIE = ("price", "daysonmarket", "description")


# Times since then order like the timestamps, without a look at the session's time zone.
EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def latest_per_key(df: DataFrame, key: str, newer=NEWER, tie=TIE) -> DataFrame:
    """The row per `key` with the newest `newer` columns, ties to the least `tie`.

    Rows that still tie go to the least remaining columns, in table order, so only
    exact copies are equal. NULLs come first throughout.
    """
    newest_first = [(F.expr(EPOCH) - F.col(c)).alias(f"_before_{c}") for c in newer]
    return least_per_key(df, key, [*newest_first, *tie])


def least_per_key(df: DataFrame, key: str, order) -> DataFrame:
    """The row per `key` that comes first by `order`, then by its remaining columns."""
    best = df.groupBy(key).agg(F.min(ordered_row(df, key, order)).alias("_row"))
    return best.select(*[F.col(c) if c == key else F.col("_row")[c].alias(c) for c in df.columns])


def ordered_row(df: DataFrame, key: str, order) -> Column:
    """All columns but `key` as one struct that sorts by `order` first, each column held once."""
    return F.struct(*order, *[c for c in df.columns if c != key and c not in [o for o in order if isinstance(o, str)]])


def current_listings(clean: DataFrame) -> DataFrame:
    """One clean row per listing: greatest scraped_at, then ingested_at, then the least values."""
    return latest_per_key(clean, "listing_id")


def listing_dedup_latest(raw: DataFrame) -> DataFrame:
    """Every raw column of the latest scrape of each listing."""
    return latest_per_key(raw, "listing_id")
