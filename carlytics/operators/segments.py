"""The city, year and price-band report.

Per (city, year, price_range) of listings with a price and days on market:
the row count, the mean days on market (one decimal, half-to-even on the exact
binary mean) and the three most frequent description words.

The report is one aggregation and one window. Every row contributes one entry
with a NULL word that carries its days on market, plus one entry per word
occurrence; aggregating these by (group, word) gives, in the same table, the
group's row count and day total and its word counts, all combined map-side.
A window per group then puts the NULL-word entry first and the words after it
by count and word; a `row_number` filter keeps four entries, which Spark turns
into a per-partition group limit ahead of the shuffle, so a group with a huge
vocabulary never travels whole. The final grouping reuses the window's
partitioning. Descriptions are tokenized once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlytics.functions.columns import price_band, round_tenths_half_even, words

SEGMENT_KEYS = ("city", "year", "price_range")


def price_bands(clean: DataFrame, price: str = "price") -> DataFrame:
    """Each listing with its band: low, medium or high (NULL without a price)."""
    return clean.select("listing_id", price, price_band(price).alias("price_range"))


def tokenize(clean: DataFrame, text: str = "description") -> DataFrame:
    """The counted description words of each listing, in order of appearance."""
    return clean.select("listing_id", words(text).alias("words"))


def measurable(clean: DataFrame) -> DataFrame:
    """Rows the band report counts: price and days present, with their band."""
    return clean.where(F.col("price").isNotNull() & F.col("daysonmarket").isNotNull()).withColumn(
        "price_range", price_band("price")
    )


def segment_days(clean: DataFrame, keys=SEGMENT_KEYS) -> DataFrame:
    """Rows, total and mean days on market per city, year and band."""
    return (
        measurable(clean)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("total_cars"), F.sum("daysonmarket").alias("total_days"))
        .withColumn("avg_days", round_tenths_half_even(F.col("total_days") / F.col("total_cars")))
    )


def segment_term_counts(clean: DataFrame, keys=SEGMENT_KEYS) -> DataFrame:
    """Occurrences of every description word per city, year and band."""
    rows = measurable(clean).select(*keys, "description")
    return (
        rows.select(*keys, F.explode(words("description")).alias("word"))
        .groupBy(*keys, "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def top_terms(counts: DataFrame, keys=SEGMENT_KEYS, k: int = 3) -> DataFrame:
    """Up to `k` words per group: most occurrences first, ties by word."""
    order = Window.partitionBy(*keys).orderBy(F.col("occurrences").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(*keys, "rank", "word", "occurrences")
    )


def segment_top_words(clean: DataFrame, keys=SEGMENT_KEYS, k: int = 3) -> DataFrame:
    return top_terms(segment_term_counts(clean, keys), keys, k)


def band_contributions(rows: DataFrame, keys=SEGMENT_KEYS) -> DataFrame:
    """Per measurable row: one NULL-word entry carrying its days, one entry per word."""
    return rows.select(
        *keys,
        F.col("daysonmarket"),
        F.explode(F.concat(F.array(F.lit(None).cast("string")), words("description"))).alias("word"),
    )


def band_state(contrib: DataFrame, keys=SEGMENT_KEYS) -> DataFrame:
    """Per (group, word): entries and, for the NULL word, the day total."""
    return contrib.groupBy(*keys, "word").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("word").isNull(), F.col("daysonmarket"))).alias("days"),
    )


def report_from_band_state(state: DataFrame, keys=SEGMENT_KEYS, k: int = 3) -> DataFrame:
    """The report from the (group, word) state: counts, mean days and top `k` words."""
    order = Window.partitionBy(*keys).orderBy(
        F.col("word").isNotNull(), F.col("n").desc(), F.col("word").asc()
    )
    ranked = state.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k + 1)
    is_total = F.col("word").isNull()
    agg = ranked.groupBy(*keys).agg(
        F.max(F.when(is_total, F.col("n"))).alias("total_cars"),
        F.max(F.when(is_total, F.col("days"))).alias("_days"),
        F.sort_array(F.collect_list(F.when(~is_total, F.struct("_rank", "word")))).alias("_top"),
    )
    return agg.select(
        *keys,
        "total_cars",
        round_tenths_half_even(F.col("_days") / F.col("total_cars")).alias("avg_days"),
        F.transform("_top", lambda x: x["word"]).alias("top_words"),
    )


def city_year_band_report(clean: DataFrame, keys=SEGMENT_KEYS, k: int = 3) -> DataFrame:
    """Per city, year and band: total_cars, avg_days and top_words."""
    rows = measurable(clean).select(*keys, "daysonmarket", "description")
    return report_from_band_state(band_state(band_contributions(rows, keys), keys), keys, k)


def report_preview(report: DataFrame, n: int = 10, keys=SEGMENT_KEYS) -> DataFrame:
    """The first `n` report rows by city, year and band, NULLs first."""
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)
