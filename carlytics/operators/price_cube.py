"""Listing counts and prices with all subtotals, for drilling down."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlytics.functions.columns import merge_price_mean_parts, price_mean, price_mean_parts

KEYS = ("make_name", "model_name", "city", "year")
# Nothing, make, or make and model; each with or without city and year.
GROUPINGS = [
    [*car, *city, *year] for car, city, year in product([(), KEYS[:1], KEYS[:2]], [(), ("city",)], [(), ("year",)])
]


def listing_price_cube(clean: DataFrame) -> DataFrame:
    """Rows and price figures for each of twelve groupings by make, model, city and year.

    `by_make`, `by_model`, `by_city` and `by_year` tell which columns a row groups by. The
    others are NULL, and so is a missing city or year in a grouping that uses it.

    Listings are reduced to the finest groups first, and only those go into the subtotals.
    """
    finest = clean.groupBy(*KEYS).agg(
        F.count("*").alias("n"), F.min("price").alias("lowest"), F.max("price").alias("highest"), *price_mean_parts("price")
    )
    totals = finest.groupingSets([[F.col(c) for c in g] for g in GROUPINGS], *KEYS).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c.removesuffix('_name')}") for c in KEYS],
        F.sum("n").alias("total_cars"),
        F.min("lowest").alias("min_price"),
        F.max("highest").alias("max_price"),
        *merge_price_mean_parts(),
    )
    return totals.select(
        "by_make", "by_model", "by_city", "by_year", *KEYS, "total_cars", "min_price", "max_price",
        price_mean().alias("avg_price"),
    )
