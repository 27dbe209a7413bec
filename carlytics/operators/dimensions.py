"""Listings joined with their dimension tables: the make catalog and dealers.

Fact rows are aggregated to the join key first (distinct raw spellings, per
dealer figures), so each join sees one row per key on the fact side. The
join itself is left to Spark, which broadcasts a side by its measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlytics.functions.columns import merge_price_mean_parts, price_mean, price_mean_parts, strip_space
from carlytics.functions.unicode import fold_case


def catalog_names(catalog: DataFrame) -> DataFrame:
    """Per folded spelling (canonical name or alias), the catalog make it means.

    When a spelling belongs to several makes the smallest make_id wins.
    """
    names = catalog.select(
        "make_id",
        F.col("make_name").alias("catalog_make"),
        F.explode(F.array_union(F.array(F.col("make_name")), F.coalesce(F.col("aliases"), F.array()))).alias(
            "spelling"
        ),
    )
    return (
        names.withColumn("match_key", fold_case(F.col("spelling")))
        .groupBy("match_key")
        .agg(F.min(F.struct("make_id", "catalog_make")).alias("_m"))
        .select("match_key", F.col("_m.make_id").alias("make_id"), F.col("_m.catalog_make").alias("catalog_make"))
    )


def match_key(c: str = "make_name") -> Column:
    return fold_case(strip_space(c))


def make_catalog_match(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per distinct raw make spelling (NULL included): matched make and row count."""
    spellings = raw.groupBy(F.col("make_name").alias("raw_make")).agg(F.count(F.lit(1)).alias("rows"))
    names = catalog_names(catalog)
    joined = spellings.withColumn("match_key", match_key("raw_make")).join(names, "match_key", "left")
    return joined.select("raw_make", "make_id", "catalog_make", "rows")


def catalog_make_summary(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog make (and one row for unmatched makes): rows, models and prices.

    Figures are first reduced per raw (make, model), then mapped to catalog
    makes and combined, so the join only sees distinct spellings.
    """
    per_model = clean.groupBy("make_name", "model_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
        *price_mean_parts("price"),
    )
    names = catalog_names(catalog)
    mapped = per_model.withColumn("match_key", match_key()).join(names, "match_key", "left")
    agg = mapped.groupBy("make_id", "catalog_make").agg(
        F.sum("n").alias("total_cars"),
        F.count_distinct("model_name").alias("models"),
        F.min("lo").alias("min_price"),
        F.max("hi").alias("max_price"),
        *merge_price_mean_parts(),
    )
    return agg.select(
        "make_id",
        "catalog_make",
        F.col("total_cars").cast("bigint").alias("total_cars"),
        F.col("models").cast("bigint").alias("models"),
        "min_price",
        "max_price",
        price_mean().alias("avg_price"),
    )


def dealer_inventory_summary(clean: DataFrame, dealers: DataFrame) -> DataFrame:
    """Per known dealer: clean listing count and price figures, with name and place.

    `clean` must carry `dealer_id`. Listings of private sellers (NULL) or of
    unknown dealers are left out by the inner join.
    """
    per_dealer = (
        clean.where(F.col("dealer_id").isNotNull())
        .groupBy("dealer_id")
        .agg(
            F.count(F.lit(1)).alias("total_cars"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *price_mean_parts("price"),
        )
    )
    dims = dealers.select("dealer_id", "dealer_name", "city", "state")
    joined = per_dealer.join(dims, "dealer_id")
    return joined.select(
        "dealer_id",
        "dealer_name",
        "city",
        "state",
        "total_cars",
        "min_price",
        "max_price",
        price_mean().alias("avg_price"),
    )


def orphan_dealer_refs(raw: DataFrame, dealers: DataFrame) -> DataFrame:
    """Dealer ids used by listings that name no known dealer, with usage counts."""
    used = (
        raw.where(F.col("dealer_id").isNotNull())
        .groupBy("dealer_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("listing_id").alias("listings"))
    )
    known = dealers.select("dealer_id")
    return used.join(known, "dealer_id", "left_anti").select(
        "dealer_id", "rows", F.col("listings").cast("bigint").alias("listings")
    )


def dealer_rating_price(clean: DataFrame, dealers: DataFrame) -> DataFrame:
    """Per whole-star dealer rating (NULL for unrated dealers): dealers, listings, mean price.

    `clean` must carry `dealer_id`; only listings of known dealers count.
    Listings are reduced per dealer before the join, then combined per band.
    """
    per_dealer = (
        clean.where(F.col("dealer_id").isNotNull())
        .groupBy("dealer_id")
        .agg(F.count(F.lit(1)).alias("n"), *price_mean_parts("price"))
    )
    bands = dealers.select("dealer_id", F.floor("rating").cast("int").alias("rating_band"))
    joined = per_dealer.join(bands, "dealer_id")
    agg = joined.groupBy("rating_band").agg(
        F.count(F.lit(1)).alias("dealers"),
        F.sum("n").cast("bigint").alias("total_cars"),
        *merge_price_mean_parts(),
    )
    return agg.select("rating_band", "dealers", "total_cars", price_mean().alias("avg_price"))
