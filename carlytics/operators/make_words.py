"""Description words that set a make's listings apart from those of other makes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlytics.functions.columns import words
from carlytics.operators.dimensions import catalog_names, match_key

WHOLE = "decimal(18,0)"  # the product of two such numbers is exact


def make_distinctive_words(current: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The `k` words of each catalog make whose share of listings is furthest above that of all other makes.

    `current` holds one row per listing; listings of makes outside the catalog don't count.
    Shares are compared as fractions, without rounding: within a make they all have the
    same denominator. Equal ones go by word.

    Words are counted per spelling of the make first. The counts of all other makes are
    those of all makes less the make's own, so no make is compared with another.
    """
    spellings = current.groupBy("make_name").agg(F.count("*").alias("n")).withColumn("match_key", match_key())
    known = spellings.join(catalog_names(catalog), "match_key").select("make_name", "make_id", "catalog_make", "n")
    makes = known.groupBy("make_id", "catalog_make").agg(F.sum("n").alias("n"))
    makes = makes.withColumn("others", F.sum("n").over(Window.partitionBy(F.lit(0))) - F.col("n"))

    found = current.select("make_name", F.explode(F.array_distinct(words("description"))).alias("word"))
    counts = (
        found.groupBy("make_name", "word")
        .agg(F.count("*").alias("with_word"))
        .join(known.select("make_name", "make_id"), "make_name")
        .groupBy("make_id", "word")
        .agg(F.sum("with_word").alias("listings"))
        .withColumn("elsewhere", F.sum("listings").over(Window.partitionBy("word")) - F.col("listings"))
        .join(makes, "make_id")
    )
    here = F.col("listings").cast(WHOLE) * F.col("others").cast(WHOLE)
    there = F.col("elsewhere").cast(WHOLE) * F.col("n").cast(WHOLE)
    lead = F.when(F.col("others") > 0, here - there).otherwise(F.col("listings"))
    best = Window.partitionBy("make_id").orderBy(F.col("lead").desc(), "word")
    return (
        counts.withColumn("lead", lead)
        .where("lead > 0")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select(
            "make_id", "catalog_make", "rank", "word", "listings",
            (F.col("listings") / F.col("n")).alias("share"),
            F.coalesce(F.try_divide("elsewhere", "others"), F.lit(0.0)).alias("other_share"),
        )
    )
