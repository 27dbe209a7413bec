"""Price movement from month to month, measured on the same kinds of cars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = ("make_name", "model_name", "year")


def monthly_price_index(clean: DataFrame) -> DataFrame:
    """Chained index of asking prices, 100 in the first month with listings.

    `clean` must carry `scraped_at`. A month is compared with the one before it that has
    listings, over the makes, models and years found in both, each weighted by its number
    of listings in the earlier month. Without any in common the index stays as it was.

    Listings are reduced to one row for each kind of car and month first; what runs over
    all months at once has one row for each of them.
    """
    priced = clean.where("price is not null and year is not null").withColumn("month", F.trunc("scraped_at", "month"))
    cells = priced.groupBy("month", *CELL).agg(F.count("*").alias("n"), F.sum("price").alias("total"))
    by_month = Window.orderBy("month")
    months = cells.groupBy("month").agg(F.sum("n").alias("listings")).withColumn("before", F.lag("month").over(by_month))

    in_time = Window.partitionBy(*CELL).orderBy("month")
    earlier = F.lag(F.struct("month", "n", "total")).over(in_time)
    matched = (
        cells.withColumn("earlier", earlier)
        .join(months.select("month", "before"), "month")
        .where(F.col("earlier.month") == F.col("before"))
        .groupBy("month")
        .agg(
            F.count("*").alias("matched_cells"),
            F.try_divide(F.sum(F.col("earlier.n") * F.col("total") / F.col("n")), F.sum("earlier.total")).alias("month_ratio"),
        )
    )
    ratios_so_far = F.collect_list("month_ratio").over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    return months.join(matched, "month", "left").select(
        "month",
        "listings",
        F.coalesce("matched_cells", F.lit(0)).alias("matched_cells"),
        "month_ratio",
        F.aggregate(ratios_so_far, F.lit(100.0), lambda index, ratio: index * ratio).alias("price_index"),
    )
