"""Statistical summaries per make and model or per city.

Quantiles and distinct counts use Spark's mergeable sketches (Greenwald-Khanna
for `percentile_approx`, HyperLogLog++ for `approx_count_distinct`); the price
trend uses the mergeable population covariance and variance, so every figure
is combined map-side and a large group never has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01


def approx_model_price_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of the price per make and model."""
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        clean.where(F.col("price").isNotNull())
        .groupBy("make_name", "model_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("make_name", "model_name", "n", F.col("_q")[0].alias("p50_price"), F.col("_q")[1].alias("p90_price"))
    )


def approx_distinct_models_by_city(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and an estimate of distinct (make, model) pairs per city."""
    return clean.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.approx_count_distinct(F.struct("make_name", "model_name"), rsd).alias("approx_models"),
    )


def model_price_trend(clean: DataFrame) -> DataFrame:
    """Least-squares line price = intercept + slope * year per make and model.

    Slope and intercept are NULL when a group has fewer than two distinct years.
    """
    pts = clean.where(F.col("price").isNotNull() & F.col("year").isNotNull()).withColumn(
        "x", F.col("year").cast("double")
    )
    agg = pts.groupBy("make_name", "model_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "price").alias("_cov"),
        F.var_pop("x").alias("_var"),
        F.avg("x").alias("_mx"),
        F.avg("price").alias("mean_price"),
        F.min("year").alias("_lo"),
        F.max("year").alias("_hi"),
    )
    slope = F.when(F.col("_lo") < F.col("_hi"), F.col("_cov") / F.col("_var"))
    return agg.select(
        "make_name",
        "model_name",
        "n",
        slope.alias("slope"),
        (F.col("mean_price") - slope * F.col("_mx")).alias("intercept"),
        "mean_price",
    )
