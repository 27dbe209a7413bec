"""The make/model summary and the pieces it is made of.

Per (make_name, model_name): rows, lowest and highest price, the exact mean
price rounded half-up to cents, and the distinct model years. One hash
aggregate with partial aggregation computes all of it, so a make that holds a
large share of the rows is combined map-side before any shuffle; the year set
is bounded by the four-digit year domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlytics.functions.columns import PRICE_MEAN, PRICE_MEAN_PARTS, PRICE_SUMS, price_mean, price_mean_parts

MODEL_KEYS = ("make_name", "model_name")

SUMMARY_COLUMNS = (
    "make_name",
    "model_name",
    "total_cars",
    "min_price",
    "max_price",
    "avg_price",
    "years",
)


def _price_aggs(price: str = "price"):
    return [F.min(price).alias("min_price"), F.max(price).alias("max_price"), *price_mean_parts(price)]


def _finish_mean(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_price", price_mean()).drop(*PRICE_MEAN_PARTS)


def group_count(clean: DataFrame, keys=MODEL_KEYS) -> DataFrame:
    """Rows per group, rows with a NULL price included."""
    return clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_cars"))


def group_price_range(clean: DataFrame, keys=MODEL_KEYS, price: str = "price") -> DataFrame:
    """Lowest and highest non-NULL price per group; NULL when none."""
    return clean.groupBy(*keys).agg(F.min(price).alias("min_price"), F.max(price).alias("max_price"))


def group_mean_price(clean: DataFrame, keys=MODEL_KEYS, price: str = "price") -> DataFrame:
    """Exact mean of the non-NULL prices, rounded half-up to cents."""
    agg = clean.groupBy(*keys).agg(*price_mean_parts(price))
    return _finish_mean(agg).select(*keys, "avg_price")


def group_years(clean: DataFrame, keys=MODEL_KEYS, year: str = "year") -> DataFrame:
    """Distinct non-NULL years per group, ascending; empty when none."""
    return clean.groupBy(*keys).agg(F.sort_array(F.collect_set(year)).alias("years"))


def make_model_summary(clean: DataFrame, keys=MODEL_KEYS) -> DataFrame:
    """Per make and model: total_cars, min/max/avg price and the distinct years."""
    agg = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_cars"),
        *_price_aggs(),
        F.sort_array(F.collect_set("year")).alias("years"),
    )
    return _finish_mean(agg).select(*keys, "total_cars", "min_price", "max_price", "avg_price", "years")


def ordered_summary(summary: DataFrame) -> DataFrame:
    """The summary sorted by make, then model (code-point order)."""
    return summary.orderBy(F.col("make_name").asc_nulls_first(), F.col("model_name").asc_nulls_first())


def summary_head(summary: DataFrame, n: int = 10) -> DataFrame:
    """The first `n` summary rows in make and model order (a top-n, not a scan)."""
    return ordered_summary(summary).limit(n)


# The summary as one SQL statement over a relation named `cars`, with the same
# exact mean as `price_mean`.
SUMMARY_SQL = f"""
SELECT make_name, model_name, total_cars, min_price, max_price, {PRICE_MEAN} AS avg_price, years
FROM (
  SELECT make_name, model_name,
         COUNT(*) AS total_cars,
         MIN(price) AS min_price,
         MAX(price) AS max_price,
         {", ".join(f"{total.format('price')} AS {name}" for name, total in PRICE_SUMS.items())},
         SORT_ARRAY(COLLECT_SET(year)) AS years
  FROM {{table}}
  GROUP BY make_name, model_name
) grouped
ORDER BY make_name, model_name
"""


def summary_sql(spark: SparkSession, table: str = "cars") -> DataFrame:
    """Run the make/model summary as SQL over the relation named `table`."""
    return spark.sql(SUMMARY_SQL.format(table=table))


def register_view(df: DataFrame, name: str = "cars") -> None:
    """Register `df` under `name` for SQL, replacing any earlier relation."""
    df.createOrReplaceTempView(name)


def save_as_table(df: DataFrame, name: str = "cars", path: str | None = None) -> None:
    """Store `df` as a catalog table `name`, replacing an earlier one.

    With `path` the table is external: its Parquet files live at `path`.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
