"""What was known at a time: the latest fact at or before each row of a timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest_fact(timeline: DataFrame, key: str, at: str, order=()) -> DataFrame:
    """Replace `fact` by the latest non-NULL one of the same key up to and including each row.

    `fact` is a struct; rows without one ask for it. Rows are ordered by the time `at`,
    then by the columns `order`. `key` and `at` must not be NULL.

    Each day is searched by itself, and only the last fact of a day is carried over to
    later ones, so a key with very many rows is spread over as many tasks as it has days.
    """
    days = timeline.withColumn("_day", F.col(at).cast("date"))
    so_far = Window.partitionBy(key, "_day").orderBy(at, *order).rowsBetween(Window.unboundedPreceding, 0)
    last_of_day = F.max(F.when(F.col("fact").isNotNull(), F.struct(at, *order, "fact")))
    earlier_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        days.groupBy(key, "_day")
        .agg(last_of_day.alias("_last"))
        .select(key, "_day", F.last("_last.fact", ignorenulls=True).over(earlier_days).alias("_carried"))
    )
    known = days.withColumn("fact", F.last("fact", ignorenulls=True).over(so_far)).join(carried, [key, "_day"])
    return known.withColumn("fact", F.coalesce("fact", "_carried")).select(*timeline.columns)
