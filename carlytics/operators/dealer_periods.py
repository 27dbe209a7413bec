"""Dealers' past states: the periods in which name, place and rating stayed the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ("dealer_name", "city", "state", "rating")


def counting_changes(changes: DataFrame) -> DataFrame:
    """Of a dealer's changes at one time, the one with the greatest change_id."""
    latest = F.max(F.struct("change_id", *STATE)).alias("_change")
    counting = changes.groupBy("dealer_id", "changed_at").agg(latest)
    return counting.select("dealer_id", "changed_at", "_change.*")


def dealer_periods(changes: DataFrame) -> DataFrame:
    """One row per dealer and unbroken period of one state; the last period has no end.

    Changes may come in any order and repeat. A change to the same state starts no
    new period. NULL equals NULL.
    """
    in_time = Window.partitionBy("dealer_id").orderBy("changed_at")
    state = F.struct(*STATE)
    begins = (
        counting_changes(changes)
        .withColumn("_before", F.lag(state).over(in_time))
        .where(~F.col("_before").eqNullSafe(state))
    )
    return begins.select(
        "dealer_id", F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(in_time).alias("valid_to"), *STATE
    )


def with_dealer_state(rows: DataFrame, periods: DataFrame, at: str) -> DataFrame:
    """Each row with its dealer's name, place and rating as they stood at the time `at`.

    They are NULL without a dealer, and before the dealer's first period.
    """
    then = periods.select(
        F.col("dealer_id").alias("_dealer"), "valid_from", "valid_to", "dealer_name",
        F.col("city").alias("dealer_city"), F.col("state").alias("dealer_state"), F.col("rating").alias("dealer_rating"),
    )
    during = (F.col("valid_from") <= F.col(at)) & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    # Rows without a dealer stay out of the join, which could send them all to one task.
    with_dealer = rows.where("dealer_id is not null")
    joined = with_dealer.join(then, (F.col("dealer_id") == F.col("_dealer")) & during, "left")
    found = joined.drop("_dealer", "valid_from", "valid_to")
    return found.unionByName(rows.where("dealer_id is null"), allowMissingColumns=True)
