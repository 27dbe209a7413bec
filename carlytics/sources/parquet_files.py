"""Parquet sink and source for results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str) -> None:
    """Write `df` unpartitioned as Parquet at `path`, replacing earlier output.

    Array and nested columns are stored as they are.
    """
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
