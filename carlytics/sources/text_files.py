"""Plain-text sources: one row per physical line of every matching file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Every file matching the glob `pattern`, one `value` row per line.

    Only `\\n` ends a line, so a carriage return stays part of the text.
    """
    return spark.read.option("lineSep", "\n").text(pattern)
