"""Data-quality profiles of listing tables.

Each profile reads its input once: one aggregate row of counts, which is then
unpivoted into one row per column or per step.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlytics.functions.columns import micros_between
from carlytics.operators.cleaning import cast_columns


def _unpivot(counts: DataFrame, rows) -> DataFrame:
    """Explode a one-row frame into rows given as lists of column expressions."""
    return counts.select(F.inline(F.array(*[F.struct(*r) for r in rows])))


def row_count(df: DataFrame) -> DataFrame:
    """All rows, repeats and all-NULL rows included."""
    return df.select(F.count(F.lit(1)).alias("rows"))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: its position, NULL rows and total rows."""
    cols = df.columns
    counts = df.select(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    return _unpivot(
        counts,
        [
            [
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                F.col(f"__n{i}").cast("bigint").alias("null_rows"),
                F.col("__total").cast("bigint").alias("total_rows"),
            ]
            for i, c in enumerate(cols)
        ],
    )


def sentinel_profile(df: DataFrame) -> DataFrame:
    """Per text column: real NULLs and each placeholder text, matched exactly."""
    cols = [c for c, t in df.dtypes if t == "string"]
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"__null{i}"),
            F.count_if(v == "None").alias(f"__none{i}"),
            F.count_if(v == "NULL").alias(f"__nulltext{i}"),
            F.count_if(v == "").alias(f"__empty{i}"),
            F.count_if((v != "") & v.rlike(r"(?U)^\s+\z")).alias(f"__blank{i}"),
        ]
    counts = df.select(*aggs)
    return _unpivot(
        counts,
        [
            [
                F.lit(c).alias("column_name"),
                F.col(f"__null{i}").cast("bigint").alias("null_rows"),
                F.col(f"__none{i}").cast("bigint").alias("none_rows"),
                F.col(f"__nulltext{i}").cast("bigint").alias("null_text_rows"),
                F.col(f"__empty{i}").cast("bigint").alias("empty_rows"),
                F.col(f"__blank{i}").cast("bigint").alias("blank_rows"),
            ]
            for i, c in enumerate(cols)
        ],
    )


def sparse_column_profile(df: DataFrame, ratio: Fraction = Fraction(7, 10)) -> DataFrame:
    """`null_profile` plus `dropped`: NULL share strictly above `ratio`, exactly.

    The share is compared as integers (`null_rows * den > total_rows * num`),
    so 63 NULLs in 90 rows stays at exactly 70%.
    """
    ratio = Fraction(ratio)
    prof = null_profile(df)
    return prof.withColumn(
        "dropped",
        (F.col("total_rows") > 0)
        & (F.col("null_rows") * F.lit(ratio.denominator) > F.col("total_rows") * F.lit(ratio.numerator)),
    )


def validated_for_sparsity(raw: DataFrame) -> DataFrame:
    """The raw table with price, year and days replaced by their typed values."""
    return cast_columns(raw).select(*raw.columns)


def drop_sparse_columns(df: DataFrame, ratio: Fraction = Fraction(7, 10), protect=()) -> DataFrame:
    """Remove the columns that are NULL in more than `ratio` of the rows.

    The column list depends on the data, so this runs one aggregate job and
    brings back one small row per column, never the data itself.
    """
    candidates = [c for c in df.columns if c not in protect]
    if not candidates:
        return df
    flagged = sparse_column_profile(df.select(*candidates), ratio).where("dropped").select("column_name")
    return df.drop(*[r.column_name for r in flagged.collect()])


def inspect_table(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type and the table's row count."""
    counts = df.select(F.count(F.lit(1)).alias("__rows"))
    return _unpivot(
        counts,
        [
            [
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("__rows").cast("bigint").alias("rows"),
            ]
            for i, f in enumerate(df.schema.fields)
        ],
    )


def late_arrival_profile(raw: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per day of scraping: rows, rows arriving late or early, and the largest delay.

    A row is late when it arrives more than `late_after_hours` after it was
    scraped, and early when it arrives before.
    """
    delay_us = micros_between("scraped_at", "ingested_at")
    return (
        raw.select(F.to_date("scraped_at").alias("day"), delay_us.alias("_delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_delay") > late_after_hours * 3600 * 1_000_000).alias("late_rows"),
            F.count_if(F.col("_delay") < 0).alias("early_rows"),
            F.max("_delay").alias("_max_delay"),
        )
        .select(
            "day",
            "rows",
            "late_rows",
            "early_rows",
            # whole seconds, truncated toward zero
            (F.col("_max_delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )
