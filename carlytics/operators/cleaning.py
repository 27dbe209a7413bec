"""Cleaning of raw scraped listings.

The steps run in a fixed order, because the order changes the result:

1. project the listing id and the seven report columns;
2. validate price, year and days on market and type them (bad text -> NULL);
3. turn the placeholder texts `None`, `NULL` and empty into NULL;
4. drop rows without make or model;
5. drop rows whose model is only digits, dots and hyphens;
6. drop rows whose model holds equipment or feature words.

Each step is also exposed on its own so that profiles and audits can reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlytics.functions.columns import (
    NOISE_TERMS,
    SENTINELS,
    finite_number,
    is_noise_label,
    is_numeric_label,
    null_if_sentinel,
    valid_decimal,
    valid_year,
)
from carlytics.sources.tables import REPORT_COLUMNS

# Text columns of the report whose placeholders become NULL during cleaning.
TEXT_COLUMNS = ("make_name", "model_name", "city", "description")

# Reasons a raw row leaves the cleaning, in the order the filters run.
MISSING_MAKE_OR_MODEL = "missing_make_or_model"
NUMERIC_MODEL = "numeric_model"
NOISE_MODEL = "noise_model"


def project_listings(raw: DataFrame, keep=()) -> DataFrame:
    """The listing id, the seven report columns in report order, then `keep`."""
    return raw.select("listing_id", *REPORT_COLUMNS, *keep)


def validate_price(df: DataFrame, column: str = "price") -> DataFrame:
    return df.withColumn(column, valid_decimal(column))


def validate_year(df: DataFrame, column: str = "year") -> DataFrame:
    return df.withColumn(column, valid_year(column))


def cast_columns(df: DataFrame) -> DataFrame:
    """Type price, year and days on market; bad text becomes NULL, never an error."""
    return df.withColumns(
        {
            "price": valid_decimal("price"),
            "year": valid_year("year"),
            "daysonmarket": finite_number("daysonmarket"),
        }
    )


def normalize_nulls(df: DataFrame, columns=None, tokens=SENTINELS) -> DataFrame:
    """Whole values equal to a placeholder become NULL (case-sensitive, untrimmed)."""
    names = [c for c in (columns or df.columns) if dict(df.dtypes)[c] == "string"]
    return df.withColumns({c: null_if_sentinel(c, tokens) for c in names})


def require_keys(df: DataFrame, columns=("make_name", "model_name")) -> DataFrame:
    """Keep rows where every key column is non-NULL."""
    return df.dropna(how="any", subset=list(columns))


def reject_numeric_models(df: DataFrame, column: str = "model_name") -> DataFrame:
    """Drop rows whose model is NULL or made only of digits, dots and hyphens."""
    return df.where(F.col(column).isNotNull() & ~is_numeric_label(column))


def reject_noise_models(df: DataFrame, column: str = "model_name", terms=NOISE_TERMS) -> DataFrame:
    """Drop rows whose model is NULL or contains one of `terms` (ASCII case ignored)."""
    return df.where(F.col(column).isNotNull() & ~is_noise_label(column, terms))


def drop_reason(make, model, terms=NOISE_TERMS):
    """The first cleaning filter that drops a row with these normalized keys."""
    return (
        F.when(make.isNull() | model.isNull(), MISSING_MAKE_OR_MODEL)
        .when(is_numeric_label(model), NUMERIC_MODEL)
        .when(is_noise_label(model, terms), NOISE_MODEL)
    )


def _normalized(raw: DataFrame, keep=()) -> DataFrame:
    projected = project_listings(raw, keep)
    return normalize_nulls(cast_columns(projected), TEXT_COLUMNS)


def clean_listings(raw: DataFrame, keep=(), terms=NOISE_TERMS, drop_sparse: bool = False) -> DataFrame:
    """Typed, validated listings: one row per kept raw row, repeats kept.

    `keep` carries extra raw columns (such as `scraped_at` or `dealer_id`)
    through unchanged after the report columns. With `drop_sparse`, kept
    columns that are NULL in more than 70% of the validated rows are removed
    (measured before placeholders become NULL, as the cleaning order has it);
    the report columns are always protected.
    """
    if drop_sparse and keep:
        from carlytics.operators.profiling import drop_sparse_columns

        validated = cast_columns(project_listings(raw, keep))
        survivors = drop_sparse_columns(validated, protect=("listing_id", *REPORT_COLUMNS)).columns
        keep = tuple(c for c in keep if c in survivors)
    df = _normalized(raw, keep)
    return df.where(drop_reason(F.col("make_name"), F.col("model_name"), terms).isNull())


def quarantine(raw: DataFrame, terms=NOISE_TERMS) -> DataFrame:
    """Every raw row the cleaning drops, with its raw keys and the first rule."""
    make = null_if_sentinel("make_name")
    model = null_if_sentinel("model_name")
    return (
        raw.select("listing_id", "make_name", "model_name", drop_reason(make, model, terms).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def cleaning_audit(raw: DataFrame, terms=NOISE_TERMS) -> DataFrame:
    """Rows entering, losing a value to validation, removed per filter, and kept.

    One pass over the input computes every count.
    """
    make = null_if_sentinel("make_name")
    model = null_if_sentinel("model_name")
    reason = drop_reason(make, model, terms)
    counts = raw.select(
        F.count(F.lit(1)).alias("input"),
        F.count_if(F.col("price").isNotNull() & valid_decimal("price").isNull()).alias("price_invalid"),
        F.count_if(F.col("year").isNotNull() & valid_year("year").isNull()).alias("year_invalid"),
        F.count_if(F.col("daysonmarket").isNotNull() & finite_number("daysonmarket").isNull()).alias(
            "days_invalid"
        ),
        F.count_if(reason == MISSING_MAKE_OR_MODEL).alias(MISSING_MAKE_OR_MODEL),
        F.count_if(reason == NUMERIC_MODEL).alias(NUMERIC_MODEL),
        F.count_if(reason == NOISE_MODEL).alias(NOISE_MODEL),
        F.count_if(reason.isNull()).alias("kept"),
    )
    steps = counts.columns
    return counts.select(
        F.inline(
            F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).cast("bigint").alias("rows")) for s in steps])
        )
    )
