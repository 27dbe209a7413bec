"""Cleaning and profiling jobs over the raw listing table of a data folder.

Every function takes the session and the folder holding `car_listings.parquet`
and returns a lazy DataFrame; nothing is collected. `main` runs the cleaning
as a submitted application that writes the clean table and its quarantine.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from carlytics.operators import cleaning, profiling, segments
from carlytics.sources.tables import read_table


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw scraped listings table, every scraped field as text."""
    return read_table(spark, data_dir, "car_listings")


def clean_listings(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    """Typed, validated listings with make and model, noise models removed."""
    return cleaning.clean_listings(raw_listings(spark, data_dir), keep=keep)


def project_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing id and the seven report columns of every raw row, unchanged, in report order."""
    return cleaning.project_listings(raw_listings(spark, data_dir))


def validate_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's price text beside its value when it is a plain unsigned decimal, else NULL."""
    raw = raw_listings(spark, data_dir)
    return cleaning.validate_price(raw.select("listing_id", raw.price.alias("price_text"), "price")).select(
        "listing_id", "price_text", "price"
    )


def validate_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's year text beside its value when it is exactly four digits, else NULL."""
    raw = raw_listings(spark, data_dir)
    return cleaning.validate_year(raw.select("listing_id", raw.year.alias("year_text"), "year")).select(
        "listing_id", "year_text", "year"
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price, year and days on market of every raw row; bad text gives NULL, never an error."""
    raw = raw_listings(spark, data_dir).select("listing_id", "price", "year", "daysonmarket")
    return cleaning.cast_columns(raw)


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The projected raw rows with the placeholder texts None, NULL and empty turned into NULL."""
    return cleaning.normalize_nulls(project_listings(spark, data_dir))


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder-normalized rows that still have both a make and a model."""
    return cleaning.require_keys(normalize_nulls(spark, data_dir))


def reject_numeric_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose model is present and not made only of digits, dots and hyphens."""
    raw = raw_listings(spark, data_dir).select("listing_id", "make_name", "model_name")
    return cleaning.reject_numeric_models(raw)


def reject_noise_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose model is present and holds none of the equipment or feature terms."""
    raw = raw_listings(spark, data_dir).select("listing_id", "make_name", "model_name")
    return cleaning.reject_noise_models(raw)


def clean_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row the cleaning drops, with its raw keys and the first rule that dropped it."""
    return cleaning.quarantine(raw_listings(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows entering the cleaning, losing a value to validation, removed per filter, and kept."""
    return cleaning.cleaning_audit(raw_listings(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw rows, repeats included: the base of the sparse-column threshold."""
    return profiling.row_count(raw_listings(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per raw column, in table order, beside the total row count."""
    return profiling.null_profile(raw_listings(spark, data_dir))


def sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw text column: real NULLs and each placeholder text, before cleaning replaces them."""
    return profiling.sentinel_profile(raw_listings(spark, data_dir))


def sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column after validation: NULL rows and whether it is dropped."""
    return profiling.sparse_column_profile(profiling.validated_for_sparsity(raw_listings(spark, data_dir)))


def inspect_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema and row count of the clean table: one row per column with its SQL type."""
    return profiling.inspect_table(clean_listings(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of scraping: rows, late and early arrivals and the largest delay, to size stream lateness."""
    return profiling.late_arrival_profile(raw_listings(spark, data_dir))


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean listing's price band: low, medium (20,000 to 50,000 inclusive) or high."""
    return segments.price_bands(clean_listings(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The description words of each clean listing that the band report counts, in order."""
    return segments.tokenize(clean_listings(spark, data_dir))


def write_clean_table(spark: SparkSession, raw: DataFrame, output: str, quarantine_output: str | None = None) -> None:
    """Write the clean table (and optionally its quarantine) as Parquet, replacing earlier output."""
    cleaning.clean_listings(raw).write.mode("overwrite").parquet(output)
    if quarantine_output:
        cleaning.quarantine(raw).write.mode("overwrite").parquet(quarantine_output)


def main(argv=None) -> int:
    """spark-submit entry: clean raw listings from Parquet or CSV into Parquet."""
    parser = argparse.ArgumentParser(description="Clean raw car listings.")
    parser.add_argument("input", help="raw listings: a Parquet folder or file, or headed CSV")
    parser.add_argument("output", help="folder for the clean Parquet table (replaced)")
    parser.add_argument("--quarantine", help="folder for dropped rows with their reason (replaced)")
    parser.add_argument("--csv", action="store_true", help="read the input as headed multi-line CSV")
    args = parser.parse_args(argv)

    from pyspark.sql import functions as F

    from carlytics.sources.csv_files import read_string_csv
    from carlytics.sources.tables import RAW_LISTING_SCHEMA

    spark = SparkSession.builder.appName("clean-listings").getOrCreate()
    if args.csv:
        # Columns are taken by header name, every one as text; only the id is typed.
        raw = read_string_csv(spark, args.input).withColumn("listing_id", F.col("listing_id").try_cast("bigint"))
    else:
        raw = spark.read.schema(RAW_LISTING_SCHEMA).parquet(args.input)
    write_clean_table(spark, raw, args.output, args.quarantine)
    return 0


if __name__ == "__main__":
    sys.exit(main())
