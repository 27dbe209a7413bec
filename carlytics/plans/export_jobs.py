"""Jobs over exported clean-listing CSV: writing it, reading it, reporting from it.

The export is headed CSV part files in one folder. Readers either parse it as
CSV (quoted fields may span lines) or, as older jobs did, read it as physical
lines and parse each line alone; the line-based report rejects what does not
parse and can say why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlytics.operators import segments
from carlytics.plans.cleaning_jobs import clean_listings
from carlytics.sources import export_lines as lines_ops
from carlytics.sources.csv_files import read_csv, read_string_csv, write_csv
from carlytics.sources.tables import CLEAN_SCHEMA, REPORT_COLUMNS, read_table
from carlytics.storage import work_path


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of the exported clean CSV part files."""
    return read_table(spark, data_dir, "export_lines")


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines without the header line of each part file."""
    return lines_ops.drop_header_lines(export_lines(spark, data_dir))


def parse_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-header export line split into its positional fields, with the field count."""
    return lines_ops.parse_csv_lines(drop_header_lines(spark, data_dir))


def reject_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed export lines with all seven fields and a numeric price and days, typed by position."""
    return lines_ops.keep_measurable(parse_csv_lines(spark, data_dir))


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-header export line the line report rejects, with the reason."""
    parsed = lines_ops.parse_csv_lines(drop_header_lines(spark, data_dir), keep=("line_id", "file_name", "line_no"))
    return lines_ops.rejected_lines(parsed)


def band_report_from_lines(lines: DataFrame) -> DataFrame:
    """The city/year/band report from physical export lines (a `value` column)."""
    parsed = lines_ops.parse_csv_lines(lines_ops.drop_header_lines(lines), keep=())
    rows = lines_ops.keep_measurable(parsed, keep=())
    return segments.city_year_band_report(rows)


def city_year_band_report_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city/year/band report computed from the physical export lines."""
    return band_report_from_lines(export_lines(spark, data_dir).select("value"))


def export_clean_csv(clean: DataFrame, path: str) -> None:
    """Write the seven report columns as headed CSV parts, replacing earlier output."""
    write_csv(clean.select(*REPORT_COLUMNS), path)


def clean_export_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the clean listings as CSV, then read the folder back by header as text."""
    path = path or work_path(spark, "clean-export")
    export_clean_csv(clean_listings(spark, data_dir), path)
    return read_string_csv(spark, path, REPORT_COLUMNS)


def inspect_export(spark: SparkSession, path: str) -> DataFrame:
    """Schema and row count of an exported CSV folder read back by header, as the export check prints them."""
    from carlytics.operators.profiling import inspect_table

    return inspect_table(read_string_csv(spark, path, REPORT_COLUMNS))


def csv_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the clean listings as headed CSV and read them back with the clean types."""
    path = path or work_path(spark, "clean-csv")
    write_csv(clean_listings(spark, data_dir), path)
    return read_csv(spark, path, CLEAN_SCHEMA)
