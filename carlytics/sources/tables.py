"""Named input tables and their declared schemas.

Raw listings are read with a declared schema in which every scraped field is
text, so bad values reach validation instead of breaking a reader or being
guessed into another type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_LISTING_SCHEMA = (
    "listing_id bigint, vin string, make_name string, model_name string, "
    "trim_name string, body_type string, price string, year string, mileage string, "
    "city string, dealer_id bigint, daysonmarket string, listed_date string, "
    "description string, scraped_at timestamp_ntz, ingested_at timestamp_ntz"
)

PRICE_EVENT_SCHEMA = (
    "event_id bigint, listing_id bigint, event_type string, new_price string, "
    "event_time timestamp_ntz, received_at timestamp_ntz, source string"
)

DEALER_CHANGE_SCHEMA = (
    "change_id bigint, dealer_id bigint, dealer_name string, city string, state string, "
    "rating double, changed_at timestamp_ntz, received_at timestamp_ntz"
)

EXPORT_LINE_SCHEMA = "line_id bigint, file_name string, line_no int, value string"

# The seven columns both reports are built from, in report order.
REPORT_COLUMNS = (
    "make_name",
    "model_name",
    "price",
    "year",
    "city",
    "daysonmarket",
    "description",
)

CLEAN_SCHEMA = (
    "listing_id bigint, make_name string, model_name string, price double, "
    "year int, city string, daysonmarket double, description string"
)

SCHEMAS = {
    "car_listings": RAW_LISTING_SCHEMA,
    "price_events": PRICE_EVENT_SCHEMA,
    "dealer_changes": DEALER_CHANGE_SCHEMA,
    "export_lines": EXPORT_LINE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored as `<data_dir>/<name>.parquet`."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
