"""Every job that SQL can state returns the same rows as its SQL run in DuckDB."""

import pytest

from carlytics.plans import equivalent_sql, report_jobs
from tests.helpers import assert_same_rows, duckdb_rows, rows_of


def test_current_listings_match_sql(spark, sf_small):
    df = report_jobs.current_clean_listings(spark, sf_small)
    expected = duckdb_rows(sf_small, equivalent_sql.CURRENT_LISTINGS_SQL, df.columns)
    assert_same_rows(rows_of(df), expected)


def test_price_event_dedup_matches_sql(spark, sf_small):
    df = report_jobs.deduplicated_events(spark, sf_small)
    expected = duckdb_rows(sf_small, equivalent_sql.PRICE_EVENT_STREAM_DEDUP_SQL, df.columns)
    assert_same_rows(rows_of(df), expected)
