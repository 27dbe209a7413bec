"""Samples, sparse-column detection and file round trips."""

import math
from fractions import Fraction

from pyspark.sql import functions as F

from carlytics.operators import profiling, sampling
from carlytics.plans import cleaning_jobs, export_jobs, report_jobs


def test_sample_size_and_subset(spark, sf_small):
    clean = cleaning_jobs.clean_listings(spark, sf_small)
    n = clean.count()
    sample = report_jobs.sample_rows(spark, sf_small)
    k = sample.count()
    assert abs(k - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 1
    assert sample.exceptAll(clean).count() == 0


def test_sampled_summaries_laws(spark, sf_small):
    clean = cleaning_jobs.clean_listings(spark, sf_small)
    n = clean.count()
    full = {(r.make_name, r.model_name): r for r in report_jobs.make_model_summary(spark, sf_small).collect()}
    got = report_jobs.sampled_summaries(spark, sf_small).collect()
    for f in (0.1, 0.3, 0.5):
        total = sum(r.total_cars for r in got if r.fraction == f)
        assert abs(total - f * n) <= 5 * math.sqrt(n * f * (1 - f)) + 1
    for r in got:
        whole = full[(r.make_name, r.model_name)]
        assert 1 <= r.total_cars <= whole.total_cars
        assert set(r.years) <= set(whole.years) and list(r.years) == sorted(r.years)
        if r.min_price is not None:
            assert r.min_price >= whole.min_price and r.max_price <= whole.max_price
            assert r.min_price <= r.avg_price <= r.max_price


def test_keyed_samples_nest(spark, sf_small):
    clean = cleaning_jobs.clean_listings(spark, sf_small)
    small = sampling.keyed_sample_rows(clean, 0.1)
    large = sampling.keyed_sample_rows(clean, 0.3)
    assert small.exceptAll(large).count() == 0


def test_sparse_columns_exact_threshold(spark):
    rows = [(None if i < 63 else "x", None if i < 64 else "y", "z") for i in range(90)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    prof = {r.column_name: r.dropped for r in profiling.sparse_column_profile(df, Fraction(7, 10)).collect()}
    assert prof == {"a": False, "b": True, "c": False}
    assert profiling.drop_sparse_columns(df).columns == ["a", "c"]
    empty = spark.createDataFrame([], "a string")
    assert profiling.drop_sparse_columns(empty).columns == ["a"]


def test_sparse_columns_of_listings(spark, sf_small):
    prof = cleaning_jobs.sparse_columns(spark, sf_small).collect()
    raw = cleaning_jobs.raw_listings(spark, sf_small)
    assert [r.column_name for r in prof] == raw.columns
    for r in prof:
        assert r.dropped == (r.total_rows > 0 and r.null_rows * 10 > r.total_rows * 7)


def test_csv_export_reads_back(spark, sf_small, scratch):
    clean = cleaning_jobs.clean_listings(spark, sf_small)
    back = export_jobs.clean_export_csv(spark, sf_small, scratch + "/export")
    assert back.count() == clean.count()
    typed = back.select(
        "make_name", "model_name", F.col("price").cast("double").alias("price"),
        F.col("year").cast("int").alias("year"), "city",
        F.col("daysonmarket").cast("double").alias("daysonmarket"), "description",
    )
    expected = clean.select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
          for c, t in clean.drop("listing_id").dtypes]
    )
    assert typed.exceptAll(expected).count() == 0 and expected.exceptAll(typed).count() == 0


def test_parquet_write_replaces(spark, sf_small, scratch):
    path = scratch + "/summary"
    first = report_jobs.parquet_roundtrip(spark, sf_small, path).count()
    second = report_jobs.parquet_roundtrip(spark, sf_small, path)
    assert second.count() == first
    assert dict(second.dtypes)["years"] == "array<int>"


def test_catalog_table_is_not_shadowed_by_a_view(spark, data_root, sf_small):
    import os

    small = os.path.join(data_root, "sf0.001")
    view_rows = report_jobs.summary_sql_view(spark, small).count()
    table_rows = report_jobs.summary_catalog_table(spark, sf_small).count()
    assert table_rows == report_jobs.make_model_summary(spark, sf_small).count() != view_rows
    assert report_jobs.summary_sql_view(spark, small).count() == view_rows


def test_inspect_export_reports_schema_and_rows(spark, sf_small, scratch):
    back = export_jobs.clean_export_csv(spark, sf_small, scratch + "/export")
    rows = export_jobs.inspect_export(spark, scratch + "/export").collect()
    assert [r.column_name for r in rows] == list(back.columns)
    assert {r.data_type for r in rows} == {"string"} and {r.rows for r in rows} == {back.count()}
