"""Empty inputs, groups without prices or years, and counting laws."""

from carlytics.operators import cleaning, profiling, segments, summary
from carlytics.plans import cleaning_jobs, report_jobs
from carlytics.sources.tables import RAW_LISTING_SCHEMA
from tests.fixtures import raw_frame


def test_empty_input(spark):
    raw = spark.createDataFrame([], RAW_LISTING_SCHEMA)
    clean = cleaning.clean_listings(raw)
    assert summary.make_model_summary(clean).count() == 0
    assert segments.city_year_band_report(clean).count() == 0
    assert {r.step: r.rows for r in cleaning.cleaning_audit(raw).collect()} == {
        "input": 0, "price_invalid": 0, "year_invalid": 0, "days_invalid": 0,
        "missing_make_or_model": 0, "numeric_model": 0, "noise_model": 0, "kept": 0,
    }
    assert all(r.total_rows == 0 and not r.dropped for r in profiling.sparse_column_profile(raw).collect())
    assert profiling.row_count(raw).first().rows == 0


def test_group_without_prices_or_years(spark):
    # Made-up rows: every price and year is invalid text.
    rows = [(1, "Kia", "Rio", "call us", "19", "Austin", "5", "x"), (2, "Kia", "Rio", None, None, None, None, None)]
    row = summary.make_model_summary(cleaning.clean_listings(raw_frame(spark, rows))).first()
    assert (row.total_cars, row.min_price, row.max_price, row.avg_price, list(row.years)) == (2, None, None, None, [])
    assert segments.city_year_band_report(cleaning.clean_listings(raw_frame(spark, rows))).count() == 0


def test_counting_laws(spark, sf_small):
    clean_n = cleaning_jobs.clean_listings(spark, sf_small).count()
    assert sum(r.total_cars for r in report_jobs.make_model_summary(spark, sf_small).collect()) == clean_n
    measurable = cleaning_jobs.clean_listings(spark, sf_small).where("price is not null and daysonmarket is not null")
    assert sum(r.total_cars for r in report_jobs.city_year_band_report(spark, sf_small).collect()) == measurable.count()
    raw_n = cleaning_jobs.raw_listings(spark, sf_small).count()
    assert clean_n + cleaning_jobs.clean_quarantine(spark, sf_small).count() == raw_n
    ids = cleaning_jobs.raw_listings(spark, sf_small).select("listing_id").distinct().count()
    assert report_jobs.listing_dedup_latest(spark, sf_small).count() == ids
    clean_ids = cleaning_jobs.clean_listings(spark, sf_small).select("listing_id").distinct().count()
    assert sum(r.total_cars for r in report_jobs.make_model_summary_current(spark, sf_small).collect()) == clean_ids


def test_summary_order(spark, sf_small):
    rows = [(r.make_name, r.model_name) for r in report_jobs.make_model_summary(spark, sf_small).collect()]
    assert rows == sorted(rows, key=lambda k: (k[0].encode("utf-8"), k[1].encode("utf-8")))
    head = [(r.make_name, r.model_name) for r in report_jobs.summary_head(spark, sf_small).collect()]
    assert head == rows[:10]


def test_sparse_profile_is_one_aggregate(spark, sf_small):
    df = cleaning_jobs.sparse_columns(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_huge_prices_never_fail(spark):
    # Made-up rows: a valid but absurd 27-digit price next to ordinary ones.
    rows = [
        (1, "A", "B", "10", "2020", "X", "5", "a"),
        (2, "A", "B", "100000000000000000000000000", "2020", "X", "5", "b"),
        (3, "A", "C", "1.13", "2021", "X", "5", "c"),
        (4, "A", "C", "1.14", "2021", "X", "5", "d"),
    ]
    clean = cleaning.clean_listings(raw_frame(spark, rows))
    got = {r.model_name: r.avg_price for r in summary.make_model_summary(clean).collect()}
    assert got == {"B": 5e25, "C": 1.14}
    summary.register_view(clean, "huge_cars")
    assert {r.model_name: r.avg_price for r in summary.summary_sql(spark, "huge_cars").collect()} == got
