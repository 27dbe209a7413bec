"""The cleaning application: paths in, clean table and quarantine out."""

from carlytics.plans import cleaning_jobs
from carlytics.sources.csv_files import write_csv
from tests.fixtures import GOLDEN, raw_frame


def test_app_cleans_parquet_input(spark, scratch):
    raw_frame(spark, GOLDEN).write.parquet(scratch + "/raw")
    assert cleaning_jobs.main([scratch + "/raw", scratch + "/clean", "--quarantine", scratch + "/rejects"]) == 0
    assert sorted(r.listing_id for r in spark.read.parquet(scratch + "/clean").collect()) == list(range(1, 9))
    assert sorted(r.listing_id for r in spark.read.parquet(scratch + "/rejects").collect()) == [9, 10, 11, 12]


def test_app_cleans_multiline_csv_and_replaces_output(spark, scratch):
    rows = [*GOLDEN, (13, "Kia", "Soul", "9000", "2015", "Austin", "3", 'line one\nline "two", with comma')]
    write_csv(raw_frame(spark, rows).drop("scraped_at", "ingested_at").coalesce(1), scratch + "/csv")
    for _ in range(2):
        assert cleaning_jobs.main([scratch + "/csv", scratch + "/clean", "--csv"]) == 0
    clean = {r.listing_id: r for r in spark.read.parquet(scratch + "/clean").collect()}
    assert sorted(clean) == [1, 2, 3, 4, 5, 6, 7, 8, 13]
    assert clean[13].description == 'line one\nline "two", with comma'
    assert clean[7].city is None and clean[8].daysonmarket is None


def test_run_job_writes_a_named_report(spark, sf_small, scratch):
    from carlytics.plans import report_jobs, run_job

    assert run_job.find_job("no_such_job") is None
    assert run_job.main(["make_model_summary", sf_small, scratch + "/summary"]) == 0
    assert spark.read.parquet(scratch + "/summary").count() == report_jobs.make_model_summary(spark, sf_small).count()
    assert run_job.main(["segment_days", sf_small, scratch + "/days", "--csv"]) == 0
    assert spark.read.option("header", True).csv(scratch + "/days").count() == report_jobs.segment_days(spark, sf_small).count()


def test_run_stream_processes_available_files(spark, scratch):
    from carlytics.plans import run_stream

    assert run_stream.find_stream("no_such_stream") is None
    raw_frame(spark, GOLDEN).write.parquet(scratch + "/landing")
    assert run_stream.main(["clean_listings", scratch + "/landing", scratch + "/out", scratch + "/ck"]) == 0
    assert spark.read.parquet(scratch + "/out").count() == 8
