"""Physical plans: no Python in the hot paths, pruned scans, group-limited top words."""

from carlytics.plans import cleaning_jobs, report_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python(spark, sf_small):
    for df in (
        cleaning_jobs.clean_listings(spark, sf_small),
        report_jobs.make_model_summary(spark, sf_small),
        report_jobs.city_year_band_report(spark, sf_small),
        report_jobs.listing_dedup_latest(spark, sf_small),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_summary_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(report_jobs.make_model_summary(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "description" not in scan and "vin" not in scan


def test_top_words_limit_before_shuffle(spark, sf_small):
    plan = _plan(report_jobs.segment_top_words(spark, sf_small))
    assert "WindowGroupLimit" in plan
