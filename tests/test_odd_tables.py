"""Every batch job runs on the small tables with NULLs, repeated rows and keys."""

import os

import pytest

from carlytics.plans import cleaning_jobs, equivalent_sql, export_jobs, report_jobs
from tests.helpers import assert_same_rows, duckdb_rows, rows_of

JOBS = [
    getattr(module, name)
    for module in (cleaning_jobs, report_jobs, export_jobs)
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and name not in {"main", "raw_listings", "write_clean_table", "write_summary", "export_clean_csv",
                     "band_report_from_lines", "price_events", "export_lines", "inspect_export"}
]

@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_runs_on_odd_tables(spark, odd_dir, job):
    df = job(spark, odd_dir)
    rows = rows_of(df)
    sql = equivalent_sql.QUERIES.get(job.__name__)
    if sql is not None:
        assert_same_rows(rows, duckdb_rows(odd_dir, sql, df.columns))
