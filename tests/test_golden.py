"""The cleaning and both reports on a hand-made table with known answers."""

from carlytics.operators import cleaning, segments, summary
from tests.fixtures import GOLDEN, raw_frame


def test_cleaning_keeps_first_eight_rows(spark):
    clean = cleaning.clean_listings(raw_frame(spark, GOLDEN))
    assert sorted(r.listing_id for r in clean.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_make_model_summary(spark):
    got = {
        (r.make_name, r.model_name): (r.total_cars, r.min_price, r.max_price, r.avg_price, list(r.years))
        for r in summary.make_model_summary(cleaning.clean_listings(raw_frame(spark, GOLDEN))).collect()
    }
    assert got == {
        ("Ford", "F-150"): (2, 50000.01, 50000.01, 50000.01, [2019, 2020]),
        ("Ford", "Focus"): (3, 19999.99, 50000.0, 30000.0, [2018]),
        ("Kia", "Rio"): (1, 9000.0, 9000.0, 9000.0, []),
        ("Kia", "Soul"): (2, 12000.0, 14000.0, 13000.0, [2016, 2017]),
    }


def test_city_year_band_report(spark):
    report = segments.city_year_band_report(cleaning.clean_listings(raw_frame(spark, GOLDEN)))
    got = {
        (r.city, r.year, r.price_range): (r.total_cars, r.avg_days, list(r.top_words)) for r in report.collect()
    }
    assert got == {
        ("Austin", 2018, "low"): (1, 10.0, ["clean", "car", "title"]),
        ("Austin", 2018, "medium"): (2, 22.5, ["heated", "new", "seats"]),
        ("Austin", 2020, "high"): (1, 5.0, ["hitch", "tow"]),
        ("Boston", None, "low"): (1, 30.0, []),
        (None, 2017, "low"): (1, 4.0, []),
    }


def test_quarantine_reasons_and_audit_law(spark):
    raw = raw_frame(spark, GOLDEN)
    reasons = {r.listing_id: r.reason for r in cleaning.quarantine(raw).collect()}
    assert reasons == {9: "missing_make_or_model", 10: "numeric_model", 11: "noise_model", 12: "noise_model"}
    audit = {r.step: r.rows for r in cleaning.cleaning_audit(raw).collect()}
    assert audit["input"] == 12 and audit["kept"] == 8
    assert audit["price_invalid"] == 1 and audit["year_invalid"] == 1 and audit["days_invalid"] == 1
    removed = audit["missing_make_or_model"] + audit["numeric_model"] + audit["noise_model"]
    assert audit["input"] == removed + audit["kept"]


def test_report_survives_repartitioning(spark):
    clean = cleaning.clean_listings(raw_frame(spark, GOLDEN))
    a = sorted(map(tuple, segments.city_year_band_report(clean).collect()), key=str)
    b = sorted(map(tuple, segments.city_year_band_report(clean.repartition(5)).collect()), key=str)
    assert a == b


def test_cleaning_drops_sparse_kept_columns(spark):
    raw = raw_frame(spark, GOLDEN)
    # trim_name is NULL in every made-up row; scraped_at never is.
    clean = cleaning.clean_listings(raw, keep=("trim_name", "scraped_at"), drop_sparse=True)
    assert clean.columns[-1] == "scraped_at" and "trim_name" not in clean.columns
    assert clean.count() == 8
