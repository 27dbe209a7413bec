"""Column rules checked value by value against plain Python statements of them."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carlytics.functions import columns as C
from carlytics.operators.dimensions import make_catalog_match
from carlytics.operators.latest import latest_per_key
from carlytics.operators.summary import make_model_summary, summary_sql


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_valid_decimal(spark):
    values = ["0", "12.5", "10000000", "007", "-5", ".5", "5.", "1e4", "1,000", " 5", "5\n", "NaN", "$5", None]
    assert _eval(spark, values, C.valid_decimal) == [0.0, 12.5, 1e7, 7.0] + [None] * 10


def test_valid_year(spark):
    values = ["0000", "9999", "2019", "19", "2019.0", " 2019", "2019\n", "+201", None]
    assert _eval(spark, values, C.valid_year) == [0, 9999, 2019] + [None] * 6


def test_finite_number(spark):
    values = ["12", "12.0", "-3", "4e1", " 7 ", "12.", ".5", "+2", "n/a", "NaN", "Infinity", "1e999", "", "1,2", "1d", None]
    expected = [12.0, 12.0, -3.0, 40.0, 7.0, 12.0, 0.5, 2.0] + [None] * 8
    assert _eval(spark, values, C.finite_number) == expected


def test_sentinels(spark):
    values = ["None", "NULL", "", "none", "null", " ", " None", "x"]
    assert _eval(spark, values, C.null_if_sentinel) == [None, None, None, "none", "null", " ", " None", "x"]


def test_numeric_and_noise_labels(spark):
    numeric = ["1500", "9-3", "3.5", "--", "F-150", "1500 ", "2500-HD", ""]
    assert _eval(spark, numeric, C.is_numeric_label) == [True, True, True, True, False, False, False, False]
    noise = ["AM/FM Stereo", "Marlin", "Vinta Sport", "base -- sport", "Rear Window Defroster", "F-150", "SIRIUS"]
    assert _eval(spark, noise, C.is_noise_label) == [True, True, True, True, True, False, True]


def test_price_band_edges(spark):
    values = [19999.99, 20000.0, 50000.0, 50000.01, None]
    assert _eval(spark, values, C.price_band, "double") == ["low", "medium", "medium", "high", None]


def test_words(spark):
    text = "Don't miss V8 turbo4 snake_case café all-wheel"
    assert _eval(spark, [text, None, "ok"], C.words) == [["don", "miss", "all", "wheel"], [], []]


def _python_words(text):
    runs = re.findall(r"[^\W]+", text.lower())
    return [w for w in runs if re.fullmatch(r"[a-z]{3,}", w)]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ é_-'4\n,ßİ", max_size=30), min_size=1, max_size=20))
def test_words_match_python(spark, texts):
    assert _eval(spark, texts, C.words) == [_python_words(t) for t in texts]


def test_round_tenths_examples(spark):
    values = [0.15, 0.25, 0.35, 0.45, 1.05, 2.5, -0.15, 99.0]
    assert _eval(spark, values, C.round_tenths_half_even, "double") == [round(v, 1) for v in values]


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
            st.integers(min_value=-100000, max_value=100000).map(lambda k: k / 20),
            st.tuples(st.integers(1, 10**6), st.integers(1, 400)).map(lambda t: t[0] / t[1]),
        ),
        min_size=1,
        max_size=50,
    )
)
def test_round_tenths_matches_python(spark, values):
    got = _eval(spark, values, C.round_tenths_half_even, "double")
    assert got == [round(v, 1) for v in values]


MEANS = {
    "below": ([100.0049999], 100.0),
    "small": ([0.0049999], 0.0),
    "half": ([1.13, 1.14], 1.14),
    "cent": ([0.01, 0.02], 0.02),
    "band_edge": ([19999.99, 20000.0], 20000.0),
    "half_alone": ([0.005], 0.01),
    "thirds": ([1.0, 1.0, 2.0], 1.33),
    "large": ([1e15 + 0.5, 1e15 + 0.5], 1e15 + 0.5),
    "beyond": ([1e30, 3e30], 2e30),
    "with_null": ([None, 2.0], 2.0),
    "none": ([None], None),
}


def test_mean_price_is_exact_in_every_form(spark):
    rows = [(name, "m", p, 2000) for name, (prices, _) in MEANS.items() for p in prices]
    clean = spark.createDataFrame(rows, "make_name string, model_name string, price double, year int")
    expected = {name: mean for name, (_, mean) in MEANS.items()}
    assert {r.make_name: r.avg_price for r in make_model_summary(clean).collect()} == expected
    clean.createOrReplaceTempView("means")
    assert {r.make_name: r.avg_price for r in summary_sql(spark, "means").collect()} == expected


def test_case_folding_joins_catalog_spellings(spark):
    raw = spark.createDataFrame([("straße",), (" KIA ",), ("Kıa",), (None,)], "make_name string")
    catalog = spark.createDataFrame([(1, "STRASSE", []), (2, "Kia", None)], "make_id bigint, make_name string, aliases array<string>")
    found = {r.raw_make: r.make_id for r in make_catalog_match(raw, catalog).collect()}
    assert found == {"straße": 1, " KIA ": 2, "Kıa": None, None: None}


def test_time_zone_does_not_move_timestamps(spark):
    # 02:30 on that day does not exist in New York.
    rows = [(1, "2024-03-10 02:30:00", "early"), (1, "2024-03-10 03:10:00", "late")]
    df = spark.createDataFrame(rows, "id int, at string, name string").withColumn("at", F.col("at").cast("timestamp_ntz"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert latest_per_key(df, "id", newer=("at",), tie=("name",)).first().name == "late"
            both = df.groupBy("id").agg(F.min("at").alias("a"), F.max("at").alias("b"))
            assert both.select(C.micros_between("a", "b").alias("d")).first().d == 40 * 60 * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_keyed_sample_hash(spark):
    import hashlib

    ids = [31000000001, 31000000002, 5, 0]
    expected = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) for i in ids]
    assert _eval(spark, ids, lambda c: C.keyed_sample_hash(c, 42), "bigint") == expected


def test_python_float_agrees_on_finite_numbers(spark):
    values = ["1e-3", "-0.0", "0005", "3.25e+2", "1E2", "\t8\t"]
    got = _eval(spark, values, C.finite_number)
    assert all(math.isclose(g, float(v)) for g, v in zip(got, values))
