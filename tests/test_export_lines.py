"""Line-by-line parsing of exported CSV, checked against Python's csv module."""

import csv
import math
import re
from collections import Counter, defaultdict

from carlytics.plans import export_jobs
from carlytics.sources import export_lines as L
from carlytics.sources.tables import read_table
from tests.helpers import assert_same_rows, rows_of

HEADER = "make_name,model_name,price,year,city,daysonmarket,description"
NUMBER = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


def py_fields(value):
    return next(csv.reader([value]))


def py_number(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


def test_parse_matches_python_csv(spark, sf_small):
    lines = read_table(spark, sf_small, "export_lines").where(f"value <> '{HEADER}'")
    got = {r.line_id: r for r in L.parse_csv_lines(lines).collect()}
    for r in lines.collect():
        fields = py_fields(r.value)
        g = got[r.line_id]
        assert g.n_fields == len(fields), r.value
        padded = (fields + [None] * 7)[:7]
        assert [g.make_name, g.model_name, g.price, g.year, g.city, g.daysonmarket, g.description] == [
            f if f else None for f in padded
        ], r.value


def test_quote_rules(spark):
    # Made-up lines covering each quoting rule.
    values = ['a,"b,c",d', '"x""y",z', '"ab"x"y,q', '"unclosed,abc', "a,,b", "", ",", 'p"q,r\\s']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")
    got = [list(r.f) for r in df.select("line_id", L.split_fields(df.value).alias("f")).orderBy("line_id").collect()]
    assert got == [py_fields(v) for v in values]


def test_field_count_of_blank_lines(spark):
    lines = spark.createDataFrame([(1, ""), (2, " "), (3, "\t "), (4, ","), (5, '""')], "line_id long, value string")
    parsed = {r.line_id: r for r in L.parse_csv_lines(lines).collect()}
    assert {i: r.n_fields for i, r in parsed.items()} == {1: 0, 2: 1, 3: 1, 4: 2, 5: 1}
    assert [parsed[i].make_name for i in range(1, 6)] == [None, " ", "\t ", None, None]


def _python_report(values):
    groups = defaultdict(lambda: [0, 0.0, Counter()])
    for v in values:
        if v == HEADER:
            continue
        f = py_fields(v)
        if len(f) < 7:
            continue
        price, days = py_number(f[2]), py_number(f[5])
        if price is None or days is None:
            continue
        year = int(f[3]) if re.fullmatch(r"[0-9]+", f[3]) else None
        city = f[4] or None
        band = "high" if price > 50000 else "medium" if price >= 20000 else "low"
        g = groups[(city, year, band)]
        g[0] += 1
        g[1] += days
        text = (f[6] or "").lower()
        g[2].update(w for w in re.findall(r"[^\W]+", text) if re.fullmatch(r"[a-z]{3,}", w))
    out = []
    for (city, year, band), (n, days, words) in groups.items():
        top = [w for w, _ in sorted(words.items(), key=lambda kv: (-kv[1], kv[0]))[:3]]
        out.append((city, year, band, n, round(days / n, 1), tuple(top)))
    return out


def test_report_from_export_matches_python(spark, sf_small):
    values = [r.value for r in read_table(spark, sf_small, "export_lines").select("value").collect()]
    got = rows_of(export_jobs.city_year_band_report_from_export(spark, sf_small))
    assert_same_rows(got, _python_report(values))


def test_rejects_law(spark, sf_small):
    total = read_table(spark, sf_small, "export_lines").count()
    headers = read_table(spark, sf_small, "export_lines").where(f"value = '{HEADER}'").count()
    kept = export_jobs.reject_malformed_rows(spark, sf_small).count()
    rejects = export_jobs.export_rejects(spark, sf_small)
    assert headers + kept + rejects.count() == total
    assert {r.reason for r in rejects.select("reason").distinct().collect()} <= {"short", "bad_number"}


def _python_line_outcome(value):
    """('header'|'short'|'bad_number'|'kept', typed record or None) for one line."""
    if value == HEADER:
        return "header", None
    f = py_fields(value)
    if len(f) < 7:
        return "short", None
    price, days = py_number(f[2]), py_number(f[5])
    if price is None or days is None:
        return "bad_number", None
    year = int(f[3]) if re.fullmatch(r"[0-9]+", f[3]) else None
    return "kept", (f[0] or None, f[1] or None, price, year, f[4] or None, days, f[6] or None)


def test_kept_and_rejected_lines_match_python(spark, sf_small):
    lines = read_table(spark, sf_small, "export_lines").collect()
    outcome = {r.line_id: _python_line_outcome(r.value) for r in lines}
    kept = {
        r.line_id: (r.make_name, r.model_name, r.price, r.year, r.city, r.daysonmarket, r.description)
        for r in export_jobs.reject_malformed_rows(spark, sf_small).collect()
    }
    rejected = {r.line_id: r.reason for r in export_jobs.export_rejects(spark, sf_small).collect()}
    for line_id, (kind, record) in outcome.items():
        if kind == "kept":
            assert kept[line_id] == record
        elif kind == "header":
            assert line_id not in kept and line_id not in rejected
        else:
            assert rejected[line_id] == kind
