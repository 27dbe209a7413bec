"""CSV writer and readers keep text exactly (made-up awkward values)."""

import os

import pytest
from pyspark.sql import functions as F

from carlytics.sources.csv_files import read_csv, read_string_csv, write_csv

AWKWARD = [
    "a,b",
    'say "hi"',
    "line1\nline2",
    "back\\slash",
    "  padded  ",
    "ends with \\",
    '"',
    '\\"',
    "crlf\r\nend",
    "café 車 🚗",
    "",
    None,
]


def test_round_trip_keeps_text(spark, scratch):
    df = spark.createDataFrame([(i, v, 1.5 * i) for i, v in enumerate(AWKWARD)], "id bigint, text string, x double")
    write_csv(df.repartition(3), scratch + "/out")
    back = {r.id: (r.text, r.x) for r in read_csv(spark, scratch + "/out", "id bigint, text string, x double").collect()}
    expected = {i: (None if v == "" else v, 1.5 * i) for i, v in enumerate(AWKWARD)}
    assert back == expected


def test_string_reader_uses_header_names(spark, scratch):
    df = spark.createDataFrame([(v, str(i)) for i, v in enumerate(AWKWARD)], "text string, n string")
    write_csv(df.repartition(2), scratch + "/out")
    back = read_string_csv(spark, scratch + "/out", ["n", "text"])
    assert back.columns == ["n", "text"]
    got = sorted((r.n, r.text) for r in back.collect())
    assert got == sorted((str(i), None if v == "" else v) for i, v in enumerate(AWKWARD))


def test_large_output_is_read_by_many_tasks(spark, scratch):
    write_csv(spark.range(450_000).coalesce(1).select("id", F.lit("two\nlines").alias("text")), scratch + "/out")
    whole = F.count_if(F.col("text") == "two\nlines")
    files = read_string_csv(spark, scratch + "/out").groupBy(F.input_file_name()).agg(whole.alias("rows")).collect()
    assert sorted(f.rows for f in files) == [50_000, 200_000, 200_000]


# Made up for the test: quotes inside unquoted fields, text after a closing quote, short and long records, empty lines.
STRAY_QUOTES = [
    '5" rim,b', '"a"b"c,d', 'x,"y" z', "only", "1,2,3", "", '"",""""',
    ',"two\n\nlines, ""5"""', 'a,"\n"', 'é,"車\n"', 'w,"a\r\nb"',
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_large_file_is_read_by_many_tasks(spark, scratch, line_end):
    os.mkdir(scratch + "/in")
    with open(scratch + "/in/raw.csv", "w", encoding="utf-8", newline="") as out:
        out.write(line_end.join(["n,text", *STRAY_QUOTES * 40, 'last,"' + "long\n" * 300 + '"', 'open,"never', "closed", ""]))
    one_task = read_csv(spark, scratch + "/in", "n string, text string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        spread = read_csv(spark, scratch + "/in", "n string, text string", one_task_bytes=500)
        by_name = read_string_csv(spark, scratch + "/in", ["text", "n"], one_task_bytes=500)
        assert one_task.rdd.getNumPartitions() == 1 and spread.rdd.getNumPartitions() > 10
        expected = sorted(one_task.collect(), key=str)
        assert len(expected) == 402
        assert sorted(spread.collect(), key=str) == expected
        assert sorted(by_name.select("n", "text").collect(), key=str) == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
