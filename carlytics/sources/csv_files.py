"""CSV sources and sinks for listing tables.

Writers and readers agree on one dialect: fields holding a comma, quote or
line break are quoted, an inner quote is doubled, and outer white space is
kept as data. Readers take a declared schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlytics.sources.csv_records import largest_file, read_records

# Options shared by writer and reader so text survives a round trip.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

ROWS_PER_FILE = 200_000

# Larger files are read by many tasks.
ONE_TASK_BYTES = 128 * 1024 * 1024


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write `df` as a folder of headed CSV part files, replacing earlier output.

    A small file is read by one task and a large one takes two passes, so no file gets more than `rows_per_file` rows.
    """
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).options(**CSV_DIALECT).csv(path)


def _spread_large_files(spark: SparkSession, path: str, df: DataFrame, one_task_bytes: int) -> DataFrame:
    """`df`, read from the multi-line CSV files under `path`, or the same rows read by many tasks if a file is large."""
    if largest_file(spark, path) <= one_task_bytes:
        return df
    header = spark.read.options(**CSV_DIALECT).option("multiLine", "true").csv(path).columns
    if header != df.columns:
        return df  # Spark's reader decides whether these columns fit.
    fields = F.from_csv("record", df.schema.toDDL(), {**CSV_DIALECT, "header": "false", "mode": "PERMISSIVE"})
    return read_records(spark, path).select(fields.alias("fields")).select("fields.*")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None,
    multiline: bool = True,
    one_task_bytes: int = ONE_TASK_BYTES,
) -> DataFrame:
    """Read headed CSV files under `path` (a file, folder or glob) with `schema`.

    Quoted fields may span lines; malformed records are kept (PERMISSIVE).
    Empty fields, quoted or not, come back NULL. With `schema=None` the column
    types are inferred, which costs an extra pass over the files and makes
    validation see numbers re-printed as text (`2019` becomes `2019.0`), so
    jobs declare a schema instead. A file of more than `one_task_bytes` is read
    by many tasks.
    """
    reader = (
        spark.read.options(**CSV_DIALECT)
        .option("multiLine", "true" if multiline else "false")
        .option("mode", "PERMISSIVE")
    )
    if schema is None:
        df = reader.option("inferSchema", "true").csv(path)
    else:
        df = reader.option("enforceSchema", "false").schema(schema).csv(path)
    if multiline:
        df = _spread_large_files(spark, path, df, one_task_bytes)
    return df.select(
        *[
            F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def text_schema(columns) -> str:
    """A declared schema reading every named column as text."""
    return ", ".join(f"`{c}` string" for c in columns)


def read_string_csv(
    spark: SparkSession, path: str, columns=None, one_task_bytes: int = ONE_TASK_BYTES
) -> DataFrame:
    """Read a folder of headed CSV parts by header name, every column as text.

    Column names come from the header line; `columns`, when given, selects and
    orders them by name. Empty fields come back NULL. A file of more than
    `one_task_bytes` is read by many tasks.
    """
    df = (
        spark.read.options(**CSV_DIALECT)
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .csv(path)
    )
    df = _spread_large_files(spark, path, df, one_task_bytes)
    names = list(columns) if columns else df.columns
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in names])
