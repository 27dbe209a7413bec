"""The city/year/band report kept current while export part files arrive.

New files in the folder are picked up as they appear (`maxFilesPerTrigger`),
read as physical lines, parsed one line at a time as the line-based report
does, and stored as the same figures per group as the listing stream report.
The file source logs which files it has read, so a restart reads each file
exactly once.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from carlytics.functions.columns import price_band
from carlytics.sources import export_lines as lines_ops
from carlytics.streaming.listings import store_band_figures


def stream_export_band_report(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int = 100,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the line-based band report in `output_dir` current as part files land in `source_dir`.

    Read the result with `carlytics.streaming.listings.read_band_report`.
    """
    lines = spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", files_per_batch).text(source_dir)
    parsed = lines_ops.parse_csv_lines(lines_ops.drop_header_lines(lines), keep=())
    rows = lines_ops.keep_measurable(parsed, keep=()).withColumn("price_range", price_band("price"))
    return store_band_figures(rows, output_dir, checkpoint_dir, trigger)
