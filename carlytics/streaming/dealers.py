"""The history of dealers, kept while changes arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carlytics.operators.dealer_periods import counting_changes, dealer_periods
from carlytics.sources.tables import DEALER_CHANGE_SCHEMA
from carlytics.streaming.batches import read_batches, store_batches


def stream_dealer_changes(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int = 100,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge arriving changes into the table in `output_dir`, keyed by dealer and time of change.

    A late change takes its place in the past when `read_dealer_history` derives the periods.
    """
    changes = (
        spark.readStream.schema(DEALER_CHANGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    )
    return store_batches(changes, output_dir, checkpoint_dir, trigger, reduce=counting_changes)


def read_dealer_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """The dealers' periods as of the last micro-batch of `stream_dealer_changes`."""
    return dealer_periods(read_batches(spark, output_dir))
