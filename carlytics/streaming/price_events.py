"""The price event feed as a stream: each event passed on once, and the state of each listing.

Events have to arrive in `received_at` order: of several copies of an event, the
one kept is the least of the micro-batch in which its id first appears. Later copies,
however late they come, are found by their id in the table itself, so the stream keeps
no state of its own.

The table stores a batch under its number, so a batch that is run again replaces its own
rows. The state of each listing (status, current price, last event time, event count) is
read from the same table, so it can never disagree with the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carlytics.operators import events as ev
from carlytics.sources.tables import PRICE_EVENT_SCHEMA
from carlytics.streaming.batches import read_batches, store_batches


def read_event_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 100) -> DataFrame:
    return (
        spark.readStream.schema(PRICE_EVENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def first_deliveries(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Each event of a micro-batch that is not among the `earlier` ones, once: its first delivered copy."""
    events = ev.dedup_events(batch)
    if earlier is None:
        return events
    # Events without an id count as one event, which a join by id would not find.
    nameless_came = earlier.where("event_id is null").exists()
    new = events.join(earlier.select("event_id"), "event_id", "left_anti")
    return new.where(F.col("event_id").isNotNull() | ~nameless_came)


def stream_price_events(
    spark: SparkSession, source_dir: str, events_dir: str, checkpoint_dir: str, files_per_batch: int = 100,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Pass each event on once to the table in `events_dir`."""
    stream = read_event_stream(spark, source_dir, files_per_batch)
    return store_batches(stream, events_dir, checkpoint_dir, trigger, reduce=first_deliveries, with_earlier=True)


def read_events_table(spark: SparkSession, events_dir: str) -> DataFrame:
    """The events written by `stream_price_events`, each once.

    Tables begun with an earlier version may hold an event in two batches. The first copy is kept.
    """
    return ev.dedup_events(read_batches(spark, events_dir).drop("batch_id"))


def read_listing_state(spark: SparkSession, events_dir: str) -> DataFrame:
    """Status, current price, last event time and event count per listing, from the same table."""
    return ev.finish_state(ev.state_parts(ev.typed_events(read_events_table(spark, events_dir))))
