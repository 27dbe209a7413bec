"""Streaming jobs: final state equals the batch job, and restarts never double count.

Arrivals are small made-up listing and event rows written as Parquet files
into a folder, some before a first run and some before a restart.
"""

import datetime as dt
import os

import pytest

from carlytics.operators import dealer_periods, events
from carlytics.sources.tables import PRICE_EVENT_SCHEMA
from carlytics.streaming import  price_events
from tests.fixtures import GOLDEN, raw_frame

MORE = [
    (13, "Ford", "Focus", "21000", "2018", "Austin", "12", "clean seats"),
    (1, "Ford", "Focus", "18999.99", "2018", "Austin", "15", "Clean car, price drop"),  # a later re-scrape
    (14, "Kia", "Soul", "55000", "2021", "Boston", "-2", "turbo seats seats"),
    (6, "Kia", "Rio", "9000", "19", "Boston", "30", "ok"),  # an exact repeat
]


def _write(spark, rows, folder, start):
    raw_frame(spark, rows, start).write.mode("append").parquet(folder)


def _all_rows(spark):
    first = raw_frame(spark, GOLDEN, dt.datetime(2024, 3, 1))
    second = raw_frame(spark, MORE, dt.datetime(2024, 3, 2))
    return first.unionByName(second)


def _events(rows):
    base = dt.datetime(2024, 5, 1)
    out = []
    for eid, lid, kind, price, t, r, src in rows:
        out.append((eid, lid, kind, price, base + dt.timedelta(hours=t), base + dt.timedelta(hours=r), src))
    return out


# event_id, listing_id, type, new_price, event hour, received hour, source (made-up feed rows)
EVENTS_1 = [
    (1, 100, "price_change", "20000", 1, 1, "web"),
    (2, 100, " PRICE_CHANGE", "18000", 2, 2, "feed"),
    (3, 200, "sold", None, 3, 3, "web"),
    (3, 200, "sold", None, 3, 3, "web"),
    (4, 300, "relisted", "9,000", 4, 4, "dealer_api"),
]
EVENTS_2 = [
    (2, 100, " PRICE_CHANGE", "18000", 2, 30, "feed"),
    (5, 100, "delisted", None, 5, 31, "web"),
    (6, 400, None, "100", 6, 32, "web"),
    (7, 300, "price_change", "8500", 7, 33, "web"),
]


def test_event_passed_on_again_counts_once(spark, scratch):
    """A table of an earlier version can hold an event in two batches."""
    out = scratch + "/events"
    for batch, rows in enumerate([EVENTS_1[:2], EVENTS_2[:2]]):
        spark.createDataFrame(_events(rows), PRICE_EVENT_SCHEMA).write.parquet(f"{out}/batch_id={batch}")
    assert sorted((r.event_id, r.received_at.day) for r in price_events.read_events_table(spark, out).collect()) == [
        (1, 1), (2, 1), (5, 2),
    ]
    assert [(r.listing_id, r.status, r.events) for r in price_events.read_listing_state(spark, out).collect()] == [
        (100, "delisted", 3)
    ]


# change_id, dealer_id, name, city, state, rating, day of change, day received (made-up dealers)
CHANGES = [
    (1, 7, "Oak Cars", "Austin", "TX", 4.0, 1, 1),
    (2, 7, "Oak Cars", "Austin", "TX", 4.0, 3, 3),
    (4, 7, "Oak Cars", "Austin", "TX", None, 5, 5),
    (5, 7, "Oak Cars", "Austin", "TX", 4.0, 9, 9),
    (6, 8, "Elm Cars", "Boston", "MA", None, 2, 9),
    (3, 7, "Oak Autos", "Austin", "TX", 4.0, 2, 10),
    (7, 8, "Elm Motors", "Boston", "MA", None, 2, 11),
]
