"""Small hand-made listing tables for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from carlytics.sources.tables import RAW_LISTING_SCHEMA

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)

# id, make, model, price, year, city, days, description
GOLDEN = [
    (1, "Ford", "Focus", "19999.99", "2018", "Austin", "10", "Clean car, clean title"),
    (2, "Ford", "Focus", "20000", "2018", "Austin", "20", "Heated seats heated mirrors"),
    (3, "Ford", "Focus", "50000", "2018", "Austin", "25", "New tires, new seats"),
    (4, "Ford", "F-150", "50000.01", "2020", "Austin", "5", "V8 4x4 café tow-hitch"),
    (5, "Ford", "F-150", "$30,000", "2019", "Austin", "7", "bad price"),
    (6, "Kia", "Rio", "9000", "19", "Boston", "30", "ok"),
    (7, "Kia", "Soul", "12000", "2017", "NULL", "4", "None"),
    (8, "Kia", "Soul", "14000", "2016", "Boston", "n/a", "bad days"),
    (9, "None", "Civic", "15000", "2018", "Boston", "3", "dropped"),
    (10, "Ram", "1500", "40000", "2019", "Boston", "3", "dropped"),
    (11, "Chevrolet", "Equinox", "25000", "2019", "Boston", "3", "dropped"),
    (12, "Audi", "AM/FM Stereo", "25000", "2019", "Boston", "3", "dropped"),
]


def raw_rows(rows, start=T0):
    """Expand (id, make, model, price, year, city, days, description) to full raw rows."""
    out = []
    for i, (lid, make, model, price, year, city, days, desc) in enumerate(rows):
        ts = start + dt.timedelta(minutes=i)
        out.append(
            (lid, None, make, model, None, None, price, year, None, city, None, days, None, desc, ts, ts)
        )
    return out


def raw_frame(spark, rows, start=T0):
    return spark.createDataFrame(raw_rows(rows, start), RAW_LISTING_SCHEMA)
