"""Stock, price index, price cube, distinctive words and spelling suggestions on small hand-made tables."""

import datetime as dt
import random

import pytest

from carlytics.operators import make_words, price_cube, price_index, spelling, stock
from carlytics.sources.tables import CLEAN_SCHEMA, PRICE_EVENT_SCHEMA

CATALOG = "make_id bigint, make_name string, country string, segment string, aliases array<string>"


def _day(day, hour=12, month=1):
    return dt.datetime(2024, month, day, hour)


def _clean(spark, rows, extra=""):
    """Clean rows of (id, make, model, price, year, city, description, *extra)."""
    full = [(i, make, model, price, year, city, None, text, *more) for i, make, model, price, year, city, text, *more in rows]
    return spark.createDataFrame(full, CLEAN_SCHEMA + extra)


def test_daily_stock_fills_days_without_events(spark):
    scrapes = [(1, _day(1)), (2, _day(2)), (2, _day(2, 13)), (3, _day(3)), (4, _day(1)), (1, _day(9))]
    events = [
        (1, 1, " SOLD", _day(4)),
        (2, 1, "relisted", _day(7, 0)),
        (3, 2, "sold", _day(2, 13)),  # at the time of a scrape, which it outranks
        (4, 3, "price_change", _day(5)),
        (5, 3, "delisted", _day(5)),  # of two events at one time the greater id counts
        (6, 1, "sold", _day(20)),  # after the last scrape
        (7, 3, "viewed", _day(6)),
    ]
    raw = spark.createDataFrame(scrapes, "listing_id bigint, scraped_at timestamp_ntz")
    feed = spark.createDataFrame([(e, i, kind, None, at, at, "web") for e, i, kind, at in events], PRICE_EVENT_SCHEMA)
    current = spark.createDataFrame([(1, "Ford"), (2, "Ford"), (3, "Kia")], "listing_id bigint, make_name string")
    got = {(r.day.day, r.make_name): r.listings for r in stock.daily_stock(feed, raw, current).collect()}
    assert got == {(d, "Ford"): 1 for d in (1, 2, 3, 7, 8, 9)} | {(3, "Kia"): 1, (4, "Kia"): 1}
    assert stock.daily_stock(feed, raw.where("false"), current).collect() == []


def test_price_index_skips_empty_months_and_keeps_its_level(spark):
    rows = [
        (1, "Ford", "Focus", 100.0, 2018, None, None, _day(1)),
        (2, "Ford", "Focus", 300.0, 2018, None, None, _day(2)),
        (3, "Kia", "Rio", 50.0, 2019, None, None, _day(3)),
        # February is empty. In March, only the Focus can be compared: 400 to 2 * 300.
        (4, "Ford", "Focus", 300.0, 2018, None, None, _day(1, month=3)),
        (5, "Kia", "Rio", 999.0, 2020, None, None, _day(1, month=3)),
        (6, "Kia", "Rio", None, 2019, None, None, _day(1, month=3)),
        (7, "Audi", "A4", 10.0, 2019, None, None, _day(1, month=4)),  # nothing in common with March
        (8, "Audi", "A4", 0.0, 2019, None, None, _day(1, month=5)),
        (9, "Audi", "A4", 5.0, 2019, None, None, _day(1, month=6)),  # no ratio to a price of 0
    ]
    got = price_index.monthly_price_index(_clean(spark, rows, ", scraped_at timestamp_ntz")).orderBy("month").collect()
    assert [(r.month.month, r.listings, r.matched_cells, r.month_ratio, r.price_index) for r in got] == [
        (1, 3, 0, None, 100.0), (3, 2, 1, 1.5, 150.0), (4, 1, 0, None, 150.0), (5, 1, 1, 0.0, 0.0), (6, 1, 1, None, 0.0),
    ]


def test_cube_tells_subtotals_from_missing_values(spark):
    rows = [
        (1, "Ford", "Focus", 100.0, 2018, "Austin", None),
        (2, "Ford", "Focus", 200.01, None, None, None),
        (3, "Ford", "F-150", None, 2018, None, None),
        (4, "Kia", "Rio", 10.0, 2018, "Austin", None),
    ]
    got = price_cube.listing_price_cube(_clean(spark, rows)).collect()
    cube = {tuple(r)[:8]: tuple(r)[8:] for r in got}
    assert len(cube) == len(got)
    flags = {key[:4] for key in cube}
    assert len(flags) == 12 and all(make or not model for make, model, _, _ in flags)
    assert all(sum(v[0] for key, v in cube.items() if key[:4] == f) == 4 for f in flags)
    yes, no = True, False
    assert cube[no, no, no, no, None, None, None, None] == (4, 10.0, 200.01, 103.34)
    assert cube[yes, no, no, no, "Ford", None, None, None] == (3, 100.0, 200.01, 150.01)
    assert cube[yes, no, yes, no, "Ford", None, None, None] == (2, 200.01, 200.01, 200.01)  # without a city
    assert cube[yes, yes, yes, yes, "Ford", "F-150", None, 2018] == (1, None, None, None)


def test_distinctive_words_rank_equal_fractions_by_word(spark):
    texts = {
        "Ford": ["tow tow hitch", "Tow radio", "radio"],
        " ford ": ["hitch"],
        "Kia": ["radio small", "small", None, "radio", "seats", "seats hitch"],
        "Unknown": ["tow tow small"],
    }
    rows = [(i, make, "m", None, None, None, text) for i, (make, text) in enumerate((m, t) for m, ts in texts.items() for t in ts)]
    catalog = spark.createDataFrame([(7, "Ford", "", "", []), (8, "Kiamo", "", "", ["Kia"]), (9, "Audi", "", "", [])], CATALOG)
    got = make_words.make_distinctive_words(_clean(spark, rows), catalog).collect()
    by_make = {}
    for r in sorted(got, key=lambda r: (r.make_id, r.rank)):
        by_make.setdefault((r.make_id, r.catalog_make), []).append((r.rank, r.word, r.listings, r.share, r.other_share))
    # Of 4 Ford and 6 Kia listings: hitch 2 and 1, radio 2 and 2, tow 2 and 0, seats and small 0 and 2.
    assert by_make == {
        (7, "Ford"): [(1, "tow", 2, 0.5, 0.0), (2, "hitch", 2, 0.5, 1 / 6), (3, "radio", 2, 0.5, 2 / 6)],
        (8, "Kiamo"): [(1, "seats", 2, 2 / 6, 0.0), (2, "small", 2, 2 / 6, 0.0)],
    }
    alone = make_words.make_distinctive_words(_clean(spark, rows), catalog.where("make_id = 7")).collect()
    assert [(r.word, r.share, r.other_share) for r in sorted(alone, key=lambda r: r.rank)] == [
        (w, 0.5, 0.0) for w in ("hitch", "radio", "tow")
    ]


def _edits(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, costs[0] = costs[0], i
        for j, y in enumerate(b, 1):
            before, costs[j] = costs[j], min(before + (x != y), costs[j] + 1, costs[j - 1] + 1)
    return costs[-1]


@pytest.mark.parametrize("seed", [1, 2])
def test_suggestions_match_a_comparison_of_all_pairs(spark, seed):
    rng = random.Random(seed)

    def name(longest=6):
        return "".join(rng.choice("abéßK") for _ in range(rng.randrange(1, longest)))

    makes = [(i, name(), "", "", [name() for _ in range(rng.randrange(3))]) for i in range(12)]
    typed = [name(9) for _ in range(150)] + ["None", "NULL", "", None, "  ", " Ab", "aB\t", "x" * 5000]
    raw = spark.createDataFrame([(t,) for t in typed], "make_name string")
    got = {r.raw_make: tuple(r)[1:] for r in spelling.make_spelling_suggestions(raw, spark.createDataFrame(makes, CATALOG)).collect()}
    expected = {}
    for text in {t for t in typed if t not in (None, "None", "NULL", "")}:
        found = [(_edits(text.strip().casefold(), n.casefold()), i, make) for i, make, *_, aliases in makes for n in [make, *aliases]]
        edits, make_id, make = min(found)
        if edits:
            expected[text] = (typed.count(text), *((make_id, make, edits) if edits <= 2 else (None, None, None)))
    assert got == expected
