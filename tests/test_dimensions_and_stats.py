"""Catalog matching, dealer checks and the statistical summaries, against brute force."""

import math
from collections import defaultdict

import numpy as np

from carlytics.plans import cleaning_jobs, report_jobs
from carlytics.sources.tables import read_table


def _catalog_lookup(spark, sf_small):
    lookup = {}
    for r in read_table(spark, sf_small, "make_catalog").collect():
        for name in [r.make_name, *(r.aliases or [])]:
            key = name.casefold()
            if key not in lookup or r.make_id < lookup[key][0]:
                lookup[key] = (r.make_id, r.make_name)
    return lookup


def test_make_catalog_match(spark, sf_small):
    lookup = _catalog_lookup(spark, sf_small)
    counts = defaultdict(int)
    for r in read_table(spark, sf_small, "car_listings").select("make_name").collect():
        counts[r.make_name] += 1
    got = {r.raw_make: (r.make_id, r.catalog_make, r.rows) for r in report_jobs.make_catalog_match(spark, sf_small).collect()}
    assert len(got) == len(counts)
    for raw, n in counts.items():
        match = lookup.get(raw.strip().casefold()) if raw is not None else None
        assert got[raw] == (*(match or (None, None)), n), raw


def test_catalog_make_summary_totals(spark, sf_small):
    rows = report_jobs.catalog_make_summary(spark, sf_small).collect()
    clean_n = cleaning_jobs.clean_listings(spark, sf_small).count()
    assert sum(r.total_cars for r in rows) == clean_n
    assert sum(1 for r in rows if r.make_id is None) <= 1
    for r in rows:
        if r.avg_price is not None:
            assert r.min_price <= r.avg_price <= r.max_price


def test_quantiles_within_rank_error(spark, sf_small):
    prices = defaultdict(list)
    for r in cleaning_jobs.clean_listings(spark, sf_small).where("price is not null").collect():
        prices[(r.make_name, r.model_name)].append(r.price)
    got = report_jobs.approx_model_price_quantiles(spark, sf_small).collect()
    assert len(got) == len(prices)
    for r in got:
        xs = sorted(prices[(r.make_name, r.model_name)])
        n = len(xs)
        assert r.n == n and r.p50_price <= r.p90_price
        for p, v in ((0.5, r.p50_price), (0.9, r.p90_price)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_models_within_error(spark, sf_small):
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in cleaning_jobs.clean_listings(spark, sf_small).collect():
        exact[r.city].add((r.make_name, r.model_name))
        rows[r.city] += 1
    got = report_jobs.approx_distinct_models_by_city(spark, sf_small).collect()
    assert len(got) == len(exact)
    for r in got:
        e = len(exact[r.city])
        assert r.listings == rows[r.city]
        assert abs(r.approx_models - e) <= max(1, 0.1 * e)


def test_price_trend_matches_least_squares(spark, sf_small):
    pts = defaultdict(list)
    for r in cleaning_jobs.clean_listings(spark, sf_small).where("price is not null and year is not null").collect():
        pts[(r.make_name, r.model_name)].append((r.year, r.price))
    got = report_jobs.model_price_trend(spark, sf_small).collect()
    assert len(got) == len(pts)
    for r in got:
        xy = np.array(pts[(r.make_name, r.model_name)], dtype=float)
        assert r.n == len(xy)
        assert math.isclose(r.mean_price, xy[:, 1].mean(), rel_tol=1e-9)
        if len(set(xy[:, 0])) < 2:
            assert r.slope is None and r.intercept is None
        else:
            slope, intercept = np.polyfit(xy[:, 0], xy[:, 1], 1)
            assert math.isclose(r.slope, slope, rel_tol=1e-6, abs_tol=1e-6)
            assert math.isclose(r.intercept, intercept, rel_tol=1e-6, abs_tol=1e-3)


def test_estimator_beats_mean_on_held_out_rows(spark, sf_small):
    from pyspark.sql import functions as F

    from carlytics.operators import estimator

    clean = cleaning_jobs.clean_listings(spark, sf_small).where("price > 0")
    train, test = clean.randomSplit([0.8, 0.2], seed=7)
    model = estimator.train_price_model(train)
    scored = estimator.score_listings(model, test)
    mean_log = train.select(F.avg(F.log1p("price"))).first()[0]
    err = scored.select(
        F.avg(F.abs(F.log1p("predicted_price") - F.log1p("price"))).alias("model"),
        F.avg(F.abs(F.lit(mean_log) - F.log1p("price"))).alias("base"),
    ).first()
    assert err.model < err.base
    assert scored.count() == test.count()


def test_orphans_and_dealers_are_disjoint(spark, sf_small):
    dealers = {r.dealer_id for r in read_table(spark, sf_small, "dealers").collect()}
    orphans = report_jobs.orphan_dealer_refs(spark, sf_small).collect()
    assert all(r.dealer_id not in dealers and r.rows >= r.listings >= 1 for r in orphans)


def test_price_drop_summary_against_history(spark, sf_small):
    hist = {r.listing_id: list(r.prices) for r in report_jobs.listing_price_history(spark, sf_small).collect()}
    cur = {r.listing_id: (r.make_name, r.model_name) for r in report_jobs.current_clean_listings(spark, sf_small).collect()}
    expected = defaultdict(lambda: [0, 0, 0, []])
    for lid, prices in hist.items():
        if lid not in cur:
            continue
        e = expected[cur[lid]]
        drops = sum(1 for a, b in zip(prices, prices[1:]) if b < a)
        e[0] += 1
        e[1] += drops > 0
        e[2] += drops
        if len(prices) >= 2 and prices[0] > 0:
            e[3].append((prices[0] - prices[-1]) / prices[0])
    got = report_jobs.price_drop_summary(spark, sf_small).collect()
    assert len(got) == len(expected)
    for r in got:
        n, cut, cuts, shares = expected[(r.make_name, r.model_name)]
        assert (r.listings_with_offers, r.listings_cut, r.price_cuts) == (n, cut, cuts)
        if shares:
            assert math.isclose(r.drop_share, sum(shares) / len(shares), rel_tol=1e-9, abs_tol=1e-12)
        else:
            assert r.drop_share is None


def test_city_spelling_variants_against_python(spark, sf_small):
    import unicodedata

    counts = defaultdict(int)
    for r in read_table(spark, sf_small, "car_listings").select("city").collect():
        if r.city is not None:
            counts[r.city] += 1
    keys = defaultdict(list)
    for city in counts:
        keys[unicodedata.normalize("NFC", city).strip().upper().lower()].append(city)
    expected = {
        k: (sorted(v, key=lambda t: t.encode("utf-8")), len(v), sum(counts[c] for c in v))
        for k, v in keys.items()
        if len(v) >= 2
    }
    got = {r.city_key: (list(r.variants), r.variant_count, r.rows) for r in report_jobs.city_spelling_variants(spark, sf_small).collect()}
    assert got == expected and got
