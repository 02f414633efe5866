"""Skylines, price tiers and level shifts against exhaustive searches on small made-up data."""

import datetime as dt
import itertools
import random

import numpy as np

from shelfscope import jobs
from shelfscope.plans.positioning import best_offers_by_category, least_spread, level_cuts, natural_price_tiers, price_level_shifts
from support import table_folder

CATALOG = "category string, product_id string, product_name string, sale_price double, rating double, review_count bigint"


def beats(a, b):
    return a[3] <= b[3] and a[4] >= b[4] and a[5] >= b[5] and a[3:] != b[3:]


def test_best_offers_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["A", "B", "", None]), str(i), "x", float(rng.randint(1, 12)), rng.randint(0, 10) / 2, rng.randint(0, 12)) for i in range(500)]
    odd = [("A", "n1", "x", None, 5.0, 99), ("A", "n2", "x", 0.5, None, 99), ("A", "n3", "x", 0.5, 7.0, 99), ("A", "n4", "x", 0.5, 5.0, None), ("A", "n5", "x", 0.0, 5.0, 99)]
    found = best_offers_by_category(spark.createDataFrame(rows + odd, CATALOG), parts=3).collect()
    assert sorted(map(tuple, found), key=repr) == sorted((r for r in rows if not any(o[0] == r[0] and beats(o, r) for o in rows)), key=repr)


def spread_of(values, weights, cuts):
    runs = list(zip(np.split(values, cuts), np.split(weights, cuts)))
    return sum(float(np.sum(w * (v - np.average(v, weights=w)) ** 2)) for v, w in runs)


def test_tiers_have_the_least_spread(spark):
    rng = np.random.default_rng(4)
    for _ in range(60):
        n, k = int(rng.integers(1, 10)), int(rng.integers(1, 6))
        values, weights = np.sort(rng.normal(size=n)), rng.integers(1, 5, n)
        starts = least_spread(values, weights, k)
        assert starts[0] == 0 and len(starts) == min(k, n)
        best = min(spread_of(values, weights, list(c)) for c in itertools.combinations(range(1, n), min(k, n) - 1))
        assert np.isclose(spread_of(values, weights, starts[1:]), best, atol=1e-12)
    rows = [("A", str(i), "x", p, 4.0, 1) for i, p in enumerate([1.0, 1.1, 1.1, 9.0, 9.5, 80.0])] + [(None, "n", "x", 5.0, 4.0, 1), ("A", "z", "x", None, 4.0, 1)]
    found = natural_price_tiers(spark.createDataFrame(rows, CATALOG), k=3).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([("A", 1, 1.0, 1.1, 3), ("A", 2, 9.0, 9.5, 2), ("A", 3, 80.0, 80.0, 1), (None, 1, 5.0, 5.0, 1)], key=repr)


def test_cuts_cost_least():
    rng = np.random.default_rng(5)
    for _ in range(80):
        n = int(rng.integers(1, 12))
        x = np.repeat(rng.normal(size=n), rng.integers(1, 4, n))[:n] + rng.normal(size=n) * 0.05
        price = 3.0 * np.mean(np.diff(x) ** 2) / 2 if n > 1 else 0.0
        options = [c for size in range(n) for c in itertools.combinations(range(1, n), size) if all(b - a >= 2 for a, b in itertools.pairwise([0, *c, n]))]
        costs = [spread_of(x, np.ones(n), list(c)) + price * len(c) for c in options]
        found = level_cuts(x, 2, 3.0)
        assert not options and not found or np.isclose(spread_of(x, np.ones(n), found) + price * len(found), min(costs), atol=1e-9)


def test_planted_shift_is_found_and_flat_prices_have_none(spark):
    start = dt.date(2025, 1, 6)
    series = {"shift": [10.0, 10.2, 9.9, 10.1, 20.0, 20.3, 19.8, 20.1, 20.0], "flat": [5.0] * 12, "promotion": [8.0, 8.0, 8.1, 4.0, 8.0, 8.1, 8.0], "short": [1.0, 9.0], "unknown": [1.0] * 5 + [9.0] * 5}
    rows = [(p, start + dt.timedelta(weeks=i), v) for p, prices in series.items() for i, v in enumerate(prices)] + [("shift", None, 500.0)]
    found = price_level_shifts(spark.createDataFrame(rows, "product_id string, snapshot_date date, sale_price double")).collect()
    assert [(r.product_id, r.shift_date) for r in found] == [("shift", start + dt.timedelta(weeks=4))]
    assert 95 < found[0].change_pct < 105 and np.isclose(found[0].level_before, np.exp(np.mean(np.log(series["shift"][:4]))))


def test_jobs_run_on_the_tables(spark):
    folder = table_folder("sf0.001")
    tiers = jobs.natural_price_tiers(spark, folder).groupBy().sum("products").first()[0]
    assert tiers == jobs.current_catalog(spark, folder).where("sale_price > 0").count()
    assert jobs.best_offers_by_category(spark, folder).count() > 0 and jobs.price_level_shifts(spark, folder).columns[0] == "product_id"


def test_best_offers_compute_the_catalog_once(spark, capsys):
    """The result reads written offers, so what the catalog was made from is not computed again."""
    cur = spark.createDataFrame([("Tools", "P", "Hammer", 5.0, 4.0, 10)], CATALOG).distinct()
    best_offers_by_category(cur).explain()
    assert "HashAggregate" not in capsys.readouterr().out
