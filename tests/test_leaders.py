"""Price leaders against a comparison of all pairs of brands in plain SQL, and by hand."""

import datetime as dt

import pytest

from shelfscope import jobs
from shelfscope.plans import leaders
from support import assert_same_rows, duck, table_folder


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_leaders_equal_a_comparison_of_all_pairs(spark, name):
    assert_same_rows(jobs.price_leaders(spark, table_folder(name)), duck(table_folder(name)), leaders.PRICE_LEADERS_SQL)


def test_the_follower_is_told_from_the_leader(spark):
    """Made-up prices: one brand cuts on some Mondays and the other three days later."""
    start, rows = dt.date(2025, 1, 6), []
    for week in range(0, 60, 10):
        monday = start + dt.timedelta(weeks=week)
        for brand, day in (("Lead", monday), ("FOLLOW", monday + dt.timedelta(days=3)), ("", monday), (None, monday)):
            rows += [(f"p{brand}", brand, None, day - dt.timedelta(days=20), 10.0), (f"p{brand}", brand, None, day, 9.5)]
    rows += [("unknown", "Lead", None, start, 1.0), ("pLead", "Lead", None, None, 1.0), ("x", "Other", "A", start, 0.0)]
    fact = spark.createDataFrame(rows, "product_id string, brand_name string, category string, snapshot_date date, sale_price double")
    found = leaders.price_leaders(fact, days=7).collect()
    # From 20 days before the first cut to the last one are 374 dates; 7 are answered for each of six cuts.
    assert [tuple(r) for r in found] == [(None, "follow", "lead", 6, 100.0, pytest.approx(42 / 374 * 100))]
    assert leaders.price_leaders(fact, days=2).count() == 0
    assert leaders.price_leaders(fact.limit(0)).count() == 0


def test_a_cut_is_exact(spark):
    prices = [(9.5, 10.0, True), (18.99, 19.99, True), (18.9905, 19.99, True), (18.9906, 19.99, False), (0.95e30, 1e30, True), (1e30, 1e30, False), (5.0, None, None)]
    rows = spark.createDataFrame(prices, "now double, before double, expected boolean")
    assert all(r[0] == r[1] for r in rows.select("expected", leaders.is_cut(rows.now, rows.before, 5)).collect())


def test_leaders_are_never_sent_whole_to_every_task(spark, capsys):
    """A category's leaders are repeated for every part, so a table that looks small may be very large."""
    rows = [("a", "A", "x", dt.date(2025, 1, d), 10.0 / d) for d in range(1, 9)] + [("b", "B", "x", dt.date(2025, 1, d), 10.0 / d) for d in range(1, 9)]
    fact = spark.createDataFrame(rows, "product_id string, brand_name string, category string, snapshot_date date, sale_price double")
    found = leaders.price_leaders(fact)
    assert found.count() == 2
    found.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [area" in line]
    assert joins and not any("Broadcast" in line for line in joins)
