"""Boundary cases of the launch criteria, supply gaps and data tests."""

import datetime as dt

from shelfscope.operators.checks import check_unique, out_of_range
from shelfscope.plans.market import launch_readiness, supply_gaps

# Made-up catalog rows for the tests.
CUR_SCHEMA = "product_id string, category string, rating double, in_stock boolean, review_count bigint, brand_name string"


def test_launch_boundaries(spark):
    rows = [("ok", "c", 4.0, True, 500, "b"), ("r", "c", 3.9, True, 500, "b"), ("s", "c", 4.0, False, 500, "b"),
            ("n", "c", 4.0, True, 499, "b"), ("nr", "c", None, True, 900, "b"), ("ns", "c", 4.5, None, 900, "b"),
            ("nc", "c", 4.5, True, None, "b")]
    got = {r["product_id"]: r["launch_ready"] for r in launch_readiness(spark.createDataFrame(rows, CUR_SCHEMA)).collect()}
    assert got == {"ok": True, "r": False, "s": False, "n": False, "nr": False, "ns": False, "nc": False}


def test_supply_gap_threshold(spark):
    rows = [(f"a{i}", "A", 4.0, i < 17, 1, "b") for i in range(20)] + [(f"b{i}", "B", 4.0, i < 16, 1, "b") for i in range(20)]
    rows += [("u", "U", 4.0, None, 1, "b")]
    got = {r["category"]: r["supply_gap"] for r in supply_gaps(spark.createDataFrame(rows, CUR_SCHEMA)).collect()}
    assert got == {"A": False, "B": True, "U": False}


def test_generic_checks(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "v string")
    assert [tuple(r) for r in check_unique(df, "v").collect()] == [("a", 2)]
    ratings = spark.createDataFrame([(0.0,), (5.0,), (5.1,), (None,)], "rating double")
    assert ratings.where(out_of_range("rating", 0, 5)).count() == 1
