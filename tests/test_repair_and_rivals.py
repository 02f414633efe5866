"""Misread prices against plain SQL, and closest rivals against a comparison of all pairs."""

import re

from shelfscope import jobs
from shelfscope.plans import repair
from support import assert_same_rows, duck, table_folder


def test_misread_prices_are_set_aside(spark, scratch):
    for name in ("sf0.01", "odd"):
        folder, con = table_folder(name), duck(table_folder(name))
        target = f"{scratch}/{name}"
        assert_same_rows(jobs.repair_price_errors(spark, folder, target), con, repair.REPAIR_PRICE_ERRORS_SQL)
        assert_same_rows(spark.read.parquet(f"{target}/fct_weekly_snapshots"), con, repair.REPAIRED_PRICE_HISTORY_SQL)


def test_typical_price_is_the_median(spark):
    prices = {"a": [5.0], "b": [1.0, 9.0], "c": [2.0, 2.0, 2.0, 8.0], "d": [3.0, 1.0, 7.0], "unknown": [4.0], "e": [0.0]}
    stg = spark.createDataFrame([(p, x) for p, xs in prices.items() for x in xs], "product_id string, sale_price double")
    found = {r.product_id: r.typical_price for r in repair.typical_prices(stg).collect()}
    assert found == {"a": 5.0, "b": 5.0, "c": 2.0, "d": 3.0}


def test_rows_are_grouped_by_day_and_price_before_typical_prices_join(spark, capsys):
    """Joined row by row, a product with very many rows would be sorted in one task."""
    stg = jobs.build_staging(spark, table_folder("sf0.001"))
    repair.repaired_price_history(stg, repair.typical_prices(stg), 10.0).explain()
    tree = capsys.readouterr().out
    assert tree.index("Join") < tree.index("min(_first")


def similarity(a, b):
    return len(a & b) / len(a | b) if a | b else 0.0
