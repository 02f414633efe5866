"""Price-history cases worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfscope.plans.history import build_price_history, day_key, ends_of_days, history_of_ends, large_slots
from shelfscope.schemas import STAGING_SCHEMA


def staging_rows(spark, rows):
    """rows: (product_id, date, sale, listed, rating, reviews[, source_file])."""
    full = []
    for r in rows:
        pid, d, sale, listed, rating, reviews = r[:6]
        src = r[6] if len(r) > 6 else "f.csv"
        day = dt.date.fromisoformat(d) if d else None
        ts = dt.datetime.combine(day, dt.time(10)) if day else None
        full.append((pid, src, dt.datetime(2025, 3, 31), "Widget", "Acme", "Tools", "u", float(sale) if sale is not None else None,
                     float(listed) if listed is not None else None, "USD", rating, reviews, True, ts, day))
    return spark.createDataFrame(full, STAGING_SCHEMA)


# Made-up price histories for the tests.
GAP_CASE = [
    ("P", "2025-01-06", 10, 20, 4.0, 100),
    ("P", "2025-01-13", 12, 20, 4.2, 130),
    ("P", "2025-01-20", 0, 20, 4.2, 125),
    ("P", "2025-02-10", 15, 0, None, 200),
    ("P", "2025-02-17", 18, 15, 4.5, 500),
    ("P", "2025-02-24", 16, 20, 4.4, 520),
    ("P", "2025-03-03", 17, 20, 4.4, 520),
]
# discount_amount, discount_pct, price_change_wow, price_change_pct_wow, rating_change_wow, new_reviews_wow, price_range_4wk
GAP_EXPECTED = [
    (10, 50, None, None, None, None, 0),
    (8, 40, 2, 20, 0.2, 30, 2),
    (20, 100, -12, -100, 0, -5, 12),
    (-15, None, 15, None, None, 75, 15),
    (-3, -20, 3, 20, None, 300, 18),
    (4, 20, -2, -11.11, -0.1, 20, 18),
    (3, 15, 1, 6.25, 0, 0, 3),
]
COLS = ["discount_amount", "discount_pct", "price_change_wow", "price_change_pct_wow", "rating_change_wow", "new_reviews_wow", "price_range_4wk"]


@pytest.mark.parametrize("dedupe_first", [False, True])
def test_gap_missing_prices_and_rating(spark, dedupe_first):
    fact = build_price_history(staging_rows(spark, GAP_CASE), dedupe_first=dedupe_first)
    got = [tuple(r[c] for c in COLS) for r in fact.orderBy("snapshot_date").collect()]
    assert len(got) == len(GAP_EXPECTED)
    for g, e in zip(got, GAP_EXPECTED):
        for gv, ev in zip(g, e):
            assert (gv is None and ev is None) or gv == pytest.approx(ev)


def test_same_day_duplicates_default_and_deduped(spark):
    rows = [("P", "2025-01-06", 10, 20, 4.0, 1), ("P", "2025-01-06", 8, 20, 4.0, 1),
            ("P", "2025-01-13", 12, 20, 4.0, 1), ("P", "2025-01-13", 11, 20, 4.0, 1)]
    stg = staging_rows(spark, rows)
    default = build_price_history(stg).orderBy("snapshot_date").collect()
    deduped = build_price_history(stg, dedupe_first=True).orderBy("snapshot_date").collect()
    assert [r["sale_price"] for r in default] == [10.0, 12.0]
    assert (default[1]["price_change_wow"], default[1]["price_change_pct_wow"], default[1]["price_range_4wk"]) == (4.0, 50.0, 4.0)
    assert (deduped[1]["price_change_wow"], deduped[1]["price_change_pct_wow"], deduped[1]["price_range_4wk"]) == (2.0, 20.0, 2.0)


def test_range_reaches_back_over_short_days(spark):
    # Three one-row days then a two-row day: the kept row of the last day sees
    # the last row of each earlier day.
    rows = [("P", "2025-01-01", 5, 9, 4.0, 1), ("P", "2025-01-02", 9, 9, 4.0, 1), ("P", "2025-01-03", 1, 9, 4.0, 1),
            ("P", "2025-01-04", 7, 9, 4.0, 1), ("P", "2025-01-04", 3, 9, 4.0, 1), ("P", "2025-01-05", 2, 9, 4.0, 1)]
    fact = {r["snapshot_date"].day: r for r in build_price_history(staging_rows(spark, rows)).collect()}
    assert fact[4]["price_range_4wk"] == 8.0   # 7 with 5, 9, 1
    assert fact[5]["price_range_4wk"] == 6.0   # 2 with 3, 7, 1
    assert fact[5]["price_change_wow"] == -1.0  # against 3, the last row of day 4


def test_snapshot_key_and_undated_rows(spark):
    rows = [("A1", "2025-01-06", 10, 20, 4.0, 1), ("A1", None, 11, 20, 4.0, 1), ("A1", None, 12, 20, 4.0, 1)]
    fact = build_price_history(staging_rows(spark, rows))
    keyed = {r["snapshot_date"]: r for r in fact.collect()}
    assert keyed[dt.date(2025, 1, 6)]["snapshot_id"] == "e353f274fc3d568508319f41d514fce8"
    assert keyed[None]["snapshot_id"] is None
    assert keyed[None]["sale_price"] == 12.0
    # The undated group sorts first, so the dated row's previous row is its last undated row.
    assert keyed[dt.date(2025, 1, 6)]["price_change_wow"] == -1.0


def test_result_ignores_input_partitioning(spark):
    rows = [("P%d" % (i % 7), "2025-01-%02d" % (1 + i % 9), 5 + i % 4, 9, 4.0, i, "f%d.csv" % (i % 3)) for i in range(200)]
    stg = staging_rows(spark, rows)
    a = sorted(map(tuple, build_price_history(stg).collect()), key=repr)
    b = sorted(map(tuple, build_price_history(stg.repartition(5, F.rand(7))).collect()), key=repr)
    assert a == b


def test_modes_agree_without_same_day_repeats(spark):
    # One row per product and day, so deduplicating first changes nothing.
    rows = [("P%d" % (i % 5), "2025-01-%02d" % (1 + i // 5), 5 + (i * 7) % 11, 9 + i % 3, 4.0 + (i % 3) / 10, i * 3) for i in range(60)]
    stg = staging_rows(spark, rows)
    a = sorted(map(tuple, build_price_history(stg).collect()), key=repr)
    b = sorted(map(tuple, build_price_history(stg, dedupe_first=True).collect()), key=repr)
    assert a == b


def test_rows_are_shuffled_once_and_without_what_the_result_leaves_out(spark, capsys):
    """The page address only orders rows, so it goes no further than the first shuffle, the only one unless a product is large."""
    stg = staging_rows(spark, GAP_CASE)
    for fact, shuffles in ((build_price_history(stg), 1), (history_of_ends(ends_of_days(stg.withColumn("_day", day_key()))), 2)):
        fact.explain("formatted")
        nodes = capsys.readouterr().out.split("\n\n")
        shuffled = [node.split("\n")[1] for node in nodes if ") Exchange" in node.split("\n")[0]]
        assert len(shuffled) == shuffles
        assert sum("product_url" in columns for columns in shuffled) == 1
        assert not any("_first" in columns or "_last" in columns for columns in shuffled)


def test_a_day_hands_on_four_rows_however_many_it_has(spark):
    """One task gets all that a product's days hand on, so it must not grow with the number of prices."""
    stg = staging_rows(spark, [("P", "2025-01-%02d" % (1 + i % 3), 5 + i, 9, 4.0, i) for i in range(90)])
    halves = [ends_of_days(stg.where(F.col("review_count") % 2 == k).withColumn("_day", day_key())) for k in (0, 1)]
    ends = ends_of_days(halves[0].unionByName(halves[1])).cache()
    assert [r["count"] for r in ends.groupBy("_day").count().collect()] == [4, 4, 4]
    assert sorted(map(tuple, history_of_ends(ends).collect()), key=repr) == sorted(map(tuple, build_price_history(stg).collect()), key=repr)


def test_large_and_small_products_have_the_same_history(spark):
    # Made-up histories: P has far more rows than Q, on the same days, some of them undated or equal.
    rows = [("P", f"2025-01-{1 + i % 9:02d}" if i % 10 else None, 5 + i * 7 % 11, 20, 4.0 + i % 3 / 10, i * 13 % 50) for i in range(90)]
    stg = staging_rows(spark, rows + [("Q", *r[1:]) for r in GAP_CASE])
    assert len(large_slots(stg, rows=50)) == 1 and len(large_slots(stg, rows=0)) == 2 and large_slots(stg) == []
    alone, mixed, dealt = ([tuple(r) for r in build_price_history(stg, large_rows=n).orderBy("product_id", "snapshot_date").collect()] for n in (1000, 50, 0))
    assert alone == mixed == dealt and len(alone) == 10 + len(GAP_CASE)
