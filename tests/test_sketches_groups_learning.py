"""Approximate measures against exact counts, product groups against a
union-find, and the learned measures against their quality bars."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfscope.plans import identity, learning, sketches
from shelfscope.plans.dimensions import build_product_dimension
from shelfscope.plans.history import build_price_history
from shelfscope.plans.market import current_catalog
from shelfscope.plans.staging import build_staging
from shelfscope.sources.tables import raw_snapshots
from support import table_folder


def staging(spark, name="sf0.01"):
    return build_staging(raw_snapshots(spark, table_folder(name)))


def test_approx_distinct_within_tolerance(spark):
    stg = staging(spark)
    exact = {r[0]: (r[1], r[2]) for r in stg.groupBy("category").agg(F.count(F.lit(1)), F.count_distinct("product_id")).collect()}
    for r in sketches.approx_distinct_products_by_category(stg).collect():
        rows, products = exact[r["category"]]
        assert r["staged_rows"] == rows
        tol = 1 if products < 20 else 0.05 * products
        assert abs(r["approx_products"] - products) <= tol


def test_approx_quantiles_within_rank_error(spark):
    stg = staging(spark)
    prices = {}
    for r in stg.where("sale_price > 0").select("category", "sale_price").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in sketches.approx_price_quantiles_by_category(stg).collect():
        vals = sorted(prices[r["category"]])
        n = len(vals)
        assert r["observations"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_heavy_hitter_brands(spark):
    stg = staging(spark).where(F.col("brand_name").isNotNull())
    n = stg.count()
    exact = {r[0]: r[1] for r in stg.groupBy("brand_name").count().collect()}
    got = {r["brand_name"]: r["approx_rows"] for r in sketches.approx_top_brands(staging(spark)).collect()}
    for brand, c in exact.items():
        if c >= 0.01 * n:
            assert brand in got
    for brand, approx in got.items():
        assert exact[brand] >= 0.009 * n
        assert abs(approx - exact[brand]) <= 0.001 * n


def union_find_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for pid, name, brand, url in rows:
        keys = []
        if name is not None and brand is not None and name.lower() != "" and brand.lower() != "":
            keys.append(("t", name.lower(), brand.lower()))
        if url is not None and url != "":
            keys.append(("u", url))
        for k in keys:
            by_key.setdefault(k, []).append(pid)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for pid in parent:
        comps.setdefault(find(pid), []).append(pid)
    out = {}
    for members in comps.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_same_product_groups_match_union_find(spark):
    # Made-up products: a chain linked by title/brand then by address, case
    # variants, blanks and NULLs that must not link.
    rows = [("p1", "Mug", "Acme", "u1"), ("p2", "MUG", "acme", "u2"), ("p3", "Lamp", "Zed", "u2"), ("p4", "Lamp", "Zed2", "u9"),
            ("p5", "", "Acme", ""), ("p6", "", "Acme", ""), ("p7", None, None, None), ("p8", None, None, None), ("P1", "x", "y", "u9")]
    dim = spark.createDataFrame(rows, "product_id string, product_name string, brand_name string, product_url string").withColumn("category", F.lit("c"))
    got = {r[0]: (r[1], r[2]) for r in identity.same_product_groups(dim).collect()}
    assert got == union_find_groups(rows)
    real = build_product_dimension(staging(spark))
    want = union_find_groups([tuple(r) for r in real.select("product_id", "product_name", "brand_name", "product_url").collect()])
    got = {r[0]: (r[1], r[2]) for r in identity.same_product_groups(real).collect()}
    assert got == want


def test_category_from_name_quality(spark):
    dim = build_product_dimension(staging(spark))
    pred = learning.category_from_name(dim)
    truth = dim.select("product_id", F.col("category").alias("truth"))
    held = pred.where("held_out").join(truth, "product_id")
    acc = held.agg(F.avg((F.col("predicted_category") == F.col("truth")).cast("double"))).first()[0]
    assert acc >= 0.7
    train_cats = {r[0] for r in dim.where(~learning.held_out_flag() & (F.col("category") != "")).select("category").distinct().collect()}
    assert {r[0] for r in pred.select("predicted_category").distinct().collect()} <= train_cats
    unlabelled = dim.where(F.col("category").isNull() | (F.col("category") == "")).count()
    assert pred.where(~F.col("held_out")).count() == unlabelled


def test_forecast_beats_repeating_last_price(spark):
    fact = build_price_history(staging(spark))
    fc = learning.next_price_forecast(fact)
    rows = fact.where(F.col("snapshot_date").isNotNull() & (F.col("sale_price") > 0))
    w = Window.partitionBy("product_id").orderBy("snapshot_date")
    prev = rows.select("product_id", F.col("snapshot_date").alias("forecast_date"), F.lag("sale_price").over(w).alias("prev"))
    j = fc.join(prev, ["product_id", "forecast_date"])
    model, naive = j.agg(
        F.avg(F.abs(F.col("predicted_price") - F.col("actual_price")) / F.col("actual_price")),
        F.avg(F.abs(F.col("prev") - F.col("actual_price")) / F.col("actual_price")),
    ).first()
    assert fc.where("predicted_price <= 0").count() == 0
    assert model <= naive


def test_segments_cover_all_current_products(spark):
    cur = current_catalog(build_price_history(staging(spark, "sf0.001")))
    seg = learning.product_segments(cur, k=4)
    expected = cur.count()
    assert seg.count() == expected == seg.select("product_id").distinct().count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= set(range(4))


def test_forecast_ignores_prices_from_its_date_on(spark):
    rows = [(p, dt.date(2024, 1, 1) + dt.timedelta(days=7 * w), 10.0 + (p * w) % 5) for p in range(1, 9) for w in range(6 + p)]
    day = dt.date(2024, 2, 12)

    def forecasts(table):
        fact = spark.createDataFrame(table, "product_id int, snapshot_date date, sale_price double")
        return {r.product_id: r.predicted_price for r in learning.next_price_forecast(fact).collect() if r.forecast_date <= day}

    assert forecasts(rows) == forecasts([(p, d, v * 9 if d >= day else v) for p, d, v in rows]) != {}


def test_top_brands_of_a_small_share_are_all_found(spark):
    stg = spark.range(50_000).selectExpr("concat('brand ', id % 500) as brand_name")
    assert sketches.approx_top_brands(stg, min_share=0.001, tracked=100).count() == 500
    with pytest.raises(ValueError):
        sketches.approx_top_brands(stg, min_share=0.00001)
