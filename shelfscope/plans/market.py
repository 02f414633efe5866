"""Market analytics over the current catalog: the measures behind the dashboard.

Conventions:

* The current catalog holds each product's latest dated fact row, so every
  product counts once however often it was observed.
* `price` is the sale price when above 0, else NULL; `disc` is the discount
  percentage when both prices are above 0, else NULL. This keeps the 0 a
  missing price parses to out of averages.
* A NULL category or brand is a group of its own; text matches exactly.
* Means sum exactly (decimal) and are rounded to two decimals, halves away
  from zero.

Scale. Per-category and per-brand measures are hash aggregates with map-side
combining, so a category holding a third of all products is reduced per task
before the shuffle. Market-wide figures are global aggregates of one row,
broadcast to the rows that need them. Ranks over categories run on the
aggregated rows only. Per-product comparisons with a group figure join the
group aggregate back by key; adaptive execution broadcasts it when its
measured size allows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.metrics import (
    SUPPLY_GAP_THRESHOLD,
    exact_mean,
    launch_ready,
    positive_price,
    priced_discount,
    r2,
    safe_pct,
)
from shelfscope.functions.sql import mean_sql, pct_sql, r2_sql
from shelfscope.operators.ranking import first_per_group, global_row_number, top_k
from shelfscope.plans.dimensions import PRODUCT_DIMENSION_SQL
from shelfscope.plans.history import PRICE_HISTORY_SQL
from shelfscope.plans.staging import STAGING_SQL

PRICE_TIER_EDGES = (25.0, 50.0, 100.0, 250.0)
PRICE_TIER_NAMES = ("under_25", "25_to_50", "50_to_100", "100_to_250", "250_plus")


def _count() -> Column:
    return F.count(F.lit(1))


def current_catalog(fact: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Each product's latest dated fact row; optionally only products whose
    chosen row has one of `categories` (the filter runs after the pick)."""
    dated = fact.where(F.col("snapshot_date").isNotNull())
    cur = first_per_group(dated, ["product_id"], [F.col("snapshot_date").desc()])
    if categories is not None:
        cur = cur.where(F.col("category").isin(list(categories)))
    return cur


def with_measures(cur: DataFrame) -> DataFrame:
    """Add `price`, `disc` and `ready` to current-catalog rows."""
    return cur.select("*", positive_price().alias("price"), priced_discount().alias("disc"), launch_ready().alias("ready"))


def audit_discount_claims(cur: DataFrame, stg: DataFrame, days: int = 30) -> DataFrame:
    """Each discounted product's price against the lowest price it was offered at in the
    `days` days before, over all staging rows and not only each day's kept one.

    Offers are first reduced to the lowest price per product and day, so the join
    meets at most one row a day, however many rows a product has.
    """
    claims = with_measures(cur).where(F.col("disc") > 0).select("product_id", "category", "snapshot_date", "sale_price", "discount_pct")
    offers = stg.where((F.col("sale_price") > 0) & F.col("snapshot_date").isNotNull())
    lows = offers.groupBy(F.col("product_id").alias("offered"), F.col("snapshot_date").alias("day")).agg(F.min("sale_price").alias("low"))
    earlier = (F.col("product_id") == F.col("offered")) & F.date_diff("snapshot_date", "day").between(1, days)
    audited = claims.join(lows, earlier, "left").groupBy(*claims.columns).agg(F.min("low").alias("earlier_low"))
    return audited.select(
        "*",
        ((F.col("earlier_low") - F.col("sale_price")) / F.col("earlier_low") * 100).alias("real_discount_pct"),
        (F.col("sale_price") < F.col("earlier_low")).alias("genuine"),
    )


def dataset_profile(fact: DataFrame) -> DataFrame:
    """One row profiling the fact table: records, products, categories, price,
    rating and date ranges."""
    price = positive_price()
    return fact.agg(
        _count().alias("records"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("category").alias("categories"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
    )


def market_kpis(cur: DataFrame) -> DataFrame:
    """Market-health cards: products, mean rating and mean price."""
    m = with_measures(cur)
    return m.agg(
        _count().alias("total_products"),
        r2(exact_mean("rating")).alias("avg_rating"),
        r2(exact_mean("price")).alias("avg_price"),
    )


def category_distribution(cur: DataFrame) -> DataFrame:
    """Products per category, share of all products and a rank, largest first."""
    counts = cur.groupBy("category").agg(_count().alias("product_count"))
    total = cur.agg(_count().alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select(
            "category",
            "product_count",
            r2(safe_pct("product_count", "_total")).alias("share_pct"),
            F.rank().over(Window.orderBy(F.col("product_count").desc())).alias("count_rank"),
        )
    )


def _category_discounts(m: DataFrame) -> DataFrame:
    return m.groupBy("category").agg(
        _count().alias("products"),
        F.count("disc").alias("priced_products"),
        exact_mean("disc").alias("_mean_disc"),
    )


def avg_discount_by_category(cur: DataFrame) -> DataFrame:
    """Mean discount per category over priced products, undiscounted ones included."""
    agg = _category_discounts(with_measures(cur))
    return agg.select("category", "products", "priced_products", r2("_mean_disc").alias("avg_discount_pct"))


def rating_histogram(cur: DataFrame, width: float = 0.5) -> DataFrame:
    """Products per rating bin over 0..5: left-closed bins of `width`, with 5.0
    in the last bin; NULL and out-of-range ratings are left out. Empty bins
    appear with 0. The bin axis is generated from `width`."""
    n_bins = max(1, math.ceil(5.0 / width - 1e-9))
    rating = F.col("rating")
    binned = (
        cur.where(rating.between(0.0, 5.0))
        .select(F.least(F.floor(rating / width), F.lit(n_bins - 1)).cast("bigint").alias("bin"))
        .groupBy("bin")
        .agg(_count().alias("products"))
    )
    bins = cur.sparkSession.range(n_bins).withColumnRenamed("id", "bin")
    return (
        bins.join(F.broadcast(binned), "bin", "left")
        .select(
            (F.col("bin") * width).alias("bin_start"),
            (F.col("bin") * width + width).alias("bin_end"),
            F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        )
    )


def category_rating_benchmark(cur: DataFrame) -> DataFrame:
    """Mean rating per category against the market-wide mean rating."""
    per_cat = cur.groupBy("category").agg(F.count("rating").alias("rated_products"), exact_mean("rating").alias("_cat"))
    market = cur.agg(exact_mean("rating").alias("_market"))
    return per_cat.crossJoin(F.broadcast(market)).select(
        "category",
        "rated_products",
        r2("_cat").alias("avg_rating"),
        r2("_market").alias("market_avg_rating"),
        r2(F.col("_cat") - F.col("_market")).alias("rating_gap"),
    )


def price_quality_quadrants(cur: DataFrame) -> DataFrame:
    """Rating per dollar and a four-way label split at the mean price and mean
    rating of products that have both."""
    m = with_measures(cur).where(F.col("price").isNotNull() & F.col("rating").isNotNull())
    means = m.agg(exact_mean("price").alias("_mp"), exact_mean("rating").alias("_mr"))
    high_price = F.col("price") >= F.col("_mp")
    high_rating = F.col("rating") >= F.col("_mr")
    quadrant = (
        F.when(high_price & high_rating, "premium")
        .when(high_price, "overpriced")
        .when(high_rating, "value")
        .otherwise("budget")
    )
    return m.crossJoin(F.broadcast(means)).select(
        "product_id",
        "category",
        "price",
        "rating",
        r2(F.col("rating") / F.col("price")).alias("rating_per_dollar"),
        quadrant.alias("quadrant"),
    )


def discount_depth_by_category(cur: DataFrame) -> DataFrame:
    """Mean depth among discounted products, share discounted, and a rank by depth
    (categories without discounts rank last, together)."""
    m = with_measures(cur)
    deep = F.when(F.col("disc") > 0, F.col("disc"))
    agg = m.groupBy("category").agg(
        _count().alias("products"),
        F.count_if(F.col("disc") > 0).alias("discounted"),
        exact_mean(deep).alias("_depth"),
    )
    return agg.select(
        "category",
        "products",
        "discounted",
        r2("_depth").alias("avg_depth_pct"),
        r2(safe_pct("discounted", "products")).alias("discounted_pct"),
        F.rank().over(Window.orderBy(F.col("_depth").desc_nulls_last())).alias("depth_rank"),
    )


def _brand_reviews(cur: DataFrame) -> DataFrame:
    return cur.groupBy("brand_name").agg(
        _count().alias("products"), F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("reviews")
    )


def brand_review_share(cur: DataFrame) -> DataFrame:
    """Each brand's current reviews as a share of all current reviews. Review
    counts are cumulative, so only the current count of each product is used."""
    per_brand = _brand_reviews(cur)
    total = cur.agg(F.coalesce(F.sum("review_count"), F.lit(0)).alias("_total"))
    return per_brand.crossJoin(F.broadcast(total)).select(
        "brand_name", "products", "reviews", r2(safe_pct("reviews", "_total")).alias("review_share_pct")
    )


def price_tier(price: Column, edges=PRICE_TIER_EDGES, names=PRICE_TIER_NAMES) -> Column:
    """Left-closed price tier name."""
    expr = F.when(price < edges[0], names[0])
    for edge, name in zip(edges[1:], names[1:-1]):
        expr = expr.when(price < edge, name)
    return expr.otherwise(names[-1])


def price_architecture(cur: DataFrame) -> DataFrame:
    """Priced products per category and price tier, with the tier's share of the
    category. The share's window runs over the (category, tier) aggregate."""
    m = with_measures(cur).where(F.col("price").isNotNull())
    agg = m.groupBy("category", price_tier(F.col("price")).alias("tier")).agg(_count().alias("products"))
    cat_total = F.sum("products").over(Window.partitionBy("category"))
    return agg.select("category", "tier", "products", r2(safe_pct(F.col("products"), cat_total)).alias("share_pct"))


def _value_columns(m: DataFrame) -> DataFrame:
    used = F.least(F.greatest(F.coalesce(F.col("disc"), F.lit(0.0)), F.lit(0.0)), F.lit(100.0))
    return m.select(
        "*",
        used.alias("discount_used"),
        (F.col("rating") * (F.lit(1.0) + used / 100)).alias("_score"),
    )


def value_scores(cur: DataFrame) -> DataFrame:
    """Value score per product: rating * (1 + discount_used / 100), where
    discount_used is `disc` with NULL as 0, clamped to 0..100."""
    v = _value_columns(with_measures(cur))
    return v.select("product_id", "category", "rating", "discount_used", r2("_score").alias("value_score"))


def top_value_products(cur: DataFrame, k: int = 20) -> DataFrame:
    """The k highest value scores (unrounded), ties by product id."""
    v = _value_columns(with_measures(cur))
    order = [F.col("_score").desc_nulls_last(), F.col("product_id").asc()]
    top = top_k(v, order, k, "value_rank")
    return top.select("product_id", "product_name", "brand_name", "category", r2("_score").alias("value_score"), "value_rank")


def discount_benchmark(cur: DataFrame) -> DataFrame:
    """Each product's discount against its category's mean discount, in points."""
    m = with_measures(cur)
    cat = m.groupBy("category").agg(exact_mean("disc").alias("_cat_mean")).withColumnRenamed("category", "_cat")
    joined = m.join(cat, m["category"].eqNullSafe(cat["_cat"]), "left")
    return joined.select(
        "product_id",
        "category",
        F.col("disc").alias("discount_pct"),
        r2("_cat_mean").alias("category_avg_discount"),
        r2(F.col("disc") - F.col("_cat_mean")).alias("gap_pts"),
    )


def launch_readiness(cur: DataFrame) -> DataFrame:
    """Each current product against the three launch criteria."""
    return cur.select("product_id", "category", "rating", "in_stock", "review_count", launch_ready().alias("launch_ready"))


def launch_ready_kpis(cur: DataFrame) -> DataFrame:
    """Launch-ready count and its share of all current products."""
    agg = cur.agg(_count().alias("products"), F.count_if(launch_ready()).alias("launch_ready"))
    return agg.select("products", "launch_ready", r2(safe_pct("launch_ready", "products")).alias("launch_ready_rate_pct"))


def launch_ready_by_category(cur: DataFrame) -> DataFrame:
    """Launch-ready products per category, categories without any included."""
    agg = cur.groupBy("category").agg(_count().alias("products"), F.count_if(launch_ready()).alias("launch_ready"))
    return agg.select("category", "products", "launch_ready", r2(safe_pct("launch_ready", "products")).alias("ready_pct"))


def supply_gaps(cur: DataFrame, threshold: float = SUPPLY_GAP_THRESHOLD) -> DataFrame:
    """In-stock rate per category over products with a known stock flag; a gap
    when the rate is strictly below `threshold` (never when nothing is known)."""
    agg = cur.groupBy("category").agg(
        _count().alias("products"),
        F.count("in_stock").alias("known_stock"),
        F.count_if(F.col("in_stock")).alias("in_stock"),
    )
    rate = F.try_divide(F.col("in_stock").cast("double"), F.col("known_stock").cast("double"))
    return agg.select(
        "category",
        "products",
        "known_stock",
        "in_stock",
        r2(safe_pct("in_stock", "known_stock")).alias("in_stock_rate_pct"),
        F.coalesce(rate < threshold, F.lit(False)).alias("supply_gap"),
    )


def category_crowding(cur: DataFrame) -> DataFrame:
    """Product share and brand count per category; a niche has fewer products
    than the mean per category (compared exactly in integers)."""
    agg = cur.groupBy("category").agg(_count().alias("products"), F.count_distinct("brand_name").alias("brands"))
    totals = agg.agg(F.sum("products").alias("_total"), F.count(F.lit(1)).alias("_ncat"))
    return agg.crossJoin(F.broadcast(totals)).select(
        "category",
        "products",
        r2(safe_pct("products", "_total")).alias("product_share_pct"),
        "brands",
        (F.col("products") * F.col("_ncat") < F.col("_total")).alias("niche"),
    )


def price_range_by_category(cur: DataFrame) -> DataFrame:
    """Minimum, mean, maximum and spread of current prices per category."""
    m = with_measures(cur)
    agg = m.groupBy("category").agg(
        F.count("price").alias("priced_products"),
        F.min("price").alias("_min"),
        exact_mean("price").alias("_avg"),
        F.max("price").alias("_max"),
    )
    return agg.select(
        "category",
        "priced_products",
        r2("_min").alias("min_price"),
        r2("_avg").alias("avg_price"),
        r2("_max").alias("max_price"),
        r2(F.col("_max") - F.col("_min")).alias("price_spread"),
    )


def launch_candidates(cur: DataFrame, dim: DataFrame) -> DataFrame:
    """Launch-ready products with their page address, most reviewed first.

    The rank covers every ready product, so it is computed with a distributed
    global row number rather than a single-partition window.
    """
    ready = cur.where(launch_ready())
    urls = dim.select("product_id", "product_url")
    joined = ready.join(urls, "product_id", "left")
    ranked = global_row_number(joined, [F.col("review_count").desc(), F.col("product_id").asc()], "candidate_rank")
    return ranked.select(
        "product_id", "product_name", "brand_name", "category", "rating", "review_count", "sale_price", "product_url", "candidate_rank"
    )


def target_markets(cur: DataFrame, threshold: float = SUPPLY_GAP_THRESHOLD) -> DataFrame:
    """Categories with a supply gap that are also niches."""
    gaps = supply_gaps(cur, threshold).where("supply_gap").select(F.col("category").alias("_cat"), "in_stock_rate_pct")
    crowd = category_crowding(cur).where("niche")
    joined = crowd.join(gaps, crowd["category"].eqNullSafe(gaps["_cat"]))
    return joined.select("category", "products", "brands", "in_stock_rate_pct", "product_share_pct")


def top_volatile_products(cur: DataFrame, k: int = 20) -> DataFrame:
    """The k largest four-snapshot price ranges as of each product's latest row."""
    order = [F.col("price_range_4wk").desc_nulls_last(), F.col("product_id").asc()]
    top = top_k(cur, order, k, "volatility_rank")
    return top.select("product_id", "product_name", "category", "sale_price", "price_range_4wk", "volatility_rank")


def category_scorecard(cur: DataFrame, threshold: float = SUPPLY_GAP_THRESHOLD) -> DataFrame:
    """One row per category combining crowding, rating, price, discount, supply
    and launch measures. All measures come from one aggregate pass over the
    catalog plus the two global figures the niche and share need."""
    m = with_measures(cur)
    agg = m.groupBy("category").agg(
        _count().alias("products"),
        F.count_distinct("brand_name").alias("brands"),
        exact_mean("rating").alias("_rating"),
        exact_mean("price").alias("_price"),
        exact_mean("disc").alias("_disc"),
        F.count("in_stock").alias("_known"),
        F.count_if(F.col("in_stock")).alias("_in"),
        F.count_if("ready").alias("launch_ready"),
    )
    totals = agg.agg(F.sum("products").alias("_total"), F.count(F.lit(1)).alias("_ncat"))
    rate = F.try_divide(F.col("_in").cast("double"), F.col("_known").cast("double"))
    return agg.crossJoin(F.broadcast(totals)).select(
        "category",
        "products",
        "brands",
        r2("_rating").alias("avg_rating"),
        r2("_price").alias("avg_price"),
        r2("_disc").alias("avg_discount_pct"),
        r2(safe_pct("_in", "_known")).alias("in_stock_rate_pct"),
        F.coalesce(rate < threshold, F.lit(False)).alias("supply_gap"),
        "launch_ready",
        (F.col("products") * F.col("_ncat") < F.col("_total")).alias("niche"),
    )


def brand_scorecard(cur: DataFrame) -> DataFrame:
    """One row per brand: reach, rating, price, review share and launch readiness."""
    m = with_measures(cur)
    agg = m.groupBy("brand_name").agg(
        _count().alias("products"),
        F.count_distinct("category").alias("categories"),
        exact_mean("rating").alias("_rating"),
        exact_mean("price").alias("_price"),
        F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("reviews"),
        F.count_if("ready").alias("launch_ready"),
    )
    total = cur.agg(F.coalesce(F.sum("review_count"), F.lit(0)).alias("_total"))
    return agg.crossJoin(F.broadcast(total)).select(
        "brand_name",
        "products",
        "categories",
        r2("_rating").alias("avg_rating"),
        r2("_price").alias("avg_price"),
        "reviews",
        r2(safe_pct("reviews", "_total")).alias("review_share_pct"),
        "launch_ready",
    )


def category_brand_rollup(cur: DataFrame) -> DataFrame:
    """Products and mean price per (category, brand), per category, and overall,
    as one ROLLUP; `level` tells subtotals from NULL-valued groups."""
    m = with_measures(cur)
    agg = m.rollup("category", "brand_name").agg(
        F.grouping_id().alias("_gid"), _count().alias("products"), exact_mean("price").alias("_price")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return agg.select(level.alias("level"), "category", "brand_name", "products", r2("_price").alias("avg_price"))


def price_percentile_in_category(cur: DataFrame) -> DataFrame:
    """Each priced product's rank and percent rank by price within its category.

    A product's rank is 1 + the number of cheaper products in its category. That
    is computed from counts per (category, price): a running sum over distinct
    prices, which are far fewer than products, so even a category holding a
    third of all products never has its products sorted in one task. The
    counts are joined back by (category, price).
    """
    m = with_measures(cur).where(F.col("price").isNotNull())
    per_price = m.groupBy("category", "price").agg(_count().alias("_at"))
    w = Window.partitionBy("category").orderBy("price")
    below = F.coalesce(F.sum("_at").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = per_price.select(
        F.col("category").alias("_cat"),
        F.col("price").alias("_price"),
        (below + 1).cast("int").alias("price_rank"),
        F.sum("_at").over(Window.partitionBy("category")).alias("n"),
    )
    joined = m.join(ranks, m["category"].eqNullSafe(ranks["_cat"]) & (m["price"] == ranks["_price"]))
    pr = F.when(F.col("n") == 1, F.lit(0.0)).otherwise((F.col("price_rank") - 1) / (F.col("n") - 1))
    return joined.select("product_id", "category", "price", "price_rank", pr.alias("percent_rank"))


# ---------------------------------------------------------------------------
# The same measures in plain SQL over the raw table, used to test the jobs.

_PRICE = "CASE WHEN sale_price > 0 THEN sale_price END"
_DISC = "CASE WHEN sale_price > 0 AND listed_price > 0 THEN discount_pct END"
_READY = "coalesce(rating >= 4.0 AND in_stock = true AND review_count >= 500, false)"

CURRENT_CATALOG_SQL = f"""
WITH fct AS ({PRICE_HISTORY_SQL})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date DESC) AS rn
  FROM fct WHERE snapshot_date IS NOT NULL
) WHERE rn = 1
"""


def _with_cur(body: str) -> str:
    return f"WITH cur0 AS ({CURRENT_CATALOG_SQL}), cur AS (SELECT *, {_PRICE} AS price, {_DISC} AS disc, {_READY} AS ready FROM cur0)\n{body}"


AUDIT_DISCOUNT_CLAIMS_SQL = _with_cur(f""", audited AS (
  SELECT product_id, any_value(category) AS category, any_value(cur.snapshot_date) AS snapshot_date, any_value(cur.sale_price) AS sale_price,
    any_value(discount_pct) AS discount_pct, min(s.sale_price) AS earlier_low
  FROM cur LEFT JOIN (SELECT product_id AS offered, sale_price, snapshot_date FROM ({STAGING_SQL}) WHERE sale_price > 0) s
    ON offered = product_id AND cur.snapshot_date - s.snapshot_date BETWEEN 1 AND 30
  WHERE disc > 0 GROUP BY product_id)
SELECT *, (earlier_low - sale_price) / earlier_low * 100 AS real_discount_pct, sale_price < earlier_low AS genuine FROM audited
""")

DATASET_PROFILE_SQL = f"""
WITH fct AS ({PRICE_HISTORY_SQL})
SELECT count(*) AS records, count(DISTINCT product_id) AS products, count(DISTINCT category) AS categories,
  min({_PRICE}) AS min_price, max({_PRICE}) AS max_price, min(rating) AS min_rating, max(rating) AS max_rating,
  min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM fct
"""

MARKET_KPIS_SQL = _with_cur(f"""
SELECT count(*) AS total_products, {r2_sql(mean_sql('rating'))} AS avg_rating, {r2_sql(mean_sql('price'))} AS avg_price FROM cur
""")

CATEGORY_DISTRIBUTION_SQL = _with_cur(f"""
SELECT category, product_count, {r2_sql(pct_sql('product_count', '(SELECT count(*) FROM cur)'))} AS share_pct,
  CAST(rank() OVER (ORDER BY product_count DESC) AS INTEGER) AS count_rank
FROM (SELECT category, count(*) AS product_count FROM cur GROUP BY category)
""")

AVG_DISCOUNT_BY_CATEGORY_SQL = _with_cur(f"""
SELECT category, count(*) AS products, count(disc) AS priced_products, {r2_sql(mean_sql('disc'))} AS avg_discount_pct
FROM cur GROUP BY category
""")

RATING_HISTOGRAM_SQL = _with_cur("""
SELECT b.i * 0.5 AS bin_start, b.i * 0.5 + 0.5 AS bin_end, CAST(coalesce(c.n, 0) AS BIGINT) AS products
FROM range(10) b(i) LEFT JOIN (
  SELECT CAST(least(floor(rating / 0.5), 9) AS BIGINT) AS i, count(*) AS n FROM cur WHERE rating BETWEEN 0 AND 5 GROUP BY 1
) c ON b.i = c.i
""")

CATEGORY_RATING_BENCHMARK_SQL = _with_cur(f"""
SELECT category, count(rating) AS rated_products, {r2_sql(mean_sql('rating'))} AS avg_rating,
  {r2_sql(f'(SELECT {mean_sql("rating")} FROM cur)')} AS market_avg_rating,
  {r2_sql(f'{mean_sql("rating")} - (SELECT {mean_sql("rating")} FROM cur)')} AS rating_gap
FROM cur GROUP BY category
""")

PRICE_QUALITY_QUADRANTS_SQL = _with_cur(f"""
, q AS (SELECT * FROM cur WHERE price IS NOT NULL AND rating IS NOT NULL),
m AS (SELECT {mean_sql('price')} AS mp, {mean_sql('rating')} AS mr FROM q)
SELECT product_id, category, price, rating, {r2_sql('rating / price')} AS rating_per_dollar,
  CASE WHEN price >= mp AND rating >= mr THEN 'premium' WHEN price >= mp THEN 'overpriced'
       WHEN rating >= mr THEN 'value' ELSE 'budget' END AS quadrant
FROM q, m
""".replace("\n, q AS", ", q AS", 1))

DISCOUNT_DEPTH_BY_CATEGORY_SQL = _with_cur(f"""
SELECT category, products, discounted, {r2_sql('depth')} AS avg_depth_pct, {r2_sql(pct_sql('discounted', 'products'))} AS discounted_pct,
  CAST(rank() OVER (ORDER BY depth DESC NULLS LAST) AS INTEGER) AS depth_rank
FROM (SELECT category, count(*) AS products, CAST(count(*) FILTER (WHERE disc > 0) AS BIGINT) AS discounted,
        {mean_sql('CASE WHEN disc > 0 THEN disc END')} AS depth FROM cur GROUP BY category)
""")

BRAND_REVIEW_SHARE_SQL = _with_cur(f"""
SELECT brand_name, count(*) AS products, CAST(coalesce(sum(review_count), 0) AS BIGINT) AS reviews,
  {r2_sql(pct_sql('coalesce(sum(review_count), 0)', '(SELECT coalesce(sum(review_count), 0) FROM cur)'))} AS review_share_pct
FROM cur GROUP BY brand_name
""")

PRICE_ARCHITECTURE_SQL = _with_cur(f"""
SELECT category, tier, products, {r2_sql(pct_sql('products', 'sum(products) OVER (PARTITION BY category)'))} AS share_pct
FROM (SELECT category, CASE WHEN price < 25 THEN 'under_25' WHEN price < 50 THEN '25_to_50' WHEN price < 100 THEN '50_to_100'
                            WHEN price < 250 THEN '100_to_250' ELSE '250_plus' END AS tier, count(*) AS products
      FROM cur WHERE price IS NOT NULL GROUP BY 1, 2)
""")

_USED = "least(greatest(coalesce(disc, 0.0), 0.0), 100.0)"

VALUE_SCORES_SQL = _with_cur(f"""
SELECT product_id, category, rating, {_USED} AS discount_used, {r2_sql(f'rating * (1.0 + {_USED} / 100)')} AS value_score FROM cur
""")

TOP_VALUE_PRODUCTS_SQL = _with_cur(f"""
SELECT product_id, product_name, brand_name, category, {r2_sql('s')} AS value_score,
  CAST(row_number() OVER (ORDER BY s DESC NULLS LAST, product_id) AS INTEGER) AS value_rank
FROM (SELECT *, rating * (1.0 + {_USED} / 100) AS s FROM cur)
QUALIFY value_rank <= 20
""")

DISCOUNT_BENCHMARK_SQL = _with_cur(f"""
SELECT product_id, cur.category, disc AS discount_pct, {r2_sql('c.m')} AS category_avg_discount, {r2_sql('disc - c.m')} AS gap_pts
FROM cur LEFT JOIN (SELECT category, {mean_sql('disc')} AS m FROM cur GROUP BY category) c ON cur.category IS NOT DISTINCT FROM c.category
""")

LAUNCH_READINESS_SQL = _with_cur("""
SELECT product_id, category, rating, in_stock, review_count, ready AS launch_ready FROM cur
""")

LAUNCH_READY_KPIS_SQL = _with_cur(f"""
SELECT count(*) AS products, count(*) FILTER (WHERE ready) AS launch_ready,
  {r2_sql(pct_sql('count(*) FILTER (WHERE ready)', 'count(*)'))} AS launch_ready_rate_pct FROM cur
""")

LAUNCH_READY_BY_CATEGORY_SQL = _with_cur(f"""
SELECT category, count(*) AS products, count(*) FILTER (WHERE ready) AS launch_ready,
  {r2_sql(pct_sql('count(*) FILTER (WHERE ready)', 'count(*)'))} AS ready_pct FROM cur GROUP BY category
""")

SUPPLY_GAPS_SQL = _with_cur(f"""
SELECT category, count(*) AS products, count(in_stock) AS known_stock, count(*) FILTER (WHERE in_stock) AS in_stock,
  {r2_sql(pct_sql('count(*) FILTER (WHERE in_stock)', 'count(in_stock)'))} AS in_stock_rate_pct,
  coalesce(CAST(count(*) FILTER (WHERE in_stock) AS DOUBLE) / NULLIF(count(in_stock), 0) < 0.85, false) AS supply_gap
FROM cur GROUP BY category
""")

CATEGORY_CROWDING_SQL = _with_cur(f"""
, a AS (SELECT category, count(*) AS products, count(DISTINCT brand_name) AS brands FROM cur GROUP BY category)
SELECT category, products, {r2_sql(pct_sql('products', '(SELECT sum(products) FROM a)'))} AS product_share_pct, brands,
  products * (SELECT count(*) FROM a) < (SELECT sum(products) FROM a) AS niche
FROM a
""".replace("\n, a AS", ", a AS", 1))

PRICE_RANGE_BY_CATEGORY_SQL = _with_cur(f"""
SELECT category, count(price) AS priced_products, {r2_sql('min(price)')} AS min_price, {r2_sql(mean_sql('price'))} AS avg_price,
  {r2_sql('max(price)')} AS max_price, {r2_sql('max(price) - min(price)')} AS price_spread
FROM cur GROUP BY category
""")

LAUNCH_CANDIDATES_SQL = (
    f"WITH dim AS ({PRODUCT_DIMENSION_SQL}), "
    + _with_cur("""
SELECT cur.product_id, product_name, brand_name, cur.category, rating, review_count, sale_price, d.product_url,
  CAST(row_number() OVER (ORDER BY review_count DESC, cur.product_id) AS INTEGER) AS candidate_rank
FROM cur LEFT JOIN (SELECT product_id, product_url FROM dim) d ON cur.product_id = d.product_id
WHERE ready
""")[len("WITH "):]
)

TARGET_MARKETS_SQL = (
    f"WITH gaps AS ({SUPPLY_GAPS_SQL}), crowd AS ({CATEGORY_CROWDING_SQL})\n"
    "SELECT c.category, c.products, c.brands, g.in_stock_rate_pct, c.product_share_pct\n"
    "FROM crowd c JOIN gaps g ON c.category IS NOT DISTINCT FROM g.category WHERE g.supply_gap AND c.niche"
)

TOP_VOLATILE_PRODUCTS_SQL = _with_cur("""
SELECT product_id, product_name, category, sale_price, price_range_4wk,
  CAST(row_number() OVER (ORDER BY price_range_4wk DESC NULLS LAST, product_id) AS INTEGER) AS volatility_rank
FROM cur QUALIFY volatility_rank <= 20
""")

CATEGORY_SCORECARD_SQL = _with_cur(f"""
, a AS (SELECT category, count(*) AS products, count(DISTINCT brand_name) AS brands,
          {mean_sql('rating')} AS r, {mean_sql('price')} AS p, {mean_sql('disc')} AS d,
          count(in_stock) AS known, count(*) FILTER (WHERE in_stock) AS ins, count(*) FILTER (WHERE ready) AS launch_ready
        FROM cur GROUP BY category)
SELECT category, products, brands, {r2_sql('r')} AS avg_rating, {r2_sql('p')} AS avg_price, {r2_sql('d')} AS avg_discount_pct,
  {r2_sql(pct_sql('ins', 'known'))} AS in_stock_rate_pct, coalesce(CAST(ins AS DOUBLE) / NULLIF(known, 0) < 0.85, false) AS supply_gap,
  launch_ready, products * (SELECT count(*) FROM a) < (SELECT sum(products) FROM a) AS niche
FROM a
""".replace("\n, a AS", ", a AS", 1))

BRAND_SCORECARD_SQL = _with_cur(f"""
SELECT brand_name, count(*) AS products, count(DISTINCT category) AS categories, {r2_sql(mean_sql('rating'))} AS avg_rating,
  {r2_sql(mean_sql('price'))} AS avg_price, CAST(coalesce(sum(review_count), 0) AS BIGINT) AS reviews,
  {r2_sql(pct_sql('coalesce(sum(review_count), 0)', '(SELECT coalesce(sum(review_count), 0) FROM cur)'))} AS review_share_pct,
  count(*) FILTER (WHERE ready) AS launch_ready
FROM cur GROUP BY brand_name
""")

CATEGORY_BRAND_ROLLUP_SQL = _with_cur(f"""
SELECT CAST(CASE grouping(category, brand_name) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
  category, brand_name, count(*) AS products, {r2_sql(mean_sql('price'))} AS avg_price
FROM cur GROUP BY ROLLUP (category, brand_name)
""")

PRICE_PERCENTILE_IN_CATEGORY_SQL = _with_cur("""
SELECT product_id, category, price, CAST(rank() OVER (PARTITION BY category ORDER BY price) AS INTEGER) AS price_rank,
  CASE WHEN count(*) OVER (PARTITION BY category) = 1 THEN 0.0
       ELSE (rank() OVER (PARTITION BY category ORDER BY price) - 1) / (count(*) OVER (PARTITION BY category) - 1) END AS percent_rank
FROM cur WHERE price IS NOT NULL
""")
