"""Time-series reports over the fact table: weekly trends, observation
regularity, churn, stock flips, launch readiness over time and price alerts.

Per-product windows run over fact rows, of which a product has at most one per
date, so a window group is bounded by the number of distinct dates however
many raw rows a product has. Weekly figures are hash aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.metrics import SUPPLY_GAP_THRESHOLD, exact_mean, launch_ready, positive_price, r2, safe_pct, week_start
from shelfscope.functions.sql import mean_sql, pct_sql, r2_sql
from shelfscope.operators.materialize import materialize
from shelfscope.operators.ranking import first_per_group, median_per_group, top_k
from shelfscope.plans.history import PRICE_HISTORY_SQL
from shelfscope.plans.staging import STAGING_SQL


def _count() -> Column:
    return F.count(F.lit(1))


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("snapshot_date").isNotNull())


def price_trend_wow(fact: DataFrame) -> DataFrame:
    """Mean change and mean percentage change per Monday-based week, over dated
    rows with a positive sale price and a percentage change."""
    rows = _dated(fact).where((F.col("sale_price") > 0) & F.col("price_change_pct_wow").isNotNull())
    return rows.groupBy(week_start().alias("week_start")).agg(
        _count().alias("observations"),
        r2(exact_mean("price_change_wow")).alias("avg_change"),
        r2(exact_mean("price_change_pct_wow")).alias("avg_change_pct"),
    )


def market_health_history(fact: DataFrame) -> DataFrame:
    """The whole catalog as it stood at the end of each Monday-based week that has rows:
    products seen so far, mean rating and price, in-stock rate and launch-ready products.

    A product's last row of a week counts from that week on, until the week of its
    next one. So each row adds its figures to one week and takes them from
    another, and running sums over the weeks, one row each, give the catalog's.
    Sums are exact decimals, so that nothing remains of rows taken away.
    """
    last = first_per_group(_dated(fact).withColumn("week_start", week_start()), ["product_id", "week_start"], [F.col("snapshot_date").desc()])
    following = F.lead("week_start").over(Window.partitionBy("product_id").orderBy("week_start"))
    turns = F.array(F.struct("week_start", F.lit(1).alias("sign")), F.struct(following.alias("week_start"), F.lit(-1).alias("sign")))
    rows = last.select("rating", "in_stock", positive_price().alias("price"), launch_ready().alias("ready"), turns.alias("turns"))
    moved = rows.select("*", F.inline("turns")).where(F.col("week_start").isNotNull())

    def signed(value: Column) -> Column:
        return F.sum(F.col("sign") * value)

    sums = {"products": signed(F.lit(1)), "launch_ready": signed(F.col("ready").cast("int")),
            "in_stock": signed(F.col("in_stock").cast("int")), "in_stock_n": signed(F.col("in_stock").isNotNull().cast("int"))}
    for name in ("rating", "price"):
        exact = F.col(name).try_cast("decimal(28,6)")
        large = F.when(exact.isNull(), F.col(name).cast("double"))  # 23 digits or more
        sums |= {name: signed(exact), f"{name}_n": signed(F.col(name).isNotNull().cast("int")),
                 f"{name}_large": signed(large), f"{name}_large_n": signed(large.isNotNull().cast("int"))}
    so_far = Window.orderBy("week_start")
    catalog = moved.groupBy("week_start").agg(*[v.alias(k) for k, v in sums.items()]).select("week_start", *[F.sum(k).over(so_far).alias(k) for k in sums])

    def mean(name: str) -> Column:
        large = F.when(F.col(f"{name}_large_n") > 0, F.col(f"{name}_large")).otherwise(0.0)
        return F.try_divide(F.coalesce(F.col(name).cast("double"), F.lit(0.0)) + large, F.col(f"{name}_n"))

    return catalog.select(
        "week_start", "products", mean("rating").alias("avg_rating"), mean("price").alias("avg_price"),
        F.try_divide("in_stock", "in_stock_n").alias("in_stock_rate"), "launch_ready")


def review_velocity(fact: DataFrame) -> DataFrame:
    """New reviews between snapshots per category, summed and averaged; negative
    steps are kept so a drop and rebound cancel."""
    agg = fact.groupBy("category").agg(
        F.count("new_reviews_wow").alias("observations"),
        F.coalesce(F.sum("new_reviews_wow"), F.lit(0)).cast("bigint").alias("new_reviews"),
    )
    return agg.select(
        "category", "observations", "new_reviews",
        r2(F.try_divide(F.col("new_reviews").cast("double"), F.col("observations").cast("double"))).alias("avg_new_reviews"),
    )


def observation_gaps(fact: DataFrame) -> DataFrame:
    """Per product: dated observations, first and last date and the longest gap
    in days between consecutive dates."""
    w = Window.partitionBy("product_id").orderBy("snapshot_date")
    gaps = _dated(fact).select(
        "product_id", "snapshot_date", F.datediff("snapshot_date", F.lag("snapshot_date").over(w)).alias("_gap")
    )
    return gaps.groupBy("product_id").agg(
        _count().alias("observations"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.max("_gap").cast("int").alias("max_gap_days"),
    )


def biggest_price_moves(fact: DataFrame, k: int = 20, days: int = 7) -> DataFrame:
    """The k largest absolute percentage price changes dated within the latest
    `days` days of snapshots."""
    dated = _dated(fact)
    last = dated.agg(F.max("snapshot_date").alias("_last"))
    recent = dated.crossJoin(F.broadcast(last)).where(
        (F.col("snapshot_date") >= F.date_sub("_last", days - 1)) & F.col("price_change_pct_wow").isNotNull()
    )
    order = [F.abs("price_change_pct_wow").desc(), F.col("product_id").asc(), F.col("snapshot_date").asc()]
    top = top_k(recent, order, k, "move_rank")
    return top.select("product_id", "snapshot_date", "sale_price", "price_change_wow", "price_change_pct_wow", "move_rank")


def stock_transitions(fact: DataFrame) -> DataFrame:
    """Per product: rows with a known stock flag, out-of-stock rows, flips
    between consecutive such rows, and the latest flag."""
    w = Window.partitionBy("product_id").orderBy("snapshot_date")
    known = _dated(fact).where(F.col("in_stock").isNotNull())
    flips = known.select(
        "product_id", "snapshot_date", "in_stock",
        (F.lag("in_stock").over(w) != F.col("in_stock")).cast("int").alias("_flip"),
    )
    return flips.groupBy("product_id").agg(
        _count().alias("observations"),
        F.count_if(~F.col("in_stock")).alias("out_of_stock"),
        F.coalesce(F.sum("_flip"), F.lit(0)).cast("bigint").alias("transitions"),
        F.max_by("in_stock", "snapshot_date").alias("latest_in_stock"),
    )


def supply_trend_weekly(fact: DataFrame, threshold: float = SUPPLY_GAP_THRESHOLD) -> DataFrame:
    """In-stock rate per category and week over fact rows, with the gap flag."""
    agg = _dated(fact).groupBy("category", week_start().alias("week_start")).agg(
        F.count("in_stock").alias("known_stock"), F.count_if(F.col("in_stock")).alias("in_stock")
    )
    rate = F.try_divide(F.col("in_stock").cast("double"), F.col("known_stock").cast("double"))
    return agg.select(
        "category", "week_start", "known_stock", "in_stock",
        r2(safe_pct("in_stock", "known_stock")).alias("in_stock_rate_pct"),
        F.coalesce(rate < threshold, F.lit(False)).alias("supply_gap"),
    )


def product_churn_weekly(fact: DataFrame) -> DataFrame:
    """Per week: active products, products seen for the first time and for the last time."""
    dated = _dated(fact).select("product_id", week_start().alias("week_start"))
    active = dated.groupBy("week_start").agg(F.count_distinct("product_id").alias("active"))
    span = dated.groupBy("product_id").agg(F.min("week_start").alias("_first"), F.max("week_start").alias("_last"))
    firsts = span.groupBy(F.col("_first").alias("week_start")).agg(_count().alias("new_products"))
    lasts = span.groupBy(F.col("_last").alias("week_start")).agg(_count().alias("last_seen"))
    return (
        active.join(firsts, "week_start", "left").join(lasts, "week_start", "left")
        .select(
            "week_start", "active",
            F.coalesce("new_products", F.lit(0)).cast("bigint").alias("new_products"),
            F.coalesce("last_seen", F.lit(0)).cast("bigint").alias("last_seen"),
        )
    )


def category_price_trend_weekly(fact: DataFrame) -> DataFrame:
    """Mean and exact median positive sale price per category and week. The observed
    prices are written once for both."""
    observed = _dated(fact).where(F.col("sale_price") > 0).select("category", week_start().alias("week_start"), "product_id", "sale_price")
    rows = materialize(observed, "weekly-prices")
    means = rows.groupBy("category", "week_start").agg(
        _count().alias("observations"),
        F.count_distinct("product_id").alias("products"),
        r2(exact_mean("sale_price")).alias("avg_price"),
    )
    medians = median_per_group(rows, ["category", "week_start"], "sale_price", "median_price")
    same = F.col("m.category").eqNullSafe(F.col("d.category")) & (F.col("m.week_start") == F.col("d.week_start"))
    return means.alias("m").join(medians.alias("d"), same).select("m.*", r2("d.median_price").alias("median_price"))


def launch_readiness_history(fact: DataFrame) -> DataFrame:
    """When each product first and last met the launch criteria, and whether its
    latest dated row meets them; products never ready are left out."""
    rows = _dated(fact).select("product_id", "snapshot_date", launch_ready().alias("_ready"))
    agg = rows.groupBy("product_id").agg(
        _count().alias("observations"),
        F.count_if("_ready").alias("ready_observations"),
        F.min(F.when(F.col("_ready"), F.col("snapshot_date"))).alias("first_ready_date"),
        F.max(F.when(F.col("_ready"), F.col("snapshot_date"))).alias("last_ready_date"),
        F.max_by("_ready", "snapshot_date").alias("ready_now"),
    )
    return agg.where(F.col("ready_observations") > 0)


def category_price_index_weekly(fact: DataFrame) -> DataFrame:
    """A chained price index per category (Jevons: geometric mean of price relatives).

    A product's weekly price is its positive sale price on its latest dated row
    of the Monday-based week, and its category that row's category. A product
    is matched in a week when it also has a price in the week before; the
    week's link is the geometric mean of matched products' price relatives,
    and the index starts at 100 in the category's first priced week and
    multiplies the links (a week without matches carries the index forward).
    Columns: category, week_start, priced_products, matched_products,
    link_pct_change (r2 of (link - 1) * 100, NULL without matches) and
    price_index (r2).
    """
    rows = _dated(fact).where(F.col("sale_price") > 0).select("product_id", "category", "sale_price", "snapshot_date", week_start().alias("week_start"))
    weekly = rows.groupBy("product_id", "week_start").agg(
        F.max_by(F.struct("sale_price", "category"), "snapshot_date").alias("_last")
    ).select("product_id", "week_start", F.col("_last.sale_price").alias("price"), F.col("_last.category").alias("category"))
    w = Window.partitionBy("product_id").orderBy("week_start")
    matched = F.lag("week_start").over(w) == F.date_sub("week_start", 7)
    rel = weekly.select("category", "week_start", F.when(matched, F.log(F.col("price") / F.lag("price").over(w))).alias("_lr"))
    per_week = rel.groupBy("category", "week_start").agg(
        F.count(F.lit(1)).alias("priced_products"), F.count("_lr").alias("matched_products"), F.avg("_lr").alias("_mlr")
    )
    cw = Window.partitionBy("category").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    level = F.sum(F.coalesce("_mlr", F.lit(0.0))).over(cw)
    return per_week.select(
        "category", "week_start", "priced_products", "matched_products",
        r2((F.exp("_mlr") - 1) * 100).alias("link_pct_change"),
        r2(F.exp(level) * 100).alias("price_index"),
    )


def daily_coverage(stg: DataFrame) -> DataFrame:
    """Per scrape date: staged rows, products, categories and source files.

    A date has few categories and files, so these are counted as small sets; several
    distinct counts would copy every row for each.
    """
    return stg.where(F.col("snapshot_date").isNotNull()).groupBy("snapshot_date").agg(
        _count().alias("staged_rows"),
        F.count_distinct("product_id").alias("products"),
        F.size(F.collect_set("category")).cast("bigint").alias("categories"),
        F.size(F.collect_set("source_file")).cast("bigint").alias("source_files"),
    )


# ---------------------------------------------------------------------------
# Reference SQL.

_WEEK = "CAST(date_trunc('week', snapshot_date) AS DATE)"
_READY = "coalesce(rating >= 4.0 AND in_stock = true AND review_count >= 500, false)"


def _with_fct(body: str) -> str:
    return f"WITH fct AS ({PRICE_HISTORY_SQL}), dated AS (SELECT * FROM fct WHERE snapshot_date IS NOT NULL)\n{body}"


PRICE_TREND_WOW_SQL = _with_fct(f"""
SELECT {_WEEK} AS week_start, count(*) AS observations, {r2_sql(mean_sql('price_change_wow'))} AS avg_change,
  {r2_sql(mean_sql('price_change_pct_wow'))} AS avg_change_pct
FROM dated WHERE sale_price > 0 AND price_change_pct_wow IS NOT NULL GROUP BY 1
""")

REVIEW_VELOCITY_SQL = _with_fct(f"""
SELECT category, count(new_reviews_wow) AS observations, CAST(coalesce(sum(new_reviews_wow), 0) AS BIGINT) AS new_reviews,
  {r2_sql('CAST(coalesce(sum(new_reviews_wow), 0) AS DOUBLE) / NULLIF(count(new_reviews_wow), 0)')} AS avg_new_reviews
FROM fct GROUP BY category
""")

OBSERVATION_GAPS_SQL = _with_fct("""
SELECT product_id, count(*) AS observations, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
  CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (SELECT product_id, snapshot_date, snapshot_date - lag(snapshot_date) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS gap FROM dated)
GROUP BY product_id
""")

BIGGEST_PRICE_MOVES_SQL = _with_fct("""
SELECT product_id, snapshot_date, sale_price, price_change_wow, price_change_pct_wow,
  CAST(row_number() OVER (ORDER BY abs(price_change_pct_wow) DESC, product_id, snapshot_date) AS INTEGER) AS move_rank
FROM dated WHERE snapshot_date >= (SELECT max(snapshot_date) FROM dated) - 6 AND price_change_pct_wow IS NOT NULL
QUALIFY move_rank <= 20
""")

STOCK_TRANSITIONS_SQL = _with_fct("""
SELECT product_id, count(*) AS observations, count(*) FILTER (WHERE NOT in_stock) AS out_of_stock,
  CAST(coalesce(sum(flip), 0) AS BIGINT) AS transitions, arg_max(in_stock, snapshot_date) AS latest_in_stock
FROM (SELECT *, CAST(lag(in_stock) OVER (PARTITION BY product_id ORDER BY snapshot_date) <> in_stock AS INTEGER) AS flip
      FROM dated WHERE in_stock IS NOT NULL)
GROUP BY product_id
""")

SUPPLY_TREND_WEEKLY_SQL = _with_fct(f"""
SELECT category, {_WEEK} AS week_start, count(in_stock) AS known_stock, count(*) FILTER (WHERE in_stock) AS in_stock,
  {r2_sql(pct_sql('count(*) FILTER (WHERE in_stock)', 'count(in_stock)'))} AS in_stock_rate_pct,
  coalesce(CAST(count(*) FILTER (WHERE in_stock) AS DOUBLE) / NULLIF(count(in_stock), 0) < 0.85, false) AS supply_gap
FROM dated GROUP BY 1, 2
""")

PRODUCT_CHURN_WEEKLY_SQL = _with_fct(f"""
, w AS (SELECT product_id, {_WEEK} AS week_start FROM dated),
span AS (SELECT product_id, min(week_start) AS f, max(week_start) AS l FROM w GROUP BY product_id)
SELECT a.week_start, a.active, CAST(coalesce(n.c, 0) AS BIGINT) AS new_products, CAST(coalesce(s.c, 0) AS BIGINT) AS last_seen
FROM (SELECT week_start, count(DISTINCT product_id) AS active FROM w GROUP BY 1) a
LEFT JOIN (SELECT f, count(*) AS c FROM span GROUP BY f) n ON n.f = a.week_start
LEFT JOIN (SELECT l, count(*) AS c FROM span GROUP BY l) s ON s.l = a.week_start
""".replace("\n, w AS", ", w AS", 1))

CATEGORY_PRICE_TREND_WEEKLY_SQL = _with_fct(f"""
SELECT category, {_WEEK} AS week_start, count(*) AS observations, count(DISTINCT product_id) AS products,
  {r2_sql(mean_sql('sale_price'))} AS avg_price, {r2_sql('median(sale_price)')} AS median_price
FROM dated WHERE sale_price > 0 GROUP BY 1, 2
""")

LAUNCH_READINESS_HISTORY_SQL = _with_fct(f"""
SELECT * FROM (
  SELECT product_id, count(*) AS observations, count(*) FILTER (WHERE r) AS ready_observations,
    min(CASE WHEN r THEN snapshot_date END) AS first_ready_date, max(CASE WHEN r THEN snapshot_date END) AS last_ready_date,
    arg_max(r, snapshot_date) AS ready_now
  FROM (SELECT *, {_READY} AS r FROM dated) GROUP BY product_id
) WHERE ready_observations > 0
""")

CATEGORY_PRICE_INDEX_WEEKLY_SQL = _with_fct(f"""
, weekly AS (
  SELECT product_id, {_WEEK} AS week_start, arg_max(sale_price, snapshot_date) AS price, arg_max(category, snapshot_date) AS category
  FROM dated WHERE sale_price > 0 GROUP BY 1, 2),
rel AS (
  SELECT category, week_start,
    CASE WHEN lag(week_start) OVER w = week_start - 7 THEN ln(price / lag(price) OVER w) END AS lr
  FROM weekly WINDOW w AS (PARTITION BY product_id ORDER BY week_start)),
pw AS (SELECT category, week_start, count(*) AS priced_products, count(lr) AS matched_products, avg(lr) AS mlr FROM rel GROUP BY 1, 2)
SELECT category, week_start, priced_products, matched_products, {r2_sql('(exp(mlr) - 1) * 100')} AS link_pct_change,
  {r2_sql('exp(sum(coalesce(mlr, 0.0)) OVER (PARTITION BY category ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) * 100')} AS price_index
FROM pw
""".replace("\n, weekly AS", ", weekly AS", 1))

DAILY_COVERAGE_SQL = f"""
WITH stg AS ({STAGING_SQL})
SELECT snapshot_date, count(*) AS staged_rows, count(DISTINCT product_id) AS products, count(DISTINCT category) AS categories,
  count(DISTINCT source_file) AS source_files
FROM stg WHERE snapshot_date IS NOT NULL GROUP BY snapshot_date
"""

# Every week's catalog picked anew from all rows up to its Sunday.
MARKET_HEALTH_HISTORY_SQL = f"""
WITH fct AS (SELECT * FROM ({PRICE_HISTORY_SQL}) WHERE snapshot_date IS NOT NULL),
weeks AS (SELECT DISTINCT CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start FROM fct),
seen AS (
  SELECT week_start, fct.*, row_number() OVER (PARTITION BY week_start, product_id ORDER BY snapshot_date DESC) AS age
  FROM weeks JOIN fct ON snapshot_date <= week_start + 6)
SELECT week_start, count(*) AS products, {mean_sql('rating')} AS avg_rating, {mean_sql('CASE WHEN sale_price > 0 THEN sale_price END')} AS avg_price,
  avg(CAST(in_stock AS INT)) AS in_stock_rate, count(*) FILTER (rating >= 4.0 AND in_stock AND review_count >= 500) AS launch_ready
FROM seen WHERE age = 1 GROUP BY week_start
"""
