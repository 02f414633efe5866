"""The pricing dashboard: every visual as a table, all from the same state of the data.

Cleaning, price history and current catalog are computed once and serve all tables. A run
writes its tables to one of two places, the one that readers do not see, and names the place in
`published` as its last step. Until then, and if it fails, readers keep all tables of the run
before; a table can be read until the second run after its own has begun.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.materialize import Scratch
from shelfscope.plans import market, trends
from shelfscope.plans.dimensions import build_product_dimension
from shelfscope.plans.history import build_price_history
from shelfscope.plans.staging import build_staging
from shelfscope.sources.tables import read_if_exists

PUBLISHED_SCHEMA = "run bigint, place int, page int, table_name string, rows bigint"

# Market health; value and positioning; launch opportunities; trends.
PAGES = {
    1: ["market_kpis", "category_distribution", "avg_discount_by_category", "rating_histogram", "category_rating_benchmark"],
    2: ["price_quality_quadrants", "discount_depth_by_category", "brand_review_share", "price_architecture", "top_value_products",
        "discount_benchmark"],
    3: ["launch_ready_kpis", "launch_ready_by_category", "supply_gaps", "category_crowding", "price_range_by_category",
        "launch_candidates", "target_markets"],
    4: ["price_trend_wow", "top_volatile_products", "review_velocity"],
}


def _visual(name: str, fact: DataFrame, cur: DataFrame, dim: DataFrame) -> DataFrame:
    if name == "launch_candidates":
        return market.launch_candidates(cur, dim)
    return getattr(trends, name)(fact) if hasattr(trends, name) else getattr(market, name)(cur)


def _last_run(spark: SparkSession, target: str) -> DataFrame | None:
    """What the last complete run published, a row for each table; None before the first."""
    published = read_if_exists(spark, f"{target}/published", PUBLISHED_SCHEMA)
    last = published.agg(F.max("run")).first()[0] if published is not None else None
    return None if last is None else published.where(F.col("run") == last)


def publish_dashboard(raw: DataFrame, target: str) -> DataFrame:
    """Replace all dashboard tables under `target` together; return page, table_name and rows of each."""
    spark, scratch = raw.sparkSession, Scratch(raw.sparkSession)
    last = _last_run(spark, target)
    run, place = (1, 0) if last is None else last.select(F.col("run") + 1, 1 - F.col("place")).first()
    staged = scratch.write(build_staging(raw), "staged", "zstd")
    fact = scratch.write(build_price_history(staged), "fact", "zstd")
    cur = scratch.write(market.current_catalog(fact), "catalog", "zstd")
    dim = build_product_dimension(staged)
    counts = []
    for page, names in PAGES.items():
        for name in names:
            path = f"{target}/tables-{place}/{name}"
            _visual(name, fact, cur, dim).write.mode("overwrite").option("compression", "zstd").parquet(path)
            counts.append(spark.read.parquet(path).agg(
                F.lit(run).cast("bigint").alias("run"), F.lit(place).alias("place"), F.lit(page).alias("page"),
                F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    # One file, so that the tables appear together.
    reduce(DataFrame.unionByName, counts).coalesce(1).write.mode("append").parquet(f"{target}/published")
    scratch.drop(staged, fact, cur)
    return _last_run(spark, target).select("page", "table_name", "rows")


def read_dashboard(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The published tables by name, all of the same run."""
    last = _last_run(spark, target)
    places = [] if last is None else last.select("table_name", "place").collect()
    return {r["table_name"]: spark.read.parquet(f"{target}/tables-{r['place']}/{r['table_name']}") for r in places}


def _visual_sql(name: str) -> str:
    return getattr(trends if hasattr(trends, name) else market, f"{name.upper()}_SQL")


# Pages, tables and their rows in plain SQL.
DASHBOARD_SQL = "\nUNION ALL ".join(
    f"SELECT {page} AS page, '{name}' AS table_name, count(*) AS rows FROM ({_visual_sql(name)})" for page, names in PAGES.items() for name in names)
