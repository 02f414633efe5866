"""Approximate measures from mergeable sketches, for dashboards at scale.

Each is one aggregate pass whose per-task state is a fixed-size sketch merged
across tasks, so memory does not grow with the data or with a hot key:
HyperLogLog++ for distinct products, the Greenwald-Khanna summary of
`percentile_approx` for price quantiles, and a frequent-items sketch
(`approx_top_k`) for heavy-hitter brands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank error of the quantile summary is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = (0.25, 0.5, 0.75, 0.9)
# Items kept by the frequent-items sketch at least, and the most that Spark allows;
# count error is a small multiple of n / this.
TRACKED_ITEMS, MOST_TRACKED_ITEMS = 100_000, 1_000_000


def approx_distinct_products_by_category(stg: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per category: exact staged rows and an estimate of distinct products."""
    return stg.groupBy("category").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.approx_count_distinct("product_id", rsd).alias("approx_products"),
    )


def approx_price_quantiles_by_category(stg: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category, over observed positive sale prices (each observation
    counts): exact count and approximate quartiles and 90th percentile."""
    priced = stg.where(F.col("sale_price") > 0)
    agg = priced.groupBy("category").agg(
        F.count(F.lit(1)).alias("observations"),
        F.percentile_approx("sale_price", list(QUANTILES), accuracy).alias("_q"),
    )
    return agg.select(
        "category", "observations",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def approx_top_brands(stg: DataFrame, min_share: float = 0.01, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Brands in at least `min_share` of staged rows with a brand, with
    approximate counts and shares, from one pass.

    The sketch tracks 100 / min_share items or more, so `min_share` can be 0.0001 at
    least. It reports up to 1/min_share * 10 items; the share filter uses
    95% of the threshold, a margin far above the sketch's count error, so
    every qualifying brand passes and none far below it does.
    """
    tracked = max(tracked, round(100 / min_share))
    if tracked > MOST_TRACKED_ITEMS:
        raise ValueError(f"min_share {min_share} needs {tracked} tracked items; at most {MOST_TRACKED_ITEMS} are possible")
    branded = stg.where(F.col("brand_name").isNotNull())
    k = int(10 / min_share)
    agg = branded.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(brand_name, {k}, {tracked})").alias("_top"),
    )
    items = agg.select("_n", F.explode("_top").alias("t")).select(
        F.col("t.item").alias("brand_name"), F.col("t.count").cast("bigint").alias("approx_rows"), "_n"
    )
    return items.where(F.col("approx_rows") >= F.col("_n") * (min_share * 0.95)).select(
        "brand_name", "approx_rows", (F.col("approx_rows") * 100.0 / F.col("_n")).alias("approx_share_pct")
    )
