"""Product and category dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.ranking import first_per_group
from shelfscope.plans.history import TIE_SQL, PRICE_HISTORY_SQL, tie_order
from shelfscope.plans.staging import STAGING_SQL
from shelfscope.schemas import PRODUCT_DIM_COLUMNS


def dimension_order() -> list:
    """Latest snapshot date first (undated last), then the fact-table order."""
    return [F.col("snapshot_date").desc_nulls_last(), *tie_order()]


def build_product_dimension(stg: DataFrame) -> DataFrame:
    """One row per product with the attributes of its latest staging row.

    Latest means the largest snapshot date (undated rows last), then the
    fact-table order within that date. Attributes are taken as they are on that
    row: NULLs are not filled from older rows. The top-1 selection is cut on
    the map side before the shuffle, so a hot product moves only one row per task.
    """
    return first_per_group(stg, ["product_id"], dimension_order()).select(*PRODUCT_DIM_COLUMNS)


def build_category_dimension(dim: DataFrame) -> DataFrame:
    """One row per non-null category of the product dimension, keyed by the MD5
    of its text, with its product count and distinct non-null brand count."""
    return (
        dim.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("product_count"), F.count_distinct("brand_name").alias("brand_count"))
        .select(F.md5("category").alias("category_id"), "category", "product_count", "brand_count")
    )


# Attributes whose changes start a new version of a product. The page address is left
# out, as its tracking parameters change with each scrape.
VERSIONED_ATTRIBUTES = ["product_name", "brand_name", "category"]


def build_attribute_history(fact: DataFrame) -> DataFrame:
    """One row per version of a product's title, brand and category, with the dates it
    was valid from and to (NULL for the current version) and its number of fact rows.

    Windows run over a product's fact rows, at most one a date.
    """
    by_date = Window.partitionBy("product_id").orderBy("snapshot_date")
    rows = fact.where(F.col("snapshot_date").isNotNull()).select("product_id", "snapshot_date", *VERSIONED_ATTRIBUTES)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(by_date)) for c in VERSIONED_ATTRIBUTES])
    marked = rows.withColumn("_starts", (F.row_number().over(by_date) == 1) | ~same)
    numbered = marked.withColumn("version", F.count_if("_starts").over(by_date).cast("int"))
    versions = numbered.groupBy("product_id", "version", *VERSIONED_ATTRIBUTES).agg(
        F.min("snapshot_date").alias("valid_from"), F.count(F.lit(1)).alias("observations"))
    valid_to = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("version"))
    return versions.select("product_id", "version", *VERSIONED_ATTRIBUTES, "valid_from", valid_to.alias("valid_to"), "observations")


def write_dimension(dim: DataFrame, path: str) -> None:
    """Replace a dimension table at `path` in full."""
    dim.write.mode("overwrite").option("compression", "zstd").parquet(path)


# The product dimension in plain SQL.
PRODUCT_DIMENSION_SQL = f"""
WITH stg AS ({STAGING_SQL})
SELECT product_id, product_name, brand_name, category, product_url FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date DESC NULLS LAST, {TIE_SQL}) AS rn
  FROM stg
) WHERE rn = 1
"""

# The category dimension in plain SQL.
CATEGORY_DIMENSION_SQL = f"""
WITH dim AS ({PRODUCT_DIMENSION_SQL})
SELECT md5(category) AS category_id, category, count(*) AS product_count, count(DISTINCT brand_name) AS brand_count
FROM dim WHERE category IS NOT NULL GROUP BY category
"""

# The versions of product attributes in plain SQL.
ATTRIBUTE_HISTORY_SQL = f"""
WITH fct AS ({PRICE_HISTORY_SQL}),
marked AS (
  SELECT *, row_number() OVER w = 1 OR product_name IS DISTINCT FROM lag(product_name) OVER w
    OR brand_name IS DISTINCT FROM lag(brand_name) OVER w OR category IS DISTINCT FROM lag(category) OVER w AS starts
  FROM fct WHERE snapshot_date IS NOT NULL WINDOW w AS (PARTITION BY product_id ORDER BY snapshot_date)),
numbered AS (SELECT *, CAST(count(*) FILTER (starts) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS INT) AS version FROM marked),
versions AS (
  SELECT product_id, version, product_name, brand_name, category, min(snapshot_date) AS valid_from, count(*) AS observations
  FROM numbered GROUP BY ALL)
SELECT product_id, version, product_name, brand_name, category, valid_from,
  lead(valid_from) OVER (PARTITION BY product_id ORDER BY version) AS valid_to, observations
FROM versions
"""
