"""Misread prices: find them, set them aside and build the fact table without them.

A price such as '12,99' can be read as 1299. The fact table keeps each day's highest
offer, so one such row hides the right price of its day. A row is suspect when its
price is `factor` times the product's typical price or more, or a `factor`th of it
or less.

Rows are counted per product and price before anything is sorted, so a product with
very many rows is a few counts. Whether a row is suspect depends on its product and price
only. So the suspect prices are listed first, for the quarantine by product and price and for the
fact table by product and day. The fact table leaves out whole price groups of a day, so no
task gets all rows of a product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.cleaning import UNKNOWN_PRODUCT
from shelfscope.operators.materialize import Scratch
from shelfscope.operators.ranking import median_per_group
from shelfscope.plans.history import PRICE_HISTORY_SQL, RANGE_PRECEDING, ROW_COLUMNS, day_key, ends_of_days, history_of_ends, numbered_in_day, write_price_history
from shelfscope.plans.staging import STAGING_SQL

SUSPECT_COLUMNS = ["product_id", "source_file", "loaded_at", "scraped_at", "sale_price", "typical_price"]


def typical_prices(stg: DataFrame) -> DataFrame:
    """(product_id, typical_price): the exact median of each product's positive sale
    prices. Rows without a product key share one id and are left out."""
    priced = stg.where((F.col("sale_price") > 0) & (F.col("product_id") != UNKNOWN_PRODUCT))
    return median_per_group(priced, ["product_id"], "sale_price", "typical_price")


def is_suspect(factor: float) -> Column:
    price, usual = F.col("sale_price"), F.col("typical_price")
    return F.coalesce((price > 0) & ((price >= factor * usual) | (factor * price <= usual)), F.lit(False))


def price_groups(stg: DataFrame) -> DataFrame:
    """The staging rows of each product, day and price as one row: the first of them, the place, rating
    and reviews of the last, and how many there are."""
    rows = numbered_in_day(stg).select("product_id", "_day", "sale_price", F.struct("_at", *ROW_COLUMNS).alias("_first"), F.struct("_at", "rating", "review_count").alias("_last"))
    return rows.groupBy("product_id", "_day", "sale_price").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.count(F.lit(1)).alias("_n"))


def rows_of_groups(groups: DataFrame) -> DataFrame:
    """The first row of each price group, and its last row as often as the range can span the group's other rows."""
    kept = F.least(F.col("_n") - 1, F.lit(RANGE_PRECEDING)).cast("int")
    rows = groups.select("*", F.explode(F.sequence(F.lit(0), kept)).alias("_i"))
    first = F.col("_i") == 0
    own = {c: F.when(first, F.col(f"_first.{c}")) for c in ROW_COLUMNS}
    own |= {c: F.when(first, F.col(f"_first.{c}")).otherwise(F.col(f"_last.{c}")) for c in ("_at", "rating", "review_count")}
    return rows.select("product_id", "_day", "sale_price", *[value.alias(c) for c, value in own.items()])


def repaired_price_history(stg: DataFrame, typical: DataFrame, factor: float) -> DataFrame:
    """The fact table of all rows that aren't suspect."""
    prices = stg.select("product_id", day_key().alias("_day"), "sale_price").distinct()
    suspect = prices.join(typical, "product_id").where(is_suspect(factor)).groupBy("product_id", "_day").agg(F.collect_set("sale_price").alias("_suspect"))
    groups = price_groups(stg).join(suspect, ["product_id", "_day"], "left")
    kept = groups.where(~F.coalesce(F.array_contains("_suspect", F.col("sale_price")), F.lit(False)))
    return history_of_ends(ends_of_days(rows_of_groups(kept), [F.col("_at")]))


def repair_price_errors(stg: DataFrame, quarantine: str, fact: str, factor: float = 10.0) -> DataFrame:
    """Replace the table of suspect rows at `quarantine` and the fact table of all other
    rows at `fact`; return the suspect rows."""
    scratch = Scratch(stg.sparkSession)
    staged = scratch.write(stg, "staged")
    typical = scratch.write(typical_prices(staged), "typical-prices")
    prices = staged.select("product_id", "sale_price").distinct()
    suspect = scratch.write(prices.join(typical, "product_id").where(is_suspect(factor)), "suspect-prices")
    staged.join(suspect, ["product_id", "sale_price"]).select(*SUSPECT_COLUMNS).write.mode("overwrite").parquet(quarantine)
    write_price_history(repaired_price_history(staged, typical, factor), fact)
    scratch.drop(staged, typical, suspect)
    return stg.sparkSession.read.parquet(quarantine)


_FAR = "sale_price > 0 AND (sale_price >= 10 * typical_price OR 10 * sale_price <= typical_price)"
_MARKED_SQL = f"""
SELECT s.*, typical_price FROM ({STAGING_SQL}) s LEFT JOIN (
  SELECT product_id, median(sale_price) AS typical_price FROM ({STAGING_SQL})
  WHERE sale_price > 0 AND product_id <> 'unknown' GROUP BY product_id) t USING (product_id)
"""

# The suspect rows in plain SQL.
REPAIR_PRICE_ERRORS_SQL = f"SELECT {', '.join(SUSPECT_COLUMNS)} FROM ({_MARKED_SQL}) WHERE {_FAR}"

# The fact table over all other rows.
REPAIRED_PRICE_HISTORY_SQL = PRICE_HISTORY_SQL.replace(
    STAGING_SQL, f"SELECT * EXCLUDE (typical_price) FROM ({_MARKED_SQL}) WHERE NOT coalesce({_FAR}, false)")
