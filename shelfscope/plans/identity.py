"""Products listed under several keys: which they are, and one price history for each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.cleaning import UNKNOWN_PRODUCT
from shelfscope.operators.components import connected_components
from shelfscope.operators.materialize import Scratch, materialize
from shelfscope.plans.dimensions import build_product_dimension
from shelfscope.plans.history import build_price_history, write_price_history
from shelfscope.plans.market import current_catalog


def product_link_keys(dim: DataFrame) -> DataFrame:
    """(product_id, key) memberships: lower-cased title with lower-cased brand,
    both non-empty; and the page address, non-empty. NULLs never link."""
    name, brand, url = F.lower("product_name"), F.lower("brand_name"), F.col("product_url")
    title_key = F.when((name != "") & (brand != ""), F.concat(F.lit("t\u0001"), name, F.lit("\u0001"), brand))
    url_key = F.when(url != "", F.concat(F.lit("u\u0001"), url))
    keys = dim.select("product_id", F.explode(F.array(title_key, url_key)).alias("key")).where(F.col("key").isNotNull())
    keys = materialize(keys, "link-keys")  # read twice below; the dimension behind it is computed once
    # Only keys shared by at least two products can link anything. They are written before the
    # join, so that Spark can split a key that very many products share.
    shared = materialize(keys.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("key"), "shared-keys")
    return keys.join(shared, "key", "left_semi")


def same_product_groups(dim: DataFrame) -> DataFrame:
    """Per product in a group of two or more: the group's smallest product_id
    (code-point order) and the group size."""
    comps = connected_components(product_link_keys(dim), item="product_id", key="key")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    sized = comps.join(sizes, "component")
    return sized.where("group_size >= 2").select("product_id", F.col("component").alias("group_id"), F.col("group_size").cast("bigint"))


def merge_duplicate_listings(stg: DataFrame, fact: str) -> DataFrame:
    """Replace the table at `fact` by a price history with one product for each group of listings,
    named by its group_id; return a row for each group, with its cheapest listing.

    A listing's price is its latest one, however old. Rows without a product key share one id
    that stands for many products, so that id links nothing and stays by itself."""
    scratch = Scratch(stg.sparkSession)
    staged = scratch.write(stg, "staged")
    keyed = build_product_dimension(staged.where(F.col("product_id") != UNKNOWN_PRODUCT))
    # Written, so that Spark can split a listing with very many rows when it is joined.
    groups = scratch.write(same_product_groups(keyed).select("product_id", "group_id"), "groups")
    merged = staged.join(groups, "product_id", "left").withColumn("product_id", F.coalesce("group_id", "product_id"))
    write_price_history(build_price_history(merged.select(*stg.columns)), fact)

    snapshots = stg.sparkSession.read.parquet(fact).groupBy(F.col("product_id").alias("group_id")).agg(F.count(F.lit(1)).alias("snapshots"))
    current = current_catalog(build_price_history(staged.join(groups, "product_id", "left_semi"))).where("sale_price > 0")
    prices = groups.join(current.select("product_id", "sale_price"), "product_id", "left")
    offer = F.when(F.col("sale_price").isNotNull(), F.struct("sale_price", "product_id"))
    found = prices.groupBy("group_id").agg(F.count(F.lit(1)).alias("listings"), F.min(offer).alias("cheapest"), F.max("sale_price").alias("highest"))
    report = found.join(snapshots, "group_id").select(
        "group_id", "listings", "snapshots", F.col("cheapest.product_id").alias("cheapest_id"), F.col("cheapest.sale_price").alias("lowest_price"),
        (F.col("highest") - F.col("cheapest.sale_price")).alias("price_gap"))
    result = materialize(report, "merged-listings")
    scratch.drop(staged, groups)
    return result
