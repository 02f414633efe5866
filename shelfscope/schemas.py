"""Column lists and schemas of the raw, staging, fact and dimension tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Catalog columns kept from every landing CSV, in the scraper's spelling and in table order.
RAW_CATALOG_COLUMNS = [
    "sku",
    "name",
    "brandName",
    "nodeName",
    "listedPrice",
    "salePrice",
    "currency",
    "rating",
    "reviewCount",
    "inStock",
    "scrapedDate",
    "url",
]

# Lineage columns added by the load job.
LINEAGE_COLUMNS = ["_source_file", "_loaded_at"]

RAW_COLUMNS = RAW_CATALOG_COLUMNS + LINEAGE_COLUMNS

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("product_url", T.StringType()),
        T.StructField("sale_price", T.DoubleType()),
        T.StructField("listed_price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("in_stock", T.BooleanType()),
        T.StructField("scraped_at", T.TimestampType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)
STAGING_COLUMNS = STAGING_SCHEMA.fieldNames()

FACT_COLUMNS = [
    "snapshot_id",
    "product_id",
    "product_name",
    "brand_name",
    "category",
    "snapshot_date",
    "sale_price",
    "listed_price",
    "currency",
    "rating",
    "review_count",
    "in_stock",
    "source_file",
    "discount_amount",
    "discount_pct",
    "price_change_wow",
    "price_change_pct_wow",
    "rating_change_wow",
    "new_reviews_wow",
    "price_range_4wk",
]

PRODUCT_DIM_COLUMNS = ["product_id", "product_name", "brand_name", "category", "product_url"]

# Model names as published by the transform run.
STAGING_MODEL = "stg_product_snapshots"
FACT_MODEL = "fct_weekly_snapshots"
PRODUCT_DIM_MODEL = "dim_products"
