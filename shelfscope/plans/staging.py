"""Staging: raw catalog text cleaned into typed snapshot rows.

Staging is a pure row-wise projection with two filters, so it runs in the scan
stage with no shuffle. The identity filter uses raw columns only and reaches the
Parquet scan as a pushed filter; the price filter needs parsed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.cleaning import (
    cast_loaded_at,
    derive_snapshot_date,
    normalize_product_id,
    parse_in_stock,
    parse_price,
    parse_rating,
    parse_review_count,
    parse_scraped_at,
)
from shelfscope.functions.sql import utrim_sql
from shelfscope.functions.text import utrim
from shelfscope.schemas import RAW_COLUMNS, STAGING_COLUMNS

MISSING_IDENTITY = "missing_identity"
NO_PRICE = "no_price"


def staging_columns() -> list[Column]:
    """The 15 staging columns as expressions over raw text columns, in table order."""
    return [
        normalize_product_id("sku").alias("product_id"),
        F.col("_source_file").alias("source_file"),
        cast_loaded_at("_loaded_at").alias("loaded_at"),
        utrim("name").alias("product_name"),
        utrim("brandName").alias("brand_name"),
        utrim("nodeName").alias("category"),
        utrim("url").alias("product_url"),
        parse_price("salePrice").alias("sale_price"),
        parse_price("listedPrice").alias("listed_price"),
        utrim("currency").alias("currency"),
        parse_rating("rating").alias("rating"),
        parse_review_count("reviewCount").alias("review_count"),
        parse_in_stock("inStock").alias("in_stock"),
        parse_scraped_at("scrapedDate").alias("scraped_at"),
        derive_snapshot_date("scrapedDate").alias("snapshot_date"),
    ]


def staging_column(name: str) -> Column:
    """One staging column as an expression over raw text columns."""
    return dict(zip(STAGING_COLUMNS, staging_columns()))[name]


def has_identity() -> Column:
    """Raw rows need a non-null name and SKU; blank text passes."""
    return F.col("name").isNotNull() & F.col("sku").isNotNull()


def has_price(sale: Column, listed: Column) -> Column:
    """Either parsed price is positive (three-valued: NULL OR FALSE does not pass)."""
    return (sale > 0) | (listed > 0)


def require_identity(raw: DataFrame) -> DataFrame:
    """Raw rows whose name and SKU are both non-null."""
    return raw.where(has_identity())


def require_price(stg: DataFrame) -> DataFrame:
    """Staging rows where either parsed price is positive."""
    return stg.where(has_price(F.col("sale_price"), F.col("listed_price")))


def build_staging(raw: DataFrame) -> DataFrame:
    """Clean and type raw snapshot rows; repeated rows stay."""
    return require_price(require_identity(raw).select(*staging_columns()))


def rejection_reason() -> Column:
    """Why staging drops a raw row, or NULL when it keeps it."""
    kept_price = has_price(parse_price("salePrice"), parse_price("listedPrice"))
    return (
        F.when(~has_identity(), F.lit(MISSING_IDENTITY))
        .when(~F.coalesce(kept_price, F.lit(False)), F.lit(NO_PRICE))
    )


def rejected_snapshot_rows(raw: DataFrame) -> DataFrame:
    """The raw rows staging drops, unchanged, with the reason; together with
    staging they account for every raw row exactly once."""
    return (
        raw.select(*RAW_COLUMNS, rejection_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def write_quarantine(raw: DataFrame, path: str) -> DataFrame:
    """Write the rejected rows to a quarantine table (replacing it) and read it back."""
    rejected_snapshot_rows(raw).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


def distinct_staging_rows(stg: DataFrame) -> DataFrame:
    """Staging with exact repeats removed; rows differing in any column stay.

    The distinct is a hash aggregate with map-side combining, so a hot product's
    repeats collapse before the shuffle.
    """
    return stg.select(*STAGING_COLUMNS).distinct()


def _price_sql(c: str) -> str:
    return f"TRY_CAST(regexp_replace(coalesce({c}, '0'), '[^0-9.]', '', 'g') AS DOUBLE)"


_SCRAPED = utrim_sql("scrapedDate")
_SCRAPED_AT = (
    f"CASE WHEN regexp_full_match({_SCRAPED}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
    f"THEN try_strptime({_SCRAPED}, '%Y-%m-%dT%H:%M:%SZ') END"
)
_RATING = utrim_sql("rating")

# Staging in plain SQL over the raw table `snapshot_rows`.
STAGING_SQL = f"""
SELECT * FROM (
  SELECT
    coalesce(nullif({utrim_sql('sku')}, ''), 'unknown') AS product_id,
    _source_file AS source_file,
    CAST(_loaded_at AS TIMESTAMP) AS loaded_at,
    {utrim_sql('name')} AS product_name,
    {utrim_sql('brandName')} AS brand_name,
    {utrim_sql('nodeName')} AS category,
    {utrim_sql('url')} AS product_url,
    {_price_sql('salePrice')} AS sale_price,
    {_price_sql('listedPrice')} AS listed_price,
    {utrim_sql('currency')} AS currency,
    CASE WHEN regexp_full_match({_RATING}, '[+-]?[0-9.]+([eE][+-]?[0-9]+)?') THEN TRY_CAST({_RATING} AS DOUBLE) END AS rating,
    TRY_CAST(regexp_replace(coalesce(reviewCount, '0'), '[^0-9]', '', 'g') AS BIGINT) AS review_count,
    CASE WHEN lower(inStock) = 'true' THEN true WHEN lower(inStock) = 'false' THEN false END AS in_stock,
    {_SCRAPED_AT} AS scraped_at,
    CAST({_SCRAPED_AT} AS DATE) AS snapshot_date
  FROM snapshot_rows
  WHERE name IS NOT NULL AND sku IS NOT NULL
) s
WHERE sale_price > 0 OR listed_price > 0
"""

# The rejected raw rows with their reason, in plain SQL.
REJECTED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *,
    CASE WHEN name IS NULL OR sku IS NULL THEN 'missing_identity'
         WHEN NOT coalesce({_price_sql('salePrice')} > 0 OR {_price_sql('listedPrice')} > 0, false) THEN 'no_price'
    END AS reason
  FROM snapshot_rows
) r WHERE reason IS NOT NULL
"""

DISTINCT_STAGING_SQL = f"SELECT DISTINCT * FROM ({STAGING_SQL}) s"
