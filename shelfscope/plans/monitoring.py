"""Load monitoring over the raw table: per-file quality, parse failures,
repeated rows and the currency assumption.

Each report is one scan of the raw table feeding one aggregate; the cleaning
rules are the staging ones, so the reports count exactly what staging does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.cleaning import parse_in_stock, parse_price, parse_rating, parse_review_count, parse_scraped_at
from shelfscope.functions.metrics import r2, safe_pct
from shelfscope.functions.sql import r2_sql, utrim_sql
from shelfscope.plans.staging import (
    MISSING_IDENTITY,
    NO_PRICE,
    REJECTED_ROWS_SQL,
    STAGING_SQL,
    has_identity,
    rejection_reason,
    staging_column,
)
from shelfscope.schemas import RAW_CATALOG_COLUMNS

# Typed raw columns and the staging rule that parses each.
PARSED_COLUMNS = [
    ("listedPrice", parse_price),
    ("salePrice", parse_price),
    ("rating", parse_rating),
    ("reviewCount", parse_review_count),
    ("inStock", parse_in_stock),
    ("scrapedDate", parse_scraped_at),
]


def _count() -> Column:
    return F.count(F.lit(1))


def source_file_quality(raw: DataFrame) -> DataFrame:
    """Per source file: raw rows, staged rows, drops by reason, undated staged
    rows, staged products, distinct loads and the staged scrape-time span."""
    rows = raw.select(
        "_source_file", "_loaded_at", rejection_reason().alias("_reason"),
        *[staging_column(name) for name in ("product_id", "scraped_at", "snapshot_date")],
    )
    staged = F.col("_reason").isNull()
    return rows.groupBy(F.col("_source_file").alias("source_file")).agg(
        _count().alias("raw_rows"),
        F.count_if(staged).alias("staged_rows"),
        F.count_if(F.col("_reason") == MISSING_IDENTITY).alias("missing_identity"),
        F.count_if(F.col("_reason") == NO_PRICE).alias("no_price"),
        F.count_if(staged & F.col("snapshot_date").isNull()).alias("undated_rows"),
        F.count_distinct(F.when(staged, F.col("product_id"))).alias("products"),
        # A file has few loads; a second distinct count would copy every row.
        F.size(F.collect_set("_loaded_at")).cast("bigint").alias("loads"),
        F.min(F.when(staged, F.col("scraped_at"))).alias("first_scraped"),
        F.max(F.when(staged, F.col("scraped_at"))).alias("last_scraped"),
    )


def column_parse_failures(raw: DataFrame) -> DataFrame:
    """Per typed raw column, over rows with identity: rows, NULL texts and texts
    the cleaning rule cannot parse. One aggregate pass, then unpivoted."""
    rows = raw.where(has_identity())
    aggs = [_count().alias("rows")]
    for name, parse in PARSED_COLUMNS:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__nulls"))
        aggs.append(F.count_if(F.col(name).isNotNull() & parse(name).isNull()).alias(f"{name}__bad"))
    wide = rows.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"{name}__nulls").alias("raw_nulls"), F.col(f"{name}__bad").alias("unparseable"))
        for name, _ in PARSED_COLUMNS
    ])).alias("c")
    return wide.select("rows", stacked).select(
        "c.column_name", "rows", "c.raw_nulls", "c.unparseable", r2(safe_pct("c.unparseable", "rows")).alias("unparseable_pct")
    )


def repeated_raw_rows(raw: DataFrame) -> DataFrame:
    """Groups of raw rows equal in every column but the load time, with more
    than one row: copies and distinct load times.

    Rows are dealt by some of those columns first, so that both counts need one shuffle."""
    keys = RAW_CATALOG_COLUMNS + ["_source_file"]
    dealt = raw.repartition("sku", "scrapedDate", "_source_file")
    agg = dealt.groupBy(*keys).agg(_count().alias("copies"), F.count_distinct("_loaded_at").alias("loads"))
    return agg.where(F.col("copies") > 1)


def currency_mix(stg: DataFrame) -> DataFrame:
    """Staged rows and products per category and currency, and how many of those
    products also appear with another currency value (NULL counting as one)."""
    per_product = stg.groupBy("product_id").agg(
        (F.count_distinct("currency") + F.max(F.col("currency").isNull().cast("int"))).alias("_values")
    )
    triples = stg.groupBy("category", "currency", "product_id").agg(_count().alias("_rows"))
    joined = triples.join(per_product, "product_id")
    return joined.groupBy("category", "currency").agg(
        F.sum("_rows").cast("bigint").alias("staged_rows"),
        _count().alias("products"),
        F.count_if(F.col("_values") > 1).alias("mixed_products"),
    )


# ---------------------------------------------------------------------------
# Reference SQL.

def _parse_failure_sql(name: str, parsed: str) -> str:
    return (f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {name} IS NULL) AS raw_nulls, "
            f"count(*) FILTER (WHERE {name} IS NOT NULL AND ({parsed}) IS NULL) AS unparseable FROM ident")


def _column_parse_failures_sql() -> str:
    rating, scraped = utrim_sql("rating"), utrim_sql("scrapedDate")
    parsed = {
        "listedPrice": "TRY_CAST(regexp_replace(coalesce(listedPrice, '0'), '[^0-9.]', '', 'g') AS DOUBLE)",
        "salePrice": "TRY_CAST(regexp_replace(coalesce(salePrice, '0'), '[^0-9.]', '', 'g') AS DOUBLE)",
        "rating": f"CASE WHEN regexp_full_match({rating}, '[+-]?[0-9.]+([eE][+-]?[0-9]+)?') THEN TRY_CAST({rating} AS DOUBLE) END",
        "reviewCount": "TRY_CAST(regexp_replace(coalesce(reviewCount, '0'), '[^0-9]', '', 'g') AS BIGINT)",
        "inStock": "CASE WHEN lower(inStock) = 'true' THEN true WHEN lower(inStock) = 'false' THEN false END",
        "scrapedDate": (f"CASE WHEN regexp_full_match({scraped}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
                        f"THEN try_strptime({scraped}, '%Y-%m-%dT%H:%M:%SZ') END"),
    }
    parts = "\nUNION ALL ".join(_parse_failure_sql(n, p) for n, p in parsed.items())
    return (f"WITH ident AS (SELECT * FROM snapshot_rows WHERE name IS NOT NULL AND sku IS NOT NULL), u AS ({parts})\n"
            f"SELECT column_name, rows, raw_nulls, unparseable, {r2_sql('CAST(unparseable AS DOUBLE) * 100 / NULLIF(rows, 0)')} AS unparseable_pct FROM u")


# Parse failures per typed raw column, in plain SQL.
COLUMN_PARSE_FAILURES_SQL = _column_parse_failures_sql()

SOURCE_FILE_QUALITY_SQL = f"""
WITH stg AS ({STAGING_SQL}), rej AS ({REJECTED_ROWS_SQL}),
raw AS (SELECT _source_file, count(*) AS raw_rows, count(DISTINCT _loaded_at) AS loads FROM snapshot_rows GROUP BY 1),
s AS (SELECT source_file, count(*) AS staged_rows, count(*) FILTER (WHERE snapshot_date IS NULL) AS undated_rows,
        count(DISTINCT product_id) AS products, min(scraped_at) AS first_scraped, max(scraped_at) AS last_scraped FROM stg GROUP BY 1),
r AS (SELECT _source_file, count(*) FILTER (WHERE reason = 'missing_identity') AS mi, count(*) FILTER (WHERE reason = 'no_price') AS np FROM rej GROUP BY 1)
SELECT raw._source_file AS source_file, raw_rows, coalesce(staged_rows, 0) AS staged_rows, coalesce(mi, 0) AS missing_identity,
  coalesce(np, 0) AS no_price, coalesce(undated_rows, 0) AS undated_rows, coalesce(products, 0) AS products, loads, first_scraped, last_scraped
FROM raw LEFT JOIN s ON s.source_file = raw._source_file LEFT JOIN r ON r._source_file = raw._source_file
"""

REPEATED_RAW_ROWS_SQL = f"""
SELECT {', '.join(RAW_CATALOG_COLUMNS)}, _source_file, count(*) AS copies, count(DISTINCT _loaded_at) AS loads
FROM snapshot_rows GROUP BY ALL HAVING count(*) > 1
"""

CURRENCY_MIX_SQL = f"""
WITH stg AS ({STAGING_SQL}),
pv AS (SELECT product_id, count(DISTINCT currency) + max(CASE WHEN currency IS NULL THEN 1 ELSE 0 END) AS v FROM stg GROUP BY 1),
t AS (SELECT category, currency, product_id, count(*) AS n FROM stg GROUP BY 1, 2, 3)
SELECT category, currency, CAST(sum(n) AS BIGINT) AS staged_rows, count(*) AS products, count(*) FILTER (WHERE v > 1) AS mixed_products
FROM t JOIN pv USING (product_id) GROUP BY 1, 2
"""
