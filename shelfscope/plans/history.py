"""The price-history fact table: one row per product and snapshot date.

Per product, staging rows are put in one total order: snapshot date ascending
(undated rows first), then sale price, scrape time and source file descending,
then every other staging column ascending, NULLs last. The change columns
compare a row with the row before it in that order, and the four-snapshot range
spans the row and the three before it. By default every staging row takes part
in that order and only afterwards is one row (the first) kept per product and
date; with ``dedupe_first`` rows are deduplicated first and compared only with
each other.

Scale. Rows are shuffled once, by product, and put in order there. But one product can hold a
tenth or more of all rows, which must not go through one window task. Rows of such large products
are first dealt by product and day and put in order there. Of each day only the first row and
the last three go on, which is all that later rows ask for: the row before, and the prices of the
three before. So the window over a large product has at most four rows for each day of the calendar.

Price groups (`price_groups`) serve tables that are merged batch by batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfscope.functions.metrics import discount_amount, discount_pct, r2, snapshot_id
from shelfscope.functions.sql import r2_sql
from shelfscope.operators.ranking import first_per_group
from shelfscope.plans.staging import STAGING_SQL
from shelfscope.schemas import FACT_COLUMNS

# Order within a product and date: these descending ...
TIE_DESC = ["sale_price", "scraped_at", "source_file"]
# ... then these ascending (the remaining staging columns in table order).
TIE_ASC = [
    "product_id",
    "loaded_at",
    "product_name",
    "brand_name",
    "category",
    "product_url",
    "listed_price",
    "currency",
    "rating",
    "review_count",
    "in_stock",
]

# Undated rows form one group that sorts before every date.
_UNDATED_DAY = -(2**31)
# What a fact row takes over from its staging row, besides product and price.
ROW_COLUMNS = ["source_file", "snapshot_date", "product_name", "brand_name", "category", "listed_price", "currency", "rating", "review_count", "in_stock"]
# Rows in the four-snapshot range: the current row and this many before it.
RANGE_PRECEDING = 3
# Products are large when those of their slot hold more rows than this, and more than this share of all.
LARGE_ROWS = 10_000
LARGE_SHARE = 0.001
_SLOTS = 16384


def tie_order() -> list[Column]:
    """Order of rows within one product and date, NULLs last."""
    return [F.col(c).desc_nulls_last() for c in TIE_DESC] + [F.col(c).asc_nulls_last() for c in TIE_ASC]


def day_key(date_col: str = "snapshot_date") -> Column:
    """Non-null integer day (days since epoch); undated rows get the smallest value."""
    return F.coalesce(F.unix_date(F.col(date_col)), F.lit(_UNDATED_DAY))


def _with_day(stg: DataFrame) -> DataFrame:
    return stg.withColumn("_day", day_key())


def _finish(df: DataFrame, *more: str) -> DataFrame:
    """Add the row-level columns and the key, in fact-table column order, with `more` columns after them."""
    return df.select(
        snapshot_id("product_id", "snapshot_date").alias("snapshot_id"),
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
        discount_amount("listed_price", "sale_price").alias("discount_amount"),
        discount_pct("listed_price", "sale_price").alias("discount_pct"),
        "price_change_wow",
        "price_change_pct_wow",
        "rating_change_wow",
        "new_reviews_wow",
        "price_range_4wk",
        *more,
    )


def _changes(prev_sale: Column, prev_rating: Column, prev_reviews: Column, range_4wk: Column) -> list[Column]:
    sale = F.col("sale_price")
    return [
        r2(sale - prev_sale).alias("price_change_wow"),
        r2(F.try_divide(sale - prev_sale, prev_sale) * 100).alias("price_change_pct_wow"),
        r2(F.col("rating") - prev_rating).alias("rating_change_wow"),
        (F.col("review_count") - prev_reviews).alias("new_reviews_wow"),
        range_4wk.alias("price_range_4wk"),
    ]


def daily_survivors(stg: DataFrame) -> DataFrame:
    """Per product and date, the first staging row in the total order."""
    return first_per_group(_with_day(stg), ["product_id", "_day"], tie_order())


def in_day() -> WindowSpec:
    """The rows of one product and day."""
    return Window.partitionBy("product_id", "_day")


def numbered_in_day(stg: DataFrame) -> DataFrame:
    """The staging rows with their day and their place `_at` in it, from 1."""
    return _with_day(stg).withColumn("_at", F.row_number().over(in_day().orderBy(*tie_order())))


def ends_of_days(rows: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Of each product's day, the first row (`_at` = 1) and as many of the last as the range reaches
    back over. The ends of several tables' ends are those of all their rows together."""
    day = in_day().orderBy(*(order or tie_order()))
    placed = rows.withColumns({"_at": F.row_number().over(day), "_later": F.lead("_day", RANGE_PRECEDING).over(day)})
    return placed.where("_at = 1 OR _later IS NULL").drop("_later")


def _compared(rows: DataFrame, order: list[Column], first_of_day: Column, *more: str) -> DataFrame:
    """The fact rows of the rows that are first of their day, compared with those before them in the product."""
    w = Window.partitionBy("product_id").orderBy(*order)
    frame, sale = w.rowsBetween(-RANGE_PRECEDING, 0), F.col("sale_price")
    seen = rows.withColumns({"_day_before": F.lag("_day").over(w), "_sale": F.lag(sale).over(w), "_rating": F.lag("rating").over(w),
                             "_reviews": F.lag("review_count").over(w), "_high": F.max(sale).over(frame), "_low": F.min(sale).over(frame)})
    changes = _changes(F.col("_sale"), F.col("_rating"), F.col("_reviews"), r2(F.col("_high") - F.col("_low")))
    return _finish(seen.where(first_of_day).select("*", *changes), *more)


def history_of_ends(ends: DataFrame, *more: str) -> DataFrame:
    """The fact rows of days of which the ends are given. Columns named in `more` are kept."""
    # Listed before the window, so that what only orders rows goes no further.
    rows = ends.select("product_id", "_day", "_at", "sale_price", *ROW_COLUMNS, *more)
    return _compared(rows, [F.col("_day"), F.col("_at")], F.col("_at") == 1, *more)


def _slot() -> Column:
    """A number for each product, which few others share."""
    return F.pmod(F.xxhash64("product_id"), F.lit(_SLOTS)).cast("int")


def large_slots(stg: DataFrame, rows: int = LARGE_ROWS) -> list[int]:
    """The slots of large products, of which there are at most 1 / LARGE_SHARE."""
    counts = stg.groupBy(_slot().alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    large = counts.where(F.col("n") > rows).crossJoin(F.broadcast(total)).where(F.col("n") > F.col("total") * LARGE_SHARE)
    return [r["slot"] for r in large.select("slot").collect()]


def inverted_text(c: Column) -> Column:
    """A text that sorts ascending as `c` does descending: every hexadecimal digit of its
    bytes is mirrored, and its end comes after all digits."""
    return F.concat(F.translate(F.hex(F.encode(c, "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))


def tie_key() -> Column:
    """The tie order of rows with equal product, date and price as one value: the
    first row has the smallest. Each column follows a flag that puts NULLs last."""
    parts = [(-F.unix_micros("scraped_at")).alias("scraped_key"), inverted_text(F.col("source_file")).alias("file_key")]
    parts += [F.col(c) for c in TIE_ASC if c != "product_id"]
    flagged = [x for i, c in enumerate(parts) for x in (c.isNull().alias(f"_{i}"), c)]
    return F.struct(*flagged, F.col("source_file"), F.col("snapshot_date"))


def price_groups(stg: DataFrame, *keys: str) -> DataFrame:
    """The staging rows of each product, day and price (and `keys`) as one row: the first and
    the last of them, and how many there are."""
    dealt = _with_day(stg).repartition("product_id", "_day")
    keyed = dealt.select("product_id", "_day", "sale_price", *keys, tie_key().alias("_first"))
    return merge_groups(keyed.withColumns({"_last": F.col("_first"), "_n": F.lit(1).cast("bigint")}), *keys)


def merge_groups(groups: DataFrame, *keys: str) -> DataFrame:
    """Price groups of separate rows as those of all rows together."""
    return groups.groupBy("product_id", "_day", "sale_price", *keys).agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("_n"))


def in_turn(groups: DataFrame) -> DataFrame:
    """What later rows need to know of each price group (its price, its size, and the rating and
    reviews of its last row), and what a fact row shows of its first row."""
    others = [c for c in groups.columns if c not in ("_first", "_last")]
    return groups.select(*others, F.col("_last.rating").alias("_rating"), F.col("_last.review_count").alias("_reviews"),
                         *[f"_first.{c}" for c in ROW_COLUMNS], F.lit(True).alias("_shown"))


def group_order() -> list[Column]:
    return [F.col("_day"), F.col("sale_price").desc_nulls_last()]


def fact_rows(firsts: DataFrame, previous: Column, prices: Column, *more: str) -> DataFrame:
    """The fact rows of days' first rows, given the row before each and the prices that its
    range spans. Columns named in `more` are kept."""
    rows = firsts.select("product_id", "sale_price", *more, *ROW_COLUMNS, previous.alias("_previous"), prices.alias("_prices"))
    before = F.col("_previous")
    changes = _changes(before["sale_price"], before["_rating"], before["_reviews"], r2(F.array_max("_prices") - F.array_min("_prices")))
    return _finish(rows.select("*", *changes), *more)


def history_of_groups(groups: DataFrame) -> DataFrame:
    """The fact rows of price groups (see `in_turn`). Groups whose `_shown` is NULL only
    precede others and give no row."""
    w = Window.partitionBy("product_id").orderBy(*group_order())
    before = [F.lag(F.struct("sale_price", "_n", "_rating", "_reviews"), i).over(w) for i in range(1, RANGE_PRECEDING + 1)]
    placed = groups.select("*", *[b.alias(f"_before{i}") for i, b in enumerate(before)], F.lag("_day").over(w).alias("_day_before"))
    firsts = placed.where(~F.col("_day").eqNullSafe(F.col("_day_before")) & F.col("_shown").isNotNull())
    # Each group before counts while those nearer have fewer rows than the range spans.
    prices, nearer = [F.col("sale_price")], F.lit(0)
    for i in range(RANGE_PRECEDING):
        prices.append(F.when(nearer < RANGE_PRECEDING, F.col(f"_before{i}.sale_price")))
        nearer = nearer + F.col(f"_before{i}._n")
    return fact_rows(firsts, F.col("_before0"), F.array(*prices))


def _history_deduped_first(stg: DataFrame) -> DataFrame:
    kept = daily_survivors(stg)
    w = Window.partitionBy("product_id").orderBy("_day")
    frame = w.rowsBetween(-RANGE_PRECEDING, 0)
    sale = F.col("sale_price")
    range_4wk = r2(F.max(sale).over(frame) - F.min(sale).over(frame))
    return kept.select(
        "*",
        *_changes(F.lag("sale_price").over(w), F.lag("rating").over(w), F.lag("review_count").over(w), range_4wk),
    )


def build_price_history(stg: DataFrame, dedupe_first: bool = False, large_rows: int = LARGE_ROWS) -> DataFrame:
    """The 20-column fact table from staging rows; see the module notes."""
    if dedupe_first:
        return _finish(_history_deduped_first(stg))
    large, rows = large_slots(stg, large_rows), _with_day(stg)
    new_day = ~F.col("_day").eqNullSafe(F.col("_day_before"))
    order = [F.col("_day"), *tie_order()]
    if not large:
        return _compared(rows, order, new_day)
    in_large = _slot().isin(large)
    return _compared(rows.where(~in_large), order, new_day).unionByName(history_of_ends(ends_of_days(rows.where(in_large))))


def write_price_history(fact: DataFrame, path: str) -> None:
    """Replace the fact table at `path` in full."""
    fact.select(*FACT_COLUMNS).write.mode("overwrite").option("compression", "zstd").parquet(path)


TIE_SQL = ", ".join([f"{c} DESC NULLS LAST" for c in TIE_DESC] + [f"{c} ASC NULLS LAST" for c in TIE_ASC])


def fact_select_sql(source: str, window: str, *more: str) -> str:
    return f"""
  SELECT
    md5(product_id || CAST(snapshot_date AS VARCHAR)) AS snapshot_id,
    product_id, product_name, brand_name, category, snapshot_date, sale_price, listed_price,
    currency, rating, review_count, in_stock, source_file,
    {r2_sql('listed_price - sale_price')} AS discount_amount,
    {r2_sql('(listed_price - sale_price) / NULLIF(listed_price, 0) * 100')} AS discount_pct,
    {r2_sql(f'sale_price - lag(sale_price) OVER {window}')} AS price_change_wow,
    {r2_sql(f'(sale_price - lag(sale_price) OVER {window}) / NULLIF(lag(sale_price) OVER {window}, 0) * 100')} AS price_change_pct_wow,
    {r2_sql(f'rating - lag(rating) OVER {window}')} AS rating_change_wow,
    review_count - lag(review_count) OVER {window} AS new_reviews_wow,
    {r2_sql(f'max(sale_price) OVER ({window} ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) - min(sale_price) OVER ({window} ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)')} AS price_range_4wk,
    row_number() OVER {window} = 1 OR lag(snapshot_date) OVER {window} IS DISTINCT FROM snapshot_date AS first_of_day{''.join(f', {c}' for c in more)}
  FROM {source}"""


# The fact table in plain SQL: windows over every staging row, then the first row per product and
# date. "First of its day" is read off the same window as the lags, so exact duplicate rows
# cannot make the two disagree.
PRICE_HISTORY_SQL = f"""
WITH stg AS ({STAGING_SQL}),
calc AS ({fact_select_sql('stg', 'w')}
  WINDOW w AS (PARTITION BY product_id ORDER BY snapshot_date ASC NULLS FIRST, {TIE_SQL}))
SELECT * EXCLUDE (first_of_day) FROM calc WHERE first_of_day
"""

# The variant that keeps the first row per product and date before the windows.
PRICE_HISTORY_DEDUPED_FIRST_SQL = f"""
WITH stg AS ({STAGING_SQL}),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, snapshot_date ORDER BY {TIE_SQL}) AS k FROM stg) WHERE k = 1),
calc AS ({fact_select_sql('kept', 'w')}
  WINDOW w AS (PARTITION BY product_id ORDER BY snapshot_date ASC NULLS FIRST))
SELECT * EXCLUDE (first_of_day) FROM calc
"""
