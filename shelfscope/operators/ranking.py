"""Ranking operators that stay safe when one key holds a large share of rows.

* `first_per_group` is `row_number() <= n` over a window. Spark plans it as a
  partial `WindowGroupLimit` before the shuffle and a final one after, so each map
  task sends at most n rows per group; a hot group never moves whole.
* `top_k` is a global `orderBy().limit(k)`, planned as `TakeOrderedAndProject`
  (per-partition top-k, then a merge of k rows per partition).
* `median_per_group` counts rows per value first, so a hot group is as many rows as it
  has distinct values, however many rows it holds.
* `running_total` and `global_row_number` sum or number every row of an
  unbounded result without pulling it into one partition: the rows are written once
  in range-partitioned order, then get their partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.materialize import materialize


def first_per_group(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column],
                    n: int = 1, rank_col: str | None = None) -> DataFrame:
    """Keep the first `n` rows of each group in `order` (a total order gives a
    deterministic result). The rank column is dropped unless `rank_col` names it."""
    name = rank_col or "__rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str) -> DataFrame:
    """The first k rows in `order`, numbered 1..k in `rank_col`.

    The numbering window runs over at most k rows after the limit.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def median_per_group(df: DataFrame, keys: Sequence[str], value: str, median_col: str) -> DataFrame:
    """The exact median of each group: the mean of the two middle values if their number is even.
    `value` must not be NULL."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    group = Window.partitionBy(*keys)
    placed = counts.select(*keys, value, F.sum("__n").over(group.orderBy(value)).alias("__upto"), F.sum("__n").over(group).alias("__all"))
    # The two middle rows, which are one and the same when the number of rows is odd.
    lower = F.min(F.when(2 * F.col("__upto") >= F.col("__all"), F.col(value)))
    upper = F.min(F.when(2 * F.col("__upto") > F.col("__all"), F.col(value)))
    return placed.groupBy(*keys).agg(((lower + upper) / 2).alias(median_col))


_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def running_total(df: DataFrame, order: Sequence[Column], value: Column, total_col: str) -> DataFrame:
    """Per row the sum of `value` over all rows before it in `order` (which must be
    total), without a single-partition window.

    Rows are range-partitioned, sorted and written once with their position, so
    the per-partition sums and the rows come from the same boundaries. The table of
    sums has one row per written partition.
    """
    ranged = df.withColumn("__value", value).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(ranged.withColumn("__mid", F.monotonically_increasing_id()), "sorted")
    placed = placed.withColumn("__part", F.shiftright(F.col("__mid"), _PART_SHIFT))
    sums = placed.groupBy("__part").agg(F.sum("__value").alias("__sum"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("__part", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy("__part").orderBy("__mid").rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("__inside", F.coalesce(F.sum("__value").over(inside), F.lit(0)))
    joined = summed.join(offsets, "__part")
    return joined.withColumn(total_col, F.col("__offset") + F.col("__inside")).drop("__value", "__mid", "__part", "__inside", "__offset")


def global_row_number(df: DataFrame, order: Sequence[Column], rank_col: str) -> DataFrame:
    """Number all rows 1..N in `order`, which must be total."""
    ranked = running_total(df, order, F.lit(1).cast("bigint"), rank_col)
    return ranked.withColumn(rank_col, (F.col(rank_col) + 1).cast("int"))
