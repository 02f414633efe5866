"""Parts of data tests: values that occur more than once, and values out of range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of `col` occurring in more than one row: (value, n_records).

    A hash aggregate with map-side combining, so a frequent value is counted
    per task before the shuffle.
    """
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def out_of_range(col: str, lo: float | None = None, hi: float | None = None) -> Column:
    """True when a non-null value lies outside the inclusive bounds; NULL passes."""
    c = F.col(col)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < lo)
    if hi is not None:
        cond = cond | (c > hi)
    return F.coalesce(cond, F.lit(False))
