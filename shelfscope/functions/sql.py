"""SQL text helpers for the reference queries written against DuckDB.

The reference SQL beside each model states what the model returns in plain
SQL over tables registered under their own names; the tests compare the Spark
jobs with it.
"""

from __future__ import annotations

from shelfscope.functions.text import UNICODE_WHITESPACE

# The Unicode white-space set as a SQL expression.
WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)


def utrim_sql(expr: str) -> str:
    return f"trim({expr}, {WHITESPACE_SQL})"


def r2_sql(expr: str) -> str:
    """Two decimals, halves away from zero; `+ 0.0` turns -0.0 into 0.0."""
    return f"(round(({expr}) * 100) / 100 + 0.0)"


def mean_sql(expr: str) -> str:
    """Exact-sum mean, the same arithmetic as `exact_mean`."""
    return f"(CAST(sum(CAST({expr} AS DECIMAL(38,6))) AS DOUBLE) / count({expr}))"


def pct_sql(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) * 100 / NULLIF(CAST({den} AS DOUBLE), 0))"
