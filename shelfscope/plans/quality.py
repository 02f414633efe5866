"""The declared data tests on the fact and product dimension tables.

Six tests are declared: `unique` and `not_null` on the fact key, `not_null`
on its product and date, and `unique` and `not_null` on the dimension key.
Accepted-range tests complete them, with inclusive bounds where NULL passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.checks import check_unique, out_of_range
from shelfscope.plans.dimensions import PRODUCT_DIMENSION_SQL
from shelfscope.plans.history import PRICE_HISTORY_SQL
from shelfscope.schemas import FACT_COLUMNS, FACT_MODEL, PRODUCT_DIM_MODEL

# (model, column, check) in the order the tests are declared.
DECLARED_TESTS = [
    (FACT_MODEL, "snapshot_id", "unique"),
    (FACT_MODEL, "snapshot_id", "not_null"),
    (FACT_MODEL, "product_id", "not_null"),
    (FACT_MODEL, "snapshot_date", "not_null"),
    (PRODUCT_DIM_MODEL, "product_id", "unique"),
    (PRODUCT_DIM_MODEL, "product_id", "not_null"),
]

# Accepted ranges on fact columns: (column, lowest, highest), inclusive; None is unbounded.
ACCEPTED_RANGES = [
    ("rating", 0.0, 5.0),
    ("discount_pct", 0.0, 100.0),
    ("sale_price", 0.0, None),
    ("listed_price", 0.0, None),
    ("review_count", 0.0, None),
]


def _model_checks(df: DataFrame, model: str, tests: list[tuple[str, str]]) -> DataFrame:
    """All declared checks of one model in one pass: group by the unique-tested
    key (with map-side combining), counting rows and NULLs of the other tested
    columns per key, then sum those counts; one row per check."""
    unique_cols = [c for c, k in tests if k == "unique"]
    key = unique_cols[0] if unique_cols else None
    null_cols = [c for c, k in tests if k == "not_null"]
    if key is None:
        counted = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in null_cols])
    else:
        per_key = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in null_cols if c != key],
        )
        aggs = [F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias(f"u_{key}")]
        for c in null_cols:
            if c == key:
                aggs.append(F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias(f"nn_{c}"))
            else:
                aggs.append(F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(f"nn_{c}"))
        counted = per_key.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("check_name"),
                 F.col(f"u_{c}" if k == "unique" else f"nn_{c}").cast("bigint").alias("failures"))
        for c, k in tests
    ]
    return counted.select(F.explode(F.array(*rows)).alias("r")).select(
        F.lit(model).alias("model"), "r.column_name", "r.check_name", "r.failures"
    )


def run_quality_tests(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Six rows (model, column_name, check_name, failures, passed), from one
    grouped pass per model."""
    models = {FACT_MODEL: fact, PRODUCT_DIM_MODEL: dim}
    parts = []
    for model, df in models.items():
        tests = [(c, k) for m, c, k in DECLARED_TESTS if m == model]
        parts.append(_model_checks(df, model, tests))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("failures") == 0)


def duplicate_key_values(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Failing values of the two unique tests: (model, column_name, value, n_records)."""
    parts = [
        check_unique(fact, "snapshot_id").select(F.lit(FACT_MODEL).alias("model"), F.lit("snapshot_id").alias("column_name"), "value", "n_records"),
        check_unique(dim, "product_id").select(F.lit(PRODUCT_DIM_MODEL).alias("model"), F.lit("product_id").alias("column_name"), "value", "n_records"),
    ]
    return reduce(DataFrame.unionByName, parts)


def null_key_rows(fact: DataFrame) -> DataFrame:
    """Fact rows failing a not-null test (key, product or date missing), unchanged."""
    cond = F.col("snapshot_id").isNull() | F.col("product_id").isNull() | F.col("snapshot_date").isNull()
    return fact.where(cond).select(*FACT_COLUMNS)


def accepted_range_failures(fact: DataFrame, ranges=ACCEPTED_RANGES) -> DataFrame:
    """One row per fact row and failing column: (snapshot_id, product_id,
    snapshot_date, column_name, value). All rules are checked in one pass: each
    row carries an array of its failures, which is then exploded."""
    failures = [
        F.when(out_of_range(col, lo, hi), F.struct(F.lit(col).alias("column_name"), F.col(col).cast("double").alias("value")))
        for col, lo, hi in ranges
    ]
    found = F.filter(F.array(*failures), lambda x: x.isNotNull())
    return (
        fact.select("snapshot_id", "product_id", "snapshot_date", F.explode(found).alias("f"))
        .select("snapshot_id", "product_id", "snapshot_date", "f.column_name", "f.value")
    )


# The six declared tests in plain SQL.
QUALITY_TESTS_SQL = f"""
WITH fct AS ({PRICE_HISTORY_SQL}), dim AS ({PRODUCT_DIMENSION_SQL})
SELECT 'fct_weekly_snapshots' AS model, 'snapshot_id' AS column_name, 'unique' AS check_name,
       (SELECT count(*) FROM (SELECT snapshot_id FROM fct WHERE snapshot_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'fct_weekly_snapshots', 'snapshot_id', 'not_null', (SELECT count(*) FROM fct WHERE snapshot_id IS NULL)
UNION ALL SELECT 'fct_weekly_snapshots', 'product_id', 'not_null', (SELECT count(*) FROM fct WHERE product_id IS NULL)
UNION ALL SELECT 'fct_weekly_snapshots', 'snapshot_date', 'not_null', (SELECT count(*) FROM fct WHERE snapshot_date IS NULL)
UNION ALL SELECT 'dim_products', 'product_id', 'unique',
       (SELECT count(*) FROM (SELECT product_id FROM dim WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_products', 'product_id', 'not_null', (SELECT count(*) FROM dim WHERE product_id IS NULL)
"""
QUALITY_TESTS_SQL = f"SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM ({QUALITY_TESTS_SQL})"

# Failing values of the unique tests in plain SQL.
DUPLICATE_KEY_VALUES_SQL = f"""
WITH fct AS ({PRICE_HISTORY_SQL}), dim AS ({PRODUCT_DIMENSION_SQL})
SELECT 'fct_weekly_snapshots' AS model, 'snapshot_id' AS column_name, snapshot_id AS value, count(*) AS n_records
FROM fct WHERE snapshot_id IS NOT NULL GROUP BY snapshot_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', 'product_id', product_id, count(*) FROM dim WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
"""

NULL_KEY_ROWS_SQL = f"""
WITH fct AS ({PRICE_HISTORY_SQL})
SELECT * FROM fct WHERE snapshot_id IS NULL OR product_id IS NULL OR snapshot_date IS NULL
"""

ACCEPTED_RANGE_FAILURES_SQL = f"""
WITH fct AS ({PRICE_HISTORY_SQL})
SELECT snapshot_id, product_id, snapshot_date, 'rating' AS column_name, CAST(rating AS DOUBLE) AS value FROM fct WHERE rating < 0 OR rating > 5
UNION ALL SELECT snapshot_id, product_id, snapshot_date, 'discount_pct', discount_pct FROM fct WHERE discount_pct < 0 OR discount_pct > 100
UNION ALL SELECT snapshot_id, product_id, snapshot_date, 'sale_price', sale_price FROM fct WHERE sale_price < 0
UNION ALL SELECT snapshot_id, product_id, snapshot_date, 'listed_price', listed_price FROM fct WHERE listed_price < 0
UNION ALL SELECT snapshot_id, product_id, snapshot_date, 'review_count', CAST(review_count AS DOUBLE) FROM fct WHERE review_count < 0
"""
