"""The transform run: publish staging as a view and replace the marts in full.

Staging is published first. Its rows are then cleaned once into a scratch table,
from which the fact table and the product dimension are written, each replacing its
previous contents. Row counts come from the written tables (Parquet footers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfscope.operators.materialize import Scratch
from shelfscope.plans.dimensions import build_product_dimension, write_dimension
from shelfscope.plans.history import build_price_history, write_price_history
from shelfscope.plans.quality import run_quality_tests
from shelfscope.plans.staging import build_staging
from shelfscope.schemas import FACT_MODEL, PRODUCT_DIM_MODEL, STAGING_MODEL


def model_paths(warehouse: str) -> dict[str, str]:
    """Where each mart table lives under a warehouse folder."""
    root = warehouse.rstrip("/")
    return {FACT_MODEL: f"{root}/{FACT_MODEL}", PRODUCT_DIM_MODEL: f"{root}/{PRODUCT_DIM_MODEL}"}


def rebuild_models(raw: DataFrame, warehouse: str) -> DataFrame:
    """Publish `stg_product_snapshots` as a temporary view, replace the fact
    table and product dimension under `warehouse`, and report rows per model
    as (model, kind, rows)."""
    spark = raw.sparkSession
    stg = build_staging(raw)
    stg.createOrReplaceTempView(STAGING_MODEL)
    scratch = Scratch(spark)
    staged = scratch.write(spark.table(STAGING_MODEL), "staging", "zstd")
    paths = model_paths(warehouse)
    write_price_history(build_price_history(staged), paths[FACT_MODEL])
    write_dimension(build_product_dimension(staged), paths[PRODUCT_DIM_MODEL])
    rows = [(STAGING_MODEL, "view", staged.count())]
    rows += [(model, "table", spark.read.parquet(path).count()) for model, path in paths.items()]
    scratch.drop(staged)
    return spark.createDataFrame(rows, "model string, kind string, rows bigint")


def check_published_models(spark, warehouse: str) -> DataFrame:
    """Run the six declared tests on the published marts."""
    paths = model_paths(warehouse)
    return run_quality_tests(spark.read.parquet(paths[FACT_MODEL]), spark.read.parquet(paths[PRODUCT_DIM_MODEL]))


def _rebuild_sql() -> str:
    from shelfscope.plans.dimensions import PRODUCT_DIMENSION_SQL
    from shelfscope.plans.history import PRICE_HISTORY_SQL
    from shelfscope.plans.staging import STAGING_SQL

    return f"""
SELECT 'stg_product_snapshots' AS model, 'view' AS kind, (SELECT count(*) FROM ({STAGING_SQL})) AS rows
UNION ALL SELECT 'fct_weekly_snapshots', 'table', (SELECT count(*) FROM ({PRICE_HISTORY_SQL}))
UNION ALL SELECT 'dim_products', 'table', (SELECT count(*) FROM ({PRODUCT_DIMENSION_SQL}))
"""


# Rows per model of the transform run, in plain SQL.
REBUILD_MODELS_SQL = _rebuild_sql()
