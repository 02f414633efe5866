"""The transform run publishes staging as a view and replaces both marts; a
rerun on the same raw table reports the same rows and leaves identical tables."""

import os
from pathlib import Path

import pyarrow.parquet as pq

from shelfscope.plans.models import check_published_models, model_paths, rebuild_models
from shelfscope.schemas import FACT_MODEL
from shelfscope.sources.tables import raw_snapshots
from support import normalized, spark_rows, table_folder


def test_rerun_leaves_identical_tables(spark, scratch):
    raw = raw_snapshots(spark, table_folder("sf0.001"))
    warehouse = os.path.join(scratch, "warehouse")
    first = sorted(map(tuple, rebuild_models(raw, warehouse).collect()))
    paths = model_paths(warehouse)
    tables = {m: normalized(spark_rows(spark.read.parquet(p))) for m, p in paths.items()}
    second = sorted(map(tuple, rebuild_models(raw, warehouse).collect()))
    assert first == second
    assert [m for m, _, _ in first] == ["dim_products", "fct_weekly_snapshots", "stg_product_snapshots"]
    assert spark.catalog.tableExists("stg_product_snapshots")
    for m, p in paths.items():
        assert normalized(spark_rows(spark.read.parquet(p))) == tables[m]
    tests = {(r["model"], r["column_name"], r["check_name"]): r["passed"] for r in check_published_models(spark, warehouse).collect()}
    assert len(tests) == 6 and tests[("dim_products", "product_id", "unique")]


def test_fact_keys_are_compressed_well(spark, scratch):
    """Keys are hexadecimal texts, which take half the space when letters are coded by how often they occur."""
    rebuild_models(raw_snapshots(spark, table_folder("sf0.001")), scratch)
    files = list(Path(model_paths(scratch)[FACT_MODEL]).glob("*.parquet"))
    keys = [pq.ParquetFile(f).metadata.row_group(0).column(0) for f in files if pq.ParquetFile(f).metadata.num_row_groups]
    assert keys and sum(k.total_compressed_size for k in keys) < 0.7 * sum(k.total_uncompressed_size for k in keys)
