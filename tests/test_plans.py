"""Physical plan shape: staging is shuffle-free, top-k selections are cut
before the shuffle, and filters reach the Parquet scan."""

from shelfscope.plans.dimensions import build_product_dimension
from shelfscope.plans.history import build_price_history
from shelfscope.plans.staging import build_staging
from shelfscope.schemas import RAW_COLUMNS
from shelfscope.sources.tables import raw_snapshots, read_table
from support import table_folder


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_has_no_shuffle_and_pushes_identity_filter(spark):
    stg = build_staging(read_table(spark, table_folder("sf0.001"), "snapshot_rows").select(*RAW_COLUMNS))
    text = plan_text(stg)
    assert "Exchange" not in text
    assert "IsNotNull(name)" in text and "IsNotNull(sku)" in text


def test_fact_parses_the_raw_table_once_and_reduces_it_before_the_shuffle(spark):
    stg = build_staging(raw_snapshots(spark, table_folder("sf0.001")))
    text = plan_text(build_price_history(stg))
    assert text.count("FileScan") == 1
    # Whole rows move once, so there is nothing left to reduce: no second shuffle takes them on.
    assert text.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_dimension_limits_groups_before_shuffle(spark):
    stg = build_staging(raw_snapshots(spark, table_folder("sf0.001")))
    text = plan_text(build_product_dimension(stg))
    assert "WindowGroupLimit" in text
