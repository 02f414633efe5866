"""Each job equals its reference SQL (DuckDB over the same tables)."""

import pytest

from shelfscope import jobs
from shelfscope.plans import dimensions, history, market, monitoring, quality, staging, trends
from support import assert_same_rows, duck, table_folder

PAIRS = {
    "build_staging": staging.STAGING_SQL,
    "rejected_snapshot_rows": staging.REJECTED_ROWS_SQL,
    "distinct_staging_rows": staging.DISTINCT_STAGING_SQL,
    "build_price_history": history.PRICE_HISTORY_SQL,
    "build_price_history_deduped_first": history.PRICE_HISTORY_DEDUPED_FIRST_SQL,
    "build_product_dimension": dimensions.PRODUCT_DIMENSION_SQL,
    "build_category_dimension": dimensions.CATEGORY_DIMENSION_SQL,
    "build_attribute_history": dimensions.ATTRIBUTE_HISTORY_SQL,
    "run_quality_tests": quality.QUALITY_TESTS_SQL,
    "duplicate_key_values": quality.DUPLICATE_KEY_VALUES_SQL,
    "null_key_rows": quality.NULL_KEY_ROWS_SQL,
    "accepted_range_failures": quality.ACCEPTED_RANGE_FAILURES_SQL,
}
PAIRS.update({
    name: getattr(market, name.upper() + "_SQL")
    for name in [
        "current_catalog", "audit_discount_claims", "dataset_profile", "market_kpis", "category_distribution", "avg_discount_by_category",
        "rating_histogram", "category_rating_benchmark", "price_quality_quadrants", "discount_depth_by_category",
        "brand_review_share", "price_architecture", "value_scores", "top_value_products", "discount_benchmark",
        "launch_readiness", "launch_ready_kpis", "launch_ready_by_category", "supply_gaps", "category_crowding",
        "price_range_by_category", "launch_candidates", "target_markets", "top_volatile_products",
        "category_scorecard", "brand_scorecard", "category_brand_rollup", "price_percentile_in_category",
    ]
})

PAIRS.update({n: getattr(trends, n.upper() + "_SQL") for n in ['price_trend_wow', 'market_health_history', 'review_velocity', 'observation_gaps', 'biggest_price_moves', 'stock_transitions', 'supply_trend_weekly', 'product_churn_weekly', 'category_price_trend_weekly', 'category_price_index_weekly', 'launch_readiness_history', 'daily_coverage']})
PAIRS.update({n: getattr(monitoring, n.upper() + "_SQL") for n in ['source_file_quality', 'column_parse_failures', 'repeated_raw_rows', 'currency_mix']})

FOLDERS = ["sf0.01", "odd"]
_CONS = {}


def _con(folder):
    if folder not in _CONS:
        _CONS[folder] = duck(table_folder(folder))
    return _CONS[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, name, folder):
    df = getattr(jobs, name)(spark, table_folder(folder))
    assert_same_rows(df, _con(folder), PAIRS[name])
