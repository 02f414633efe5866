"""Job entry points: each takes a session and the folder holding the catalog
tables (`snapshot_rows`, `landing_files`, `archive_entries` as Parquet) and
returns the job's result as a DataFrame.

Jobs that publish tables or files write them under a fresh folder below the
session's checkpoint root (`spark.checkpoint.dir`), which on a cluster is
shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans import dashboard, dimensions, history, identity, leaders, learning, market, monitoring, positioning, quality, refresh, repair, rivals, sketches, staging, trends, versions
from shelfscope.plans.models import check_published_models, rebuild_models as _rebuild
from shelfscope.session import configure, scratch_path
from shelfscope.sources import archives, landing
from shelfscope.streaming import alerts, incremental, streams
from shelfscope.sources import tables


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, read with the library's session settings applied."""
    return tables.read_table(configure(spark), folder, name)


def raw_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's raw table, read with the library's session settings applied."""
    return tables.raw_snapshots(configure(spark), folder)


def _stg(spark: SparkSession, folder: str) -> DataFrame:
    return staging.build_staging(raw_snapshots(spark, folder))


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return history.build_price_history(_stg(spark, folder))


def _dim(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.build_product_dimension(_stg(spark, folder))


def _cur(spark: SparkSession, folder: str) -> DataFrame:
    return market.current_catalog(_fact(spark, folder))


# Models -------------------------------------------------------------------

def build_staging(spark: SparkSession, folder: str) -> DataFrame:
    return _stg(spark, folder)


def build_price_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replaces the fact table at `target` (default: a fresh folder under the
    checkpoint root) in full and returns it."""
    path = target or scratch_path(spark, "fct_weekly_snapshots")
    history.write_price_history(_fact(spark, folder), path)
    return spark.read.parquet(path)


def build_history_as_published(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replaces the table of all fact-row versions at `target` (default: a fresh folder) and returns it."""
    path = target or scratch_path(spark, "history-as-published")
    versions.write_published_versions(_stg(spark, folder), path)
    return spark.read.parquet(path)


def build_price_history_deduped_first(spark: SparkSession, folder: str) -> DataFrame:
    return history.build_price_history(_stg(spark, folder), dedupe_first=True)


def build_product_dimension(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replaces the product dimension at `target` (default: a fresh folder under
    the checkpoint root) in full and returns it."""
    path = target or scratch_path(spark, "dim_products")
    dimensions.write_dimension(_dim(spark, folder), path)
    return spark.read.parquet(path)


def build_category_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.build_category_dimension(_dim(spark, folder))


def build_attribute_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replaces the table of attribute versions at `target` (default: a fresh folder) and returns it."""
    path = target or scratch_path(spark, "attribute-history")
    dimensions.write_dimension(dimensions.build_attribute_history(_fact(spark, folder)), path)
    return spark.read.parquet(path)


def distinct_staging_rows(spark: SparkSession, folder: str) -> DataFrame:
    return staging.distinct_staging_rows(_stg(spark, folder))


def rejected_snapshot_rows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the quarantine table at `target` (default: a fresh folder) and returns its rows."""
    return staging.write_quarantine(raw_snapshots(spark, folder), target or scratch_path(spark, "quarantine"))


def rebuild_models(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replaces the models under the warehouse folder `target` (default: a fresh one)."""
    return _rebuild(raw_snapshots(spark, folder), target or scratch_path(spark, "warehouse"))


def repair_price_errors(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Sets suspect prices aside and builds the fact table without them, under the folder
    `target` (default: a fresh one) as `suspect_prices` and `fct_weekly_snapshots`."""
    run = target or scratch_path(spark, "repair")
    return repair.repair_price_errors(_stg(spark, folder), f"{run}/suspect_prices", f"{run}/fct_weekly_snapshots")


# Data tests ----------------------------------------------------------------

def run_quality_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds the marts (a transform run into a fresh warehouse folder), then
    runs the six declared tests on the published tables."""
    warehouse = scratch_path(spark, "warehouse")
    _rebuild(raw_snapshots(spark, folder), warehouse)
    return check_published_models(spark, warehouse)


def duplicate_key_values(spark: SparkSession, folder: str) -> DataFrame:
    stg = _stg(spark, folder)
    return quality.duplicate_key_values(history.build_price_history(stg), dimensions.build_product_dimension(stg))


def null_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_key_rows(_fact(spark, folder))


def accepted_range_failures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.accepted_range_failures(_fact(spark, folder))


# Market analytics ----------------------------------------------------------

def current_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return _cur(spark, folder)


def closest_rivals(spark: SparkSession, folder: str) -> DataFrame:
    return rivals.closest_rivals(_cur(spark, folder))


def audit_discount_claims(spark: SparkSession, folder: str) -> DataFrame:
    return market.audit_discount_claims(_cur(spark, folder), _stg(spark, folder))


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    return market.dataset_profile(_fact(spark, folder))


def market_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return market.market_kpis(_cur(spark, folder))


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return market.category_distribution(_cur(spark, folder))


def avg_discount_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return market.avg_discount_by_category(_cur(spark, folder))


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return market.rating_histogram(_cur(spark, folder))


def category_rating_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return market.category_rating_benchmark(_cur(spark, folder))


def price_quality_quadrants(spark: SparkSession, folder: str) -> DataFrame:
    return market.price_quality_quadrants(_cur(spark, folder))


def discount_depth_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return market.discount_depth_by_category(_cur(spark, folder))


def brand_review_share(spark: SparkSession, folder: str) -> DataFrame:
    return market.brand_review_share(_cur(spark, folder))


def price_architecture(spark: SparkSession, folder: str) -> DataFrame:
    return market.price_architecture(_cur(spark, folder))


def value_scores(spark: SparkSession, folder: str) -> DataFrame:
    return market.value_scores(_cur(spark, folder))


def top_value_products(spark: SparkSession, folder: str) -> DataFrame:
    return market.top_value_products(_cur(spark, folder))


def discount_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return market.discount_benchmark(_cur(spark, folder))


def launch_readiness(spark: SparkSession, folder: str) -> DataFrame:
    return market.launch_readiness(_cur(spark, folder))


def launch_ready_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return market.launch_ready_kpis(_cur(spark, folder))


def launch_ready_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return market.launch_ready_by_category(_cur(spark, folder))


def supply_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return market.supply_gaps(_cur(spark, folder))


def category_crowding(spark: SparkSession, folder: str) -> DataFrame:
    return market.category_crowding(_cur(spark, folder))


def price_range_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return market.price_range_by_category(_cur(spark, folder))


def launch_candidates(spark: SparkSession, folder: str) -> DataFrame:
    stg = _stg(spark, folder)
    cur = market.current_catalog(history.build_price_history(stg))
    return market.launch_candidates(cur, dimensions.build_product_dimension(stg))


def target_markets(spark: SparkSession, folder: str) -> DataFrame:
    return market.target_markets(_cur(spark, folder))


def top_volatile_products(spark: SparkSession, folder: str) -> DataFrame:
    return market.top_volatile_products(_cur(spark, folder))


def category_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return market.category_scorecard(_cur(spark, folder))


def brand_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return market.brand_scorecard(_cur(spark, folder))


def category_brand_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return market.category_brand_rollup(_cur(spark, folder))


def price_percentile_in_category(spark: SparkSession, folder: str) -> DataFrame:
    return market.price_percentile_in_category(_cur(spark, folder))


def publish_dashboard(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replaces the dashboard tables at `target` (default: a fresh folder) together."""
    return dashboard.publish_dashboard(raw_snapshots(spark, folder), target or scratch_path(spark, "dashboard"))


# Trends -------------------------------------------------------------------

def price_trend_wow(spark: SparkSession, folder: str) -> DataFrame:
    return trends.price_trend_wow(_fact(spark, folder))


def market_health_history(spark: SparkSession, folder: str) -> DataFrame:
    return trends.market_health_history(_fact(spark, folder))


def review_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return trends.review_velocity(_fact(spark, folder))


def observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return trends.observation_gaps(_fact(spark, folder))


def biggest_price_moves(spark: SparkSession, folder: str) -> DataFrame:
    return trends.biggest_price_moves(_fact(spark, folder))


def stock_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return trends.stock_transitions(_fact(spark, folder))


def supply_trend_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return trends.supply_trend_weekly(_fact(spark, folder))


def product_churn_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return trends.product_churn_weekly(_fact(spark, folder))


def category_price_trend_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return trends.category_price_trend_weekly(_fact(spark, folder))


def launch_readiness_history(spark: SparkSession, folder: str) -> DataFrame:
    return trends.launch_readiness_history(_fact(spark, folder))


def daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return trends.daily_coverage(_stg(spark, folder))


# Load monitoring ----------------------------------------------------------

def source_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.source_file_quality(raw_snapshots(spark, folder))


def column_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.column_parse_failures(raw_snapshots(spark, folder))


def repeated_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.repeated_raw_rows(raw_snapshots(spark, folder))


def currency_mix(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.currency_mix(_stg(spark, folder))


# Ingestion ----------------------------------------------------------------

def extract_new_archives(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Lands new archives of the folder's archive table in the landing folder `target` (default: a
    fresh one), skipping names that it or the folder's landing table already has."""
    entries = read_table(spark, folder, "archive_entries")
    landed = read_table(spark, folder, "landing_files").select("file_name")
    if target:
        tables.make_folder(spark, target)
        landed = landed.unionByName(landing.read_landing_folder(spark, target).select("file_name"))
    return archives.extract_new_archives(entries, landed, target or scratch_path(spark, "landing"), scratch_path(spark, "extract-manifest"))


def backfill_from_archives(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Builds landing folder, raw table and models under `target` (default: a fresh folder)
    from the folder's archive table, month by month."""
    return refresh.backfill_from_archives(read_table(spark, folder, "archive_entries"), target or scratch_path(spark, "backfill"))


def reload_reissued_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the raw table, corrected where landing files differ from it, to `target`
    (default: a fresh folder) and reports what was replaced."""
    return landing.reload_reissued_files(read_table(spark, folder, "landing_files"), raw_snapshots(spark, folder), target or scratch_path(spark, "corrected-raw"))


def header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return landing.header_drift_report(read_table(spark, folder, "landing_files"))


# Streaming ----------------------------------------------------------------

def _raw_table_path(folder: str) -> str:
    """The raw table as a pattern, which a file stream takes for a folder as well as for one file."""
    return f"{folder.rstrip('/')}/snapshot_rows.{{parquet}}"


def stream_clean_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the folder's raw table into a fresh staging target."""
    run = scratch_path(spark, "stream-staging")
    return streams.stream_clean_snapshots(spark, _raw_table_path(folder), f"{run}/table", f"{run}/checkpoint")


def stream_daily_category_prices(spark: SparkSession, folder: str) -> DataFrame:
    run = scratch_path(spark, "stream-daily")
    return streams.stream_daily_category_prices(spark, _raw_table_path(folder), f"{run}/log", f"{run}/checkpoint")


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    run = scratch_path(spark, "stream-alerts")
    return alerts.stream_price_alerts(spark, _raw_table_path(folder), f"{run}/table", f"{run}/checkpoint")


def _loads_per_batch(raw: DataFrame, batches: int) -> int:
    loads = raw.select("_loaded_at").distinct().count()
    return max(1, -(-loads // batches))


def upsert_product_dimension(spark: SparkSession, folder: str, batches: int = 4, target: str | None = None) -> DataFrame:
    """Merges the folder's new loads into the dimension at `target` (default: a fresh
    one) in `batches` batches of load times, oldest first."""
    raw = raw_snapshots(spark, folder)
    run = target or scratch_path(spark, "dimension")
    return incremental.upsert_product_dimension(raw, f"{run}/state", f"{run}/progress", _loads_per_batch(raw, batches))


def incremental_price_history(spark: SparkSession, folder: str, batches: int = 4, target: str | None = None) -> DataFrame:
    """Adds the folder's new loads to the fact table at `target` (default: a fresh one)
    in `batches` batches of load times, oldest first."""
    raw = raw_snapshots(spark, folder)
    run = target or scratch_path(spark, "history")
    return incremental.incremental_price_history(raw, f"{run}/store", f"{run}/fact", f"{run}/progress", _loads_per_batch(raw, batches))


# Sketches, grouping and learning -------------------------------------------

def approx_distinct_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_products_by_category(_stg(spark, folder))


def approx_price_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_price_quantiles_by_category(_stg(spark, folder))


def approx_top_brands(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_brands(_stg(spark, folder))


def same_product_groups(spark: SparkSession, folder: str) -> DataFrame:
    return identity.same_product_groups(_dim(spark, folder))


def merge_duplicate_listings(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the merged price history to `target` (default: a fresh folder) and reports each group."""
    return identity.merge_duplicate_listings(_stg(spark, folder), target or scratch_path(spark, "merged-history"))


def category_from_name(spark: SparkSession, folder: str) -> DataFrame:
    return learning.category_from_name(_dim(spark, folder))


def next_price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return learning.next_price_forecast(_fact(spark, folder))


def product_segments(spark: SparkSession, folder: str) -> DataFrame:
    return learning.product_segments(_cur(spark, folder))


# Positioning ----------------------------------------------------------------

def best_offers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return positioning.best_offers_by_category(_cur(spark, folder))


def natural_price_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return positioning.natural_price_tiers(_cur(spark, folder))


def _repaired_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table without misread prices."""
    run = scratch_path(spark, "repaired")
    repair.repair_price_errors(_stg(spark, folder), f"{run}/suspect_prices", f"{run}/fct_weekly_snapshots")
    return spark.read.parquet(f"{run}/fct_weekly_snapshots")


def price_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return positioning.price_level_shifts(_repaired_fact(spark, folder))


def price_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return leaders.price_leaders(_repaired_fact(spark, folder))


# Own additions -------------------------------------------------------------

def category_price_index_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return trends.category_price_index_weekly(_fact(spark, folder))
