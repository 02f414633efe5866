"""The scheduled end-to-end run: extract, load, rebuild, test.

Each stage is a Spark job that finishes (and commits its output) before the
next starts: new archives are landed; the load sees the landing folder after
extraction and appends every file not yet in the raw table; the models are
rebuilt from the raw table; the six data tests run on the published marts and
their results are written next to them. Rerunning with no new input lands and
appends nothing and rebuilds identical tables.

A run is named by its load time. What it is going to extract is written before anything
is, so a run that was broken off ends as if it had not been when it is started again
under the same load time. `backfill_from_archives` keeps a journal of such runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.plans.models import check_published_models, rebuild_models
from shelfscope.schemas import FACT_MODEL, PRODUCT_DIM_MODEL
from shelfscope.sources.archives import discover_archives, extract_archives, pending_archives
from shelfscope.sources.landing import load_snapshot_files, read_landing_folder, utc_now_iso
from shelfscope.sources.tables import is_complete, make_folder, read_raw

JOURNAL_SCHEMA = "month date, files_extracted bigint, rows_loaded bigint, fact_rows bigint, products bigint"


def _run_folder(warehouse: str, loaded_at: str) -> str:
    return f"{warehouse.rstrip('/')}/_runs/{loaded_at.replace(':', '-')}"


def weekly_refresh(archives: DataFrame, landing_dir: str, raw_path: str, warehouse: str,
                   loaded_at: str | None = None) -> DataFrame:
    """Run the four stages; return the rebuild's rows per model.

    `archives` are the archive folder's entries (see `list_archive_folder`).
    Run records (chosen archives, extract manifest, load report, test results) are
    written under `<warehouse>/_runs/<loaded_at>`.
    """
    spark = archives.sparkSession
    loaded_at = loaded_at or utc_now_iso()
    runs = _run_folder(warehouse, loaded_at)
    make_folder(spark, landing_dir)  # a first run starts from nothing
    if not is_complete(spark, f"{runs}/chosen"):
        landed = read_landing_folder(spark, landing_dir).select("file_name")
        pending_archives(discover_archives(archives), landed).write.mode("overwrite").parquet(f"{runs}/chosen")
    extract_archives(archives, spark.read.parquet(f"{runs}/chosen"), landing_dir, f"{runs}/extract")
    load_snapshot_files(read_landing_folder(spark, landing_dir), raw_path, loaded_at).write.mode("overwrite").parquet(f"{runs}/load")
    counts = rebuild_models(read_raw(spark, raw_path), warehouse)
    counts.write.mode("overwrite").parquet(f"{runs}/models")
    check_published_models(spark, warehouse).write.mode("overwrite").parquet(f"{runs}/tests")
    return spark.read.parquet(f"{runs}/models")


def _begun_at(spark: SparkSession, path: str) -> str:
    """The load time of a run, kept from its first attempt on."""
    if not is_complete(spark, path):
        spark.createDataFrame([(utc_now_iso(),)], "loaded_at string").coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()[0]


def backfill_from_archives(archives: DataFrame, target: str) -> DataFrame:
    """Build everything from the archive folder alone, as if a refresh had run each month.

    Entries arrive by the UTC month in which they were modified. Each month's run sees all
    entries so far and continues the landing folder, raw table and models under `target`. One row
    per month with entries: files extracted, rows loaded, and rows of the fact table and the
    product dimension after it. A backfill that was stopped goes on with the month it had
    reached; finished months are not run again.
    """
    spark = archives.sparkSession
    month = F.trunc(F.to_date("modified"), "month")
    raw_path, warehouse, journal = f"{target}/raw", f"{target}/warehouse", f"{target}/journal"
    months = [r[0] for r in archives.select(month.alias("month")).where("month IS NOT NULL").distinct().orderBy("month").collect()]
    for current in months:
        entry = f"{journal}/{current}"
        if is_complete(spark, entry):
            continue
        loaded_at = _begun_at(spark, f"{target}/begun/{current}")
        rows = {r["model"]: r["rows"] for r in weekly_refresh(archives.where(month <= F.lit(current)), f"{target}/landing", raw_path, warehouse, loaded_at).collect()}
        extracted = spark.read.parquet(f"{_run_folder(warehouse, loaded_at)}/extract").count()
        loaded = read_raw(spark, raw_path).where(F.col("_loaded_at") == loaded_at).count()
        record = [(current, extracted, loaded, rows[FACT_MODEL], rows[PRODUCT_DIM_MODEL])]
        spark.createDataFrame(record, JOURNAL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(entry)
    if not months:
        return spark.createDataFrame([], JOURNAL_SCHEMA)
    return spark.read.schema(JOURNAL_SCHEMA).parquet(*[f"{journal}/{m}" for m in months])
