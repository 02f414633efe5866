"""Structured Streaming jobs over arriving files.

* `ingest_arriving_files`: the landing folder as a file stream; every new CSV
  is parsed and appended to a raw target exactly once (file sink plus
  checkpoint), however often the job is stopped and restarted.
* `stream_clean_snapshots`: raw Parquet files as a stream, cleaned row by row
  into a staging target; stateless, so any batch split gives the same rows.
* `stream_daily_category_prices`: per category and scrape date, rows,
  distinct products and price figures that stay right as late rows arrive.
  Late rows may be months old, so there is no watermark: the stream keeps one
  state entry per (category, date, product) in the state store, emits updated
  entries each batch, and `foreachBatch` writes them under the batch id (a
  replayed batch overwrites its own output). Each run folds the batches since the
  last one into a table of every entry's latest value, so no run reads the whole
  log again, and rolls these entries up to (category, date).

Every job runs with `availableNow`, processing what has arrived and stopping;
run on a schedule, or with a processing-time trigger, it keeps up continuously.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.metrics import r2
from shelfscope.plans.staging import build_staging
from shelfscope.sources.csv_files import parse_catalog_files
from shelfscope.sources.landing import landing_entries
from shelfscope.sources.tables import read_if_exists
from shelfscope.schemas import RAW_CATALOG_COLUMNS, RAW_SCHEMA

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(writer, checkpoint: str, target: str | None = None):
    """Process what has arrived, then stop."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(target) if target else writer.start()
    query.awaitTermination()
    return query


def raw_file_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw snapshot Parquet files arriving in `source_dir` as a stream."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def utc_iso(time: Column) -> Column:
    """A time as ISO-8601 text in UTC, whatever the session's time zone is."""
    micros = F.unix_micros(time)
    second = F.floor(micros / 1_000_000)
    parts = [F.floor(second / 3600) % 24, F.floor(second / 60) % 60, second % 60, F.pmod(micros, F.lit(1_000_000))]
    return F.format_string("%sT%02d:%02d:%02d.%06d+00:00", F.date_from_unix_date(F.floor(second / 86_400).cast("int")).cast("string"), *parts)


def ingest_arriving_files(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the rows of every newly arrived landing CSV to the raw target.

    `_loaded_at` is the time of the micro-batch that read the file. The file
    sink commits each batch through its metadata log, and the checkpoint
    records which files were read, so each file's rows appear exactly once.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = landing_entries(reader.load(landing_dir))
    rows = parse_catalog_files(files).select(
        *RAW_CATALOG_COLUMNS,
        F.col("file_name").alias("_source_file"),
        utc_iso(F.current_timestamp()).alias("_loaded_at"),
    )
    run_available(rows.writeStream.format("parquet").outputMode("append"), checkpoint, target)
    return spark.read.parquet(target)


def stream_clean_snapshots(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                           file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean raw rows continuously into a staging target (append only)."""
    staged = build_staging(raw_file_stream(spark, source_dir, file_glob, max_files_per_trigger))
    run_available(staged.writeStream.format("parquet").outputMode("append"), checkpoint, target)
    return spark.read.parquet(target)


def _daily_entries(raw: DataFrame) -> DataFrame:
    stg = build_staging(raw).where(F.col("snapshot_date").isNotNull())
    price = F.when(F.col("sale_price") > 0, F.col("sale_price"))
    exact = price.try_cast("decimal(28,6)")  # larger prices are added as doubles
    return stg.groupBy("category", "snapshot_date", "product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(price).alias("priced"),
        F.sum(exact).alias("price_sum"),
        F.sum(F.when(exact.isNull(), price)).alias("large_sum"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


def _write_batch(log_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")
    return write


def latest_entries(spark: SparkSession, log_dir: str) -> DataFrame:
    """The latest value `e` of each (category, date, product) entry in the log.

    Batches newer than the last folded table are folded with it into a new one. A folded
    table counts only once it is named in `_folded/done`, so a run that stops half-way
    changes nothing.
    """
    folded = f"{log_dir}/_folded"
    done = read_if_exists(spark, f"{folded}/done", "upto bigint, path string")
    last = done.orderBy(F.col("upto").desc()).first() if done is not None else None
    keys = ["category", "snapshot_date", "product_id"]
    updates = spark.read.parquet(log_dir).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    if last:
        updates = updates.where(F.col("batch_id") > last["upto"])
    newest = updates.agg(F.max("batch_id")).first()[0]
    if newest is None and last:
        return spark.read.parquet(last["path"])
    entries = updates.select(*keys, "batch_id", F.struct("rows", "priced", "price_sum", "large_sum", "min_price", "max_price").alias("e"))
    if last:
        entries = entries.unionByName(spark.read.parquet(last["path"]).withColumn("batch_id", F.lit(last["upto"])))
    latest = entries.groupBy(*keys).agg(F.max_by("e", "batch_id").alias("e"))
    if newest is None:
        return latest
    path = f"{folded}/{uuid.uuid4().hex}"
    latest.write.parquet(path)
    spark.createDataFrame([(newest, path)], "upto bigint, path string").write.mode("append").parquet(f"{folded}/done")
    return spark.read.parquet(path)


def daily_category_prices(latest: DataFrame) -> DataFrame:
    """Roll the latest (category, date, product) entries up to (category, snapshot_date)."""
    agg = latest.groupBy("category", "snapshot_date").agg(
        F.sum("e.rows").cast("bigint").alias("staged_rows"),
        F.count(F.lit(1)).alias("products"),
        (F.coalesce(F.sum("e.price_sum").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("e.large_sum"), F.lit(0.0))).alias("_sum"),
        F.sum("e.priced").alias("_n"),
        F.min("e.min_price").alias("_min"),
        F.max("e.max_price").alias("_max"),
    )
    mean = F.try_divide(F.col("_sum"), F.col("_n").cast("double"))
    return agg.select(
        "category", "snapshot_date", "staged_rows", "products",
        r2(mean).alias("avg_price"), r2("_min").alias("min_price"), r2("_max").alias("max_price"),
    )


def stream_daily_category_prices(spark: SparkSession, source_dir: str, log_dir: str, checkpoint: str,
                                 file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming aggregate over what has arrived and return the
    per-(category, date) result."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    entries = _daily_entries(raw_file_stream(spark, source_dir, file_glob, max_files_per_trigger))
    run_available(entries.writeStream.outputMode("update").foreachBatch(_write_batch(log_dir)), checkpoint)
    return daily_category_prices(latest_entries(spark, log_dir))


# Reference SQL for the streaming aggregate's final result.
def _daily_sql() -> str:
    from shelfscope.functions.sql import mean_sql, r2_sql
    from shelfscope.plans.staging import STAGING_SQL

    price = "CASE WHEN sale_price > 0 THEN sale_price END"
    return f"""
WITH stg AS ({STAGING_SQL})
SELECT category, snapshot_date, count(*) AS staged_rows, count(DISTINCT product_id) AS products,
  {r2_sql(mean_sql(price))} AS avg_price, {r2_sql(f'min({price})')} AS min_price, {r2_sql(f'max({price})')} AS max_price
FROM stg WHERE snapshot_date IS NOT NULL GROUP BY 1, 2
"""


DAILY_CATEGORY_PRICES_SQL = _daily_sql()
