"""Alerts for offers below everything a product was offered at before.

Each micro-batch holds whole loads. What is known of a product from earlier batches, its lowest
price and latest scrape time, joins them as if it were one more load, the first. One window then
compares every offer with the loads before its own, so the alerts don't depend on how
loads fall into batches.

The known prices are a narrow table of one row a product in two places, used in turn: batch N reads
what N - 1 wrote and replaces what N - 2 did. A batch that was broken off therefore starts
from the same prices when it is run again, and replaces its own alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.functions.cleaning import UNKNOWN_PRODUCT
from shelfscope.operators.materialize import Scratch
from shelfscope.plans.staging import STAGING_SQL, build_staging
from shelfscope.sources.tables import read_if_exists
from shelfscope.streaming.streams import raw_file_stream, run_available

ALERT_SCHEMA = "product_id string, loaded_at timestamp, sale_price double, previous_low double"
KNOWN_SCHEMA = "product_id string, loaded_at timestamp, scraped_at timestamp, sale_price double"


def lowest_offers(stg: DataFrame) -> DataFrame:
    """The lowest positive price of each product, load and scrape time."""
    priced = stg.where((F.col("sale_price") > 0) & F.col("scraped_at").isNotNull() & (F.col("product_id") != UNKNOWN_PRODUCT))
    return priced.groupBy("product_id", "loaded_at", "scraped_at").agg(F.min("sale_price").alias("sale_price"))


def new_lows(offers: DataFrame) -> DataFrame:
    """An alert for each product and load whose offers made since the loads before include one
    below all of theirs. Offers without a load are known ones and precede every load."""
    load = F.coalesce(F.unix_micros("loaded_at"), F.lit(-(2**62)))
    earlier = Window.partitionBy("product_id").orderBy("load").rangeBetween(Window.unboundedPreceding, -1)
    placed = offers.withColumn("load", load).select(
        "*", F.min("sale_price").over(earlier).alias("previous_low"), F.max("scraped_at").over(earlier).alias("known_time"))
    fresh = placed.where(F.col("loaded_at").isNotNull() & (F.col("scraped_at") > F.col("known_time")))
    lows = fresh.groupBy("product_id", "loaded_at", "previous_low").agg(F.min("sale_price").alias("sale_price"))
    return lows.where("sale_price < previous_low").select("product_id", "loaded_at", "sale_price", "previous_low")


def apply_batch(staged: DataFrame, batch_id: int, target: str) -> None:
    """Write the alerts of a batch, and what is known after it."""
    spark = staged.sparkSession
    scratch = Scratch(spark)
    offers = lowest_offers(staged)
    if batch_id:
        offers = offers.unionByName(spark.read.schema(KNOWN_SCHEMA).parquet(f"{target}/known-{(batch_id - 1) % 2}"))
    offers = scratch.write(offers, "offers")
    new_lows(offers).write.mode("overwrite").parquet(f"{target}/alerts/batch_id={batch_id}")
    known = offers.groupBy("product_id").agg(F.max("scraped_at").alias("scraped_at"), F.min("sale_price").alias("sale_price"))
    known.withColumn("loaded_at", F.lit(None).cast("timestamp")).write.mode("overwrite").parquet(f"{target}/known-{batch_id % 2}")
    scratch.drop(offers)


def stream_price_alerts(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the loads that have arrived in `source_dir` and return all alerts so far. Loads must
    arrive in the order of their times, each in one micro-batch."""
    staged = build_staging(raw_file_stream(spark, source_dir, file_glob, max_files_per_trigger))
    run_available(staged.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(batch, batch_id, target)), checkpoint)
    alerts = read_if_exists(spark, f"{target}/alerts", ALERT_SCHEMA)
    return spark.createDataFrame([], ALERT_SCHEMA) if alerts is None else alerts.select("product_id", "loaded_at", "sale_price", "previous_low")


# All alerts in plain SQL, comparing each load with every one before it.
PRICE_ALERTS_SQL = f"""
WITH offers AS (SELECT * FROM ({STAGING_SQL}) WHERE sale_price > 0 AND scraped_at IS NOT NULL AND product_id <> 'unknown'),
loads AS (SELECT product_id, loaded_at, min(sale_price) AS low, max(scraped_at) AS latest FROM offers GROUP BY ALL),
known AS (
  SELECT a.product_id, a.loaded_at, min(b.low) AS previous_low, max(b.latest) AS known_time
  FROM loads a JOIN loads b ON a.product_id = b.product_id AND b.loaded_at < a.loaded_at GROUP BY ALL)
SELECT product_id, loaded_at, min(sale_price) AS sale_price, previous_low
FROM offers JOIN known USING (product_id, loaded_at) WHERE scraped_at > known_time
GROUP BY product_id, loaded_at, previous_low HAVING min(sale_price) < previous_low
"""
