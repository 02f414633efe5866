"""Streaming and incremental jobs: restarts, batch splits and late rows."""

import datetime as dt
import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.plans.dimensions import build_product_dimension
from shelfscope.plans.history import build_price_history
from shelfscope.plans.staging import build_staging
from shelfscope.sources.tables import raw_snapshots
from shelfscope import jobs
from shelfscope.streaming import streams
from support import normalized, spark_rows, table_folder


def split_raw(spark, folder, parts):
    """Write the raw table as `parts` Parquet files (by load time) into a new folder."""
    raw = raw_snapshots(spark, table_folder("sf0.001"))
    loads = sorted(r[0] for r in raw.select("_loaded_at").distinct().collect())
    cuts = [loads[i * len(loads) // parts] for i in range(parts)] + ["~"]
    for i in range(parts):
        piece = raw.where((F.col("_loaded_at") >= cuts[i]) & (F.col("_loaded_at") < cuts[i + 1]))
        piece.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return raw


def move_parts(folder, src_parts, dest):
    os.makedirs(dest, exist_ok=True)
    for p in src_parts:
        d = os.path.join(folder, p)
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(dest, f"{p}-{f}"))


def test_stream_clean_restart_without_loss_or_repeat(spark, scratch):
    raw = split_raw(spark, os.path.join(scratch, "parts"), 3)
    src = os.path.join(scratch, "src")
    target, ckpt = os.path.join(scratch, "stg"), os.path.join(scratch, "ckpt")
    move_parts(os.path.join(scratch, "parts"), ["part0"], src)
    streams.stream_clean_snapshots(spark, src, target, ckpt, max_files_per_trigger=1)
    move_parts(os.path.join(scratch, "parts"), ["part1", "part2"], src)
    streams.stream_clean_snapshots(spark, src, target, ckpt, max_files_per_trigger=1)
    out = streams.stream_clean_snapshots(spark, src, target, ckpt)
    assert normalized(spark_rows(out)) == normalized(spark_rows(build_staging(raw)))


def test_daily_aggregate_counts_late_rows_once(spark, scratch):
    raw = split_raw(spark, os.path.join(scratch, "parts"), 3)
    src = os.path.join(scratch, "src")
    log, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    # The newest load arrives first, older (late) loads afterwards.
    move_parts(os.path.join(scratch, "parts"), ["part2"], src)
    streams.stream_daily_category_prices(spark, src, log, ckpt)
    move_parts(os.path.join(scratch, "parts"), ["part0", "part1"], src)
    streams.stream_daily_category_prices(spark, src, log, ckpt, max_files_per_trigger=1)
    folds = spark.read.parquet(f"{log}/_folded/done").count()
    out = streams.stream_daily_category_prices(spark, src, log, ckpt)
    # Each of the first two runs folded its batches; one without new rows has none to fold.
    assert (folds, spark.read.parquet(f"{log}/_folded/done").count()) == (2, 2)
    stg = build_staging(raw).where(F.col("snapshot_date").isNotNull())
    price = F.when(F.col("sale_price") > 0, F.col("sale_price"))
    exact = stg.groupBy("category", "snapshot_date").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("product_id").alias("p"), F.min(price).alias("lo"))
    got = {(r["category"], r["snapshot_date"]): (r["staged_rows"], r["products"], r["min_price"]) for r in out.collect()}
    want = {(r["category"], r["snapshot_date"]): (r["n"], r["p"], r["lo"]) for r in exact.collect()}
    assert got == want


def test_ingest_files_exactly_once(spark, scratch):
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    # Made-up catalog files for the test.
    with open(os.path.join(land, "one.csv"), "w") as f:
        f.write("sku,name\nA,x\nB,y\n")
    target, ckpt = os.path.join(scratch, "raw"), os.path.join(scratch, "ckpt")
    streams.ingest_arriving_files(spark, land, target, ckpt)
    with open(os.path.join(land, "two.csv"), "w") as f:
        f.write("name,sku\nz,C\n")
    with open(os.path.join(land, "skip.txt"), "w") as f:
        f.write("x")
    out = streams.ingest_arriving_files(spark, land, target, ckpt)
    out = streams.ingest_arriving_files(spark, land, target, ckpt)
    rows = sorted((r["_source_file"], r["sku"], r["name"]) for r in out.collect())
    assert rows == [("one.csv", "A", "x"), ("one.csv", "B", "y"), ("two.csv", "C", "z")]
    assert out.select("_loaded_at").distinct().count() == 2


def test_load_times_are_utc_in_any_session(spark, scratch):
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    with open(os.path.join(land, "one.csv"), "w") as f:  # made up for the test
        f.write("sku,name\nA,x\n")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        before = dt.datetime.now(dt.timezone.utc)
        loaded = streams.ingest_arriving_files(spark, land, os.path.join(scratch, "raw"), os.path.join(scratch, "ckpt")).first()["_loaded_at"]
        known = spark.range(1).select(streams.utc_iso(F.timestamp_micros(F.lit(1_743_301_805_000_007)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert loaded.endswith("+00:00") and before <= dt.datetime.fromisoformat(loaded) <= dt.datetime.now(dt.timezone.utc)
    assert known == "2025-03-30T02:30:05.000007+00:00"  # an hour that Berlin's clocks skip


def test_very_large_price_counts_in_the_daily_prices(spark, scratch):
    raw = raw_snapshots(spark, table_folder("sf0.001")).where("salePrice = '24.99' OR salePrice LIKE '$%'").limit(2)
    # Made up for the test: one price has 36 digits.
    rows = raw.withColumns({"salePrice": F.when(F.monotonically_increasing_id() % 2 == 0, "9" * 36).otherwise("1"), "scrapedDate": F.lit("2025-01-01T00:00:00Z"),
                            "nodeName": F.lit("Lamps"), "sku": F.lit("B1"), "name": F.lit("x")}).coalesce(1)
    rows.write.parquet(os.path.join(scratch, "raw"))
    found = streams.stream_daily_category_prices(spark, os.path.join(scratch, "raw"), os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")).collect()
    assert [(r.staged_rows, r.min_price, r.max_price, r.avg_price) for r in found] == [(2, 1.0, 1e36, 5e35)]


def test_streams_read_a_table_of_one_file_or_several(spark, scratch):
    source = raw_snapshots(spark, table_folder("sf0.001"))
    source.repartition(3).write.parquet(os.path.join(scratch, "snapshot_rows.parquet"))
    expected = normalized(spark_rows(build_staging(source)))
    for folder in (scratch, table_folder("sf0.001")):
        assert normalized(spark_rows(jobs.stream_clean_snapshots(spark, folder))) == expected
