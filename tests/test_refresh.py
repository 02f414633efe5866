"""The scheduled run, the backfill that continues it, and the reload of reissued files."""

import csv
import io
import os
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfscope import jobs
from shelfscope.plans import refresh
from shelfscope.plans.dimensions import build_product_dimension
from shelfscope.plans.history import build_price_history
from shelfscope.plans.staging import build_staging
from shelfscope.schemas import FACT_MODEL, PRODUCT_DIM_MODEL, RAW_CATALOG_COLUMNS, STAGING_MODEL
from shelfscope.sources.landing import reload_reissued_files
from shelfscope.sources.tables import read_raw, read_table
from support import table_folder


def csv_rows(data):
    """Records of a catalog CSV, without its header and blank lines."""
    return max(0, sum(1 for r in csv.reader(io.StringIO(data.decode("utf-8-sig"), newline="")) if r) - 1)


def landed_members(entries, taken):
    """What an extraction lands, worked out one archive at a time: name to number of rows."""
    found = {}
    for path, content in sorted((e.path, bytes(e.content)) for e in entries if e.path.endswith(".zip")):
        name = path.rsplit("/", 1)[-1].replace(".zip", ".csv")
        if name in taken or name in found:
            continue
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            member = next((m for m in archive.namelist() if m.endswith(".csv")), None)
            found[name] = None if member is None else csv_rows(archive.read(member))
    return {name: rows for name, rows in found.items() if rows is not None}


def test_refresh_extracts_loads_and_rebuilds(spark, scratch):
    entries = read_table(spark, table_folder("sf0.001"), "archive_entries")
    landing, raw, warehouse = (os.path.join(scratch, n) for n in ("landing", "raw", "warehouse"))
    os.makedirs(landing)
    with open(os.path.join(landing, "own.csv"), "w") as f:  # made up for the test
        f.write("sku,name,salePrice\nA1,Lamp,$5\n")
    expected = landed_members(entries.collect(), {"own.csv"})
    counts = {r["model"]: r["rows"] for r in refresh.weekly_refresh(entries, landing, raw, warehouse).collect()}
    rows = read_raw(spark, raw)
    assert {r[0]: r[1] for r in rows.groupBy("_source_file").count().collect()} == {n: k for n, k in (expected | {"own.csv": 1}).items() if k}
    staged = build_staging(rows)
    assert counts == {STAGING_MODEL: staged.count(), FACT_MODEL: build_price_history(staged).count(), PRODUCT_DIM_MODEL: build_product_dimension(staged).count()}
    assert {r["model"]: r["rows"] for r in refresh.weekly_refresh(entries, landing, raw, warehouse).collect()} == counts
    assert read_raw(spark, raw).count() == rows.count() == sum(expected.values()) + 1


def test_backfill_that_was_stopped_ends_as_one_that_was_not(spark, scratch, monkeypatch):
    entries = read_table(spark, table_folder("sf0.001"), "archive_entries")
    months = [r[0] for r in entries.select(F.trunc("modified", "month")).distinct().orderBy(F.trunc("modified", "month")).collect()][:3]
    some = entries.where(F.trunc("modified", "month").isin(months))
    expected, landed = [], {}
    for month in months:
        new = landed_members(some.where(F.trunc("modified", "month") <= F.lit(month)).collect(), landed)
        landed |= new
        expected.append((month, len(new), sum(new.values())))
    target = os.path.join(scratch, "backfill")

    def broken(*_):
        raise OSError("made up: the run is stopped here")

    assert [tuple(r)[:3] for r in refresh.backfill_from_archives(some.where(F.trunc("modified", "month") == F.lit(months[0])), target).collect()] == expected[:1]
    for stage in ("load_snapshot_files", "rebuild_models"):
        with monkeypatch.context() as patched, pytest.raises(OSError):
            patched.setattr(refresh, stage, broken)
            refresh.backfill_from_archives(some, target)
    found = refresh.backfill_from_archives(some, target).orderBy("month").collect()
    assert [tuple(r)[:3] for r in found] == expected
    staged = build_staging(read_raw(spark, f"{target}/raw"))
    assert (found[-1].fact_rows, found[-1].products) == (build_price_history(staged).count(), build_product_dimension(staged).count())
    assert refresh.backfill_from_archives(some, target).orderBy("month").collect() == found


def test_extraction_continues_a_lasting_landing_folder(spark, scratch):
    folder, target = table_folder("sf0.001"), os.path.join(scratch, "landing")
    first = jobs.extract_new_archives(spark, folder, target)
    assert first.count() == len(os.listdir(target)) - sum(n.startswith(".") for n in os.listdir(target)) > 0
    assert jobs.extract_new_archives(spark, folder, target).count() == 0


def test_reissued_files_replace_what_was_loaded(spark, scratch):
    columns = ["sku", "name", "rating"]
    # Made-up catalog files: unchanged but in another order, reissued, loaded twice, loaded in part, emptied, and new.
    now = {"same.csv": [("a", "x", None), ("b", "y", "1"), ("b", "y", "1")], "changed.csv": [("a", "x", "2")], "twice.csv": [("a", "x", "1")],
           "part.csv": [("a", "x", "1"), ("c", "z", "1")], "emptied.csv": [], "new.csv": [("n", "n", "1")]}
    then = {"same.csv": [("b", "y", "1"), ("a", "x", None), ("b", "y", "1")], "changed.csv": [("a", "x", "3")], "twice.csv": [("a", "x", "1")] * 2,
            "part.csv": [("a", "x", "1")], "emptied.csv": [("e", "e", "1")], "gone.csv": [("g", "g", "1")]}
    files = [(n, "\n".join([",".join(columns), *[",".join(v or "" for v in r) for r in rows]])) for n, rows in now.items()]
    landing = spark.createDataFrame(files, "file_name string, content string")
    loaded = spark.createDataFrame([(*r, n, "then") for n, rows in then.items() for r in rows], "sku string, name string, rating string, _source_file string, _loaded_at string")
    raw = loaded.select(*[F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in RAW_CATALOG_COLUMNS], "_source_file", "_loaded_at")
    target = os.path.join(scratch, "corrected")
    report = {r[0]: tuple(r)[1:] for r in reload_reissued_files(landing, raw, target).collect()}
    assert report == {"same.csv": (3, 3, 3, False), "changed.csv": (1, 1, 1, True), "twice.csv": (1, 2, 1, True), "part.csv": (2, 1, 2, True), "emptied.csv": (0, 1, 1, False)}
    corrected = read_raw(spark, target)
    expected = Counter((n, *r) for n, rows in ({**then, **{n: now[n] for n in ("changed.csv", "twice.csv", "part.csv")}}).items() for r in rows)
    assert Counter(map(tuple, corrected.select("_source_file", *columns).collect())) == expected
    assert {r[0] for r in corrected.where("_loaded_at = 'then'").select("_source_file").distinct().collect()} == {"same.csv", "emptied.csv", "gone.csv"}
    again = reload_reissued_files(landing, corrected, os.path.join(scratch, "again"))
    assert again.where("replaced").count() == 0 and read_raw(spark, os.path.join(scratch, "again")).count() == corrected.count()
