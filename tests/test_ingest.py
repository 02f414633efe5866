"""Landing, loading and extraction on small folders built by the tests.

All catalog rows and archives here are made up for the tests.
"""

import io
import os
import zipfile

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelfscope.sources.archives import extract_new_archives, list_archive_folder
from shelfscope.sources.landing import header_drift_report, load_snapshot_files, read_landing_folder
from shelfscope.schemas import RAW_CATALOG_COLUMNS

MIXED = 'name,sku,salePrice,breadcrumbs\n"Mug, large ""XL""\nsecond line",00123,$1.00,a>b\nPlain,B1,N/A,x\n'
REORDERED = "﻿sku,reviewCount,name\n00123,123,Mug\nB2,,Lamp\n"
FULL = ",".join(RAW_CATALOG_COLUMNS) + "\n" + ",".join(["S9", "Nine", "NA", "Cat", "$2", "1.5", "USD", "4.5", "9", "True", "2025-01-06T10:00:00Z", "u"]) + "\n"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def make_landing(root):
    land = os.path.join(root, "landing")
    write(land, "a.csv", MIXED)
    write(land, "b b+c'.csv", REORDERED)
    write(land, "full.csv", FULL)
    write(land, "empty.csv", "")
    write(land, "header_only.csv", "sku,name\n")
    write(land, "notes.txt", "not a catalog\n")
    return land


def test_load_matches_by_name_and_is_idempotent(spark, scratch):
    land = make_landing(scratch)
    raw = os.path.join(scratch, "raw")
    report = {(r[0], r[1]): r[2] for r in load_snapshot_files(read_landing_folder(spark, land), raw, "2025-01-01T00:00:00.000001+00:00").collect()}
    assert report[("a.csv", "loaded")] == 2
    assert report[("b b+c'.csv", "loaded")] == 2
    assert report[("full.csv", "loaded")] == 1
    assert report[("empty.csv", "loaded")] == 0
    assert report[("header_only.csv", "loaded")] == 0
    assert report[(None, None)] == 5
    rows = spark.read.parquet(raw)
    a = rows.where(F.col("_source_file") == "a.csv").orderBy("sku").collect()
    assert a[0]["name"] == 'Mug, large "XL"\nsecond line' and a[0]["sku"] == "00123" and a[0]["salePrice"] == "$1.00"
    assert a[1]["salePrice"] is None and a[1]["url"] is None
    b = {r["name"]: r for r in rows.where(F.col("_source_file") == "b b+c'.csv").collect()}
    assert b["Mug"]["reviewCount"] == "123" and b["Lamp"]["reviewCount"] is None and b["Mug"]["sku"] == "00123"
    full = rows.where(F.col("_source_file") == "full.csv").first()
    assert full["brandName"] is None and full["rating"] == "4.5"

    again = {(r[0], r[1]): r[2] for r in load_snapshot_files(read_landing_folder(spark, land), raw).collect()}
    assert again[(None, None)] == 0 and again[("a.csv", "skipped")] == 0
    assert spark.read.parquet(raw).count() == 5

    write(land, "late.csv", "sku,name\nL1,Late\n")
    third = {(r[0], r[1]): r[2] for r in load_snapshot_files(read_landing_folder(spark, land), raw).collect()}
    assert third[("late.csv", "loaded")] == 1 and third[(None, None)] == 1
    assert spark.read.parquet(raw).count() == 6


def test_parse_matches_pandas_on_table_folder(spark):
    from support import table_folder
    from shelfscope.sources.csv_files import parse_catalog_files
    from shelfscope.sources.landing import csv_files
    from shelfscope.sources.tables import read_table

    landing = read_table(spark, table_folder("sf0.01"), "landing_files")
    got = sorted(map(tuple, parse_catalog_files(csv_files(landing)).collect()), key=repr)
    want = []
    for r in csv_files(landing).select("file_name", "content").collect():
        if not (r["content"] or "").strip():
            continue
        df = pd.read_csv(io.StringIO(r["content"]), dtype=str)
        for c in RAW_CATALOG_COLUMNS:
            if c not in df.columns:
                df[c] = None
        df = df[RAW_CATALOG_COLUMNS].astype(object).where(df[RAW_CATALOG_COLUMNS].notna(), None)
        want += [(r["file_name"], *row) for row in df.itertuples(index=False)]
    assert got == sorted(want, key=repr)


def test_header_drift(spark, scratch):
    land = make_landing(scratch)
    got = {r["file_name"]: r for r in header_drift_report(read_landing_folder(spark, land)).collect()}
    assert set(got) == {"a.csv", "b b+c'.csv", "full.csv", "empty.csv", "header_only.csv"}
    a = got["a.csv"]
    assert a["header_columns"] == 4 and a["extra_columns"] == ["breadcrumbs"] and a["reordered"] and a["n_rows"] == 2
    assert a["missing_columns"] == [c for c in RAW_CATALOG_COLUMNS if c not in ("name", "sku", "salePrice")]
    assert got["full.csv"]["missing_columns"] == [] and not got["full.csv"]["reordered"]
    assert got["empty.csv"]["header_columns"] == 0 and got["empty.csv"]["missing_columns"] == RAW_CATALOG_COLUMNS
    assert got["header_only.csv"]["n_rows"] == 0


def zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def test_extract_first_csv_member_once(spark, scratch):
    arch = os.path.join(scratch, "archives")
    for rel, members in [
        ("x/y/a.zip", [("metadata.json", "{}"), ("first.csv", "sku\n1\n"), ("second.csv", "sku\n2\n")]),
        ("b.zip", [("metadata.json", "{}")]),
        ("C.ZIP", [("c.csv", "sku\n3\n")]),
        ("x/d.zip", [("d.csv", "sku\nx\n")]),
        ("y/d.zip", [("d.csv", "sku\ny\n")]),
        ("e.zip", [("e.csv", "sku\nnew\n")]),
        ("f.zip_2025.zip", [("f.csv", "sku\nf\n")]),
    ]:
        path = os.path.join(arch, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(zip_bytes(members))
    write(arch, "notes.txt", "hello")
    land = os.path.join(scratch, "landing")
    write(land, "e.csv", "sku\nold\n")
    entries = list_archive_folder(spark, arch)
    manifest = extract_new_archives(entries, read_landing_folder(spark, land).select("file_name"), land, os.path.join(scratch, "m1"))
    got = {r["csv_name"]: (r["archive"].split("archives/")[-1], r["member"], r["bytes"]) for r in manifest.collect()}
    assert got == {"a.csv": ("x/y/a.zip", "first.csv", 6), "d.csv": ("x/d.zip", "d.csv", 6), "f.csv_2025.csv": ("f.zip_2025.zip", "f.csv", 6)}
    assert open(os.path.join(land, "a.csv")).read() == "sku\n1\n"
    assert open(os.path.join(land, "d.csv")).read() == "sku\nx\n"
    assert open(os.path.join(land, "e.csv")).read() == "sku\nold\n"
    rerun = extract_new_archives(entries, read_landing_folder(spark, land).select("file_name"), land, os.path.join(scratch, "m2"))
    assert rerun.count() == 0


def test_very_long_field_is_loaded_and_a_damaged_raw_table_is_an_error(spark, scratch):
    text = 'sku,name\nA,"' + "x" * 1_000_000 + '"\n'
    files = spark.createDataFrame([("a.csv", text)], "file_name string, content string")
    raw = os.path.join(scratch, "raw")
    assert load_snapshot_files(files, raw).where("status = 'loaded'").first()["rows_loaded"] == 1
    assert spark.read.parquet(raw).first()["name"] == "x" * 1_000_000
    damaged = os.path.join(scratch, "damaged")
    spark.read.parquet(raw).drop("url").write.parquet(damaged)
    with pytest.raises(AnalysisException):
        load_snapshot_files(files, damaged)
    assert spark.read.parquet(damaged).count() == 1
