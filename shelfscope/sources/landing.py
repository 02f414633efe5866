"""The landing folder and the load job that appends its CSVs to the raw table.

A landing folder is represented as rows of (path, file_name, length, modified,
content), the shape `binaryFile` gives for a folder of files. The load skips
files already in the raw table (an anti-join on file names), parses the rest on
the executors, adds lineage, and appends everything in one write job, so the
rows themselves are never shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.materialize import materialize
from shelfscope.schemas import RAW_CATALOG_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from shelfscope.sources.archives import filesystem_for
from shelfscope.sources.conform import append_raw, skip_loaded_files
from shelfscope.sources.tables import read_if_exists
from shelfscope.sources.csv_files import parse_catalog_files, read_headers

CSV_SUFFIX = ".csv"


def landing_entries(files: DataFrame) -> DataFrame:
    """(path, file_name, length, modified, content) from `binaryFile` rows; the
    file name is the last path segment, which `binaryFile` reports unencoded."""
    return files.select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        "length",
        F.col("modificationTime").alias("modified"),
        F.col("content").cast("string").alias("content"),
    )


def _empty_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Zero-length files of a folder, which file scans skip, as landing entries with empty
    content. A task lists the folder; only these files' names leave it."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            filesystem, base = filesystem_for(landing_dir)
            listed = filesystem.get_file_info(FileSelector(base, allow_not_found=True))
            empty = [f for f in listed if f.type == FileType.File and f.size == 0 and not f.base_name.startswith(("_", "."))]
            yield pa.RecordBatch.from_pydict({"name": pa.array([f.base_name for f in empty], pa.string()),
                                              "modified": pa.array([f.mtime_ns // 1000 for f in empty], pa.int64())})

    found = spark.range(1, numPartitions=1).mapInArrow(find, "name string, modified bigint")
    return found.select(
        F.concat(F.lit(landing_dir.rstrip("/") + "/"), "name").alias("path"), F.col("name").alias("file_name"), F.lit(0).cast("bigint").alias("length"),
        F.timestamp_micros("modified").alias("modified"), F.lit("").alias("content"))


def read_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List a landing folder (top level) as (path, file_name, length, modified, content)."""
    files = landing_entries(spark.read.format("binaryFile").load(landing_dir))
    return files.unionByName(_empty_files(spark, landing_dir))


def csv_files(landing: DataFrame) -> DataFrame:
    """The landing entries whose name ends in '.csv'."""
    return landing.where(F.col("file_name").endswith(CSV_SUFFIX))


def utc_now_iso() -> str:
    """Current UTC time, ISO-8601 with microseconds and +00:00."""
    return dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")


def read_raw_table(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table at `raw_path`; a missing table reads as empty."""
    raw = read_if_exists(spark, raw_path)
    return spark.createDataFrame([], RAW_SCHEMA) if raw is None else raw.select(*RAW_COLUMNS)


def snapshot_rows_from_files(files: DataFrame, loaded_at: str) -> DataFrame:
    """Raw rows of the given CSV files: the 12 catalog columns as text, matched
    by header name, plus `_source_file` (the file name) and `_loaded_at`."""
    parsed = parse_catalog_files(files)
    return parsed.select(
        *RAW_CATALOG_COLUMNS,
        F.col("file_name").alias("_source_file"),
        F.lit(loaded_at).alias("_loaded_at"),
    )


def load_snapshot_files(landing: DataFrame, raw_path: str, loaded_at: str | None = None) -> DataFrame:
    """Append every landing CSV not yet in the raw table and report rows per file.

    Returns (source_file, status, rows_loaded): 'loaded' or 'skipped' per file,
    plus a total row with NULL source file and status. The counts are read back
    from the rows this run appended, so the files are parsed once. New files are
    told by name, and their few names are written first, so that file texts are
    not shuffled.
    """
    spark = landing.sparkSession
    loaded_at = loaded_at or utc_now_iso()
    files = csv_files(landing).select("file_name", "content")
    new = materialize(skip_loaded_files(files.select("file_name"), read_raw_table(spark, raw_path)), "new-files")
    append_raw(snapshot_rows_from_files(files.join(new, "file_name", "left_semi"), loaded_at), raw_path)

    appended = (
        spark.read.parquet(raw_path)
        .where(F.col("_loaded_at") == loaded_at)
        .groupBy(F.col("_source_file").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    status = (
        files.select("file_name")
        .join(new.withColumn("_new", F.lit(True)), "file_name", "left")
        .join(appended, "file_name", "left")
        .select(
            F.col("file_name").alias("source_file"),
            F.when(F.col("_new"), "loaded").otherwise("skipped").alias("status"),
            F.when(F.col("_new"), F.coalesce("_rows", F.lit(0))).otherwise(0).cast("bigint").alias("rows_loaded"),
        )
    )
    report = status.rollup("source_file", "status").agg(F.sum("rows_loaded").cast("bigint").alias("rows_loaded"), F.grouping_id().alias("_g"))
    return report.where((F.col("_g") == 0) | (F.col("_g") == 3)).select("source_file", "status", "rows_loaded")


def reload_reissued_files(landing: DataFrame, raw: DataFrame, target: str, loaded_at: str | None = None) -> DataFrame:
    """Write the raw table to `target` (not its own path) with every file's rows as its
    landing CSV has them now, and report (source_file, file_rows, rows_before, rows_after, replaced).

    The load job never reads a file name twice, so a file that was reissued, loaded in part or
    loaded twice stays wrong. Here the rows of both sides are counted per file and text of all
    catalog columns, whatever their order; where any count differs, the CSV's rows
    replace all rows of that name. A CSV without rows replaces nothing.
    """
    loaded_at = loaded_at or utc_now_iso()
    files = csv_files(landing).select("file_name", "content")
    before = raw.groupBy(F.col("_source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("rows_before"))
    known = materialize(files.select("file_name").join(before, "file_name"), "loaded-files")
    issued = materialize(snapshot_rows_from_files(files.join(known, "file_name", "left_semi"), loaded_at), "issued-rows")

    def counted(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(F.col("_source_file").alias("file_name"), *RAW_CATALOG_COLUMNS, F.lit(sign).alias("n"))

    loaded = counted(raw, -1).join(known, "file_name", "left_semi")
    balance = counted(issued, 1).unionByName(loaded).groupBy("file_name", *RAW_CATALOG_COLUMNS).agg(F.sum("n").alias("n"))
    differing = balance.where("n != 0").select("file_name").distinct().withColumn("differs", F.lit(True))
    sizes = issued.groupBy(F.col("_source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("file_rows"))
    compared = known.join(sizes, "file_name", "left").join(differing, "file_name", "left")
    replaced = F.col("file_rows").isNotNull() & F.col("differs").isNotNull()
    report = materialize(compared.select(
        F.col("file_name").alias("source_file"), F.coalesce("file_rows", F.lit(0)).alias("file_rows"), "rows_before",
        F.when(replaced, F.col("file_rows")).otherwise(F.col("rows_before")).alias("rows_after"), replaced.alias("replaced")), "reload-report")
    names = report.where("replaced").select(F.col("source_file").alias("_source_file"))
    corrected = raw.join(names, "_source_file", "left_anti").unionByName(issued.join(names, "_source_file", "left_semi"))
    corrected.select(*RAW_COLUMNS).write.mode("overwrite").parquet(target)
    return report


def header_drift_report(landing: DataFrame, expected: list[str] = RAW_CATALOG_COLUMNS) -> DataFrame:
    """Per landing CSV: header size, expected columns missing (in list order),
    extra columns (in header order), whether the expected ones present are out
    of list order, and the number of data records."""
    heads = read_headers(csv_files(landing))
    allow = F.array(*[F.lit(c) for c in expected])
    present_in_header = F.filter("header", lambda h: F.array_contains(allow, h))
    present_in_list = F.filter(allow, lambda a: F.array_contains(F.col("header"), a))
    return heads.select(
        "file_name",
        F.size("header").cast("bigint").alias("header_columns"),
        F.filter(allow, lambda a: ~F.array_contains(F.col("header"), a)).alias("missing_columns"),
        F.filter("header", lambda h: ~F.array_contains(allow, h)).alias("extra_columns"),
        (present_in_header != present_in_list).alias("reordered"),
        "n_rows",
    )
