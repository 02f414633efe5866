"""Which files the load still has to read, and the append to the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.schemas import RAW_COLUMNS


def skip_loaded_files(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Files (with `file_name`) that no raw row names as its `_source_file`."""
    done = raw.select(F.col("_source_file").alias("file_name")).distinct()
    return files.join(done, "file_name", "left_anti")


def append_raw(rows: DataFrame, raw_path: str) -> None:
    """Append raw rows (14 text columns) to the raw table, creating it on first use."""
    rows.select(*RAW_COLUMNS).write.mode("append").parquet(raw_path)
