"""Readers for the raw snapshot table and the folder tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfscope.schemas import RAW_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at `path`, or None if nothing is there. Any other fault is an error."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Scan a raw snapshot table (all 14 columns as text) from a Parquet path."""
    return spark.read.parquet(path).select(*RAW_COLUMNS)


def raw_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table `snapshot_rows` of a table folder."""
    return read_table(spark, folder, "snapshot_rows").select(*RAW_COLUMNS)


def _in_file_system(spark: SparkSession, path: str):
    """A path and the file system that holds it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def make_folder(spark: SparkSession, path: str) -> None:
    place, files = _in_file_system(spark, path)
    files.mkdirs(place)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to the end."""
    place, files = _in_file_system(spark, f"{path}/_SUCCESS")
    return files.exists(place)
