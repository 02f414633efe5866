"""The extract job: land the first CSV member of each new catalog archive.

Archives are rows of (path, length, modified, content), the shape `binaryFile`
gives for an archive folder read recursively. Choosing the new archives is
plain Spark (suffix filter, anti-join with the landed names, smallest path per
target name) over paths only; the chosen archives' bytes are then opened on the
executors. A ZIP cannot be split, so an archive is the unit of work. Each
member is written under a temporary name and renamed into place, so a retried
task never leaves a partial file under a landing name, and an existing landing
file is never overwritten. Because writing files is a side effect, the
manifest of written files is materialized once and read back.
"""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.materialize import Scratch
from shelfscope.operators.ranking import first_per_group

ARCHIVE_SUFFIX = ".zip"
MEMBER_SUFFIX = ".csv"


def list_archive_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file under `root`, at any depth, as (path, length, modified, content)."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return df.select("path", "length", F.col("modificationTime").alias("modified"), "content")


def discover_archives(entries: DataFrame) -> DataFrame:
    """Entries whose path ends in '.zip' (case-sensitive), with the landing name:
    the base name with every '.zip' replaced by '.csv'."""
    base = F.element_at(F.split("path", "/"), -1)
    return (
        entries.select("path")
        .where(F.col("path").endswith(ARCHIVE_SUFFIX))
        .select("path", F.replace(base, F.lit(ARCHIVE_SUFFIX), F.lit(MEMBER_SUFFIX)).alias("csv_name"))
    )


def pending_archives(archives: DataFrame, landed_names: DataFrame) -> DataFrame:
    """Archives whose landing name is not landed yet; among archives sharing a
    name only the smallest path. `landed_names` has a `file_name` column."""
    landed = landed_names.select(F.col("file_name").alias("csv_name")).distinct()
    fresh = archives.join(landed, "csv_name", "left_anti")
    return first_per_group(fresh, ["csv_name"], [F.col("path").asc()]).select("path", "csv_name")


def filesystem_for(path: str):
    """A pyarrow file system and in-system path for a Hadoop-style path or URI
    ('file:/x', 'file:///x', 'hdfs://...', 's3://...', or a plain local path)."""
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def _extract_batches(batches: Iterator[pa.RecordBatch], landing_dir: str) -> Iterator[pa.RecordBatch]:
    from pyarrow import fs as pafs

    filesystem, base = filesystem_for(landing_dir)
    filesystem.create_dir(base, recursive=True)
    for batch in batches:
        out = {"archive": [], "member": [], "csv_name": [], "bytes": []}
        paths = batch.column("path").to_pylist()
        names = batch.column("csv_name").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, csv_name, content in zip(paths, names, contents):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                member = next((i for i in zf.infolist() if i.filename.endswith(MEMBER_SUFFIX)), None)
                if member is None:
                    continue
                target = f"{base.rstrip('/')}/{csv_name}"
                if filesystem.get_file_info(target).type == pafs.FileType.NotFound:
                    tmp = f"{base.rstrip('/')}/_tmp-{uuid.uuid4().hex}-{csv_name}"
                    with filesystem.open_output_stream(tmp) as sink, zf.open(member) as src:
                        while chunk := src.read(1 << 20):
                            sink.write(chunk)
                    filesystem.move(tmp, target)
            out["archive"].append(path)
            out["member"].append(member.filename)
            out["csv_name"].append(csv_name)
            out["bytes"].append(member.file_size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(out["archive"], pa.string()), pa.array(out["member"], pa.string()),
             pa.array(out["csv_name"], pa.string()), pa.array(out["bytes"], pa.int64())],
            names=["archive", "member", "csv_name", "bytes"],
        )


def extract_archives(entries: DataFrame, chosen: DataFrame, landing_dir: str, manifest_path: str) -> DataFrame:
    """Write the first CSV member of each chosen archive to `landing_dir` as its
    landing name and return the manifest (archive, member, csv_name, bytes).

    The chosen paths are written first: Spark then knows how few they are and sends
    them to the archives instead of shuffling archive bytes.
    """
    spark = entries.sparkSession
    scratch = Scratch(spark)
    paths = scratch.write(chosen, "chosen-archives")
    work = entries.select("path", "content").join(paths, "path")
    written = work.select("path", "csv_name", "content").mapInArrow(
        lambda it: _extract_batches(it, landing_dir), "archive string, member string, csv_name string, bytes bigint"
    )
    written.write.mode("overwrite").parquet(manifest_path)
    scratch.drop(paths)
    return spark.read.parquet(manifest_path)


def extract_new_archives(entries: DataFrame, landed_names: DataFrame, landing_dir: str, manifest_path: str) -> DataFrame:
    """The extract job: discover archives, skip landed ones, land the rest."""
    chosen = pending_archives(discover_archives(entries), landed_names)
    return extract_archives(entries, chosen, landing_dir, manifest_path)
