"""Cutting lineage with a written table.

`materialize` writes a DataFrame once as Parquet under the session's shared
scratch folder and returns a DataFrame reading it back. Unlike a reliable
`checkpoint()`, the written table has a known size, column pruning and filter
pushdown. A lost executor then only costs rereading files, not recomputing the
lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.session import scratch_path


def materialize(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Written tables of one job, so that those no longer read can be removed.

    Only folders that this object wrote are ever deleted.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[int, str] = {}
        self._kept: list[DataFrame] = []

    def write(self, df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
        path = scratch_path(self._spark, label)
        df.write.option("compression", compression).parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = path
        self._kept.append(table)  # an id stays unique while its object lives
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete the files of tables written here; nothing may read them later."""
        for table in tables:
            path = self._paths.pop(id(table), None)
            if path:
                target = self._spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(target, True)
