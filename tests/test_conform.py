"""Files that are already in the raw table are not loaded again."""

from shelfscope.sources.conform import skip_loaded_files


def test_skip_loaded_files(spark):
    files = spark.createDataFrame([("a.csv",), ("b.csv",)], "file_name string")
    raw = spark.createDataFrame([("a.csv",), ("a.csv",)], "_source_file string")
    assert [r[0] for r in skip_loaded_files(files, raw).collect()] == ["b.csv"]
