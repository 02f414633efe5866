"""Parsing catalog CSV files held as rows of (file_name, content).

Each landing file has its own header: columns come in any order, some are
missing and others are extra, fields use standard quoting and may span lines.
Spark's CSV reader matches columns by position across files and cannot split a
quoted multi-line record, so files are parsed one per record on the executors
with Python's `csv` module inside `mapInArrow`: the file is the unit of
parallelism (as with any unsplittable CSV), rows stream back to the JVM in
Arrow batches, and only the allow-listed columns, matched by exact header name,
leave the Python worker. Everything after parsing is ordinary Spark SQL.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.schemas import RAW_CATALOG_COLUMNS

# Whole-cell texts read as missing values (matched exactly, case-sensitive): the empty
# string and #N/A, #N/A N/A, #NA, -1.#IND, -1.#QNAN, -NaN, -nan, 1.#IND, 1.#QNAN, <NA>,
# N/A, NA, NULL, NaN, None, n/a, nan, null.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_BATCH_ROWS = 10_000
_BOM = "\ufeff"


def _records(text: str | None):
    """CSV records of a file's text (byte-order mark dropped, blank lines skipped)."""
    if not text:
        return
    if text.startswith(_BOM):
        text = text[1:]
    csv.field_size_limit(2**31 - 1)  # a description may be of any length
    for rec in csv.reader(io.StringIO(text, newline="")):
        if rec:
            yield rec


def _catalog_rows(batches: Iterator[pa.RecordBatch], columns: list[str], null_tokens: frozenset) -> Iterator[pa.RecordBatch]:
    out_names = ["file_name", *columns]
    out_cols: list[list] = [[] for _ in out_names]

    def flush():
        batch = pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in out_cols], names=out_names)
        for c in out_cols:
            c.clear()
        return batch

    for batch in batches:
        names = batch.column("file_name").to_pylist()
        texts = batch.column("content").to_pylist()
        for name, text in zip(names, texts):
            header = None
            index: list[int | None] = []
            for rec in _records(text):
                if header is None:
                    header = rec
                    first = {}
                    for i, h in enumerate(header):
                        first.setdefault(h, i)
                    index = [first.get(c) for c in columns]
                    continue
                out_cols[0].append(name)
                for j, i in enumerate(index):
                    v = rec[i] if i is not None and i < len(rec) else None
                    out_cols[j + 1].append(None if v is None or v in null_tokens else v)
                if len(out_cols[0]) >= _BATCH_ROWS:
                    yield flush()
    if out_cols[0]:
        yield flush()


def parse_catalog_files(files: DataFrame, columns: list[str] = RAW_CATALOG_COLUMNS,
                        null_tokens=NULL_TOKENS) -> DataFrame:
    """One row per CSV data record: `file_name` and `columns` as text, matched by
    exact header name; absent columns are NULL, extra ones dropped, whole-cell
    null tokens become NULL. Empty and header-only files give no rows."""
    tokens = frozenset(null_tokens)
    cols = list(columns)
    schema = ", ".join(["file_name string", *[f"`{c}` string" for c in cols]])
    src = files.select(F.col("file_name").cast("string"), F.col("content").cast("string"))
    return src.mapInArrow(lambda it: _catalog_rows(it, cols, tokens), schema)


def _header_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column("file_name").to_pylist()
        texts = batch.column("content").to_pylist()
        headers, counts = [], []
        for text in texts:
            header, n = None, 0
            for rec in _records(text):
                if header is None:
                    header = rec
                else:
                    n += 1
            headers.append(header or [])
            counts.append(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(headers, pa.list_(pa.string())), pa.array(counts, pa.int64())],
            names=["file_name", "header", "n_rows"],
        )


def read_headers(files: DataFrame) -> DataFrame:
    """Per file: its header names (first CSV record) and the number of data records."""
    src = files.select(F.col("file_name").cast("string"), F.col("content").cast("string"))
    return src.mapInArrow(_header_rows, "file_name string, header array<string>, n_rows bigint")
