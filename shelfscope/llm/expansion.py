"""Rows made from rows by a Python function, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def expand_rows(df: DataFrame, keep: list[str], read: list[str], made: str,
                start: Callable[[], Callable[..., Iterable[tuple]]]) -> DataFrame:
    """For each row any number of rows: the columns `keep` as they are, then `made`.

    `start` is called once per task and returns the function that gets the values of
    the columns `read` and yields tuples for the columns `made`.
    """
    schema = StructType([df.schema[c] for c in keep] + StructType.fromDDL(made).fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        for batch in batches:
            origin, rows = [], []
            for i, values in enumerate(zip(*(batch.column(c).to_pylist() for c in read))):
                for row in make(*values):
                    origin.append(i)
                    rows.append(row)
            taken = pa.array(origin, pa.int64())
            columns = zip(*rows) if rows else [()] * (len(arrow) - len(keep))
            made_columns = [pa.array(c, f.type) for c, f in zip(columns, list(arrow)[len(keep):])]
            yield pa.RecordBatch.from_arrays([batch.column(c).take(taken).cast(arrow.field(c).type) for c in keep] + made_columns, schema=arrow)

    return df.select(*dict.fromkeys([*keep, *read])).mapInArrow(run, schema)
