"""Stretches of a text that keep repeating themselves, such as looping model output.

A run is a stretch of words with a smallest period q that is long enough and that no
neighbouring word extends. It is a diagonal of the table that compares the text with
itself: the words from the run's second period on equal those q words earlier. Going
over the text word by word, the earlier occurrence of each word keeps the diagonal of its
lag alive and adds one to its match length; where a diagonal ends long enough, its run is
given out.

The table is sparse, but a frequent word alone would touch a diagonal for each of its
earlier occurrences. So words are looked up with the words that follow them: in a
run of four periods, a stretch of at least q - 1 words last occurred exactly q words
earlier. Stretches have 2, 4, 8, ... words, each length looks after the lags it suits, and
only words whose shorter stretches repeat go on to the next. Time grows as
n log n at worst, and for ordinary text hardly beyond the first two lengths.

Defined results: words are runs of anything but ASCII white space; a NULL or empty text
has no words, no runs and an empty collapsed text; repeated rows give repeated results; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FOUND = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def periodic_runs(words: np.ndarray, min_words: int = 6, min_periods: int = 4) -> np.ndarray:
    """(start, length, period) of all runs, by start and period. Equal words are equal
    integers; `min_periods` is 4 or more."""
    found = [np.empty((0, 3), dtype=np.int64)]
    at, names, span = np.arange(len(words)), np.asarray(words, dtype=np.int64), 1
    named = np.full(len(words) + 1, -1)
    while len(at):
        order = np.argsort(names, kind="stable")
        again = np.flatnonzero(names[order[1:]] == names[order[:-1]]) + 1
        lag = np.zeros(len(at), dtype=np.int64)
        lag[order[again]] = at[order[again]] - at[order[again - 1]]
        # Each lag is looked after by the longest stretch that three of its periods hold.
        alive = np.flatnonzero((3 * lag >= span) & (3 * lag < 2 * span))
        if len(alive):
            place, q = at[alive], lag[alive]
            starts = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 1) | (np.diff(q) != 0)]))
            ends = np.concatenate([starts[1:], [len(place)]]) - 1
            q, matched = q[starts], place[ends] - place[starts] + span
            runs = np.column_stack([place[starts] - q, matched + q, q])
            found.append(runs[runs[:, 1] >= np.maximum(min_words, min_periods * q)])
        repeats = np.zeros(len(at), dtype=bool)
        repeats[order[again]] = repeats[order[again - 1]] = True
        rank = np.empty(len(at), dtype=np.int64)
        new = np.ones(len(at), dtype=np.int64)
        new[again] = 0
        rank[order] = np.cumsum(new)
        at, rank = at[repeats], rank[repeats]
        named[at] = rank
        second = named[np.minimum(at + span, len(words))]
        both = second >= 0
        named[at] = -1
        at, names = at[both], rank[both] * (len(words) + 1) + second[both]
        span *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _scan(texts: list[str | None], min_words: int, min_periods: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Per text its number of words, its runs and its collapsed text. The runs of all texts
    stand in one table, with the number of runs before each text."""
    split = [(t or "").encode().split() for t in texts]
    sizes = np.array([len(s) for s in split], dtype=np.int64)
    words = [w for s in split for w in s]
    codes = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    text_of = np.repeat(np.arange(len(split)), sizes)
    # Words of different texts count as different, so that no run crosses a border.
    runs = periodic_runs(text_of * (len(words) + 1) + codes, min_words, min_periods)
    begin = np.cumsum(sizes) - sizes
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(change)[:-1] > 0
    owner = text_of[runs[:, 0]]
    collapsed = []
    with_runs = set(owner.tolist())
    for i, own in enumerate(split):
        if i in with_runs:
            gone = dropped[begin[i]:begin[i] + sizes[i]].tolist()
            own = [w for w, g in zip(own, gone) if not g]
        collapsed.append(b" ".join(own))
    runs[:, 0] -= begin[owner]
    before = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(split)))])
    return sizes, before, runs, collapsed


def find_runs(docs: DataFrame, keep: list[str], text: str = "text", min_words: int = 6, min_periods: int = 4) -> DataFrame:
    """Per row: the columns `keep`, n_words, `runs` of at least `min_words` words and
    `min_periods` periods, and `collapsed`, the words joined by one space without those
    that only repeat a run's first period."""
    schema = StructType([docs.schema[c] for c in keep] + StructType.fromDDL(FOUND).fields)
    arrow = to_arrow_schema(schema)
    entry = arrow.field("runs").type

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, before, runs, collapsed = _scan(batch.column(text).to_pylist(), min_words, min_periods)
            members = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(entry.value_type))
            made = [pa.array(sizes), pa.ListArray.from_arrays(pa.array(before, pa.int32()), members).cast(entry), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(c).cast(arrow.field(c).type) for c in keep] + made, schema=arrow)

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(scan, schema)
