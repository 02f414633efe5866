"""Removal of passages that repeat across documents, in content-defined chunks of lines.

A passage is a run of lines with `passage_words` words or more in total. A rolling hash over
the hashes of a text's lines gives the shortest such run that starts at each line, and
the shortest that ends there, a value that does not depend on what stands before or after. Values that
occur again in any document mark repeated runs; where neighbouring runs repeat in the same
way, they form one chunk. A chunk's boundaries thus come from the content alone, wherever it
has been moved to, and a passage is found whole however its lines are cut.

The first place of a run, by document id and line, keeps it. Elsewhere the chunk is
compared with the first place byte by byte, and its lines are removed. Shorter repeats stay,
such as a line that many documents share or closing brackets in code.

Only hashes are shuffled to find the chunks. Texts are shuffled if they hold a chunk or its
first place, which a filter of fixed size tells; all others pass through.

Defined results: a NULL or empty text is unchanged; rows repeated with the same id
and text count as one place and all keep it; of rows with equal ids the smaller text
hash comes first; NULL ids come first; a run that overlaps its own first place stays; in
scripts without spaces two characters count as a word. Other columns pass through.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.expansion import expand_rows
from shelfscope.llm.key_filter import KeyFilter
from shelfscope.operators.materialize import Scratch

# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
_BASE = 0x9E3779B97F4A7C15  # of the rolling hash; odd, so that it has an inverse
_INVERSE = pow(_BASE, -1, 1 << 64)


def count_words(line: str) -> int:
    return len(line.split()) + (0 if line.isascii() else len(_UNSPACED.findall(line)) // 2)


def shortest_passages(lines: list[str], passage_words: int) -> list[tuple[int, int]]:
    """(start, end) of the shortest runs with `passage_words` words from and up to each line that has words."""
    words = np.array([count_words(line) for line in lines])
    total = np.concatenate([[0], np.cumsum(words)])
    at = np.flatnonzero(words)
    ends = np.searchsorted(total, total[at] + passage_words)
    starts = np.searchsorted(total, total[at + 1] - passage_words, side="right") - 1
    whole, reached = ends <= len(lines), starts >= 0
    return sorted({*zip(at[whole].tolist(), ends[whole].tolist()), *zip(starts[reached].tolist(), (at[reached] + 1).tolist())})


def rolling_hashes(lines: list[str], runs: list[tuple[int, int]]) -> np.ndarray:
    """A 64-bit hash of each run of lines, from one pass over the lines' hashes."""
    hashes = np.array([xxhash.xxh3_64_intdigest(line) for line in lines], dtype=np.uint64)
    powers = np.full(len(lines) + 1, _BASE, dtype=np.uint64)
    back = np.full(len(lines) + 1, _INVERSE, dtype=np.uint64)
    powers[0] = back[0] = 1
    powers, back = np.cumprod(powers), np.cumprod(back)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])])
    start, end = np.array(runs, dtype=np.int64).reshape(-1, 2).T
    # Divided by the start's power, so that equal runs have equal values anywhere.
    return ((total[end] - total[start]) * back[start] ^ (end - start).astype(np.uint64)).view(np.int64)


def _passages(passage_words: int):
    def find(text: str | None) -> Iterator[tuple]:
        if text:
            lines = text.split("\n")
            runs = shortest_passages(lines, passage_words)
            for (a, b), value in zip(runs, rolling_hashes(lines, runs).tolist()):
                yield a, b, value

    return find


def chunks_of_runs(runs: list) -> Iterator[tuple[int, int, int, int, int]]:
    """(start, end, first_key, first_text_key, first_start) of the chunks that a text's repeated
    runs form: runs that touch and lie equally far from their first places in the same text."""
    aligned = defaultdict(list)
    for r in runs:
        aligned[r["first_key"], r["first_text_key"], r["first_start"] - r["start"]].append((r["start"], r["end"]))
    for (key, text_key, shift), places in aligned.items():
        start, end = min(places)
        for a, b in sorted(places):
            if a > end:
                yield start, end, key, text_key, start + shift
                start = a
            end = max(end, b)
        yield start, end, key, text_key, start + shift


def kept_lines(text: str | None, chunks: np.ndarray | None) -> str | None:
    """`text` without the chunks that equal their first place; a chunk has its start and end and the first place's text."""
    if text is None or chunks is None or not len(chunks):
        return text
    lines = text.split("\n")
    drop = np.zeros(len(lines), dtype=bool)
    for c in chunks:
        if "\n".join(lines[c["start"]:c["end"]]) == c["piece"]:
            drop[c["start"]:c["end"]] = True
    return "\n".join(line for line, gone in zip(lines, drop) if not gone)


def repeated_chunks(scratch: Scratch, keyed: DataFrame, text: str, passage_words: int) -> DataFrame:
    """(key, text_key, start, end, first_key, first_text_key, first_start) of all chunks but the first of their kind."""
    places = expand_rows(keyed, ["id", "key", "text_key"], [text], "start int, end int, value bigint", lambda: _passages(passage_words))
    place = F.struct("id", "key", "start", "text_key")
    counted = places.groupBy("value").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = scratch.write(counted.where("first != last").select("value", "first"), "repeated-runs")
    same_text = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("key") == F.col("first.key"))
    # A run has as many lines as its first place.
    overlaps = same_text & (F.col("start") < F.col("first.start") + F.col("end") - F.col("start"))
    later = places.join(repeated, "value").where(~overlaps)
    run = F.struct("start", "end", F.col("first.key").alias("first_key"), F.col("first.text_key").alias("first_text_key"), F.col("first.start").alias("first_start"))
    per_text = later.groupBy("key", "text_key").agg(F.collect_set(run).alias("runs"))
    made = "start int, end int, first_key bigint, first_text_key bigint, first_start int"
    chunks = scratch.write(expand_rows(per_text, ["key", "text_key"], ["runs"], made, lambda: chunks_of_runs), "chunks")
    scratch.drop(repeated)
    return chunks


def _pieces(text: str, wanted: list) -> Iterator[tuple[int, int, str]]:
    lines = text.split("\n")
    for w in wanted:
        yield w["first_start"], w["n_lines"], "\n".join(lines[w["first_start"]:w["first_start"] + w["n_lines"]])


def remove_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                             passage_words: int = 50) -> DataFrame:
    """`docs` with the repeated passages cut out of `text`, and the column
    `removed_lines`, which replaces one of that name."""
    scratch = Scratch(docs.sparkSession)
    key, text_key = F.xxhash64(doc_id, text), F.crc32(F.coalesce(text, F.lit("")))
    keyed = docs.select(F.col(doc_id).alias("id"), key.alias("key"), text_key.alias("text_key"), F.col(text).alias("text"))
    written = repeated_chunks(scratch, keyed, "text", passage_words)
    chunks = written.withColumn("n_lines", F.col("end") - F.col("start"))

    # The text of each first place, once however many chunks repeat it.
    firsts = chunks.groupBy(F.col("first_key").alias("key"), F.col("first_text_key").alias("text_key")).agg(F.collect_set(F.struct("first_start", "n_lines")).alias("wanted"))
    firsts = scratch.write(firsts, "first-places")
    holders = keyed.where(KeyFilter.of(firsts, "key").column("key")).join(firsts, ["key", "text_key"])
    pieces = expand_rows(holders, ["key", "text_key"], ["text", "wanted"], "first_start int, n_lines int, piece string", lambda: _pieces)
    # Rows that repeat id and text have the same pieces.
    place = ["first_key", "first_text_key", "first_start", "n_lines"]
    pieces = scratch.write(pieces.toDF(*place, "piece").dropDuplicates(place), "first-pieces", "zstd")
    compared = chunks.join(pieces, place).groupBy("key", "text_key").agg(F.collect_list(F.struct("start", "end", "piece")).alias("chunks"))
    compared = scratch.write(compared.toDF("__key", "__text_key", "__chunks"), "chunks-to-compare", "zstd")
    scratch.drop(written, firsts, pieces)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([kept_lines(t, c) for t, c in zip(texts, found)], dtype=object)

    def n_lines(c: Column) -> Column:
        return F.when(F.length(c) > 0, F.length(c) - F.length(F.replace(c, F.lit("\n"), F.lit(""))) + 1).otherwise(0)

    columns = list(dict.fromkeys([*docs.columns, "removed_lines"]))
    marked = docs.withColumn("__key", key).withColumn("__text_key", text_key).withColumn("__may", KeyFilter.of(compared, "__key").column("__key"))
    untouched = marked.where(~F.col("__may")).withColumn("removed_lines", F.lit(0)).select(*columns)
    found = marked.where("__may").join(compared, ["__key", "__text_key"], "left")
    cleaned = found.withColumn("__cut", F.when(F.col("__chunks").isNotNull(), cut(text, "__chunks")).otherwise(F.col(text)))
    cleaned = cleaned.withColumn("removed_lines", F.coalesce(n_lines(F.col(text)) - n_lines(F.col("__cut")), F.lit(0)))
    return untouched.unionByName(cleaned.withColumn(text, F.col("__cut")).select(*columns))
