"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into four segments. If two codes differ in at most 4r + 3 bits,
some segment of theirs differs in at most r. So the search looks up, radius by radius,
the codes that share a segment within r bits with a query, and compares those
whole. A query is done as soon as its kth neighbour so far is no further than the
radius provably covers; only the others go on.

The index has a row for each segment of each distinct code, with the k smallest ids
of that code, which are all that a result can need. A vector that a third of all rows
share is therefore one code.

Defined results: neighbours are ordered by distance, then id; a query finds itself if it
is in the index; rows with a NULL vector or id are neither found nor searched for;
rows that repeat an id with the same vector count once; with fewer than k rows
in the index all are returned.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.materialize import Scratch
from shelfscope.operators.ranking import first_per_group

BITS, SEGMENTS = 64, 4
_WIDTH = BITS // SEGMENTS


def binary_code(vector: Column | str, dimensions: int, seed: int = 0) -> Column:
    """64 bits that tell on which side of random planes a vector lies; near vectors
    differ in few. NULL for a vector that is NULL or of another length."""
    @F.pandas_udf("bigint")
    def code(vectors: pd.Series) -> pd.Series:
        planes = np.random.default_rng(seed).normal(size=(dimensions, BITS))
        usable = np.array([v is not None and len(v) == dimensions for v in vectors], dtype=bool)
        codes = np.zeros(len(vectors), dtype=np.int64)
        if usable.any():
            sides = np.nan_to_num(np.stack(vectors[usable].to_list()).astype(float)) @ planes > 0
            codes[usable] = np.packbits(sides, axis=1).view(">i8").ravel()
        return pd.Series(codes, dtype="Int64").where(usable)

    return code(vector)


def _segments(code: str) -> Column:
    """(segment number, value) rows of a code."""
    return F.explode(F.array(*[
        F.struct(F.lit(i).alias("segment"), F.shiftrightunsigned(code, i * _WIDTH).bitwiseAND(2**_WIDTH - 1).alias("value"))
        for i in range(SEGMENTS)]))


def _masks(radius: int) -> Column:
    """All segment-wide masks of `radius` bits; at most 12,870."""
    masks = ",".join(str(m) for m in range(2**_WIDTH) if m.bit_count() == radius)
    return F.split(F.lit(masks), ",").cast("array<bigint>")


def nearest_codes(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, neighbour_id, distance) for tables of (id, code)."""
    scratch = Scratch(index.sparkSession)
    named = index.where("id is not null and code is not null").select("id", "code").distinct()
    ids = first_per_group(named, ["code"], [F.col("id")], k).groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    codes = scratch.write(ids.select("code", "ids", F.col("ids")[0].alias("first_id"), F.size("ids").alias("n")), "codes")
    table = scratch.write(codes.select("code", "first_id", "n", _segments("code").alias("s")).select("code", "first_id", "n", "s.*"), "segments")
    query = ["query_id", "query"]
    waiting = queries.where("id is not null and code is not null").select(F.col("id").alias("query_id"), F.col("code").alias("query")).distinct()
    waiting = scratch.write(waiting.withColumn("bound", F.lit(BITS)), "queries")
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
    found, results = None, []
    for radius in range(_WIDTH + 1):
        segments = waiting.select(*query, "bound", _segments("query").alias("s")).select(*query, "bound", "s.*")
        probes = segments.withColumn("mask", F.explode(_masks(radius))).withColumn("value", F.col("value").bitwiseXOR(F.col("mask")))
        # A code further than the kth found so far is dropped where it is met.
        meets = (F.col("p.segment") == F.col("t.segment")) & (F.col("p.value") == F.col("t.value")) & (distance <= F.col("bound"))
        # Spark takes the probes for as small as the queries they come from, and would broadcast them.
        hits = probes.alias("p").hint("merge").join(table.alias("t"), meets).select(*query, "code", "first_id", "n", distance.alias("distance"))
        so_far = (hits if found is None else hits.unionByName(found.join(waiting, query, "left_semi"))).distinct()
        # Each code has an id, so no id beyond the first k codes, ordered by their smallest ids, can be in a result.
        found = scratch.write(first_per_group(so_far, query, [F.col("distance"), F.col("first_id")], k), "nearest")
        covered = SEGMENTS * (radius + 1) - 1
        sure = F.sum(F.when(F.col("distance") <= covered, F.col("n")).otherwise(0)) >= k
        complete = scratch.write(found.groupBy(*query).agg(sure.alias("sure")).where("sure").drop("sure"), "complete")
        last = radius == _WIDTH
        results.append(found if last else found.join(complete, query, "left_semi"))
        bounds = found.groupBy(*query).agg(F.when(F.count(F.lit(1)) == k, F.max("distance")).otherwise(BITS).alias("bound"))
        open_queries = waiting.drop("bound").join(complete, query, "left_anti").join(bounds, query, "left")
        waiting = scratch.write(open_queries.withColumn("bound", F.coalesce("bound", F.lit(BITS))), "queries")
        if last or waiting.isEmpty():
            break
    nearest = reduce(DataFrame.unionByName, results).join(codes.select("code", "ids"), "code")
    neighbours = nearest.select(*query, "distance", F.explode("ids").alias("neighbour_id"))
    ranked = first_per_group(neighbours, query, [F.col("distance"), F.col("neighbour_id")], k, "rank")
    return ranked.select("query_id", "rank", "neighbour_id", "distance")
