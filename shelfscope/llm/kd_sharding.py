"""Shards of near-equal bytes by k-d tree partitioning.

Rows with equal texts form one point, weighted by their bytes together. The tree
starts with all points; each node is cut in two along its widest metadata
dimension, at the weighted median, until a leaf holds about the target bytes. Leaves
are the shards: alike in metadata, near equal in bytes. A group of equal texts is
never cut, so a group larger than a shard's share fills a shard alone.

All nodes of a level are cut together. A median is found by counting bytes in 4096
ranges of the dimension and then again inside the range that holds it, until that
range is light or one point; only those counts reach the driver, so the work of a level is a few
aggregations whatever the skew. The tables of nodes, at most one row a shard, are
broadcast. Ties along a dimension are ordered by a hash of the
text.

Defined results: a NULL text weighs as an empty one and is grouped with it; NULL
metadata lie at the low end of their dimension; repeated rows are separate rows of
the same shard; an empty table gives an empty result. Shards may stay empty when
there are fewer distinct texts than shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.materialize import Scratch

_TIE_BITS = 31
_DIM_BITS = 32
_RANGES = 12  # a median search narrows by this many bits a round


def _unit(value: Column, low: float, high: float) -> Column:
    """A dimension's value as an integer of _DIM_BITS bits between its smallest and largest."""
    scale = (2**_DIM_BITS - 1) / (high - low) if high > low else 0.0
    return F.coalesce(F.floor((value - low) * scale), F.lit(0)).cast("bigint")


def weighted_cuts(points: DataFrame, shares: dict[int, float], tolerance: float) -> dict[int, int]:
    """Per node the smallest key of its upper part, where the keys below weigh
    `shares[node]` of the node as nearly as whole points allow.

    `points` has node, key (63 bits, unique per point but for hash ties) and weight.
    """
    weights = {r[0]: int(r[1]) for r in points.groupBy("node").agg(F.sum("weight")).collect()}
    spark = points.sparkSession
    # node -> (start of the range still searched, weight below it, weight wanted below the cut)
    open_nodes = {n: (0, 0, w * shares[n]) for n, w in weights.items()}
    cuts: dict[int, int] = {}
    bits = _DIM_BITS + _TIE_BITS
    while open_nodes:
        step = min(_RANGES, bits)
        bits -= step
        searched = spark.createDataFrame([(n, start) for n, (start, _, _) in open_nodes.items()], "node bigint, start bigint")
        inside = F.shiftright(F.col("key") - F.col("start"), bits)
        ranges = points.join(F.broadcast(searched), "node").where(F.col("key") >= F.col("start")).withColumn("range", inside)
        counted = ranges.where(F.col("range") < 2**step).groupBy("node", "range").agg(F.sum("weight").alias("w"), F.count(F.lit(1)).alias("n")).collect()
        by_node: dict[int, list] = {}
        for r in counted:
            by_node.setdefault(r["node"], []).append((r["range"], int(r["w"]), r["n"]))
        for node, (start, below, wanted) in list(open_nodes.items()):
            for place, weight, n_points in sorted(by_node[node]):
                if below + weight >= wanted:
                    break
                below += weight
            start += place << bits
            if bits == 0 or n_points == 1 or weight <= tolerance:
                # Cut before or after the range, whichever is nearer.
                cuts[node] = start if wanted - below < below + weight - wanted else start + (1 << bits)
                del open_nodes[node]
            else:
                open_nodes[node] = (start, below, wanted)
    return cuts


def assign_leaves(points: DataFrame, dimensions: list[str], leaves: int, tolerance: float = 0.002) -> DataFrame:
    """`points` (weight, tie and integer dimensions) with the column `shard`, 0 to leaves - 1.

    `tolerance` is the part of a shard's weight by which a cut may miss the median
    to save further rounds.
    """
    scratch = Scratch(points.sparkSession)
    spark = points.sparkSession
    current = scratch.write(points.withColumn("node", F.lit(0).cast("bigint")), "kd-points")
    slack = tolerance * int(current.agg(F.sum("weight")).first()[0] or 0) / leaves
    spans = {0: (0, leaves)}  # node, named by its first shard -> its shards
    while any(b - a > 1 for a, b in spans.values()):
        extents = [F.max(d) - F.min(d) for d in dimensions]
        widest = F.array_position(F.array(*extents), F.greatest(*extents, F.lit(0)))
        split = {n for n, (a, b) in spans.items() if b - a > 1}
        axes = {r[0]: max(1, int(r[1])) for r in current.groupBy("node").agg(widest).collect() if r[0] in split}
        if not axes:
            break
        table = spark.createDataFrame(list(axes.items()), "node bigint, axis int")
        value = F.element_at(F.array(*dimensions), F.col("axis"))
        key = F.shiftleft(value, _TIE_BITS).bitwiseOR(F.col("tie").bitwiseAND((1 << _TIE_BITS) - 1))
        keyed = scratch.write(current.join(F.broadcast(table), "node", "left").withColumn("key", key), "kd-keys")
        middle = {n: (spans[n][0] + spans[n][1]) // 2 for n in axes}
        shares = {n: (middle[n] - spans[n][0]) / (spans[n][1] - spans[n][0]) for n in axes}
        cuts = weighted_cuts(keyed.where("axis is not null").select("node", "key", "weight"), shares, slack)
        cut = spark.createDataFrame([(n, c, middle[n]) for n, c in cuts.items()], "node bigint, cut bigint, upper bigint")
        placed = keyed.join(F.broadcast(cut), "node", "left").withColumn("node", F.when(F.col("key") >= F.col("cut"), F.col("upper")).otherwise(F.col("node")))
        scratch.drop(current)
        current = scratch.write(placed.drop("axis", "key", "cut", "upper"), "kd-points")
        scratch.drop(keyed)
        for n, m in middle.items():
            spans[m] = (m, spans[n][1])
            spans[n] = (n, m)
    return current.withColumn("shard", F.col("node").cast("int")).drop("node")


def shard_documents(docs: DataFrame, shards: int, metadata: dict[str, Column], text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row: doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard and
    slot, the row's place in its shard counted from 0.

    `metadata` gives the dimensions of the tree as numeric columns; a group of equal
    texts lies at the smallest value of its rows.
    """
    scratch = Scratch(docs.sparkSession)
    content = F.coalesce(text, F.lit(""))
    dims = [f"dim{i}" for i in range(len(metadata))]
    rows = scratch.write(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(content) + 1).cast("bigint").alias("size"), F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("tie"), *[c.cast("double").alias(d) for c, d in zip(metadata.values(), dims)]), "sized")
    groups = scratch.write(rows.groupBy("tie").agg(F.sum("size").alias("weight"), *[F.min(d).alias(d) for d in dims]), "texts")
    ends = groups.agg(*[f(d) for d in dims for f in (F.min, F.max)]).first()
    units = [_unit(F.col(d), ends[2 * i] or 0.0, ends[2 * i + 1] or 0.0).alias(d) for i, d in enumerate(dims)]
    leaves = assign_leaves(groups.select("tie", "weight", *units), dims, shards).select("tie", "shard")
    # Sorted by shard, the rows of one written partition and shard have consecutive numbers.
    placed = rows.drop(*dims).join(leaves, "tie").drop("tie").sortWithinPartitions("shard")
    return number_within(scratch.write(placed.withColumn("__at", F.monotonically_increasing_id()), "placed"), "shard", "slot")


def number_within(placed: DataFrame, group: str, slot: str) -> DataFrame:
    """Number the rows of each group from 0, given their written position `__at`,
    without bringing a group together."""
    part = F.shiftright("__at", 33)
    runs = placed.groupBy(group, part.alias("__part")).agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = runs.withColumn("__offset", F.coalesce(before, F.lit(0)) - F.col("__first")).select(group, "__part", "__offset")
    numbered = placed.withColumn("__part", part).join(offsets, [group, "__part"])
    return numbered.withColumn(slot, F.col("__at") + F.col("__offset")).drop("__part", "__at", "__offset")
