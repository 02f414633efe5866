"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint is the bitwise majority of the XXH64 hashes of a text's word
shingles. Fingerprints that differ in at most `max_bits` bits are linked, and
documents joined by links form a group.

The links come from walking a binary trie of the distinct fingerprints against
itself: a pair of nodes is followed down only while the bits in which their
prefixes differ stay within the budget. The upper levels are walked by Spark
joins over (node, node) rows, eight bits a step, until both subtrees of a pair
are small; each such pair is then one task row, walked bit by bit in numpy. A
pair of subtrees returns a spanning forest of its links, never all pairs, so a
large cluster of similar fingerprints stays small. Equal fingerprints are one
trie leaf however many documents share them.

Defined results: a text without words (NULL or empty) has fingerprint zero and is
linked like any other; rows with a NULL id take part, and a group's id is the
smallest non-NULL one; an empty table gives an empty result. Other columns of
the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.components import components_of_links
from shelfscope.operators.materialize import Scratch

SEED = 42
_BYTE_BITS = np.array([[v >> b & 1 for b in range(8)] for v in range(256)], dtype=np.int64)
_STEP = 8  # bits per trie level walked by Spark
_BLOCK = 1 << 17  # pairs of fingerprints compared at once below a trie node


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit majority fingerprint of a text's word shingles, as a signed integer.

    Words are runs of anything but ASCII white space, A-Z in lower case.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(line, SEED)]
    else:
        hashes = [digest(line[s:e - 1], SEED) for s, e in zip(starts, ends[shingle - 1:])]
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    counts = np.bincount((octets + np.arange(0, 2048, 256)).ravel(), minlength=2048).reshape(8, 256)
    ones = (counts @ _BYTE_BITS).ravel()  # bit 0 of the lowest byte first
    packed = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprint_column(text: Column | str, shingle: int) -> Column:
    @F.pandas_udf("bigint")
    def majority(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return majority(text)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per value that connects the same values as the links (a, b)."""
    values, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = index[:len(a)], index[len(a):]
    label = np.arange(len(values))
    while True:
        lower = label.copy()
        np.minimum.at(lower, i, label[j])
        np.minimum.at(lower, j, label[i])
        lower = lower[lower]
        if np.array_equal(lower, label):
            moved = label != np.arange(len(values))
            return values[moved], values[label[moved]]
        label = lower


def subtree_links(a: np.ndarray, b: np.ndarray, bit: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between two sorted arrays of fingerprints, the fingerprints below two
    trie nodes. `bit` is the next bit to branch on and `budget` what is left of the
    allowed difference."""
    if not len(a) or not len(b):
        return
    if len(a) * len(b) <= _BLOCK or bit < 0:
        i, j = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= budget + _prefix_difference(a[0], b[0], bit))
        if len(i):
            yield spanning_links(a[i], b[j])
        return
    halves = []
    for part in (a, b):
        middle = np.searchsorted(part & np.uint64((1 << (bit + 1)) - 1), np.uint64(1 << bit))
        halves.append((part[:middle], part[middle:]))
    (a0, a1), (b0, b1) = halves
    yield from subtree_links(a0, b0, bit - 1, budget)
    yield from subtree_links(a1, b1, bit - 1, budget)
    if budget:
        yield from subtree_links(a0, b1, bit - 1, budget - 1)
        yield from subtree_links(a1, b0, bit - 1, budget - 1)


def _prefix_difference(a: np.uint64, b: np.uint64, bit: int) -> int:
    """Bits above `bit` in which two fingerprints differ."""
    return (int(a ^ b) >> (bit + 1)).bit_count()


def _walk_pairs(max_bits: int):
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(np.empty(0, "u8"), np.empty(0, "u8"))]
            for depth, left, right in zip(batch["depth"], batch["left"], batch["right"]):
                a, b = (np.sort(np.asarray(x, dtype="i8").view("u8")) for x in (left, right))
                spent = _prefix_difference(a[0], b[0], 63 - depth)
                found += subtree_links(a, b, 63 - depth, max_bits - spent)
            a, b = spanning_links(*map(np.concatenate, zip(*found)))
            yield pd.DataFrame({"a": a.view("i8"), "b": b.view("i8")})

    return walk


def linked_fingerprints(codes: DataFrame, max_bits: int, subtree: int = 4096) -> DataFrame:
    """Links (a, b) that connect all distinct values of the column `code` lying within
    `max_bits` differing bits. `subtree` is how many values a trie node may hold
    to be walked within one task row."""
    scratch = Scratch(codes.sparkSession)
    found = None
    frontier = codes.sparkSession.createDataFrame([(0, 0)], "a bigint, b bigint")
    for depth in range(_STEP, 65, _STEP):
        node = F.shiftrightunsigned("code", 64 - depth)
        nodes = scratch.write(codes.groupBy(node.alias("node")).agg(F.count(F.lit(1)).alias("n")), "trie-nodes")
        parent = F.shiftrightunsigned("node", _STEP) if depth > _STEP else F.lit(0).cast("bigint")
        lefts = nodes.select(parent.alias("a"), F.col("node").alias("left"), F.col("n").alias("left_n"))
        rights = nodes.select(parent.alias("b"), F.col("node").alias("right"), F.col("n").alias("right_n"))
        # Compared unsigned: only at the full depth can a prefix be negative, and either order serves there.
        within = (F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= max_bits) & (F.col("left") <= F.col("right"))
        pairs = scratch.write(frontier.join(lefts, "a").join(rights, "b").where(within).drop("a", "b"), "trie-pairs")
        small = (F.col("left_n") <= subtree) & (F.col("right_n") <= subtree)
        held = codes.select("code", node.alias("node")).join(nodes.where(F.col("n") <= subtree).select("node"), "node")
        blocks = scratch.write(held.groupBy("node").agg(F.collect_list("code").alias("codes")), "trie-blocks")
        ready = (
            pairs.where(small)
            .join(blocks.select(F.col("node").alias("left"), F.col("codes").alias("left_codes")), "left")
            .join(blocks.select(F.col("node").alias("right"), F.col("codes").alias("right_codes")), "right")
            .select(F.lit(depth).alias("depth"), F.col("left_codes").alias("left"), F.col("right_codes").alias("right"))
        )
        links = scratch.write(ready.mapInPandas(_walk_pairs(max_bits), "a bigint, b bigint"), "trie-links")
        found = links if found is None else found.unionByName(links)
        frontier = pairs.where(~small).select(F.col("left").alias("a"), F.col("right").alias("b"))
        if frontier.isEmpty():
            break
    return found


def near_duplicate_groups(docs: DataFrame, keys: list[str], text: str = "text", doc_id: str = "doc_id",
                          shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Per row: the columns `keys`, `code` (the fingerprint) and `component_id`, the
    smallest `doc_id` among all documents reachable over links."""
    scratch = Scratch(docs.sparkSession)
    columns = list(dict.fromkeys([*keys, doc_id]))
    prints = scratch.write(docs.select(*columns, fingerprint_column(text, shingle).alias("code")), "fingerprints")
    codes = scratch.write(prints.groupBy("code").agg(F.min(doc_id).alias("first_id")), "codes")
    groups = components_of_links(linked_fingerprints(codes.select("code"), max_bits))
    rooted = codes.join(groups.withColumnRenamed("item", "code"), "code", "left").withColumn("root", F.coalesce("component", "code"))
    rooted = scratch.write(rooted.select("code", "root", "first_id"), "rooted")
    smallest = scratch.write(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "group-ids")
    named = scratch.write(rooted.join(smallest, "root").select("code", "component_id", "root"), "named")
    return prints.join(named, "code").select(*keys, "code", "component_id", "root")


def keep_one_per_group(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                       shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near duplicates: of each group exactly one row stays,
    the one with the smallest id. Rows are told apart by id and text; of rows that
    repeat both, one stays."""
    scratch = Scratch(docs.sparkSession)
    keys = ["__key", "__crc"]
    keyed = docs.withColumns({"__key": F.xxhash64(doc_id, text), "__crc": F.crc32(F.coalesce(text, F.lit("")))})
    groups = near_duplicate_groups(keyed, [doc_id, *keys], text, doc_id, shingle, max_bits)
    rows = groups.groupBy("root", F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), *keys).agg(F.count(F.lit(1)).alias("n"))
    first = rows.groupBy("root").agg(F.min(F.struct("no_id", "id", *keys, "n")).alias("first"))
    kept = scratch.write(first.select("first.*"), "kept-rows")
    single = keyed.join(kept.where("n = 1").select(*keys), keys, "left_semi")
    repeated = keyed.join(kept.where("n > 1").select(*keys), keys, "left_semi").dropDuplicates(keys)
    return single.unionByName(repeated).drop(*keys)
