import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfscope.llm.kd_sharding import shard_documents


def sharded(docs, n=16):
    return shard_documents(docs, n, {"length": F.log2(F.octet_length("text") + 1), "source": F.crc32("source")}).collect()


def test_shards_are_near_equal_and_keep_equal_texts_together(spark):
    rng = random.Random(4)
    rows = [(i, "é" * rng.randint(0, 400), f"s{rng.randint(0, 3)}") for i in range(6000)]
    rows += [(i, "a line that many rows share", "s0") for i in range(300)] + [(None, None, None), (5, rows[5][1], "s1")]
    found = sharded(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert Counter((r.doc_id, r.text_crc32, r.size) for r in found) == Counter(
        (i, zlib.crc32((t or "").encode()), len((t or "").encode()) + 1) for i, t, _ in rows)
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[r.text_crc32, r.size].add(r.shard)
    # A group of equal texts is never cut, so shards differ by about the heaviest group at most.
    heaviest = 300 * len("a line that many rows share!")
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) < 1.5 * heaviest
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_few_rows(spark):
    docs = spark.createDataFrame([(1, "x", "s"), (1, "x", "s"), (2, None, None)], "doc_id bigint, text string, source string")
    assert len(sharded(docs)) == 3 and sharded(docs.limit(0)) == []
    assert {r.slot for r in sharded(docs, 1)} == {0, 1, 2}
