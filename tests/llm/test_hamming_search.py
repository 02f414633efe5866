import random

from shelfscope.llm.hamming_search import binary_code, nearest_codes
from shelfscope.llm.jobs import nearest_embeddings


def plain_search(index, queries, k):
    found = []
    for q, code in set(queries):
        ranked = sorted({((c ^ code).bit_count() if (c ^ code) >= 0 else ((c ^ code) % 2**64).bit_count(), i) for i, c in index})[:k]
        found += [(q, r + 1, i, d) for r, (d, i) in enumerate(ranked)]
    return sorted(found)


def test_search_equals_a_full_comparison(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(30)]
    rows = []
    for i in range(1500):
        code = rng.choice(centres)
        for _ in range(rng.randint(0, 9)):
            code ^= 1 << rng.randrange(63)
        rows.append((i, code))
    rows += [(2000 + i, centres[0]) for i in range(300)] + [rows[7], rows[7]]
    index = spark.createDataFrame([*rows, (None, 5), (9999, None)], "id bigint, code bigint")
    queries = [r for r in rows if r[0] % 100 == 0]
    found = nearest_codes(index, spark.createDataFrame([*queries, queries[0], (None, 3)], "id bigint, code bigint"), 10)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, queries, 10)


def test_one_longer_vector_leaves_the_others_their_codes(spark, scratch):
    rows = [(i, [float(i % 7), 1.0, -1.0]) for i in range(200)] + [(200, [1.0] * 9), (201, None)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert {r.query_id for r in nearest_embeddings(spark, scratch, 3).collect()} == {0, 100}


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [1.0]), (5, [-1.0, 0.5]), (6, [])]
    coded = spark.createDataFrame(rows, "id bigint, v array<float>").withColumn("code", binary_code("v", 2)).select("id", "code")
    found = {(r.query_id, r.rank): r.neighbour_id for r in nearest_codes(coded, coded, 2).collect()}
    assert found[1, 1] == 1 and found[1, 2] == 2 and found[2, 1] == 1 and found[5, 1] == 5 and len(found) == 6
    assert nearest_codes(coded.limit(0), coded, 2).count() == 0 and nearest_codes(coded, coded.limit(0), 2).count() == 0
