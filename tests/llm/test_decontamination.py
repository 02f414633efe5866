import random

import numpy as np

from shelfscope.llm.decontamination import GAP, MATCH, MISMATCH, align, find_leaks


def plain_alignment(a, b):
    grid = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            grid[i + 1][j + 1] = max(0, grid[i][j] + (MATCH if x == y else MISMATCH), grid[i][j + 1] + GAP, grid[i + 1][j] + GAP)
    return max(map(max, grid))


def test_alignment_equals_the_plain_table():
    rng = random.Random(3)
    for _ in range(200):
        a, b = (np.array(rng.choices(range(1, 5), k=rng.randint(1, 12))) for _ in range(2))
        assert align(a, b)[0] == plain_alignment(a, b)


def test_copies_and_edited_copies_are_found(spark):
    rng = random.Random(9)
    common = ["the", "of", "and", "to", "in"]

    def words(n):
        return [rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices("klmnoprst", k=3)) for _ in range(n)]

    items = [words(rng.randint(15, 50)) for _ in range(20)]
    rows, leaks = [], set()
    for i in range(300):
        text = words(rng.randint(0, 300))
        if i % 10 == 0:
            copy = list(items[i // 10 % 20])
            for _ in range(len(copy) // 8 if i % 20 else 0):  # edits
                copy[rng.randrange(len(copy))] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = copy
            leaks.add((i, i // 10 % 20))
        rows.append((i, " ".join(text).capitalize(), 1.5))
    # A passage that very many rows hold is found in all of them.
    rows += [(1000 + i, " ".join(items[3]), 1.5) for i in range(400)]
    leaks |= {(1000 + i, 3) for i in range(400)}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score double")
    benchmark = spark.createDataFrame([(i, ", ".join(t)) for i, t in enumerate(items)], "item_id bigint, text string")
    for block_chars in (16_000_000, 1000):
        assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark, ["doc_id"], block_chars=block_chars).collect()} == leaks


def test_copies_with_many_edits_are_found(spark):
    rng = random.Random(4)
    items = [["".join(rng.choices("klmnoprst", k=4)) for _ in range(rng.randint(20, 50))] for _ in range(30)]
    edits = {
        "fourth replaced": lambda i, w: ["changed"] if i % 4 == 3 else [w], "third replaced": lambda i, w: ["changed"] if i % 3 == 2 else [w],
        "fourth dropped": lambda i, w: [] if i % 4 == 3 else [w], "added after each second": lambda i, w: [w, "more"] if i % 2 else [w],
    }
    rows = [(n, f"before it {' '.join(x for i, w in enumerate(item) for x in edit(i, w))} after it") for edit in edits.values() for n, item in enumerate(items)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = find_leaks(docs, spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(items)], "item_id bigint, text string"), ["doc_id"]).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted((n, n) for n, _ in rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "say hello world today"), (1, None), (2, ""), (3, "hello world"), (3, "hello world"), (4, "hello there, the world")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "Hello, world"), (2, None), (None, "")], "item_id bigint, text string")
    assert sorted((str(r.doc_id), r.item_id, r.score) for r in find_leaks(docs, benchmark, ["doc_id"]).collect()) == [("3", 1, 1.0), ("3", 1, 1.0), ("None", 1, 1.0)]
    assert find_leaks(docs, benchmark.limit(0), ["doc_id"]).count() == 0 and find_leaks(docs.limit(0), benchmark, ["doc_id"]).count() == 0
