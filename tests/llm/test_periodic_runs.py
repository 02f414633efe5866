import random

import numpy as np

from shelfscope.llm.periodic_runs import find_runs, periodic_runs


def runs_by_definition(words, min_words=6, min_periods=4):
    """Every maximal stretch of every period, without those that a smaller period explains."""
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            if j > i and j - i + q >= max(min_words, min_periods * q):
                found.setdefault((i - q, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_equal_the_definition():
    rng = random.Random(1)
    for _ in range(1500):
        words = rng.choices(range(rng.randint(1, 4)), k=rng.randint(0, 40))
        if words and rng.random() < 0.7:
            period = words[:rng.randint(1, 12)]
            words += (period * 9)[:rng.randint(1, 60)] + rng.choices(range(4), k=rng.randint(0, 9))
        assert list(map(tuple, periodic_runs(np.array(words, dtype=int)).tolist())) == runs_by_definition(words)


def test_long_periodic_texts_take_little_time():
    for period in ([0], [0, 0, 1], list(range(1000))):
        n = 1_000_000
        assert periodic_runs(np.resize(np.array(period), n)).tolist() == [[0, n, len(period)]]


def test_texts_collapse_to_the_first_period(spark):
    looping = "so it goes on " + "and on \n" * 9 + "until the end"
    rows = [(1, looping, 5), (2, "a plain text", 5), (None, None, None), (4, "", 5), (5, " \t", 5), (1, looping, 5), (6, " x " * 7, 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_words int")
    found = {r.doc_id: r for r in find_runs(docs, ["doc_id"]).collect()}
    assert [tuple(r) for r in found[1].runs] == [(3, 19, 2)] and found[1].collapsed == "so it goes on and until the end"
    assert found[2].collapsed == "a plain text" and found[2].runs == [] and found[2].n_words == 3
    assert found[None].collapsed == found[4].collapsed == found[5].collapsed == "" and found[5].n_words == 0
    assert found[6].collapsed == " x" and [tuple(r) for r in found[6].runs] == [(0, 7, 1)]
    assert find_runs(docs, ["doc_id"]).count() == 7 and find_runs(docs.limit(0), ["doc_id"]).count() == 0
