import random

import numpy as np
import xxhash

from shelfscope.llm import simhash


def plain_fingerprint(text, k=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    rng = random.Random(1)
    for text in (None, "", " \t ", "One", "one two", "a b c", "É É É x y", " ".join(rng.choice("abcdef") for _ in range(500))):
        assert simhash.fingerprint(text, 3) & (2**64 - 1) == plain_fingerprint(text)


def brute_groups(codes, bits):
    root = {c: c for c in codes}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    for a in codes:
        for b in codes:
            if a < b and (a ^ b).bit_count() <= bits:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {frozenset(c for c in codes if find(c) == r) for r in map(find, codes)}


def signed(v):
    return v - 2**64 if v >= 2**63 else v


def test_trie_finds_the_groups_of_a_full_comparison(spark):
    rng = random.Random(5)
    codes = {0, 2**64 - 1, 2**63}
    for _ in range(60):
        c = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            codes.add(c)
            for _ in range(rng.randint(1, 3)):
                c ^= 1 << rng.randrange(64)
    table = spark.createDataFrame([(signed(c),) for c in codes], "code bigint")
    for subtree in (4096, 3):
        links = [(r.a % 2**64, r.b % 2**64) for r in simhash.linked_fingerprints(table, 2, subtree).collect()]
        assert all(a in codes and b in codes for a, b in links)
        root = {c: {c} for c in codes}
        for a, b in links:
            if root[a] is not root[b]:
                root[a] |= root[b]
                for c in root[b]:
                    root[c] = root[a]
        assert {frozenset(s) for s in root.values()} == brute_groups(sorted(codes), 2)


def test_deep_walk_equals_brute_blocks(monkeypatch):
    monkeypatch.setattr(simhash, "_BLOCK", 4)
    rng = np.random.default_rng(3)
    a = np.unique(rng.integers(0, 2**12, 300).astype("u8"))
    links = list(simhash.subtree_links(a, a, 63, 2))
    x, y = map(np.concatenate, zip(*links))
    assert len(np.unique(np.concatenate([x, y]))) == len(a)
    assert (simhash.spanning_links(x, y)[1] == a[0]).all()


ROWS = [
    (7, "the quick brown fox jumps over the lazy dog"), (3, "The quick brown fox jumps over the LAZY dog"),
    (3, "The quick brown fox jumps over the LAZY dog"), (9, None), (None, ""), (12, "entirely different words stand in this row"),
]


def test_groups_of_odd_rows(spark):
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id bigint, text string, code string")
    found = simhash.near_duplicate_groups(docs, ["doc_id", "text"]).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in found) == [("12", 12), ("3", 3), ("3", 3), ("7", 3), ("9", 9), ("None", 9)]


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string")
    assert sorted(r.doc_id for r in simhash.keep_one_per_group(docs).collect()) == [3, 9, 12]
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0
