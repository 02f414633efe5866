import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from shelfscope.llm.token_alignment import TokenizerPair, align_tokens, merge_runs, sorted_runs

FOLDER = os.environ["TOKENIZER_DIR"]


def aligned_plainly(text, a, b):
    """(A ids, B ids) of each group, from the ends of all tokens; None if the bytes differ."""
    byte_level = a.encode(" " + text, add_special_tokens=False)
    raw = (" " + text).encode()
    pieces = b.encode(text)
    spelled = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
    if b"".join(spelled) != raw:
        return None
    ends_b = np.cumsum([len(s) for s in spelled]).tolist()
    # The byte-level tokenizer writes one character for a byte.
    ends_a = np.cumsum([len(t) for t in byte_level.tokens]).tolist()
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        i2, j2 = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((byte_level.ids[i:i2], pieces[j:j2]))
        i, j = i2, j2
    return groups


def test_alignment_and_counts_equal_a_plain_computation(spark):
    rng = random.Random(2)
    # Made-up texts with odd white space, bytes outside the vocabularies and special tokens' names.
    parts = ["the", "licence", "naïve", "\n", "  ", "\t", "don't", "12345", "<|endoftext|>", "</s>", "<0x41>", "日本語", "▁", "🙂", "\x00", "é", " ", "x" * 50, "ing,", "(end)"]
    texts = ["".join(rng.choices(parts[:12], k=3)) + " ".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(300)]
    texts += [None, "", " ", "  ", " a", "a ", "\n", *["the licence ends"] * 40, "the " * 3000]
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    plain = [aligned_plainly(t, a, b) or [] if t else [] for t in texts]
    count = Counter((x[-1], y[-1]) for groups in plain for x, y in groups)
    top = Counter()
    for (_, y), n in count.items():
        top[y] = max(top[y], n)
    expected = sorted(
        (i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(g), sum(count[x[-1], y[-1]] == top[y[-1]] for x, y in g), sum(count[x[-1], y[-1]] for x, y in g),
         ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)) for i, g in enumerate(plain))
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id bigint, text string, part double").repartition(3)
    found = align_tokens(docs, TokenizerPair.read(FOLDER), ["doc_id"], run_links=500)
    assert sorted(map(tuple, found.collect())) == expected
    assert align_tokens(docs.limit(0), TokenizerPair.read(FOLDER), ["doc_id"]).count() == 0
    assert align_tokens(docs.where("text IS NULL"), TokenizerPair.read(FOLDER), ["doc_id"]).first().n_links == 0


def test_merged_runs_hold_all_records_in_order():
    rng = np.random.default_rng(3)
    runs, records = [], Counter()
    for size in (5, 70_000, 200_000):
        pairs, places = rng.integers(0, 5, size) << 32 | rng.integers(0, 3000, size), rng.integers(0, 40, size)
        records.update(zip(pairs.tolist(), places.tolist()))
        runs.append(dict(sorted_runs(pairs, places, 1))[0])
    merged, before = Counter(), -1
    for pairs, places, times in merge_runs(runs):
        assert before <= pairs[0] and (np.diff(pairs) >= 0).all()
        before = pairs[-1]
        for pair, place, n in zip(pairs.tolist(), places.tolist(), times.tolist()):
            merged[pair, place] += n
    assert merged == records
