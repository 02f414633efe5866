import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfscope.llm.curve_packing import Encoder, Vocabulary, hilbert_place, pack

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY = Vocabulary.read(FOLDER)
ENCODER = Encoder(VOCABULARY)
PLAIN = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")


def plain_ids(text):
    return PLAIN.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["the", "Ça", "it's", "x1", " ", "  ", "\n", "\t ", "...", "<|endoftext|>", "😀", " ", "½", "۳", "é"]), max_size=12).map("".join)
       | st.text(max_size=30))
def test_ids_equal_the_tokenizers_library(text):
    assert np.frombuffer(ENCODER(text), ENCODER.dtype).tolist() == plain_ids(text)


def test_very_long_texts_of_one_character_are_encoded():
    for text in (" " * 5_000_000, "a" + "\n" * 5_000_000, "x " + "\t " * 300_000 + "y", "ab" * 500_000):
        assert np.frombuffer(ENCODER(text), ENCODER.dtype).tolist() == plain_ids(text)


def test_curve_visits_neighbours():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    place = hilbert_place(cells, 3)
    assert sorted(place) == list(range(512))
    walk = cells[np.argsort(place)]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_sequences_rebuild_every_document(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(["apple", "stone", "river", "Ünder", "42"], k=rng.choice([1, 5, 60, 900]))), "s") for i in range(120)]
    rows += [(rows[0][0], rows[0][1], "s"), (None, None, "s"), (500, "", "s"), (501, "word " * 9000, "s")]
    pieces = pack(spark.createDataFrame(rows, "doc_id bigint, text string, start string"), VOCABULARY).collect()
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    fill = {}
    for k, parts in sequences.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        fill[k] = at
    assert sorted(fill) == list(range(len(fill))) and all(v == 2048 for k, v in fill.items() if k < len(fill) - 1)
    expected = sorted((str(i), len(plain_ids(t)) + 1) for i, t, _ in rows)
    assert sorted((str(p.doc_id), p.doc_tokens) for p in pieces if p.start == 0) == expected
    texts = {i: plain_ids(t) + [1] for i, t, _ in rows}
    for p in pieces:
        part = texts[p.doc_id][p.start:p.start + p.length]
        assert len(part) == p.length and zlib.crc32(np.array(part, "<u4").tobytes()) == p.ids_crc32


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id bigint, text string"), VOCABULARY).count() == 0
