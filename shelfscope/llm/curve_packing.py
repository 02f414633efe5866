"""Packing documents into training sequences along a space-filling curve.

A document's token counts, hashed into buckets, make a unit vector that a fixed
random projection takes to a few dimensions; the place of that point on a
Hilbert curve puts documents of like vocabulary near each other. Documents are
range-sorted by that place and laid end to end, and the line of tokens is cut every
`length` tokens. Every sequence but the last is therefore full.

Token ids are computed once and written; only (place, token count) rows are sorted.
Each document then needs just the number of tokens before it to know its pieces.

Defined results: a NULL or empty text has only the closing token; repeated rows are
packed separately; equal places are ordered by row; an empty table gives no pieces;
other input columns are ignored.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfscope.llm.expansion import expand_rows
from shelfscope.operators.materialize import Scratch
from shelfscope.operators.ranking import running_total

# How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"\s{1000}")  # looking ahead in it takes the faster encoder too many steps
BUCKETS, DIMENSIONS, DIMENSION_BITS = 4096, 3, 10
PIECES = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class Vocabulary(NamedTuple):
    """The two files of one byte-level vocabulary; small, so tasks get them whole."""
    definition: str  # tokenizers' JSON
    ranks: bytes  # the same tokens as ranks

    @classmethod
    def read(cls, folder: str, name: str = "byte_bpe_50k") -> Vocabulary:
        with open(f"{folder}/{name}.json", encoding="utf-8") as a, open(f"{folder}/{name}.tiktoken", "rb") as b:
            return cls(a.read(), b.read())


class Encoder:
    """Token ids as the tokenizers library gives them, packed as the narrowest integers
    that hold the vocabulary.

    Merging is remembered per stretch of text between single spaces, where the
    split pattern always starts anew. Texts with longer white space are encoded whole,
    and those that contain a special token's name or very long white space by the
    tokenizers library itself.
    """

    def __init__(self, vocabulary: Vocabulary, remembered: int = 1_000_000):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        ranks = {base64.b64decode(t): int(n) for t, n in map(bytes.split, vocabulary.ranks.splitlines())}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.dtype = "<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4"
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._memory: dict[str, bytes] = {}
        self._remembered = remembered

    def _pack(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), dtype=self.dtype).tobytes()

    def __call__(self, text: str) -> bytes:
        spaced = re.search(r"\s\s", text)
        if self._special.search(text) or spaced and _LONG_SPACE.search(text, spaced.start()):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()
        if spaced:
            return self._pack(text)
        memory = self._memory
        if len(memory) > self._remembered:
            memory.clear()
        first, *rest = text.split(" ")
        found = [self._pack(first)]
        for word in rest:
            ids = memory.get(word)
            if ids is None:
                ids = memory[word] = self._pack(" " + word)
            found.append(ids)
        return b"".join(found)


def hilbert_place(points: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of each row of non-negative integers below 2**bits."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the turns of each level
        p = q - 1
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= turn
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            place = place << 1 | (x[i] >> b & 1)
    return place


def _projection() -> np.ndarray:
    return np.random.default_rng(0).normal(size=(BUCKETS, DIMENSIONS))


def curve_places(encoded: list[np.ndarray], projection: np.ndarray) -> np.ndarray:
    """The curve place of each document, given its token ids."""
    points = np.empty((len(encoded), DIMENSIONS))
    for i, ids in enumerate(encoded):
        buckets, counts = np.unique(ids.astype(np.uint32) * np.uint32(2654435761) >> np.uint32(20), return_counts=True)
        points[i] = counts @ projection[buckets] / np.linalg.norm(counts)
    # A projected unit vector has about unit spread; three times that covers nearly all, the rest lies on the rim.
    grid = np.clip((points + 3) / 6, 0, 1) * (2**DIMENSION_BITS - 1)
    return hilbert_place(grid, DIMENSION_BITS)


def encode_column(text: Column | str, vocabulary: Vocabulary, closing_id: int) -> Column:
    """struct(n_tokens, place, ids) of a text; ids are packed and compressed."""
    @F.pandas_udf("n_tokens bigint, place bigint, ids binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, projection, squeeze = Encoder(vocabulary), _projection(), zstandard.ZstdCompressor(level=1).compress
        closing = np.array([closing_id], dtype=encoder.dtype).tobytes()
        for texts in batches:
            packed = [encoder(t or "") + closing for t in texts]
            ids = [np.frombuffer(p, dtype=encoder.dtype) for p in packed]
            yield pd.DataFrame({"n_tokens": [len(i) for i in ids], "place": curve_places(ids, projection), "ids": [squeeze(p) for p in packed]})

    return encode(text)


def _cutter(length: int, dtype: str):
    """Gives a function that cuts a document into pieces, from its token count, the
    number of tokens before it and its packed ids."""
    unpack = zstandard.ZstdDecompressor().decompress

    def cut(n: int, before: int, packed: bytes) -> Iterator[tuple]:
        ids, start = np.frombuffer(unpack(packed), dtype=dtype).astype("<u4"), 0
        while start < n:
            sequence, offset = divmod(before + start, length)
            end = min(n, start + length - offset)
            yield start, end - start, zlib.crc32(ids[start:end].tobytes()), n, sequence, offset
            start = end

    return cut


def pack(docs: DataFrame, vocabulary: Vocabulary, length: int = 2048, closing_id: int = 1, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per piece: doc_id, start (in the document), length, ids_crc32 (of the ids as
    little-endian 32-bit integers), doc_tokens, sequence_id and offset (in the sequence)."""
    scratch = Scratch(docs.sparkSession)
    encoded = scratch.write(
        docs.select(F.col(doc_id).alias("doc_id"), encode_column(text, vocabulary, closing_id).alias("e"), F.monotonically_increasing_id().alias("row_id"))
        .select("doc_id", "row_id", "e.*"), "tokens")
    before = running_total(encoded.select("row_id", "place", "n_tokens"), [F.col("place"), F.col("row_id")], F.col("n_tokens"), "before")
    placed = encoded.join(scratch.write(before.select("row_id", "before"), "tokens-before"), "row_id").select("doc_id", "n_tokens", "before", "ids")
    dtype = Encoder(vocabulary).dtype
    return expand_rows(placed, ["doc_id"], ["n_tokens", "before", "ids"], PIECES, lambda: _cutter(length, dtype))
