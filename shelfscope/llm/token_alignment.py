"""How the tokens of two tokenizers correspond, by how often they end together.

Both tokenizers cut the same bytes. Where a token of either ends at the same byte, the two
are linked, and these places cut a text into the smallest groups of tokens that cover the
same bytes. How many links the whole corpus has for a pair of tokens tells a regular
correspondence from a chance one.

Counting is external. While texts are encoded, records (pair, document) gather in memory;
when there are enough, they are sorted and leave as compressed runs, one for each radix of
the second tokenizer's ids. A k-way heap merge of the runs then counts each pair, block by
block. Pairs are ordered by the second tokenizer's side first, so that all partners of one
of its tokens stand together and its most frequent partner is known. A second merge streams
the corpus-wide counts back to the documents.

Runs stay apart by the task that wrote them, and a document has one record for a
pair however often it holds it. A pair that every document has is therefore spread as
widely as the documents; only counts per task and pair are added up across tasks.

Words are encoded once a task: no token of either tokenizer crosses a single space
between two other characters, so the encoding of a text is that of its words.

Defined results: a text that is NULL or empty, or whose tokens do not give back its bytes, has
no tokens, links or counts; repeated rows count repeatedly; an empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from shelfscope.operators.materialize import Scratch

_SPACES = re.compile(r"\s\s|\A\s|\s\Z")
_WORD_BORDER = re.compile(r"(?<=\S) (?=\S)")
_SIDE = 32  # a pair is the second tokenizer's id above this bit and the first one's below
_BLOCK = 1 << 16  # records compressed together
ALIGNED = "part int, place bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, radix int, run array<binary>"


class TokenizerPair(NamedTuple):
    """The definitions of a byte-level and a piece tokenizer; small, so tasks get them whole."""
    byte_level: str
    pieces: bytes

    @classmethod
    def read(cls, folder: str, byte_level: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model") -> TokenizerPair:
        with open(f"{folder}/{byte_level}", encoding="utf-8") as a, open(f"{folder}/{pieces}", "rb") as b:
            return cls(a.read(), b.read())


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """Each id's bytes. Printable bytes stand for themselves in the vocabulary, the others for characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        tokens[i] = bytes(byte_of[c] for c in token)
    return tokens


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Each id's bytes; control tokens have none."""
    def content(i: int) -> bytes:
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if model.is_control(i) or model.is_unknown(i) else piece.replace("▁", " ").encode()

    return [content(i) for i in range(model.get_piece_size())]


class Word(NamedTuple):
    groups: str  # like "1,2|3;", each group with a closing semicolon
    pairs: bytes  # 64-bit integers, one a group
    n_a: int
    n_b: int


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, pair: TokenizerPair, remembered: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._a = Tokenizer.from_str(pair.byte_level)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pair.pieces)
        self._contents = byte_level_tokens(self._a), piece_tokens(self._b)
        self._sizes = [np.array([*map(len, c)]) for c in self._contents]
        self._known: dict[str, Word | None] = {}
        self._remembered = remembered

    def _encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        return [e.ids for e in self._a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)], self._b.encode(words, num_threads=1)

    def _learn(self, words: list[str]) -> None:
        """Align words; one whose tokens do not give back its bytes is None."""
        encoded = self._encode(words)
        spaced = [(" " + w).encode() for w in words]

        def gives_back(ids: list[int], contents: list[bytes], word: bytes) -> bool:
            return b"".join([contents[i] for i in ids]) == word

        whole = [all(gives_back(*x, w) for x in zip(both, self._contents)) for w, *both in zip(spaced, *encoded)]
        self._known.update(dict.fromkeys([w for w, ok in zip(words, whole) if not ok]))
        words = [w for w, ok in zip(words, whole) if ok]
        if not words:
            return
        # The tokens of all words in a row, with the byte at which each ends: a place where both sides end closes a group.
        counts = [np.array([len(ids) for ids, ok in zip(side, whole) if ok]) for side in encoded]
        flat = [np.fromiter(chain.from_iterable([ids for ids, ok in zip(side, whole) if ok]), np.int64) for side in encoded]
        ends = [np.cumsum(size[ids]) for size, ids in zip(self._sizes, flat)]
        closing = [np.isin(mine, other, assume_unique=True) for mine, other in (ends, ends[::-1])]
        pairs = flat[1][closing[1]] << _SIDE | flat[0][closing[0]]
        # Tokens in the order in which they are written: group by group, the first tokenizer's before the second's.
        group = [np.cumsum(c) - c for c in closing]
        turn = np.concatenate([2 * group[0], 2 * group[1] + 1])
        order = np.argsort(turn, kind="stable")
        last = np.concatenate(closing)[order]
        marks = np.where(last, np.where(turn[order] % 2 == 0, "|", ";"), ",").tolist()
        written = [f"{i}{m}" for i, m in zip(np.concatenate(flat)[order].tolist(), marks)]
        tokens_upto = np.cumsum(counts[0] + counts[1]).tolist()
        groups_upto = np.cumsum(closing[0])[np.cumsum(counts[0]) - 1].tolist()
        start = first = 0
        for word, end, upto, n_a, n_b in zip(words, tokens_upto, groups_upto, *[c.tolist() for c in counts]):
            self._known[word] = Word("".join(written[start:end]), pairs[first:upto].tobytes(), n_a, n_b)
            start, first = end, upto

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """Per text the number of tokens of either tokenizer, the groups and the linked pairs."""
        split = [[] if not t else _WORD_BORDER.split(t) if _SPACES.search(t) else t.split(" ") for t in texts]
        if len(self._known) > self._remembered:
            self._known.clear()
        new = set(chain.from_iterable(split)).difference(self._known)
        if new:
            self._learn(list(new))
        for words in split:
            found = [self._known[w] for w in words]
            if not found or None in found:
                yield 0, 0, "", np.empty(0, np.int64)
            else:
                groups, pairs, n_a, n_b = zip(*found)
                yield sum(n_a), sum(n_b), "".join(groups)[:-1], np.frombuffer(b"".join(pairs), np.int64)


def sorted_runs(pairs: np.ndarray, places: np.ndarray, radices: int) -> Iterator[tuple[int, list[bytes]]]:
    """(radix, blocks) of the records (pair, place, times), by pair and place."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    distinct, rank = np.unique(pairs, return_inverse=True)
    records, times = np.unique(rank << 32 | places, return_counts=True)
    rank, places = records >> 32, records & 0xFFFFFFFF
    radix = (distinct >> _SIDE) % radices
    for r in np.unique(radix).tolist():
        mine = np.flatnonzero(radix[rank] == r)
        blocks = []
        for start in range(0, len(mine), _BLOCK):
            at = mine[start:start + _BLOCK]
            held, n = np.unique(rank[at], return_counts=True)
            steps = np.diff(places[at], prepend=0)
            blocks.append(squeeze(b"".join([np.array([len(held), len(at)], "<i8").tobytes(), distinct[held].astype("<i8").tobytes(), n.astype("<i4").tobytes(),
                                            steps.astype("<i4").tobytes(), times[at].astype("<i4").tobytes()])))
        yield r, blocks


def read_block(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs, places and times of a block's records."""
    raw = zstandard.ZstdDecompressor().decompress(block)
    held, n = np.frombuffer(raw, "<i8", 2).tolist()
    distinct = np.frombuffer(raw, "<i8", held, 16)
    each, steps, times = np.split(np.frombuffer(raw, "<i4", held + 2 * n, 16 + 8 * held), [held, held + n])
    return np.repeat(distinct, each), np.cumsum(steps, dtype=np.int64), times.astype(np.int64)


def merge_runs(runs: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The records of all runs in order of their pairs, in stretches. One block of each run is
    open at a time. A pair can continue in the next stretch."""
    waiting = [iter(r) for r in runs]
    opened: dict[int, tuple] = {}
    heap: list[tuple[int, int]] = []  # the last pair of each open block

    def open_next(run: int) -> None:
        block = next(waiting[run], None)
        if block is not None:
            opened[run] = read_block(block)
            heapq.heappush(heap, (int(opened[run][0][-1]), run))

    for run in range(len(runs)):
        open_next(run)
    while heap:
        limit, finished = heapq.heappop(heap)
        taken = []
        for run, columns in list(opened.items()):
            n = len(columns[0]) if run == finished else int(np.searchsorted(columns[0], limit, side="right"))
            taken.append([c[:n] for c in columns])
            opened[run] = tuple(c[n:] for c in columns)
        del opened[finished]
        # A block that lost all its records here is still on the heap and gives an empty part later.
        stretch = [np.concatenate(c) for c in zip(*taken)]
        if len(stretch[0]):
            order = np.argsort(stretch[0], kind="stable")
            yield tuple(c[order] for c in stretch)
        open_next(finished)


def _encode_rows(docs: DataFrame, pair: TokenizerPair, keep: list[str], text: str, digest: bool, radices: int, run_links: int) -> DataFrame:
    """A row for each document, and rows with the runs of its task's records."""
    schema = StructType([StructField(c, docs.schema[c].dataType) for c in keep] + StructType.fromDDL(ALIGNED).fields)
    arrow = to_arrow_schema(schema)

    def columns_of(kept: list[pa.Array], made: dict, n: int) -> pa.RecordBatch:
        values = [pa.array(made[f.name], f.type) if f.name in made else pa.nulls(n, f.type) for f in list(arrow)[len(keep):]]
        return pa.RecordBatch.from_arrays([k.cast(f.type) for k, f in zip(kept, arrow)] + values, schema=arrow)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, part, place = Aligner(pair), TaskContext.get().partitionId(), 0
        gathered: list[tuple[np.ndarray, int]] = []

        def spill() -> Iterator[pa.RecordBatch]:
            pairs = np.concatenate([p for p, _ in gathered])
            places = np.repeat([at for _, at in gathered], [len(p) for p, _ in gathered])
            gathered.clear()
            for radix, blocks in sorted_runs(pairs, places, radices):
                yield columns_of([pa.nulls(1, f.type) for f in list(arrow)[:len(keep)]], {"part": [part], "radix": [radix], "run": [blocks]}, 1)

        held = 0
        for batch in batches:
            made = {c: [] for c in ("n_a", "n_b", "n_groups", "groups")}
            for n_a, n_b, groups, pairs in aligner.align(batch.column(text).to_pylist()):
                for name, value in zip(made, (n_a, n_b, len(pairs), hashlib.sha256(groups.encode()).hexdigest() if digest and groups else groups)):
                    made[name].append(value)
                if len(pairs):
                    gathered.append((pairs, place))
                    held += len(pairs)
                place += 1
            yield columns_of([batch.column(c) for c in keep], made | {"part": [*repeat(part, len(batch))], "place": range(place - len(batch), place)}, len(batch))
            if held >= run_links:
                yield from spill()
                held = 0
        if gathered:
            yield from spill()

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(encode, schema)


def _count(runs: pa.Table) -> pa.Table:
    """How often each pair is linked in one task's runs of a radix."""
    found = [(pairs[starts], np.add.reduceat(times, starts)) for pairs, _, times in merge_runs(runs["run"].to_pylist())
             for starts in [np.flatnonzero(np.diff(pairs, prepend=-1))]]
    pairs, n = (np.concatenate(c) for c in zip(*found))
    first = runs.slice(0, 1)
    return pa.table({"part": pa.array(np.repeat(first["part"].to_numpy(), len(pairs)), pa.int32()),
                     "radix": pa.array(np.repeat(first["radix"].to_numpy(), len(pairs)), pa.int32()), "pair": pairs, "n": n})


def _give_back(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """What one task's runs of a radix add to its documents, given the corpus-wide counts of their pairs."""
    order = np.argsort(counts["pair"].to_numpy())
    known, total, top = (counts[c].to_numpy()[order] for c in ("pair", "total", "top"))
    part, size = runs["part"][0].as_py(), 0
    sums = np.zeros((2, 0), dtype=np.int64)
    for pairs, places, times in merge_runs(runs["run"].to_pylist()):
        if places.max() >= size:
            size = 2 * int(places.max()) + 1
            sums = np.pad(sums, ((0, 0), (0, size - sums.shape[1])))
        at = np.searchsorted(known, pairs)
        np.add.at(sums[0], places, times * (total[at] == top[at]))
        np.add.at(sums[1], places, times * total[at])
    places = np.flatnonzero(sums[1])
    return pa.table({"part": pa.array(np.full(len(places), part), pa.int32()), "place": places, "n_best": sums[0][places], "count_sum": sums[1][places]})


def align_tokens(docs: DataFrame, pair: TokenizerPair, keep: list[str], text: str = "text", digest: bool = False,
                 radices: int = 8, run_links: int = 1 << 22) -> DataFrame:
    """Per row: the columns `keep`; n_a, n_b, n_groups, n_links; n_best, the links whose pair is
    the corpus's most frequent for its second token; count_sum, the corpus-wide counts of all its
    links; and `groups`, such as "1,2|3;4|5,6" (with `digest` its SHA-256, which is far smaller)."""
    scratch = Scratch(docs.sparkSession)
    rows = scratch.write(_encode_rows(docs, pair, keep, text, digest, radices, run_links), "token-runs", "zstd")
    runs = rows.where("run IS NOT NULL").select("part", "radix", "run")
    counts = scratch.write(runs.groupBy("part", "radix").applyInArrow(_count, "part int, radix int, pair bigint, n bigint"), "pair-counts")
    totals = scratch.write(counts.groupBy("pair").agg(F.sum("n").alias("total")), "pair-totals")
    side = F.shiftright("pair", _SIDE)
    # One row for each id of the second tokenizer at most.
    tops = totals.groupBy(side.alias("side")).agg(F.max("total").alias("top"))
    known = counts.select("part", "radix", "pair").join(totals, "pair").join(F.broadcast(tops), side == F.col("side")).select("part", "radix", "pair", "total", "top")
    given = runs.groupBy("part", "radix").cogroup(known.groupBy("part", "radix")).applyInArrow(_give_back, "part int, place bigint, n_best bigint, count_sum bigint")
    sums = scratch.write(given.groupBy("part", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")), "link-sums")
    texts = rows.where("run IS NULL").select(*keep, "part", "place", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "groups")
    whole = texts.join(sums, ["part", "place"], "left")
    return whole.select(*keep, "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups")
