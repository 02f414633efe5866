"""Benchmark passages in training documents: word seeds, then local alignment.

Seeds are three words of a benchmark item in a row, or with one word left out before
the third. A document is read in the same two ways, so a seed survives replaced,
dropped and added words: a copy with every third word replaced still holds some. Where a
document holds one, the stretch around it is aligned with the item by Smith-Waterman over
words, unless they share too few words. The score is the alignment's share of what a full
copy would reach. Rare seeds come first: all documents are counted, and where the rarer half
of an item's seeds leads to a copy, the commoner half is not followed. Elsewhere it is, so
a copy whose edits hit the rare ones is found too. Not found is a copy with a
word added after nearly every word, which leaves no seed.

Documents are scanned where they lie, once to count and once to match; only the matches move. The benchmark reaches the tasks in blocks of about `block_chars`
characters, one scan for each, so its size does not bound what can be checked.

Defined results: words are runs of letters, digits and underscores in lower case; NULL
or empty texts and items match nothing; an item of fewer than three words is its
own seed and must stand there whole; repeated rows give repeated matches; a document can match several
items, and one match a (row, item) is returned, the best (of equals the first).
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.expansion import expand_rows

_WORD = re.compile(r"\w+")
SEED_WORDS = 3
SEED_SHAPES = ((0, 1, 2), (0, 1, 3))
_ID_BITS = 20  # word numbers fit three to a 64-bit code
MATCH, MISMATCH, GAP = 2, -1, -1
MATCHES = "item bigint, score double, first_word bigint, last_word bigint"


def seed_codes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all seeds and the word each starts at; seeds with an unknown word (id 0) are left out."""
    codes, starts = [], []
    for shape in SEED_SHAPES:
        n = max(0, len(ids) - shape[-1])
        parts = [ids[i:n + i] for i in shape]
        known = np.flatnonzero(np.logical_and.reduce([p > 0 for p in parts]))
        codes.append(reduce(lambda a, b: a << _ID_BITS | b, [p[known] for p in parts]))
        starts.append(known)
    return np.concatenate(codes), np.concatenate(starts)


class ItemBlock:
    """Benchmark items as word numbers of a shared vocabulary."""

    def __init__(self, texts: list[str | None]):
        self.vocabulary: dict[str, int] = {}
        self.items = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in _WORD.findall((t or "").lower())], dtype=np.int64)
                      for t in texts]
        self.counts = [Counter(i.tolist()) for i in self.items]
        # A short item has no seeds and is looked for by its first word.
        self.short = [i for i, words in enumerate(self.items) if 0 < len(words) < SEED_WORDS]

    def number(self, text: str | None) -> np.ndarray:
        find = self.vocabulary.get
        return np.array([find(w, 0) for w in _WORD.findall((text or "").lower())], dtype=np.int64)


def align(item: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """The best Smith-Waterman score of two word sequences and where it ends in `window`."""
    ramp = np.arange(len(window) + 1) * -GAP
    row, best, end = np.zeros(len(window) + 1, dtype=np.int64), 0, 0
    for word in item:
        step = np.maximum(row + GAP, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(window == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(step + ramp) - ramp  # gaps in the item
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _stretches(hits: list[tuple[int, int]], length: int, n_words: int) -> Iterator[tuple[int, int]]:
    """Merged stretches of a document around the first and last estimated starts of an item's copies."""
    slack = length // 2 + SEED_WORDS
    current = None
    for first, last in sorted(hits):
        a, b = max(0, first - slack), min(n_words, last + length + slack)
        if current and a <= current[1]:
            current = (current[0], max(current[1], b))
        else:
            if current:
                yield current
            current = (a, b)
    yield current


class Seeds:
    """All seeds of a block's items, and the items that hold each with its first and last place there."""

    def __init__(self, block: ItemBlock):
        owners: dict[int, list] = defaultdict(list)
        self.of_item: list[list[int]] = []
        for i, words in enumerate(block.items):
            places: dict[int, tuple[int, int]] = {}
            for code, at in zip(*(x.tolist() for x in seed_codes(words))):
                first, last = places.get(code, (at, at))
                places[code] = min(first, at), max(last, at)
            for code, (first, last) in places.items():
                owners[code].append((i, first, last))
            self.of_item.append([*places])
        self.codes = np.array(sorted(owners), dtype=np.int64)
        self.owners = [owners[c] for c in self.codes.tolist()]

    def held(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of a text's words at which seeds start, and which seeds."""
        codes, starts = seed_codes(ids)
        if not len(self.codes) or not len(codes):
            return codes[:0], codes[:0]
        place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        found = np.flatnonzero(self.codes[place] == codes)
        return starts[found], place[found]

    def rarer_half(self, counts: np.ndarray) -> list[set[int]]:
        """Per item the seeds that occur least in all documents, among those that occur at all."""
        known = [[s for s in np.searchsorted(self.codes, codes).tolist() if counts[s]] for codes in self.of_item]
        return [set(sorted(k, key=lambda s: (counts[s], s))[:(len(k) + 1) // 2]) for k in known]


def count_seeds(docs: DataFrame, text: str, block: ItemBlock, seeds: Seeds) -> np.ndarray:
    """How often each seed of a block occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(seeds.codes), dtype=np.int64)
        for batch in batches:
            for t in batch.column(0).to_pylist():
                np.add.at(totals, seeds.held(block.number(t))[1], 1)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"seed": held, "n": totals[held]})

    counts = np.zeros(len(seeds.codes), dtype=np.int64)
    for seed, n in docs.select(text).mapInArrow(count, "seed bigint, n bigint").groupBy("seed").agg(F.sum("n")).collect():
        counts[seed] = n
    return counts


def _matcher(block: ItemBlock, seeds: Seeds, rare: list[set[int]], min_score: float):
    """Gives the function that finds a text's matches."""
    def best_copy(item: int, places: list[tuple[int, int]], ids: np.ndarray) -> tuple[int, int, int]:
        """Score, first and last word of the item's best copy around the given places; (0, 0, 0) if none is good enough."""
        words = block.items[item]
        needed, best = MATCH * len(words) * (min_score if len(words) >= SEED_WORDS else 1), (0, 0, 0)
        for a, b in _stretches(places, len(words), len(ids)) if places else ():
            window = ids[a:b]
            # No alignment can score more than the words both sides have.
            there = Counter(window.tolist())
            shared = sum([min(n, there.get(w, 0)) for w, n in block.counts[item].items()])
            if MATCH * shared >= max(needed, best[0] + 1):
                score, end = align(words, window)
                if score >= needed and score > best[0]:
                    best = (score, max(a, a + end - len(words)), a + end - 1)
        return best

    def match(text: str | None) -> Iterator[tuple]:
        ids = block.number(text)
        hits: dict[int, tuple[list, list]] = defaultdict(lambda: ([], []))
        for at, seed in zip(*(x.tolist() for x in seeds.held(ids))):
            for item, first, last in seeds.owners[seed]:
                hits[item][seed not in rare[item]].append((at - last, at - first))
        for item in block.short:
            hits[item][0].extend([(at, at) for at in np.flatnonzero(ids == block.items[item][0]).tolist()])
        for item, (rarer, commoner) in hits.items():
            best = best_copy(item, rarer, ids)
            if not best[0] and commoner:
                best = best_copy(item, rarer + commoner, ids)
            if best[0]:
                yield item, best[0] / (MATCH * len(block.items[item])), best[1], best[2]

    return match


def find_leaks(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text", item_id: str = "item_id", item_text: str = "text",
               min_score: float = 0.5, block_chars: int = 16_000_000) -> DataFrame:
    """One row per document row and benchmark item found in it: the columns `keep`,
    item_id, score (0 to 1) and the first and last word of the copy."""
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("item_text"))
    blocks = max(1, math.ceil((items.agg(F.sum(F.char_length("item_text"))).first()[0] or 0) / block_chars))
    found = None
    for part in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "item_text"), F.lit(blocks)) == part).distinct().collect()
        block = ItemBlock([r["item_text"] for r in rows])
        seeds = Seeds(block)
        rare = seeds.rarer_half(count_seeds(docs, text, block, seeds))
        matches = expand_rows(docs, keep, [text], MATCHES, lambda found=(block, seeds, rare): _matcher(*found, min_score))
        names = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"item bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        # The names are no more than the block, which has a bounded size.
        named = matches.join(F.broadcast(names), "item").select(*keep, "item_id", "score", "first_word", "last_word")
        found = named if found is None else found.unionByName(named)
    return found
