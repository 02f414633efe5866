"""License texts and notices in documents, by an exact set-similarity join.

Every text is cut into overlapping blocks of words, and a template is found in a
block that contains at least its threshold share of the template's distinct words.
The words of all templates are ordered by how often they occur in all documents,
rarest first. A block that contains enough of a template must have one of the first
few of its words in that order (the prefix filter), so most blocks are
dismissed by a look at a few rare words. The block must also have enough words (the
length filter), and the first word it shares must leave enough words behind it
(the positional filter). Only then are the sets compared; no match is lost.

Sets of words cannot tell one license from another that has a word more, or a notice from
its words in a loose sentence. A template's deciding `phrase` must therefore stand in the
block in one piece.

A template marked `exact` must have all its words, and each place where they stand
in a row is then reported. Blocks overlap by half, and each holds any place that starts
in its first half.

Defined results: words are runs of digits, ASCII letters (A-Z count as a-z) and any
other non-ASCII characters; a NULL or empty text has no words and no labels; repeated
rows give repeated results.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.expansion import expand_rows

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
FOUND = "n_words bigint, places array<struct<label:string,start:bigint>>, matches array<struct<label:string,start:bigint,containment:double>>"


class Template(NamedTuple):
    label: str
    text: str
    threshold: float = 0.8
    exact: bool = False
    phrase: str = ""  # words that must stand in a row in the block


def words_of(text: str | None) -> list[str]:
    # Lower-casing everything first would change other letters' words.
    return _WORD.findall(text.translate(_LOWER)) if text else []


def holds_phrase(words: list[str], phrase: list[str]) -> bool:
    return any(words[i:i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))


class OrderedTemplates:
    """Templates with their words in global order of frequency, and the filters' bounds."""

    def __init__(self, templates: Sequence[Template], counts: dict[str, int]):
        self.templates = templates
        self.words = [words_of(t.text) for t in templates]
        self.phrases = [words_of(t.phrase) for t in templates]
        self.ordered = [sorted(set(w), key=lambda x: (counts.get(x, 0), x)) for w in self.words]
        self.needed = [max(1, math.ceil(t.threshold * len(o) - 1e-9)) for t, o in zip(templates, self.ordered)]
        self.half = max(map(len, self.words), default=1) or 1
        self.prefixes: dict[str, list[tuple[int, int]]] = {}
        for i, (order, needed) in enumerate(zip(self.ordered, self.needed)):
            for position, word in enumerate(order[:len(order) - needed + 1]):
                self.prefixes.setdefault(word, []).append((i, position))

    def in_block(self, block: set[str]) -> Iterator[tuple[int, float]]:
        """(template, containment) of the templates that the block contains."""
        first: dict[int, int] = {}
        for word in self.prefixes.keys() & block:
            for i, position in self.prefixes[word]:
                first[i] = min(position, first.get(i, position))
        for i, position in sorted(first.items()):
            order, needed = self.ordered[i], self.needed[i]
            if len(block) >= needed and len(order) - position >= needed:
                shared = sum(w in block for w in order[position:])
                if shared >= needed:
                    yield i, shared / len(order)

    def scan(self, text: str | None) -> Iterator[tuple]:
        words = words_of(text)
        places, matches = [], []
        if not self.prefixes.keys().isdisjoint(words):
            for start in range(0, max(1, len(words) - self.half), self.half):
                last = start + 2 * self.half >= len(words)
                block = words[start:start + 2 * self.half]
                for i, containment in self.in_block(set(block)):
                    template, phrase = self.templates[i], self.words[i]
                    if not template.exact:
                        if holds_phrase(block, self.phrases[i]):
                            matches.append((template.label, start, containment))
                        continue
                    for at in range(len(block) if last else self.half):
                        if block[at] == phrase[0] and block[at:at + len(phrase)] == phrase:
                            places.append((template.label, start + at))
        yield len(words), [dict(zip(("label", "start"), p)) for p in places], [dict(zip(("label", "start", "containment"), m)) for m in matches]


def count_words(docs: DataFrame, text: str, vocabulary: set[str]) -> dict[str, int]:
    """How often each word of a small vocabulary occurs in all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = dict.fromkeys(vocabulary, 0)
        for batch in batches:
            for t in batch[text]:
                for word in filter(totals.__contains__, words_of(t)):
                    totals[word] += 1
        yield pd.DataFrame(totals.items(), columns=["word", "n"])

    return {r[0]: r[1] for r in docs.select(text).mapInPandas(count, "word string, n bigint").groupBy("word").agg(F.sum("n")).collect()}


def find_templates(docs: DataFrame, templates: Sequence[Template], keep: list[str], text: str = "text") -> DataFrame:
    """Per row: the columns `keep`, n_words, `places` of exact templates and `matches`,
    the blocks (by first word) that contain another template."""
    usable = [t for t in templates if words_of(t.text)]
    counts = count_words(docs, text, {w for t in usable for w in words_of(t.text)})
    ordered = OrderedTemplates(usable, counts)
    return expand_rows(docs, keep, [text], FOUND, lambda: ordered.scan)
