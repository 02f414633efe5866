"""The main text of web pages, by inferring each host's page template.

The pages of a host are aligned one after another into a wrapper, a regular
expression without unions over blocks: repeated neighbours fold into a repeated
group, blocks that only some pages have become optional, and text that differs
between pages becomes a slot. The wrapper of all pages then tells what a single page
cannot: which texts are the same everywhere, and whether the host marks its articles.

From it comes a host's plan. Where articles are marked, their text is taken, else the
page's body without what only links. Texts that the wrapper found fixed are the template's
and go, inside articles as well if they are long; a heading that all articles share stays. Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are
also left out by element and by the words of their class, or of an id that has no others.

Every distinct page counts once towards its host's wrapper, however many addresses it
has, and a text is the template's if most of them have it. Tasks align their own pages and hand on
one wrapper a host; these are aligned in two rounds, so a host with a third of all
pages is spread over many tasks. Ids of single headings and sections are no part of it, so
it is as large as the template, not as the pages.

Defined results: a NULL or empty page has an empty text; a page without a host uses the
plan of its own wrapper; repeated pages give repeated rows; broken markup is read as
browsers do in the common cases.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.html_tree import Block, parse
from shelfscope.operators.materialize import Scratch

# Elements and words of class, id or role that never hold the article's own text.
LEFT_OUT_TAGS = frozenset("head nav aside footer form menu dialog".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist complementary consent contentinfo cookie cookies "
    "disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion promoted related replies respond search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split())
# Words that only say where such a part is or what it holds.
_PLACE_NAMES = frozenset(
    "area articles bar block bottom box col column container content global inner item left link links list outer page panel post posts region right row section site slot "
    "stories the top unit wrap wrapper".split())
ARTICLE_NAMES = frozenset("article body main".split())
HEADER_NAMES = frozenset("header masthead topbar".split())
TELLING = LEFT_OUT_NAMES | HEADER_NAMES | ARTICLE_NAMES | _PLACE_NAMES
CONTAINERS = frozenset("ul ol dl table td div section".split())
FIXED_PAGES = 3  # pages that must agree before a text counts as part of the template
SHORT_CHARS = 64  # a shorter text inside an article, such as a heading, is never the template's
MAX_PERIOD = 3  # blocks in the longest repeated group that is folded


def named(block: Block, words: frozenset[str]) -> bool:
    """Whether one of the block's names has such a word."""
    return any(not words.isdisjoint(n.split("-")) for n in block.names)


def left_out(block: Block, in_article: bool) -> bool:
    if block.tag in LEFT_OUT_TAGS or block.tag not in ("html", "body", "article", "main") and named(block, LEFT_OUT_NAMES):
        return True
    return not in_article and (block.tag == "header" or block.tag not in ("html", "body") and named(block, HEADER_NAMES))


def marks_article(block: Block) -> bool:
    return block.tag in ("article", "main") or "main" in block.names and block.tag != "body" or "article-body" in block.names


def signature(text: str) -> str:
    """A text, or a digest of one that is longer."""
    return text if len(text) <= SHORT_CHARS else "#" + xxhash.xxh3_128_hexdigest(text)


@dataclass
class Wrapper:
    """A node of the union-free expression: a block with its possible children in order."""
    label: str
    children: list[Wrapper] = field(default_factory=list)
    text: str | None = ""  # the own text if all pages agree; None is a slot
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    optional: bool = False
    repeated: bool = False

    def pattern(self) -> str:
        inner = "".join(c.pattern() for c in self.children)
        own = "#text" if self.text is None else self.text
        return f"<{self.label}>{own}{inner}</>" + ("*" if self.optional and self.repeated else "?" if self.optional else "+" if self.repeated else "")

    def pack(self) -> list:
        return [self.label, [c.pack() for c in self.children], self.text, self.pages, self.chars, self.link_chars, self.optional, self.repeated]

    @classmethod
    def unpack(cls, packed: list) -> Wrapper:
        label, children, *rest = packed
        return cls(label, [cls.unpack(c) for c in children], *rest)


def wrap(block: Block) -> Wrapper:
    """The wrapper of one page's block."""
    texts = [] if block.tag in LEFT_OUT_TAGS else block.texts()
    own = "\n".join(map(signature, texts))
    node = Wrapper(block.label, text=own, chars=sum(map(len, texts)), link_chars=block.link_chars)
    node.children = fold([wrap(c) for c in block.children])
    return node


def combine(a: Wrapper, b: Wrapper, same_page: bool = False) -> Wrapper:
    """One node that matches what either matches. On the same page they are repeats."""
    return Wrapper(a.label, align(a.children, b.children), a.text if a.text == b.text else None, max(a.pages, b.pages) if same_page else a.pages + b.pages,
                   a.chars + b.chars, a.link_chars + b.link_chars, a.optional or b.optional, a.repeated or b.repeated or same_page)


def alike(a: Wrapper, b: Wrapper) -> bool:
    """Whether neighbours count as repeats: the same label, and half of the children's labels or more in common."""
    inside, other = {c.label for c in a.children}, {c.label for c in b.children}
    return a.label == b.label and 2 * len(inside & other) >= len(inside | other)


def fold(nodes: list[Wrapper]) -> list[Wrapper]:
    """Fold groups of up to MAX_PERIOD neighbours that directly repeat."""
    folded: list[Wrapper] = []
    for node in nodes:
        folded.append(node)
        for period in range(1, MAX_PERIOD + 1):
            last, before = folded[-period:], folded[-2 * period:-period]
            if len(before) == period and all(map(alike, before, last)):
                folded[-2 * period:] = [combine(a, b, same_page=True) for a, b in zip(before, last)]
                break
    return folded


def align(a: list[Wrapper], b: list[Wrapper]) -> list[Wrapper]:
    """Align two sequences on their longest common labels; the rest becomes optional."""
    if [n.label for n in a] == [n.label for n in b]:
        return [combine(x, y) for x, y in zip(a, b)]
    length = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            length[i][j] = length[i + 1][j + 1] + 1 if a[i].label == b[j].label else max(length[i + 1][j], length[i][j + 1])
    merged, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i].label == b[j].label:
            merged.append(combine(a[i], b[j]))
            i, j = i + 1, j + 1
        elif j == len(b) or i < len(a) and length[i + 1][j] >= length[i][j + 1]:
            a[i].optional = True
            merged.append(a[i])
            i += 1
        else:
            b[j].optional = True
            merged.append(b[j])
            j += 1
    return fold(merged)


class Plan(NamedTuple):
    """What to take from a host's pages."""
    article: bool  # whether only marked articles count
    fixed: frozenset[str]  # texts of the template

    def dump(self) -> str:
        return json.dumps([self.article, sorted(self.fixed)])

    @classmethod
    def load(cls, raw: str) -> Plan:
        article, fixed = json.loads(raw)
        return cls(article, frozenset(fixed))


def plan_of(wrapper: Wrapper) -> Plan:
    fixed: dict[bool, set[str]] = {True: set(), False: set()}  # by whether they stand inside an article

    def marked_chars(node: Wrapper, inside: bool) -> int:
        tag, *names = node.label.split(".")
        block = Block(tag, frozenset(names))
        if left_out(block, inside):
            return 0
        inside = inside or marks_article(block)
        if node.text and not node.repeated and node.pages >= FIXED_PAGES and 2 * node.pages > wrapper.pages:
            fixed[inside].update([t for t in node.text.split("\n") if not inside or t.startswith("#")])
        return node.chars * inside + sum([marked_chars(c, inside) for c in node.children])

    article = marked_chars(wrapper, False) > 0
    return Plan(article, frozenset(fixed[True] if article else fixed[False]))


def only_links(block: Block) -> bool:
    """Whether most of a container's text is in links, as in menus without a name."""
    def amounts(b: Block) -> tuple[int, int]:
        inner = [amounts(c) for c in b.children]
        return sum(map(len, b.texts())) + sum(c for c, _ in inner), b.link_chars + sum(n for _, n in inner)

    if block.tag not in CONTAINERS:
        return False
    chars, linked = amounts(block)
    return linked > 0.6 * chars


def main_text(page: Block, plan: Plan) -> str:
    """The text of the planned blocks, one line a block."""
    lines: list[str] = []

    def take(block: Block, inside: bool) -> None:
        if left_out(block, inside) or not plan.article and only_links(block):
            return
        inside = inside or marks_article(block)
        run: list[str] = []

        def close() -> None:
            text = " ".join("".join(run).split())
            run.clear()
            if text and (inside or not plan.article) and signature(text) not in plan.fixed:
                lines.append(text)

        for part in block.content:
            if isinstance(part, Block):
                close()
                take(part, inside)
            else:
                run.append(part)
        close()

    take(page, False)
    return "\n".join(lines)


def planned_text(page: Block, plan: Plan | None) -> str:
    """The main text by a host's plan. An article that has most of its long texts in common with
    the host's others is a copy of theirs, and not their template: it keeps them."""
    def long_texts(text: str) -> int:
        return sum(len(line) > SHORT_CHARS for line in text.split("\n"))

    if plan is None:
        return main_text(page, plan_of(wrap(page)))
    text = main_text(page, plan)
    if plan.article and plan.fixed:
        whole = main_text(page, plan._replace(fixed=frozenset()))
        return text if 2 * long_texts(text) >= long_texts(whole) else whole
    # A page of which its host's plan leaves nothing is read by its own wrapper.
    return text or main_text(page, plan_of(wrap(page)))


def _merge(packed: Iterable[str]) -> str:
    merged: Wrapper | None = None
    for raw in packed:
        node = Wrapper.unpack(json.loads(raw))
        merged = node if merged is None else combine(merged, node)
    return json.dumps(merged.pack())


def infer_plans(pages: DataFrame, host: Column, html: str = "html", open_hosts: int = 2000) -> DataFrame:
    """(host, plan) from all pages. A task keeps at most `open_hosts` wrappers at a
    time and hands them on when there are more."""
    def wrap_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Wrapper] = {}

        def flush() -> pd.DataFrame:
            rows = pd.DataFrame([(h, json.dumps(w.pack())) for h, w in found.items()], columns=["host", "wrapper"])
            found.clear()
            return rows

        for batch in batches:
            for name, page in zip(batch["host"], batch["html"]):
                node = wrap(parse(page, TELLING))
                found[name] = combine(found[name], node) if name in found else node
                if len(found) >= open_hosts:
                    yield flush()
        yield flush()

    def merge(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [keys[0]], "wrapper": [_merge(rows["wrapper"])]})

    def finish(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [keys[0]], "plan": [plan_of(Wrapper.unpack(json.loads(_merge(rows["wrapper"])))).dump()]})

    distinct = pages.select(host.alias("host"), F.col(html).alias("html")).where("host != '' and html != ''").distinct()
    partial = distinct.mapInPandas(wrap_pages, "host string, wrapper string")
    spread = partial.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(64)))
    merged = spread.groupBy("host", "part").applyInPandas(merge, "host string, wrapper string")
    return merged.groupBy("host").applyInPandas(finish, "host string, plan string")


def extract_main_text(pages: DataFrame, host: Column, html: str = "html") -> DataFrame:
    """`pages` with the column `text`, which replaces one of that name."""
    scratch = Scratch(pages.sparkSession)
    plans = scratch.write(infer_plans(pages, host, html), "page-plans")

    @F.pandas_udf("string")
    def extract(contents: pd.Series, raw_plans: pd.Series) -> pd.Series:
        known: dict[str, Plan] = {}
        texts = []
        for content, raw in zip(contents, raw_plans):
            plan = None if raw is None else known.get(raw) or known.setdefault(raw, Plan.load(raw))
            texts.append(planned_text(parse(content, TELLING), plan))
        return pd.Series(texts, dtype=object)

    named = plans.select(F.col("host").alias("__host"), F.col("plan").alias("__plan"))
    return pages.withColumn("__host", host).join(named, "__host", "left").withColumn("text", extract(html, "__plan")).drop("__host", "__plan")
