"""HTML as a light tree of blocks, forgiving of unclosed and stray tags."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

# One token: a comment, a declaration, an element whose content is not markup, or a tag.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|title|iframe|object|select|button)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)(?P<attrs2>[^>]*)>",
    re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[^\W\d_]+")

MAX_DEPTH = 100  # blocks nested deeper become neighbours at this depth
# Elements that run within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
                   "math mfrac mi mn mo mover mroot mrow mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What a start tag closes when it is still open, and what stops the search for it.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
           "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}


@dataclass
class Block:
    """An element that is not inline. `content` has texts and child blocks in page order."""
    tag: str
    names: frozenset[str] = frozenset()  # its class, role, itemprop and telling ids, as words like "cookie-notice"
    content: list = field(default_factory=list)
    link_chars: int = 0

    @property
    def children(self) -> list[Block]:
        return [c for c in self.content if isinstance(c, Block)]

    @property
    def label(self) -> str:
        return ".".join([self.tag, *sorted(self.names)])

    def texts(self) -> list[str]:
        """Own text between child blocks, with single spaces."""
        runs = [[]]
        for part in self.content:
            runs.append([]) if isinstance(part, Block) else runs[-1].append(part)
        return [text for run in runs if (text := " ".join("".join(run).split()))]


def _attributes(raw: str, telling: frozenset[str]) -> frozenset[str]:
    """The names in a tag's attributes. Most ids belong to one place of one page; those made
    of `telling` words only are kept."""
    names = set()
    for attribute, value in _ATTRIBUTE.findall(raw) if raw else ():
        for name in value.strip("\"'").split():
            words = [w.lower() for w in _NAME.findall(name)]
            if words and (attribute.lower() != "id" or telling.issuperset(words)):
                names.add("-".join(words))
    return frozenset(names)


def parse(page: str | None, telling: frozenset[str] = frozenset()) -> Block:
    """The tree of a page; a NULL or empty page is an empty root."""
    root = Block("#page")
    if not page:
        return root
    stack, links, at = [root], 0, 0

    def add(text: str) -> None:
        if text:
            text = html.unescape(text)
            stack[-1].content.append(text)
            if links and not text.isspace():
                stack[-1].link_chars += len(text.strip())

    for token in _TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or token["tag2"] or "").lower()
        if not tag:
            continue
        end = token["end"] or token["end2"]
        if tag == "br":
            stack[-1].content.append(" ")
        elif tag in INLINE:
            if tag == "a":
                links = 0 if end else 1
        elif tag in VOID:
            if tag == "hr":
                stack[-1].content.append(Block("hr"))
        elif end:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
                links = 0
        else:
            closed, barrier = _CLOSES.get(tag, ((), ()))
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == "p" or stack[i].tag in closed:
                    del stack[i:]
                elif stack[i].tag in barrier or not closed:
                    break
            links = 0
            del stack[MAX_DEPTH:]
            block = Block(tag, _attributes(token["attrs"] or token["attrs2"], telling))
            stack[-1].content.append(block)
            stack.append(block)
    add(page[at:])
    return root
