"""Personal data in documents, and the words around it that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form. Each distinct
value is a protected entity. Taking it out is not enough where other words reveal it,
such as the name that always stands beside a phone number. How much a term reveals is
estimated from all documents: the information it gives about the entity as a share of what
there is to know,

    disclosure = PMI(entity, term) / -log P(entity) = 1 - log P(entity | term) / log P(entity),

which is 1 if the term never occurs without the entity and 0 if it says nothing. Terms are
the words within `reach` characters of a value. From the first threshold on a term is
generalised to the kind of word it is, from the second on it is removed.

One coincidence is no evidence: entity and term must meet in `min_contexts` different
surroundings, and a copied passage counts as one. Edited copies of a passage differ a little
each time; an entity whose surroundings share more than half of their terms with each
other on average is taken to stand in such copies, and reveals nothing about single terms.

Values and surroundings are hashed and only those near a value are counted; how many
documents hold a term is then counted for the terms in question, which a filter of fixed size
picks out. No text is shuffled unless it is asked for.

Defined results: a NULL or empty text has no spans; repeated rows give repeated results, and
count as documents, but not as different surroundings; positions are code points, ends are
exclusive; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.expansion import expand_rows
from shelfscope.llm.key_filter import KeyFilter
from shelfscope.operators.materialize import Scratch

KINDS = ["email", "ip", "card", "phone"]
_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Written so that long rows of digits take linear time; the matches are those of the plain forms.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"(?<!\w)\w{3,}")
MAX_SHARED = 0.5  # of the terms around a value, on average, with those around it elsewhere
_NOT_DIGITS = re.compile(r"[^0-9]+")
SCANNED = ("spans array<struct<kind:string,start:bigint,end:bigint,action:string>>, entities array<bigint>, "
           "contexts array<struct<entity:bigint,term:bigint,context:bigint,first:boolean,start:bigint,end:bigint>>")


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            before = text[free:at]
            start = free + len(before.rstrip(_LOCAL))
            if start < at:
                yield start, domain.end()
                at = domain.end() - 1
        free = at + 1
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    doubled = sum([sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_values(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all personal data, by start and the order of KINDS."""
    found = [(a, 0, b) for a, b in find_emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGITS.sub("", m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def term_key(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.lower()) - (1 << 63)


def _surroundings(text: str, start: int, end: int, reach: int) -> list[tuple[str, int, int]]:
    """Whole words within `reach` characters before and after a value."""
    before = [(m[0], m.start(), m.end()) for m in _WORD.finditer(text, max(0, start - reach), start)]
    limit = min(len(text), end + reach)
    after = [(m[0], m.start(), m.end()) for m in _WORD.finditer(text, end, limit)]
    if after and after[-1][2] == limit < len(text) and (text[limit].isalnum() or text[limit] == "_"):
        after.pop()
    return before + after


def _scanner(reach: int):
    def scan(text: str | None) -> Iterator[tuple]:
        values = find_values(text) if text else []
        contexts, entities, met = [], set(), set()
        taken = [(a, b) for a, _, b in values]
        for start, kind, end in values:
            value = text[start:end].lower() if kind == "email" else _NOT_DIGITS.sub("." if kind == "ip" else "", text[start:end])
            entity = term_key(f"{kind} {value}")
            entities.add(entity)
            near = [w for w in _surroundings(text, start, end, reach) if not any(a < w[2] and w[1] < b for a, b in _close(taken, start, reach))]
            context = term_key(" ".join([w for w, _, _ in near]))
            for word, a, b in near:
                term = term_key(word)
                contexts.append({"entity": entity, "term": term, "context": context, "first": (entity, term) not in met, "start": a, "end": b})
                met.add((entity, term))
        yield [{"kind": k, "start": a, "end": b, "action": "replace"} for a, k, b in values], sorted(entities), contexts

    return scan


def _close(spans: list[tuple[int, int]], start: int, reach: int) -> list[tuple[int, int]]:
    """The spans that may lie within reach of a place; spans are sorted by their start."""
    starts = [a for a, _ in spans] if len(spans) < 50 else np.array([a for a, _ in spans])
    lo, hi = np.searchsorted(starts, [start - 2 * reach, start + 2 * reach])
    return spans[max(0, lo - 1):hi + 1]


def count_documents(docs: DataFrame, text: str, terms: KeyFilter) -> DataFrame:
    """(term, n): how many rows hold each term that passes the filter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, others = Counter(), set()
        for batch in batches:
            for t in batch.column(0).to_pylist():
                words = {w.lower() for w in set(_WORD.findall(t or ""))} - others
                new = [w for w in words if w not in totals]
                passed = terms.may_hold(np.array([term_key(w) for w in new], dtype=np.int64)).tolist()
                left_out = {w for w, p in zip(new, passed) if not p}
                totals.update(words - left_out)
                others |= left_out
            if len(others) > 1_000_000:
                others.clear()
            if len(totals) > 1_000_000:
                yield flush(totals)
        yield flush(totals)

    def flush(totals: Counter) -> pa.RecordBatch:
        rows = pa.RecordBatch.from_pydict({"term": pa.array([*map(term_key, totals)], pa.int64()), "n": pa.array([*totals.values()], pa.int64())})
        totals.clear()
        return rows

    return docs.select(text).mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


def revealing_terms(docs: DataFrame, text: str, scanned: DataFrame, min_contexts: int, generalise: float) -> DataFrame:
    """(entity, term, disclosure) of the terms that reveal at least the share `generalise` of an entity."""
    scratch = Scratch(docs.sparkSession)
    near = scanned.select(F.explode("contexts").alias("c")).select("c.*")
    # A context is counted once, a document once for each entity and term.
    by_context = near.groupBy("entity", "term", "context").agg(F.count_if("first").alias("n"))
    met = scratch.write(by_context.groupBy("entity", "term").agg(F.sum("n").alias("both"), F.count(F.lit(1)).alias("contexts")), "terms-near-entities")
    # How much of one surrounding another one shares, on average over all pairs of them.
    number = near.groupBy("entity").agg(F.count_distinct("context").alias("number"))
    squares = met.groupBy("entity").agg(F.sum("contexts").alias("all"), F.sum(F.col("contexts") * F.col("contexts")).alias("squares"))
    shared = (F.col("squares") - F.col("all")) / ((F.col("number") - 1) * F.col("all"))
    varied = number.where(F.col("number") >= min_contexts).join(squares, "entity").where(shared <= MAX_SHARED).select("entity")
    together = scratch.write(met.where(F.col("contexts") >= min_contexts).join(varied, "entity"), "terms-in-question")
    entities = scanned.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    terms = KeyFilter.of(together, "term")
    if not terms:
        return together.select("entity", "term", F.lit(1.0).alias("disclosure"))
    counted = together.join(count_documents(docs, text, terms), "term").join(entities, "entity")
    likely, share = F.least(F.col("both") / F.col("n"), F.lit(1.0)), F.col("n_entity") / scanned.count()
    # An entity that every document has is no secret.
    return counted.where(share < 1).select("entity", "term", (1 - F.log(likely) / F.log(share)).alias("disclosure")).where(F.col("disclosure") >= generalise)


def find_disclosures(docs: DataFrame, keep: list[str], text: str = "text", generalise: float = 0.8, remove: float = 0.95,
                     min_contexts: int = 3, reach: int = 80) -> DataFrame:
    """Per row: the columns `keep` and `spans` (kind, start, end, action), by start: the personal
    data itself, to be replaced, and spans of the kind `term`, to be generalised or removed."""
    scratch = Scratch(docs.sparkSession)
    scanned = expand_rows(docs, keep, [text], SCANNED, lambda: _scanner(reach)).withColumn("__row", F.monotonically_increasing_id())
    scanned = scratch.write(scanned, "personal-data", "zstd")
    revealing = scratch.write(revealing_terms(docs, text, scanned, min_contexts, generalise), "revealing-terms")
    near = scanned.select("__row", F.explode("contexts").alias("c")).select("__row", "c.entity", "c.term", "c.start", "c.end")
    action = F.when(F.max("disclosure") >= remove, "remove").otherwise("generalise")
    places = near.join(revealing, ["entity", "term"]).groupBy("__row", "start", "end").agg(action.alias("action"))
    added = places.groupBy("__row").agg(F.collect_list(F.struct(F.lit("term").alias("kind"), "start", "end", "action")).alias("__added"))
    joined = scanned.join(added, "__row", "left")
    # Terms come after personal data, which they never overlap.
    spans = F.when(F.col("__added").isNull(), F.col("spans")).otherwise(
        F.array_sort(F.concat("spans", "__added"), lambda a, b: (a["start"] - b["start"]).cast("int")))
    return joined.select(*keep, spans.alias("spans"))


def sanitised(text: Column | str, spans: Column | str) -> Column:
    """`text` with its spans replaced: personal data by its kind, a generalised term by the
    kind of word it is, and removed terms by nothing."""
    def general(word: str) -> str:
        return "[number]" if word.isdigit() else "[name]" if word[:1].isupper() else "[word]"

    @F.pandas_udf("string")
    def replace(texts: pd.Series, all_spans: pd.Series) -> pd.Series:
        results = []
        for t, found in zip(texts, all_spans):
            parts, at = [], 0
            for s in found if t else ():
                if s["end"] <= at:
                    continue
                parts.append(t[at:s["start"]])
                if s["action"] != "remove":
                    parts.append(f"[{s['kind']}]" if s["action"] == "replace" else general(t[s["start"]:s["end"]]))
                at = s["end"]
            results.append("".join([*parts, t[at:]]) if t else t)
        return pd.Series(results, dtype=object)

    return replace(text, spans)
