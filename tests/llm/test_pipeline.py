"""The corpus pipeline and each of its stages on small made-up tables."""

import os
import random

import pytest

import corpus_pipeline
from shelfscope.llm.curve_packing import PIECES

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names that the operators use themselves.
CLASHING = {"key": 1, "text_key": "x", "code": 2.5, "removed_lines": True, "score": "high", "rejected": None, "place": 3, "item_id": 4, "component_id": 5, "row_id": 6}


def prose(rng, lang, words):
    # Made-up words, with letters of their own for each language.
    letters = {"en": "etaoinsh", "de": "ernistüß"}[lang]
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def save(spark, folder, documents, items):
    spark.createDataFrame(documents, COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))


def test_pipeline_keeps_clean_documents_and_drops_the_others(spark, scratch):
    rng = random.Random(5)
    texts = {i: "\n".join(prose(rng, "en" if i % 2 else "de", 15) for _ in range(12)) for i in range(60)}
    passage, item = "\n".join(prose(rng, "en", 20) for _ in range(4)), prose(rng, "en", 40)
    texts |= {100 + i: texts[7] for i in range(20)}  # exact copies
    texts |= {200 + i: f"{prose(rng, 'en', 90)}\n{passage}\n{prose(rng, 'en', 90)}" for i in range(3)}
    texts |= {300: f"{prose(rng, 'en', 60)} {item} {prose(rng, 'en', 60)}", 400: "12 34 !", 401: None, 402: ""}
    rows = [(i, t, None if t is None or i >= 400 else "en" if i % 2 or i >= 100 else "de", "s", len(t or "")) for i, t in texts.items()]
    save(spark, scratch, rows, [(1, item), (2, None)])
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {p.doc_id for p in pieces} == {*range(60), 200, 201, 202}
    # The repeated passage stays in its first document only.
    tokens = {p.doc_id: p.doc_tokens for p in pieces}
    assert tokens[200] > 1.2 * tokens[201] and tokens[200] > 1.2 * tokens[202]


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_stages_take_odd_rows_empty_tables_and_clashing_columns(spark, scratch, kind):
    rng = random.Random(6)
    long = "\n".join(prose(rng, "en", 30) for _ in range(300))
    texts = [None, "", " \n", "same words here", "same words here", long, long, *[prose(rng, "de", 80) for _ in range(9)]]
    rows = [(None if i % 5 == 4 else i // 2, t, None if i % 3 else "de", None, None) for i, t in enumerate(texts)] if kind == "odd" else []
    save(spark, scratch, rows, [(1, texts[8])] if rows else [])
    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet")).selectExpr("*", *[f"{'NULL' if v is None else repr(v)} AS {c}" for c, v in CLASHING.items()])
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch)
        found = result.collect()
        if name == "packing":
            assert result.columns == ["doc_id", *[c.split()[0] for c in PIECES.split(", ")]]
            assert sum(p.start == 0 for p in found) == len(rows)
        else:
            assert result.columns == docs.columns and len(found) <= len(rows)
