"""One job per operator, over the corpus tables of a folder.

`documents` has doc_id, text, lang, source and n_chars; `pages` has page_id, url and html;
`benchmark` has item_id and text; `embeddings` has vec_id and embedding.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import (
    curve_packing, decontamination, disclosure, hamming_search, html_wrappers, kd_sharding, language_id, license_scan, line_dedup, link_trust, periodic_runs, simhash,
    token_alignment,
)
from shelfscope.llm.license_scan import Template
from shelfscope.llm.link_trust import Rule
from shelfscope.session import configure
from shelfscope.sources.tables import read_table

# Rules of the URL filter: verdict, host, start of the path.
URL_RULES = [
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
]
# Words in host names that mark seeds of distrust.
BLOCKED_HOST_WORDS = ["adult", "ads", "bets", "betting", "casino", "escort", "gambling", "pills", "poker", "porn", "tracker", "viagra", "warez", "xxx"]

# Phrases that name a license, found wherever their words stand in a row.
LICENSE_PHRASES = [
    Template("mit", "under the mit license", 1.0, exact=True), Template("apache-2", "apache license version 2", 1.0, exact=True),
    Template("cc-by-nc", "cc by nc", 1.0, exact=True),
]
# Opening sentences of license texts, and common notices.
LICENSE_TEXTS = [
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
             "to deal in the Software without restriction"),
    Template("apache-2", "Licensed under the Apache License; you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
             phrase="GNU General Public License"),
    Template("gpl", "licensed under the GNU General Public License", phrase="GNU General Public License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial International License", phrase="Attribution-NonCommercial"),
    Template("all-rights-reserved", "all rights reserved", 1.0, phrase="all rights reserved"),
]


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A corpus table. Long texts travel to Python in batches of 1,000 rows."""
    configure(spark).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return read_table(spark, folder, name)


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars."""
    pages = html_wrappers.extract_main_text(corpus_table(spark, folder, "pages"), link_trust.host_of("url"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that stand in an earlier one: doc_id, text, removed_lines."""
    return line_dedup.remove_repeated_passages(corpus_table(spark, folder, "documents").select("doc_id", "text"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = corpus_table(spark, folder, "documents")
    learned = language_id.learn_dictionaries(docs.where(~language_id.held_out("doc_id")))
    found = language_id.identify(docs.select("doc_id", "text"), learned)
    return found.select("doc_id", language_id.held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected")


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k nearest embeddings by binary code for every hundredth id. Vectors of
    another length than most have no code."""
    vectors = corpus_table(spark, folder, "embeddings")
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().where("n > 0")
    most = lengths.orderBy(F.desc("count"), F.desc("n")).first()
    sized = most["n"] if most else 0
    codes = vectors.select(F.col("vec_id").alias("id"), hamming_search.binary_code("embedding", sized).alias("code"))
    return hamming_search.nearest_codes(codes, codes.where("id % 100 = 0"), k)


def pack_documents(spark: SparkSession, folder: str, length: int = 2048, tokenizers: str | None = None) -> DataFrame:
    """All documents cut into full sequences. `tokenizers` is the folder of the
    vocabulary, by default the one that TOKENIZER_DIR names."""
    vocabulary = curve_packing.Vocabulary.read(tokenizers or os.environ["TOKENIZER_DIR"])
    return curve_packing.pack(corpus_table(spark, folder, "documents"), vocabulary, length)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and texts in every document."""
    found = license_scan.find_templates(corpus_table(spark, folder, "documents"), LICENSE_PHRASES + LICENSE_TEXTS, ["doc_id"])
    base, others = F.array_distinct("places.label"), F.array_distinct("matches.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"), F.array_join(F.sort_array(F.array_union(base, others)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("matches.containment"), F.lit(0.0))).alias("score"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Every document's shard; shards have near-equal bytes and hold equal texts together."""
    docs = corpus_table(spark, folder, "documents")
    metadata = {"length": F.log2(F.octet_length("text") + 1), "lang": F.crc32("lang"), "source": F.crc32("source"), "doc_id": F.col("doc_id")}
    placed = kd_sharding.shard_documents(docs, shards, metadata)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(corpus_table(spark, folder, "documents"), ["doc_id"], shingle=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, whole or edited."""
    return decontamination.find_leaks(corpus_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), ["doc_id"])


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for every page's url."""
    return link_trust.judge_urls(corpus_table(spark, folder, "pages"), URL_RULES, BLOCKED_HOST_WORDS)


def report_periodic_runs(docs: DataFrame) -> DataFrame:
    """How much every document repeats itself: its number of runs, the run with most periods
    (exponent_milli: in thousandths), and digests of all runs and of the collapsed text."""
    found = periodic_runs.find_runs(docs, ["doc_id"])
    # Numbers of periods are compared as fractions, without rounding.
    by_periods = F.expr("""array_sort(runs, (a, b) -> int(CASE
        WHEN a.length * b.period != b.length * a.period THEN sign(b.length * a.period - a.length * b.period)
        WHEN a.start != b.start THEN sign(a.start - b.start) ELSE sign(a.period - b.period) END))""")
    most = F.try_element_at(by_periods, F.lit(1))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def align_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How every document's tokens correspond between two tokenizers, and how usual that is.
    `tokenizers` is the folder of the vocabularies, by default the one that TOKENIZER_DIR names."""
    pair = token_alignment.TokenizerPair.read(tokenizers or os.environ["TOKENIZER_DIR"])
    aligned = token_alignment.align_tokens(corpus_table(spark, folder, "documents"), pair, ["doc_id"], digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document and the terms that reveal it: numbers by kind, a
    digest of the data's own places, and all spans as kind:start:end."""
    found = disclosure.find_disclosures(corpus_table(spark, folder, "documents"), ["doc_id"])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = written(F.filter("spans", lambda s: s["kind"].isin(disclosure.KINDS)))
    return found.select("doc_id", *map(number, disclosure.KINDS), F.sha2(base, 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
