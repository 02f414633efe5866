"""From raw documents to training sequences, stage by stage.

Each stage takes the documents that its predecessor kept. `run` writes every stage's
result and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import curve_packing, decontamination, language_id, line_dedup, simhash
from shelfscope.llm.jobs import corpus_table
from shelfscope.operators.materialize import Scratch


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or hardly a margin."""
    learned = language_id.learn_dictionaries(docs.where(~language_id.held_out("doc_id")))
    return language_id.identify(docs, learned).where(~F.col("rejected")).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left."""
    cleaned = line_dedup.remove_repeated_passages(docs)
    kept = cleaned.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or edited."""
    keys = {"__text_hash": F.xxhash64("text"), "__text_crc": F.crc32("text")}
    keyed = docs.withColumns(keys)
    leaks = decontamination.find_leaks(keyed, corpus_table(spark, sf_dir, "benchmark"), list(keys))
    return keyed.join(Scratch(spark).write(leaks.select(*keys).distinct(), "leaks"), list(keys), "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in full training sequences."""
    return curve_packing.pack(docs, curve_packing.Vocabulary.read(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("language", keep_known_languages),
    ("repeated passages", cut_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    scratch = Scratch(spark)
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = scratch.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        scratch.drop(docs)
        docs = result
    return docs
