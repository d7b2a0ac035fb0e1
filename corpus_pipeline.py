"""Prepare a corpus for training: drop what is no language, junk and copies, then pack the rest.

Each stage takes (spark, docs, root), works on all documents that the stage
before kept, and returns a table.  `root` is the corpus folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crease.llm import language_id, near_duplicates, packing, quality_rules
from crease.llm.tables import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text is in no language that the corpus' labels teach; without labels, those without a letter."""
    return language_id.in_known_language(docs, language_id.fit(*language_id.training_sample(docs)))


def keep_prose(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.passing(docs, "prose-1")


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies keep one document."""
    return near_duplicates.one_of_each(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents' tokens in training sequences; the result holds the tokens."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("quality rules", keep_prose),
    ("near-duplicate removal", keep_one_copy),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder; each result is written before the next stage reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
