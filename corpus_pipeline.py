"""Prepares a corpus for training: drops poor, repeated and nearly repeated documents and packs the rest.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, source_dir)``, works on
all documents that the one before kept, and returns them with their columns; the last
returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from martlens.llm.exact_dedup import drop_exact_duplicates
from martlens.llm.near_duplicates import drop_near_duplicates
from martlens.llm.packing import pack_documents
from martlens.llm.quality import keep_good, learn_quality
from martlens.llm.staging import documents, staged
from martlens.sources.lake import join


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a compression classifier, learned from the ``labels`` table, finds good."""
    return keep_good(docs, learn_quality(docs, spark.read.parquet(join(source_dir, "labels.parquet"))))


def drop_repeated_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs, words=5, percent=80)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' token pieces and their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_repeated_texts),
    ("near dedup", drop_similar_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to the shared folder and read again."""
    docs = documents(spark, source_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
