"""Exact duplicates of texts, found with a Bloom filter over text hashes.

Almost every text of a corpus occurs once, so grouping all of them is wasted
work.  The first pass counts how often each cell of a hash table is hit and
keeps the cells hit more than once as a bitmap: a Bloom filter, with one hash
function, of the hashes that may repeat.  The second pass probes it: rows that
miss are unique and pass straight through; only the others are shuffled and
grouped by their full SHA-256.  False positives cost a little shuffling and
never change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.membership import bitmap, bitmap_size, cell, probe, split, without
from martlens.llm.staging import documents, staged


def text_sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text in UTF-8; null counts as empty."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their UTF-8 bytes are; null counts as empty.  Of equal
    texts the row with the largest id is kept, and a known id wins over null;
    of rows that repeat both id and text exactly one is kept.  Other columns,
    whatever their names, play no part; an empty table gives an empty result.
    """
    fingerprints = staged(
        docs.select(docs[id_column].alias("doc_id"), text_sha256(docs[text_column]).alias("text_sha256")), "fingerprints"
    )
    bits = bitmap_size(fingerprints.count())
    at = cell(bits, "text_sha256")
    repeated = fingerprints.groupBy(at.alias("cell")).agg(F.count("*").alias("hits")).where("hits > 1")
    marked = staged(probe(fingerprints, bitmap(repeated), at, "may_repeat"), "probed")

    unique = marked.where(~F.col("may_repeat")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    rows = staged(marked.where("may_repeat").groupBy("text_sha256", "doc_id").agg(F.count("*").alias("copies")), "suspects")
    groups = staged(
        rows.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")), "groups"
    )
    grouped = rows.join(groups, "text_sha256").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return unique.unionByName(grouped.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that ``exact_duplicates`` keeps, with all their columns; order is not kept.

    Of rows that repeat both id and text any one is kept.
    """
    found = exact_duplicates(docs, id_column, text_column).where(~F.col("kept"))
    same_id = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    gone = staged(found.select("doc_id", "text_sha256", same_id.alias("same_id")).distinct(), "dropped")
    key = [docs[id_column], text_sha256(docs[text_column])]
    kept = without(docs, gone.select(F.col("doc_id").alias("_gone_id"), F.col("text_sha256").alias("_gone_text")), key)
    # Ids that occur several times with the text that stays: one of their rows comes back.
    repeated = gone.where("same_id").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text"))
    suspects, _ = split(docs, repeated, key)
    matches = key[0].eqNullSafe(repeated["_kept_id"]) & (key[1] == repeated["_kept_text"])
    once = suspects.join(repeated, matches).dropDuplicates(["_kept_id", "_kept_text"]).drop("_kept_id", "_kept_text")
    return kept.unionByName(once)


def corpus_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicates over the whole ``documents`` table."""
    return exact_duplicates(documents(spark, source_dir))
