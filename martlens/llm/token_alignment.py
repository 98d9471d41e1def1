"""Alignment of two tokenizers: which of their tokens end together, and how often.

Both tokenizers spell the same bytes, so a text's tokens are compared by the bytes at which
they end.  Tokens of a batch stay flat Arrow columns: a running sum of token lengths gives the
ends, and a hash join on text and end links a token of one tokenizer with one of the other.
Between two such ends lies a group of tokens that cover the same bytes.

Links are counted over the whole corpus, partly in each task and then by Spark.  Of two tokens
that end together one ends with the other, so the vocabularies alone bound the number of
different pairs: it is at most the length of all their tokens.  That is why the counts can go
to every task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlens.llm.byte_bpe import PATTERN
from martlens.llm.staging import documents, in_parts, staged

# A task works on so many bytes of text at a time, or on one longer text.
PART_BYTES = 1 << 18
# A task merges its partial counts when it holds so many.
PARTIAL_COUNTS = 1_000_000


@dataclass
class Vocabulary:
    """Encodes texts, each with a space before it, and knows the bytes of every token."""

    encode: object
    tokens: pa.Array
    lengths: np.ndarray


def _vocabulary(encode, tokens: list[bytes]) -> Vocabulary:
    return Vocabulary(encode, pa.array(tokens, pa.binary()), np.array([len(t) for t in tokens], np.int64))


def _byte_level_characters() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary: printable Latin-1 stands for itself, the rest follow from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {chr(b if b in printable else next(others)): b for b in range(256)}


@lru_cache(maxsize=1)
def byte_level_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE from a ``tokenizers`` file whose ids are in the order of its merges.

    Names of special tokens are ordinary text.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["content"] for token in stored["added_tokens"]}
    byte = _byte_level_characters()
    ranks = {bytes(byte[c] for c in entry): i for entry, i in stored["model"]["vocab"].items() if entry not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    tokenizer = tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _vocabulary(lambda texts: [tokenizer.encode_ordinary(" " + text) for text in texts], tokens)


@lru_cache(maxsize=1)
def piece_vocabulary(path: str) -> Vocabulary:
    """A ``sentencepiece`` model, which puts the space before a text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    byte = re.compile("<0x([0-9A-F]{2})>")
    tokens = [bytes([int(byte.fullmatch(p)[1], 16)]) if byte.fullmatch(p) else p.replace("▁", " ").encode() for p in pieces]
    return _vocabulary(lambda texts: model.encode(texts, num_threads=1), tokens)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + PART_BYTES, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def _lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """Lists of so many values each, one after the other."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values)


def _packed(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """So many ids each as little-endian 32-bit integers."""
    offsets = np.append(0, 4 * np.cumsum(counts)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<i4"))])


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a packed column, and where those of each row begin (and end)."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1] // 4
    ids = np.frombuffer(data, "<i4") if data else np.zeros(0, np.int32)
    return ids[offsets[0] : offsets[-1]], offsets - offsets[0]


def _encoded(vocabulary: Vocabulary, texts: list[str]) -> tuple[pa.Array, pa.Array]:
    """Token ids by text, and the bytes that they spell."""
    ids = pa.array(vocabulary.encode(texts), pa.list_(pa.int32()))
    spelled = _lists(vocabulary.tokens.take(ids.flatten()), pc.list_value_length(ids).to_numpy())
    return ids, pc.binary_join(spelled, b"")


def _ends(vocabulary: Vocabulary, ids: pa.Array, name: str) -> pa.Table:
    """``text, end, name_at``: where each token ends in its text, and its place among all tokens."""
    text, flat = pc.list_parent_indices(ids), ids.flatten()
    lengths = vocabulary.lengths[flat.to_numpy()]
    total = np.append(0, np.cumsum(lengths))
    first = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy()))[:-1]
    end = total[1:] - total[first][text.to_numpy()]
    return pa.table({"text": text, "end": end, f"{name}_at": np.arange(len(flat))})


def _ids_by_group(ids: np.ndarray, last: np.ndarray) -> pa.Array:
    """Ids of each group, which ends with the token at ``last``, joined by commas."""
    return pc.binary_join(_lists(pa.array(ids).cast(pa.string()), np.diff(last, prepend=-1)), ",")


def align(texts: pa.Array, a: Vocabulary, b: Vocabulary) -> pa.Table:
    """For each text ``n_a, n_b``, its ``groups`` written out, and the ids ``a`` and ``b`` of its links.

    A text that either tokenizer changes has no tokens, and neither has an empty or null one.
    """
    kept = texts.fill_null("")
    spaced = pc.binary_join_element_wise("", kept, " ").cast(pa.binary())
    plain = kept.to_pylist()
    (ids_a, bytes_a), (ids_b, bytes_b) = _encoded(a, plain), _encoded(b, plain)
    same = pc.and_(pc.and_(pc.equal(bytes_a, spaced), pc.equal(bytes_b, spaced)), pc.not_equal(kept, ""))
    none = pa.scalar([], ids_a.type)
    ids_a, ids_b = pc.if_else(same, ids_a, none), pc.if_else(same, ids_b, none)

    links = _ends(a, ids_a, "a").join(_ends(b, ids_b, "b"), ["text", "end"], join_type="inner", use_threads=False)
    links = links.select(["text", "a_at", "b_at"]).sort_by("a_at")  # tokens have bytes, so each end is one token's
    at_a, at_b = links["a_at"].to_numpy(), links["b_at"].to_numpy()
    flat_a, flat_b = ids_a.flatten().to_numpy(), ids_b.flatten().to_numpy()
    counts = np.bincount(links["text"].to_numpy(), minlength=len(texts))
    groups = pc.binary_join_element_wise(_ids_by_group(flat_a, at_a), _ids_by_group(flat_b, at_b), "|")
    return pa.table(
        {
            "n_a": pc.list_value_length(ids_a),
            "n_b": pc.list_value_length(ids_b),
            "groups": pc.binary_join(_lists(groups, counts), ";"),
            "a": _packed(flat_a[at_a], counts),
            "b": _packed(flat_b[at_b], counts),
        }
    )


def _aligner(byte_level_path: str, piece_path: str, schema: pa.Schema):
    def align_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level_vocabulary(byte_level_path), piece_vocabulary(piece_path)
        for batch in _parts(batches):
            found = align(batch["text"], a, b)
            yield from found.add_column(0, "doc_id", batch["doc_id"]).cast(schema).combine_chunks().to_batches()

    return align_all


def aligned_documents(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """``doc_id, n_a, n_b, groups, a, b`` for every row of ``docs``; A is the byte-level tokenizer, B the other.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``.  ``a`` and ``b`` are the last ids of each group, which end
    together, as little-endian 32-bit integers.  Texts that are null, empty or changed by a tokenizer have no groups.  Repeated rows give
    equal rows, and columns other than ``doc_id`` and ``text`` play no part.
    """
    texts = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].cast("string").alias("text"))
    columns = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("groups", pa.string()), ("a", pa.binary()), ("b", pa.binary())]
    schema = "doc_id bigint, n_a bigint, n_b bigint, groups string, a binary, b binary"
    return texts.mapInArrow(_aligner(byte_level_path, piece_path, pa.schema(columns)), schema)


def _count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = pa.table({"a": pa.array([], pa.int32()), "b": pa.array([], pa.int32()), "links": pa.array([], pa.int64())})

    def merged(table: pa.Table) -> pa.Table:
        return table.group_by(["a", "b"], use_threads=False).aggregate([("links", "sum")]).rename_columns(["a", "b", "links"])

    for batch in in_parts(batches):
        links = pa.table({"a": _unpacked(batch["a"])[0], "b": _unpacked(batch["b"])[0]})
        part = links.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["a", "b", "links"])
        counts = pa.concat_tables([counts, part])
        if len(counts) > PARTIAL_COUNTS:
            counts = merged(counts)
    yield from merged(counts).combine_chunks().to_batches()


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, links, best``: how many links join two ids, and whether none of B's has more."""
    counts = aligned.select("a", "b").mapInArrow(_count_links, "a int, b int, links bigint").groupBy("a", "b").agg(F.sum("links").alias("links"))
    return counts.withColumn("best", F.col("links") == F.max("links").over(W.partitionBy("b")))


def _scorer(counts):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, links, best = counts.value
        for batch in in_parts(batches):
            (a, begins), (b, _) = _unpacked(batch["a"]), _unpacked(batch["b"])
            at = np.searchsorted(keys, _pair_key(a, b))
            sums = [np.diff(np.append(0, np.cumsum(values[at]))[begins]) for values in (best, links)]
            columns = [*(batch[c] for c in ("doc_id", "n_a", "n_b", "groups")), *map(pa.array, (np.diff(begins).astype(np.int64), *sums))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "groups", "n_links", "n_best", "count_sum"])

    return score


def _pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a.astype(np.int64) << 32) | b


def score_alignment(aligned: DataFrame) -> DataFrame:
    """``doc_id, n_a, n_b, groups, n_links, n_best, count_sum``: each document's links by their counts in all of ``aligned``.

    ``n_best`` are links whose pair is the most common one of its B id, ``count_sum`` adds up the counts of all.
    """
    counts = pair_counts(aligned).toArrow()
    keys = _pair_key(counts["a"].to_numpy(), counts["b"].to_numpy())
    order = np.argsort(keys)
    sent = (keys[order], counts["links"].to_numpy()[order], counts["best"].to_numpy()[order].astype(np.int64))
    broadcast = aligned.sparkSession.sparkContext.broadcast(sent)
    schema = "doc_id bigint, n_a bigint, n_b bigint, groups string, n_links bigint, n_best bigint, count_sum bigint"
    return aligned.mapInArrow(_scorer(broadcast), schema)


def corpus_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alignment of every text of ``documents`` with the tokenizers in ``$TOKENIZER_DIR``, its groups as SHA-256."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = aligned_documents(documents(spark, source_dir), *paths)
    hashed = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    scored = score_alignment(staged(aligned.withColumn("groups", hashed), "aligned"))
    return scored.select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
