"""Byte-level BPE encoding and decoding of whole texts of any length.

A text of up to ``CHUNK_CHARS`` characters is encoded where it lies.  A longer one is cut
into overlapping chunks that are pre-tokenised in parallel.  A chunk that begins inside a
pre-token finds wrong boundaries at first; from the first boundary that it shares with the
chunk before, both agree, since matching depends only on what follows.  The text is cut
there, and the pieces are encoded in parallel and joined in order.  Where a chunk shares no
boundary with the one before (a single run longer than the overlap), the rest of the text is
one piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlens.llm.staging import documents, staged

# The split pattern that the rank file's vocabulary was made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No match depends on more characters after its start than this, but for runs that it ends in.
LOOKAHEAD = 3

CHUNK_CHARS = 32768
OVERLAP_CHARS = 512


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> list[bytes]:
    ranks = load_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _encode_text(path: str, text: str) -> bytes:
    return np.array(encoding(path).encode_ordinary(text), dtype="<u4").tobytes()


def boundaries(window: str, first: int, last: bool) -> list[int]:
    """Ends of pre-tokens of a part of a text that begins at ``first``, as far as the part decides them.

    Ends after white space are left out: what follows decides how a run of white space is split.
    """
    found = []
    for match in regex.finditer(PATTERN, window):
        undecided = match.start() + LOOKAHEAD > len(window) or match.end() == len(window)
        if not (undecided and not last) and not match[0][-1].isspace():
            found.append(first + match.end())
    return found


def _chunks(chunk: int, overlap: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"]):
                text = text.as_py()
                count = -(-len(text) // chunk)
                windows = [text[max(0, i * chunk - overlap) : (i + 1) * chunk + overlap] for i in range(count)]
                columns = [pa.array([row] * count), pa.array(range(count), pa.int64()), pa.array(windows), pa.array([len(text)] * count)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "chunk", "text", "chars"])

    return cut


def _pretokeniser(chunk: int, overlap: int):
    def pretokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for index, text, chars in zip(*(batch[c].to_pylist() for c in ("chunk", "text", "chars"))):
                first, end = max(0, index * chunk - overlap), (index + 1) * chunk
                ends = boundaries(text, first, first + len(text) == chars)
                heads.append([e for e in ends if e <= index * chunk + overlap])
                tails.append([e for e in ends if e >= end - overlap])
            columns = [batch["row"], batch["chunk"], pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "chunk", "head", "tail"])

    return pretokenise


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text, cuts in zip(batch["row"].to_pylist(), batch["text"], batch["cuts"].to_pylist()):
            text, starts = text.as_py(), [0, *sorted(cuts)]
            pieces = [text[a:b] for a, b in zip(starts, [*starts[1:], None])]
            columns = [pa.array([row] * len(pieces)), pa.array(range(len(pieces)), pa.int64()), pa.array(pieces)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "piece", "text"])


def _encoder(path: str, keys: list[str]):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array([_encode_text(path, text.as_py() or "") for text in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in keys), ids], [*keys, "ids"])

    return encode


def _encode_long(texts: DataFrame, ranks_path: str, chunk: int, overlap: int) -> DataFrame:
    rows = staged(texts.withColumn("row", F.monotonically_increasing_id()), "long-texts")
    chunks = rows.select("row", "text").mapInArrow(_chunks(chunk, overlap), "row bigint, chunk bigint, text string, chars bigint")
    ends = chunks.repartition("row", "chunk").mapInArrow(
        _pretokeniser(chunk, overlap), "row bigint, chunk bigint, head array<bigint>, tail array<bigint>"
    )
    in_order = W.partitionBy("row").orderBy("chunk")
    shared = F.array_min(F.array_intersect("head", F.lag("tail").over(in_order)))
    cuts = ends.select("row", "chunk", shared.alias("cut")).where("chunk > 0")
    # After a chunk that shares no boundary, later ones may agree with each other and still be wrong.
    synchronised = cuts.withColumn("lost", F.sum(F.col("cut").isNull().cast("int")).over(in_order)).where("lost = 0")
    found = synchronised.groupBy("row").agg(F.collect_list("cut").alias("cuts"))
    empty = F.array().cast("array<bigint>")
    whole = rows.join(found, "row", "left").select("row", "text", F.coalesce("cuts", empty).alias("cuts"))
    pieces = whole.mapInArrow(_pieces, "row bigint, piece bigint, text string").repartition("row", "piece")
    encoded = pieces.mapInArrow(_encoder(ranks_path, ["row", "piece"]), "row bigint, piece bigint, ids binary")
    parts = F.array_sort(F.collect_list(F.struct("piece", F.hex("ids").alias("ids"))))
    joined = encoded.groupBy("row").agg(F.unhex(F.array_join(parts["ids"], "")).alias("ids"))
    return rows.select("row", "doc_id").join(joined, "row").select("doc_id", "ids")


def encode_documents(
    docs: DataFrame, ranks_path: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS
) -> DataFrame:
    """``doc_id, ids`` for every document: its tokens as little-endian unsigned 32-bit integers.

    Special tokens' names are ordinary text.  Null and empty texts have no tokens.  Repeated
    rows each get a row; columns other than ``doc_id`` and ``text`` play no part.
    """
    texts = docs.select(docs["doc_id"].alias("doc_id"), F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    is_long = F.length("text") > chunk_chars
    short = texts.where(~is_long).mapInArrow(_encoder(ranks_path, ["doc_id"]), f"doc_id {kind}, ids binary")
    return short.unionByName(_encode_long(texts.where(is_long), ranks_path, chunk_chars, overlap_chars))


def _decoder(path: str, names: list[str]):
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_bytes(path)
        for batch in batches:
            texts = [b"".join([table[i] for i in np.frombuffer(ids.as_py(), "<u4").tolist()]) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*names, "decoded"])

    return decode


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The rows with ``decoded``, the bytes of their ``ids``; whole texts are valid UTF-8."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decoder(ranks_path, encoded.columns), f"{schema}, decoded binary")


def corpus_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every text of ``documents``, encoded and decoded again."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_documents(documents(spark, source_dir), ranks_path)
    return decode_documents(encoded, ranks_path).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
