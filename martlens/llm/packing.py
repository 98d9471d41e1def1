"""Packing of tokenised documents into sequences of a fixed length with little padding.

Documents are cut into pieces that fit a sequence.  How many pieces there are of each
length is a small histogram, whatever the size of the corpus, and choosing which lengths
share a sequence is the cutting-stock problem.  It is solved by column generation: a linear
program over patterns of lengths, to which a knapsack over the current prices adds the most
valuable pattern until none improves it.  The patterns' shares are rounded down, and what is
left over (a few pieces for each length) is packed first-fit.

The solution says, for every length, which ranks go to which pattern.  Pieces are ranked
within their length, and each finds its sequence from its rank alone.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlens.llm.staging import documents, in_parts, staged

SEQUENCE_TOKENS = 2048
END_ID = 1

# Lengths are rounded up to at most so many sizes.
SIZES = 128
# The linear program ends when its patterns are proven to be within this share of the optimum.
TOLERANCE = 1e-3
# It also ends when so many knapsack tables in a row save less than a tenth of that share.
PATIENCE = 10
SMALLEST_PIVOT = 1e-6
PIVOTS_PER_SIZE = 50

CACHED_WORDS = 500_000
CACHED_WORD_CHARS = 40

# Letters that are one character each in every normal form, then common marks.
PLAIN_WORD = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([.,;:!?]*)")


def _byte_letters() -> dict[int, str]:
    """How a byte-level vocabulary writes the letters of a plain word.

    Printable Latin-1 characters stand for the byte of their number, the other bytes for
    characters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    byte = [chr(b if b in printable else next(others)) for b in range(256)]
    return {c: "".join(byte[b] for b in chr(c).encode()) for c in range(256)}


class WordTokenizer:
    """Ids of a tokenizer with a bounded memory of words seen.

    The tokenizer lower-cases, never joins text across spaces, and never letters with other
    signs.  So a word of plain letters goes straight to its byte-pair model, once in any case
    and with any marks after it; all other words take the tokenizer's whole way.
    """

    def __init__(self, path: str):
        # Spark runs one task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._known: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {"": b""}

    def _encode_whole(self, words: list[str]) -> list[bytes]:
        ids = []
        for begin in range(0, len(words), 5000):  # encodings are a hundred times larger than their ids
            found = self._tokenizer.encode_batch_fast(words[begin : begin + 5000], add_special_tokens=False)
            ids.extend(np.array(e.ids, dtype="<u4").tobytes() for e in found)
        return ids

    def _encode_plain(self, letters: str, marks: str) -> bytes:
        parts, letters = self._parts, letters.lower()
        if letters not in parts:
            if len(parts) > CACHED_WORDS:
                parts.clear()
                parts[""] = b""
            tokens = self._model.tokenize(letters.translate(self._letters))
            parts[letters] = b"".join([token.id.to_bytes(4, "little") for token in tokens])
        if marks not in parts:
            parts[marks] = self._encode_whole([marks])[0]
        return parts[letters] + parts[marks]

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        ids, others = {}, []
        for word in words:
            plain = PLAIN_WORD.fullmatch(word) if len(word) <= CACHED_WORD_CHARS else None
            if plain:
                ids[word] = self._encode_plain(plain[1], plain[2])
            else:
                others.append(word)
        ids.update(zip(others, self._encode_whole(others)))
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        known = self._known
        new = [word for word in set(words) if word not in known]
        if new:
            if len(known) > CACHED_WORDS:
                known.clear()
                new = list(set(words))
            known.update(self._encode(new))
        ids = b"".join([known[word] for word in words])
        for word in new:
            if len(word) > CACHED_WORD_CHARS:
                del known[word]
        return ids


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _cutter(path: str, length: int, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for batch in in_parts(batches):
            rows, starts, totals, pieces = [], [], [], []
            for row, text in enumerate(batch["text"]):
                ids = tokenizer.encode(text.as_py() or "") + end
                for begin in range(0, len(ids), 4 * length):
                    rows.append(row)
                    starts.append(begin // 4)
                    totals.append(len(ids) // 4)
                    pieces.append(ids[begin : begin + 4 * length])
            sizes = np.array([len(p) // 4 for p in pieces], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), *map(pa.array, (np.array(starts, np.int64), sizes, np.array(totals, np.int64))), pa.array(pieces, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return cut


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids`` for pieces of at most ``length`` tokens.

    Each document's ids end with ``end_id``; ``ids`` holds a piece's as little-endian unsigned
    32-bit integers.  A null or empty text is a piece with the end id alone.
    """
    texts = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].cast("string").alias("text"))
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return texts.mapInArrow(_cutter(tokenizer_path, length, end_id), schema)


def _knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The highest total price that fits each room from 0 to the capacity, any number of pieces of each size."""
    value = np.zeros(capacity + 1)
    for size, price in zip(sizes.tolist(), prices.tolist()):
        # One, two, four ... pieces of a size: together they make up every number that fits.
        while price > 0 and size <= capacity:
            value[size:] = np.maximum(value[size:], value[:-size] + price)
            size, price = 2 * size, 2 * price
    return value


def _filled(sizes: np.ndarray, prices: np.ndarray, value: np.ndarray, first: int) -> np.ndarray:
    """The pattern of one piece of the size at ``first`` and the most valuable pieces that fit beside it."""
    counts, room = np.zeros(len(sizes)), len(value) - 1 - int(sizes[first])
    counts[first] = 1
    while value[room] > 0:
        fits = int(sizes.searchsorted(room, side="right"))
        best = int((value[room - sizes[:fits]] + prices[:fits]).argmax())
        size = int(sizes[best])
        counts[best] += 1
        room -= size
        while room >= size and value[room - size] + prices[best] >= value[room] > 0:
            counts[best] += 1
            room -= size
    return counts


def _cheapest(patterns: np.ndarray, basis: np.ndarray, demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The basis (columns of ``patterns``) that meets the demand with the fewest sequences, and its inverse."""
    basis = basis.copy()
    inverse = np.linalg.inv(patterns[:, basis])
    for step in range(1, PIVOTS_PER_SIZE * len(demand)):
        worth = inverse.sum(axis=0) @ patterns
        worth[basis] = 0
        entering = int(worth.argmax())
        change = inverse @ patterns[:, entering]
        limits = np.where(change > SMALLEST_PIVOT, np.maximum(inverse @ demand, 0) / np.maximum(change, SMALLEST_PIVOT), np.inf)
        if worth[entering] <= 1 + TOLERANCE / 10 or not np.isfinite(limits.min()):
            break
        # Of the patterns that run out first, the one that changes most leaves: larger pivots keep the basis sound.
        leaving = int(np.where(limits <= limits.min() * (1 + 1e-9) + 1e-9, change, 0).argmax())
        basis[leaving] = entering
        if step % 50 == 0:  # rounding errors must not add up
            inverse = np.linalg.inv(patterns[:, basis])
        else:
            row = inverse[leaving] / change[leaving]
            inverse -= np.outer(change, row)
            inverse[leaving] = row
    return basis, np.linalg.inv(patterns[:, basis])


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns of counts by size) and how often to use each, fractions included.

    ``sizes`` are distinct and ascending.  The linear program starts with one pattern for each
    size and is solved by the simplex method.  Its prices go into a knapsack table, which gives
    for each size the most valuable pattern that holds it; those worth more than the sequence
    they fill join the program, which is solved again.

    It ends when the sequences used are within ``TOLERANCE`` of a proven lower bound, or when
    ``PATIENCE`` tables in a row have brought next to nothing.  Each size's demand is raised by
    a tiny share of its own, so that the simplex method does not go in circles.
    """
    demand = demand * (1 + 1e-6 * np.random.RandomState(0).permutation(len(sizes)) / len(sizes))
    patterns, basis = np.diag(capacity // sizes).astype(float), np.arange(len(sizes))
    bound, fewest, idle = float(sizes @ demand) / capacity, np.inf, 0
    while True:
        basis, inverse = _cheapest(patterns, basis, demand)
        used = np.maximum(inverse @ demand, 0)
        prices = inverse.sum(axis=0)
        value = _knapsack(sizes, prices, capacity)
        worth = prices + value[capacity - sizes]
        bound = max(bound, float(np.maximum(prices, 0) @ demand) / value[capacity])
        idle = 0 if used.sum() < fewest * (1 - TOLERANCE / 10) else idle + 1
        fewest = min(fewest, used.sum())
        better = np.flatnonzero(worth > 1 + TOLERANCE / 10)
        if used.sum() <= (1 + TOLERANCE) * bound or idle >= PATIENCE or not len(better):
            return patterns[:, basis], used
        new = np.array([_filled(sizes, prices, value, first) for first in better]).T
        patterns = np.hstack([patterns, np.unique(new, axis=1)])


def rounded_lengths(histogram: dict[int, int], most: int = SIZES) -> dict[int, int]:
    """The size that each length is rounded up to, itself a length that occurs.

    A size takes in shorter lengths as long as they add few tokens of padding, so common
    lengths stay exact, and all do if they are few.
    """
    allowed = 0.0
    while True:
        sizes: dict[int, int] = {}
        padding = size = 0
        for length in sorted(histogram, reverse=True):
            padding += histogram[length] * (size - length)
            if not sizes or padding > allowed:
                size, padding = length, 0
            sizes[length] = size
        if len(set(sizes.values())) <= most:
            return sizes
        allowed = max(1.2 * allowed, 1e-4 * sum(length * n for length, n in histogram.items()) / most)


@dataclass
class PackingPlan:
    """Which ranks of each size go to which sequences, as rows of

    ``size, first_rank, end_rank, per_sequence, first_sequence``.
    """

    rows: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0

    def use(self, pattern: dict[int, int], times: int, ranks: dict[int, int]) -> None:
        for size, count in pattern.items():
            self.rows.append((size, ranks[size], ranks[size] + count * times, count, self.sequences))
            ranks[size] += count * times
        self.sequences += times


def plan_packing(histogram: dict[int, int], capacity: int) -> PackingPlan:
    """Pack so many pieces of each size into sequences of ``capacity`` tokens."""
    plan, left = PackingPlan(), {size: count for size, count in sorted(histogram.items()) if count}
    if not left:
        return plan
    ranks = dict.fromkeys(left, 0)
    sizes = np.array(list(left))
    patterns, used = cutting_patterns(sizes, np.array(list(left.values()), dtype=float), capacity)
    for pattern, times in zip(patterns.T.astype(int), np.floor(used + 1e-6).astype(int)):
        counts = {int(size): int(n) for size, n in zip(sizes, pattern) if n}
        times = min([int(times), *(left[size] // n for size, n in counts.items())])
        if times:
            plan.use(counts, times, ranks)
            left = {size: n - times * counts.get(size, 0) for size, n in left.items()}
    bins: list[tuple[int, dict[int, int]]] = []
    for size in sorted(left, reverse=True):
        for _ in range(left[size]):
            place = next((i for i, (room, _) in enumerate(bins) if room >= size), None)
            if place is None:
                bins.append((capacity, {}))
                place = len(bins) - 1
            room, counts = bins[place]
            counts[size] = counts.get(size, 0) + 1
            bins[place] = (room - size, counts)
    for _, counts in bins:
        plan.use(counts, 1, ranks)
    return plan


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place in sequences of ``length`` tokens.

    ``pieces`` has a column ``length`` from 1 to ``length``; other columns stay as they are.
    """
    spark = pieces.sparkSession
    kept = staged(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    lengths = {row["length"]: row["count"] for row in kept.groupBy("length").count().collect()}
    sizes = rounded_lengths(lengths)
    histogram = Counter()
    for size_of, count in lengths.items():
        histogram[sizes[size_of]] += count
    plan = plan_packing(histogram, length)
    rounded = spark.createDataFrame(list(sizes.items()), "length bigint, size int")
    sized = kept.select("_piece", "length").join(F.broadcast(rounded), "length")

    # About sqrt(n) groups of sqrt(n) pieces: ranks are counted within groups, then shifted.
    groups = max(1, int(sum(histogram.values()) ** 0.5))
    grouped = sized.withColumn("group", F.pmod(F.xxhash64("_piece"), F.lit(groups)))
    before = F.sum("count").over(W.partitionBy("size").orderBy("group")) - F.col("count")
    shifts = grouped.groupBy("size", "group").count().withColumn("shift", before).drop("count")
    in_group = F.row_number().over(W.partitionBy("size", "group").orderBy("_piece"))
    ranked = grouped.withColumn("place", in_group).join(shifts, ["size", "group"]).withColumn("rank", F.col("shift") + F.col("place") - 1)

    schema = "size int, first_rank bigint, end_rank bigint, per_sequence bigint, first_sequence bigint"
    slots = F.broadcast(spark.createDataFrame(plan.rows, schema))
    in_slots = (ranked["size"] == slots["size"]) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    sequence = F.col("first_sequence") + F.floor((F.col("rank") - F.col("first_rank")) / F.col("per_sequence"))
    placed = ranked.join(slots, in_slots).select("_piece", "length", sequence.alias("sequence_id"))
    earlier = W.partitionBy("sequence_id").orderBy("_piece").rowsBetween(W.unboundedPreceding, -1)
    placed = placed.select("_piece", "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
    return kept.join(placed, "_piece").drop("_piece")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the ids of every sequence without padding, from packed pieces with ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts["ids"], "")).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` for every piece of every document."""
    pieces = token_pieces(docs, tokenizer_path, length)
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), length)


def corpus_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ``documents`` table packed with the tokenizer in ``$TOKENIZER_DIR``."""
    return pack_documents(documents(spark, source_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
