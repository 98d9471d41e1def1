"""Scores texts with a word-pair language model learned from the same corpus.

The model is as large as the corpus demands, so it lives in shards, and texts meet it by
asking.  Documents are gathered in blocks of about ``BLOCK_TOKENS`` tokens.  A block asks once
for each distinct word and word pair in it, and keeps to itself which document has which:

1. word shards add up the counts that blocks bring along and return the totals;
2. pair shards do the same for pairs, build a trie of discounted probabilities over them and
   look up what each block asked for;
3. each block puts the answers together and scores its documents.

The probability of a word after another is its discounted share of what followed there, plus
the rest times its probability by itself.  A word that opens a hundredth of all pairs would
fill a shard; the successors of such words are spread over several, which agree on its totals.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.ngram_trie import NgramTrie, build_trie, probability, quantised
from martlens.llm.quality import held_out
from martlens.llm.staging import documents, staged
from martlens.llm.words import mix, word_hashes

BLOCK_TOKENS = 2_000_000
SHARD_ENTRIES = 1_500_000
DISCOUNT = 0.8
ADDED = 0.1

# Hashes that stand for the beginning and the end of a text.
START, END = np.uint64(1), np.uint64(2)


def _packed(values: np.ndarray) -> bytes:
    """Compressed values; their bytes are stored by place, so that those that are mostly zero vanish."""
    places = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(places.tobytes(), 1)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def _packed_ascending(values: np.ndarray) -> bytes:
    return _packed(np.diff(values, prepend=values.dtype.type(0)))


def _unpacked_ascending(data: bytes, kind: str) -> np.ndarray:
    return np.cumsum(_unpacked(data, kind), dtype=kind)


def _with_ends(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of the texts, an end after each, and where each text's tokens end."""
    ends = bounds[1:] - bounds[0] + np.arange(1, len(bounds))
    tokens = np.full(int(ends[-1]), END)
    inside = np.ones(len(tokens), dtype=bool)
    inside[ends - 1] = False
    tokens[inside] = hashes[bounds[0] : bounds[-1]]
    return tokens, ends


def _block(batch: pa.RecordBatch, number: int) -> dict:
    """Distinct words and pairs of some documents with their counts in training texts, and each document's pairs.

    A document's score is a sum, so its pairs are kept in ascending order, which takes least room.
    """
    tokens, ends = _with_ends(*word_hashes(batch["text"]))
    sizes = np.diff(ends, prepend=0)
    learned = np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False), sizes).astype(np.float64)
    words, word = np.unique(tokens, return_inverse=True)
    before = np.concatenate([[0], word[:-1] + 1])
    before[ends[:-1]] = 0
    pairs, pair = np.unique(before * len(words) + word, return_inverse=True)
    return {
        "block": number,
        "doc_ids": batch["doc_id"].to_pylist(),
        "held_out": batch["held_out"].to_pylist(),
        "ends": _packed(ends),
        "learned": int(learned.sum()),
        "n_pairs": len(pairs),
        "words": _packed_ascending(words),
        "word_counts": _packed(np.bincount(word, learned, len(words)).astype("<u4")),
        "pairs": _packed_ascending(pairs),
        "pair_counts": _packed(np.bincount(pair, learned, len(pairs)).astype("<u4")),
        "tokens": _packed_ascending(np.sort(np.repeat(np.arange(len(sizes)), sizes) * len(pairs) + pair)),
    }


BLOCK_SCHEMA = (
    "block bigint, doc_ids array<bigint>, held_out array<boolean>, ends binary, learned bigint, n_pairs bigint, "
    "words binary, word_counts binary, pairs binary, pair_counts binary, tokens binary"
)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        # A token takes six bytes or so; texts are never split.
        lengths = np.cumsum([len(text.as_py() or "") for text in batch["text"]])
        part = lengths // (6 * BLOCK_TOKENS)
        for begin, end in zip(starts := np.flatnonzero(np.diff(part, prepend=-1)), [*starts[1:], batch.num_rows]):
            row = _block(batch.slice(begin, end - begin), number)
            number += 1
            yield pa.RecordBatch.from_pylist([row])


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _slices(order: np.ndarray, shard: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    bounds = np.searchsorted(shard[order], np.arange(shards + 1))
    for number in np.flatnonzero(np.diff(bounds)):
        yield int(number), order[bounds[number] : bounds[number + 1]]


def _ask_words(shards: int):
    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = _unpacked_ascending(row["words"], "<u8"), _unpacked(row["word_counts"], "<u4")
                slices = _slices(np.arange(len(words)), _shard(words, shards), shards)
                found = [{"shard": s, "block": row["block"], "keys": _packed_ascending(words[i]), "counts": _packed(counts[i])} for s, i in slices]
                yield pa.RecordBatch.from_pylist(found)

    return ask


def _count_words(hot_count: float):
    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [_unpacked_ascending(k, "<u8") for k in rows["keys"]]
        counts = np.concatenate([_unpacked(c, "<u4") for c in rows["counts"]])
        words, index = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(index, counts, len(words)).astype("<u8")
        parts = np.split(totals[index], np.cumsum([len(k) for k in keys])[:-1])
        found = pd.DataFrame({"block": rows["block"], "shard": rows["shard"], "totals": [_packed(p) for p in parts], "distinct": 0})
        found.loc[found.index[0], "distinct"] = int((totals > 0).sum())
        hot = totals > hot_count
        found["hot"] = [_packed(np.stack([words[hot], totals[hot]]))] + [None] * (len(found) - 1)
        return found

    return answer


def _pair_shards(words: np.ndarray, pairs: np.ndarray, parts: dict[int, int], shards: int):
    """Context, successor and shard of each pair of a block."""
    before, word = np.divmod(pairs, len(words))
    contexts = np.concatenate([[START], words])
    spread = np.array([parts.get(c, 1) for c in contexts.tolist()] if parts else np.ones(len(contexts)), dtype=np.uint64)[before]
    successors = words[word]
    return contexts[before], (successors >> np.uint64(32)).astype("<u4"), _shard(mix(contexts[before] + mix(successors) % spread), shards)


def _ask_pairs(parts: dict[int, int], shards: int, only: np.ndarray | None = None):
    """Pairs for each shard; ``only`` those of some contexts, if given."""

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                contexts, successors, shard = _pair_shards(_unpacked_ascending(row["words"], "<u8"), _unpacked_ascending(row["pairs"], "<i8"), parts, shards)
                counts, order = _unpacked(row["pair_counts"], "<u4"), np.argsort(shard, kind="stable")
                if only is not None:
                    order = order[np.isin(contexts[order], only)]
                for number, i in _slices(order, shard, shards):
                    columns = _packed(contexts[i]), _packed(successors[i]), _packed(counts[i])
                    found = dict(zip(("shard", "block", "keys", "successors", "counts"), (number, row["block"], *columns)))
                    yield pa.RecordBatch.from_pylist([found])

    return ask


def _merged(rows: pd.DataFrame):
    """Distinct contexts of a shard, the pairs learned (context number and successor), their counts, and all that was asked."""
    asked = [np.concatenate([_unpacked(d, kind) for d in rows[name]]) for name, kind in (("keys", "<u8"), ("successors", "<u4"), ("counts", "<u4"))]
    contexts, number = np.unique(asked[0], return_inverse=True)
    pairs, index = np.unique((number << 32) | asked[1], return_inverse=True)
    counts = np.bincount(index, asked[2], len(pairs))
    return contexts, pairs[counts > 0], counts[counts > 0], asked


def _count_contexts(rows: pd.DataFrame) -> pd.DataFrame:
    contexts, pairs, counts, _ = _merged(rows)
    successors, total = np.bincount(pairs >> 32, minlength=len(contexts)), np.bincount(pairs >> 32, counts, len(contexts))
    return pd.DataFrame({"context": contexts.view(np.int64), "successors": successors, "total": total.astype(np.int64)})


def _answer_pairs(totals: dict[int, tuple[int, int]]):
    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        contexts, pairs, counts, asked = _merged(rows)
        number = pairs >> 32
        sizes = np.bincount(number, minlength=len(contexts))
        successors, total = sizes.astype(float), np.bincount(number, counts, len(contexts))
        for context in set(totals) & set(contexts.tolist()) if totals else ():
            successors[np.searchsorted(contexts, context)], total[np.searchsorted(contexts, context)] = totals[context]
        learned = sizes > 0
        trie = NgramTrie(
            build_trie(
                contexts[learned],
                quantised(DISCOUNT * successors[learned] / total[learned]),
                sizes[learned],
                pairs & 0xFFFFFFFF,
                quantised((counts - DISCOUNT) / total[number]),
            )
        )
        cuts = np.cumsum([len(_unpacked(s, "<u4")) for s in rows["successors"]])[:-1]
        codes, backoff = (np.split(found, cuts) for found in trie.find(asked[0], asked[1]))
        return pd.DataFrame(
            {"block": rows["block"], "shard": rows["shard"], "codes": [_packed(c) for c in codes], "backoff": [_packed(b) for b in backoff]}
        )

    return answer


def _scorer(learned: int, distinct: int, parts: dict[int, int], shards: int):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, pairs = _unpacked_ascending(row["words"], "<u8"), _unpacked_ascending(row["pairs"], "<i8")
                known = np.concatenate([_unpacked(a["totals"], "<u8") for a in row["word_answers"]]).astype(float)
                alone = (known + ADDED) / (learned + ADDED * (distinct + 1))
                shard = _pair_shards(words, pairs, parts, shards)[2]
                codes, backoff = np.zeros(len(pairs), np.uint8), np.zeros(len(pairs), np.uint8)
                order = np.argsort(shard, kind="stable")
                codes[order] = np.concatenate([_unpacked(a["codes"], "u1") for a in row["pair_answers"]])
                backoff[order] = np.concatenate([_unpacked(a["backoff"], "u1") for a in row["pair_answers"]])
                word = pairs % len(words)
                rest = np.where(backoff > 0, probability(backoff), 1.0)
                tokens, ends = _unpacked_ascending(row["tokens"], "<i8") % len(pairs), _unpacked(row["ends"], "<i8")
                starts = np.concatenate([[0], ends[:-1]])
                sums = [
                    np.add.reduceat(values[tokens], starts)
                    for values in ((known[word] > 0).astype(np.int64), np.log10(alone[word]), np.log10(probability(codes) + rest * alone[word]))
                ]
                columns = [row["doc_ids"], row["held_out"], ends - starts, sums[0], np.full(len(ends), learned), sums[1], sums[2]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.bool_(), *[pa.int64()] * 3, *[pa.float64()] * 2))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return score


def _by_shard(*names: str) -> Column:
    return F.array_sort(F.collect_list(F.struct("shard", *names)))


def score_documents(docs: DataFrame, folds: int = 10, shard_entries: int = SHARD_ENTRIES) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    Tokens are the text's words, with A-Z lower-cased, and its end.  One fold by the CRC-32 of the
    id is held out from learning.  ``n_known`` counts the tokens that occur in training texts, which
    have ``train_tokens`` in all.  ``base_score`` is the decimal log-probability by single words,
    ``score`` that by word pairs.  Null, empty and blank texts are an end alone.  Repeated rows each
    get a row; columns other than ``doc_id`` and ``text`` play no part.
    """
    texts = docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"), held_out(docs["doc_id"], folds).alias("held_out"), docs["text"].cast("string").alias("text")
    )
    blocks = staged(texts.mapInArrow(_blocks, BLOCK_SCHEMA), "token-blocks")
    learned, n_pairs = blocks.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.coalesce(F.sum("n_pairs"), F.lit(0))).first()
    shards = max(1, -(-n_pairs // shard_entries))
    # At most 8 * shards words are hotter than this.
    hot_count = learned / (8 * shards)

    asked = blocks.select("block", "words", "word_counts").mapInArrow(_ask_words(shards), "shard bigint, block bigint, keys binary, counts binary")
    word_answers = staged(
        asked.groupBy("shard").applyInPandas(_count_words(hot_count), "block bigint, shard bigint, totals binary, distinct bigint, hot binary"),
        "word-answers",
    )
    distinct = word_answers.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    hot = [_unpacked(row["hot"], "<u8").reshape(2, -1) for row in word_answers.where("hot IS NOT NULL").select("hot").collect()]
    parts = {int(w): int(-(-n // max(hot_count, 1))) for words, counts in hot for w, n in zip(words.tolist(), counts.tolist())} if shards > 1 else {}

    pairs = blocks.select("block", "words", "pairs", "pair_counts")
    schema = "shard bigint, block bigint, keys binary, successors binary, counts binary"
    totals = {}
    if parts:
        spread = pairs.mapInArrow(_ask_pairs(parts, shards, np.array(sorted(parts), dtype=np.uint64)), schema)
        counted = spread.groupBy("shard").applyInPandas(_count_contexts, "context bigint, successors bigint, total bigint")
        summed = counted.groupBy("context").agg(F.sum("successors"), F.sum("total")).collect()
        totals = {context % 2**64: (successors, total) for context, successors, total in summed if total}
    asked = pairs.mapInArrow(_ask_pairs(parts, shards), schema)
    answers = asked.groupBy("shard").applyInPandas(_answer_pairs(totals), "block bigint, shard bigint, codes binary, backoff binary")

    by_word = word_answers.groupBy("block").agg(_by_shard("totals").alias("word_answers"))
    by_pair = answers.groupBy("block").agg(_by_shard("codes", "backoff").alias("pair_answers"))
    complete = blocks.drop("word_counts", "pair_counts").join(by_word, "block").join(by_pair, "block")
    return complete.mapInArrow(
        _scorer(learned, distinct, parts, shards),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )


def corpus_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of the whole ``documents`` table."""
    return score_documents(documents(spark, source_dir))
