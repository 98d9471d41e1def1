"""Token counts of texts under a unigram model, without writing out any token.

The best split of a word into pieces is found from left to right: the best score of a
prefix is the best over its last piece.  Words with a common prefix share those scores.
So the distinct words of a batch are put into a trie, which is walked in order with the
scores of the current path; each prefix is scored once, and the node where a word ends
gives its count.  A text's count is the sum over its words.  No data is shuffled.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martlens.llm.staging import documents

WORD_START = "▁"
KNOWN_WORDS = 500_000
KNOWN_WORD_CHARS = 40


class UnigramCounter:
    """Counts of pieces in the most probable split of words, with a bounded memory of words seen.

    ``scores`` are log-probabilities of pieces.  A character outside all pieces counts as its
    UTF-8 bytes, each less probable than any piece.  Of equally good splits the one whose last
    piece is longest counts.
    """

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._longest = max(map(len, scores), default=1)
        self._byte_score = min(scores.values(), default=0.0) - 1
        self._known: dict[str, int] = {}

    def _count_words(self, words: Iterable[str]) -> dict[str, int]:
        counts: dict[str, int] = {}
        path, best, pieces = "", [0.0], [0]
        for word in sorted(words):
            marked = WORD_START + word
            shared = len(os.path.commonprefix([path, marked]))
            del best[shared + 1 :], pieces[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                size = len(marked[end - 1].encode("utf-8", "replace"))
                score, count = best[end - 1] + size * self._byte_score, pieces[end - 1] + size
                for begin in range(max(0, end - self._longest), end):
                    piece = self._scores.get(marked[begin:end])
                    if piece is not None and best[begin] + piece > score:
                        score, count = best[begin] + piece, pieces[begin] + 1
                best.append(score)
                pieces.append(count)
            path = marked
            counts[word] = pieces[-1]
        return counts

    def count(self, texts: Iterable[str]) -> list[tuple[int, int]]:
        """Words and tokens of each text; words lie between white space."""
        split = [text.split() for text in texts]
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
        new = self._count_words({word for words in split for word in words if word not in self._known})
        known = self._known
        known.update(new)
        found = [(len(words), sum([known[word] for word in words])) for words in split]
        for word in new:
            if len(word) > KNOWN_WORD_CHARS:
                del known[word]
        return found


def zipf_scores(pieces: list[str]) -> dict[str, float]:
    """Log-probabilities by Zipf's law for pieces listed from the most to the least frequent."""
    total = sum(1 / (rank + 2.7) for rank in range(len(pieces)))
    return {piece: -math.log((rank + 2.7) * total) for rank, piece in enumerate(pieces)}


@lru_cache(maxsize=1)
def _counter(model_path: str) -> UnigramCounter:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    ids = [i for i in range(model.get_piece_size()) if not any(is_special(i) for is_special in special)]
    ids.sort(key=lambda i: -model.get_score(i))
    return UnigramCounter(zipf_scores([model.id_to_piece(i) for i in ids]))


def _counts(model_path: str):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_path)
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                words, tokens = zip(*counter.count(text or "" for text in part["text"].to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"]
                )

    return count


def token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every document, repeated rows included.

    ``model_path`` is a sentencepiece model; its pieces, in the order of their scores, get
    probabilities by Zipf's law.  Null, empty and blank texts have no words and no tokens.
    Columns other than ``doc_id`` and ``text`` play no part.
    """
    texts = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_counts(model_path), f"doc_id {kind}, n_words bigint, n_tokens bigint")


def corpus_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return token_counts(documents(spark, source_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
