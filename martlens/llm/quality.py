"""Text quality scored by compression.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad.  A text like the good ones compresses better with the first.
The normalised difference of the two sizes, together with the compressed size per
byte (repetitive and garbled texts lie at its extremes), becomes a probability
through a logistic curve fitted on labelled texts that the dictionaries have not
seen.

Texts are compressed in short blocks, so that the dictionaries matter in the
last block of a long text as much as in the first.  Fitting uses a bounded sample
of labelled rows; scoring reads every whole text where it lies, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlens.llm.staging import documents
from martlens.sources.lake import join

BLOCK_BYTES = 2048
DICTIONARY_BYTES = 400_000

# Bounds of the sample that a model is fitted on: rows of each class, and their characters.
SAMPLE_ROWS = 4000
SAMPLE_CHARS = 40_000_000

KEEP_SCORE = 0.3


def _blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    """A zstandard dictionary of typical passages; small samples serve as they are."""
    blocks = [block for text in texts for block in _blocks(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


class _Sizes:
    """Compressed sizes of texts with a good and a bad dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self._compressors = []
        for data in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=3)
            self._compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False
                )
            )

    def features(self, texts) -> np.ndarray:
        rows = []
        for text in texts:
            blocks = _blocks(text or "")
            good, bad = (sum(len(c.compress(block)) for block in blocks) for c in self._compressors)
            rows.append((10 * (good - bad) / max(good + bad, 1), good / max(sum(map(len, blocks)), 1)))
        difference, density = np.array(rows, dtype=float).reshape(-1, 2).T
        return np.column_stack(
            [np.ones(len(rows)), difference, density, density**2, difference**2, difference * density]
        )


def _logistic_fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton steps that are halved while they do not improve it."""

    def loss(w):
        return float(weight @ np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ w)) + ridge * w @ w / 2)

    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = _sigmoid(x @ w)
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (weight * (y - p)) - ridge * w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve that turns compressed sizes into a probability of label 1.

    Without texts of both classes there are no dictionaries, and every text gets ``prior``.
    """

    prior: float
    good: bytes = b""
    bad: bytes = b""
    scale: tuple = ()
    weights: tuple = ()

    def score(self, texts: pd.Series) -> pd.Series:
        if not self.weights:
            return pd.Series(self.prior, index=texts.index, dtype="float64")
        features = _Sizes(self.good, self.bad).features(texts) / np.array(self.scale)
        return pd.Series(_sigmoid(features @ np.array(self.weights)), index=texts.index)

    def score_column(self, text: Column) -> Column:
        """The score of a text column; null counts as the empty text."""
        return F.pandas_udf(_scorer(self), "double")(text.cast("string"))


def _scorer(model: QualityModel):
    def score(texts: pd.Series) -> pd.Series:
        return model.score(texts)

    return score


def fit_quality_model(good: list[str], bad: list[str], good_share: float | None = None) -> QualityModel:
    """Fit on texts of both classes; ``good_share`` is the share of label 1 that scores are calibrated to."""
    total = len(good) + len(bad)
    share = good_share if good_share is not None else (len(good) / total if total else 0.5)
    if min(len(good), len(bad)) < 2:
        return QualityModel(prior=share)
    # The first half of either class makes its dictionary, the second half fits the curve.
    dictionaries = [_dictionary(texts[: len(texts) // 2]) for texts in (good, bad)]
    if not all(len(d) >= 8 for d in dictionaries):
        return QualityModel(prior=share)
    rest = [texts[len(texts) // 2 :] for texts in (good, bad)]
    features = _Sizes(*dictionaries).features(rest[0] + rest[1])
    scale = np.maximum(np.abs(features).max(axis=0), 1e-9)
    y = np.repeat([1.0, 0.0], [len(rest[0]), len(rest[1])])
    weight = np.where(y == 1, share / len(rest[0]), (1 - share) / len(rest[1])) * len(y)
    weights = _logistic_fit(features / scale, y, weight)
    return QualityModel(share, *dictionaries, tuple(scale), tuple(weights))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from learning: one fold by the CRC-32 of its id; a null id never is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from documents with a ``quality`` label outside the held-out fold.

    At most ``sample_rows`` documents of each class and about ``SAMPLE_CHARS``
    characters, picked by a hash of the id, reach the driver; texts beyond that stay
    in Spark, however long they are.  Null labels and
    ids are ignored; an id with both labels counts in both classes.
    """
    known = (
        labels.select(labels["doc_id"].alias("doc_id"), labels["quality"].alias("quality"))
        .where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .distinct()
        .withColumn("place", F.xxhash64("doc_id"))
    )
    totals = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    if not totals:
        return QualityModel(prior=0.5)
    picks = known.where("quality = 1").orderBy("place", "doc_id").limit(sample_rows)
    picks = picks.unionByName(known.where("quality = 0").orderBy("place", "doc_id").limit(sample_rows))
    texts = docs.select(docs["doc_id"].alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(picks), "doc_id").orderBy("place", "doc_id", "text").limit(2 * sample_rows)
    before = Window.partitionBy("quality").orderBy("place", "doc_id", "text").rowsBetween(Window.unboundedPreceding, -1)
    sample = sample.withColumn("before", F.coalesce(F.sum(F.char_length("text")).over(before), F.lit(0)))
    classes: dict[int, list[str]] = {1: [], 0: []}
    for row in sample.where(F.col("before") < SAMPLE_CHARS // 2).orderBy("place", "doc_id", "text").collect():
        classes[row["quality"]].append(row["text"])
    return fit_quality_model(classes[1], classes[0], totals.get(1, 0) / sum(totals.values()))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, repeated rows included.

    ``score`` (0 to 1) is the probability of label 1; ``predicted`` is 1 from
    ``KEEP_SCORE`` on.  Null and empty texts are scored as the empty text.
    Columns other than ``doc_id`` and ``text`` play no part.
    """
    return docs.select(
        docs["doc_id"].alias("doc_id"),
        held_out(docs["doc_id"]).alias("held_out"),
        model.score_column(docs["text"]).alias("score"),
    ).withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents predicted to be good, with all their columns."""
    return docs.where(model.score_column(docs["text"]) >= KEEP_SCORE)


def corpus_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from the ``labels`` table."""
    docs = documents(spark, source_dir)
    return quality_scores(docs, learn_quality(docs, spark.read.parquet(join(source_dir, "labels.parquet"))))
