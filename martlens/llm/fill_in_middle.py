"""Fill-in-the-middle examples: texts cut at two lines, with the middle moved to the end.

A model that reads prefix and suffix first learns to write what lies between.  The cuts are
ranks of lines drawn from a hash of the document's id, so reruns agree.  An indexable skip
list over the lines turns a rank into a position: its links carry how many lines and how many
code points they pass, and a search that goes down lane by lane adds them up on its way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.staging import documents, in_parts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Every so many links of a lane are one link of the lane above.
STRIDE = 16
SEED = 7


def line_lengths(text: str) -> np.ndarray:
    """Code points of each line of a text, its line feed included; the last line may lack one."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not len(data):
        return np.zeros(0, np.int64)
    starts = np.append(0, np.flatnonzero(data[:-1] == ord("\n")) + 1)
    return np.add.reduceat((data & 0xC0) != 0x80, starts, dtype=np.int64)


class LineSkipList:
    """Positions of lines by rank, found in a number of steps that grows with the logarithm of the lines."""

    def __init__(self, lengths: np.ndarray):
        self.lines = len(lengths)
        # The lowest lane first; each has the lines and the code points that its links pass.
        self._lanes = [(np.ones(len(lengths), np.int64), lengths)]
        while len(self._lanes[-1][0]) > STRIDE:
            units, points = self._lanes[-1]
            towers = np.arange(0, len(units), STRIDE)
            self._lanes.append((np.add.reduceat(units, towers), np.add.reduceat(points, towers)))

    def position(self, rank: int) -> int:
        """Code points before the line of a rank; the number of lines gives the text's length."""
        link = passed = position = 0
        for units, points in reversed(self._lanes):
            link *= STRIDE
            while link < len(units) and passed + units[link] <= rank:
                passed += int(units[link])
                position += int(points[link])
                link += 1
        return position


@dataclass
class Example:
    """A document as it is learned from: ``plain``, ``psm`` (prefix first) or ``spm`` (suffix first)."""

    lines: int
    form: str
    output: str
    prefix_chars: int | None = None
    middle_chars: int | None = None


def arrange(text: str, doc_id: object, seed: int = SEED, percent: int = 100, suffix_first_percent: int = 50) -> Example:
    """Cut a text at two lines drawn from its id and put its middle last.

    ``percent`` of all texts are cut, and ``suffix_first_percent`` of these start with the suffix.
    An empty text, and one that holds a marker already, stays plain.
    """
    lines = LineSkipList(line_lengths(text))
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, cut, order = (int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))
    if not text or cut % 100 >= percent or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return Example(lines.lines, "plain", text)
    begin, end = (lines.position(rank) for rank in sorted((first % (lines.lines + 1), second % (lines.lines + 1))))
    prefix, middle, suffix = text[:begin], text[begin:end], text[end:]
    if order % 100 < suffix_first_percent:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return Example(lines.lines, form, output, begin, end - begin)


def restore(output: str, form: str) -> str:
    """The text that ``arrange`` was given."""
    if form == "plain":
        return output
    first, _, middle = output.partition(MIDDLE)
    first, _, second = first[len(PREFIX) :].partition(SUFFIX if form == "psm" else PREFIX)
    return first + middle + second if form == "psm" else second + middle + first


def _arranger(seed: int, percent: int, suffix_first_percent: int):
    def arrange_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            ids = batch["doc_id"].to_pylist()
            found = [arrange(t.as_py() or "", i, seed, percent, suffix_first_percent) for i, t in zip(ids, batch["text"])]
            columns = [
                pa.array([e.lines for e in found], pa.int64()),
                pa.array([e.form for e in found], pa.string()),
                pa.array([e.prefix_chars for e in found], pa.int64()),
                pa.array([e.middle_chars for e in found], pa.int64()),
                pa.array([e.output for e in found], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return arrange_all


def fill_in_middle(
    docs: DataFrame, seed: int = SEED, percent: int = 100, suffix_first_percent: int = 50
) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``n`` counts lines; the two lengths are in code points and null for plain texts.  A null text
    counts as empty.  Repeated rows give equal rows, rows without an id are cut alike, columns other
    than ``doc_id`` and ``text`` play no part, and an empty table gives an empty result.
    """
    texts = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return texts.mapInArrow(_arranger(seed, percent, suffix_first_percent), schema)


def _restorer(names: list[str]):
    def restore_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = [restore(o.as_py(), f.as_py()) for o, f in zip(batch["output"], batch["form"])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*names, "restored"])

    return restore_all


def restore_documents(examples: DataFrame) -> DataFrame:
    """The rows with ``restored``, the text rebuilt from ``output`` and ``form`` alone."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in examples.schema)
    return examples.mapInArrow(_restorer(examples.columns), f"{schema}, restored string")


def corpus_fill_in_middle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every text of ``documents`` cut, put in order again, and both as SHA-256."""
    return restore_documents(fill_in_middle(documents(spark, source_dir))).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
