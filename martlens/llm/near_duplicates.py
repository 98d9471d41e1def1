"""Near-duplicate documents: groups of texts that share most of their word shingles.

1. Every document becomes the set of its distinct word shingles and a min-hash
   signature of ``SYMBOLS`` 16-bit symbols.  Two texts with Jaccard similarity J
   differ in about ``(1 - J) * SYMBOLS`` symbols.  Equal sets form one class.
2. A multi-index Hamming join finds classes whose signatures are close.  A signature
   is cut into ``CHUNKS`` chunks.  If two differ in at most ``MAX_DISTANCE`` symbols,
   then by the pigeonhole principle some chunk differs in at most one; leaving out each
   symbol of a chunk in turn enumerates that error.  Every such pair shares a key.
3. Classes connected by shared keys form families.  No link leads out of a family, so
   only families of two or more meet their full shingle sets, which decide each link
   exactly.  Large families are cut into blocks, and every two blocks meet in a task
   that returns at most one row per class: a group's pairs are never written out.
4. The links' connected components are the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.functions.skew import join_per_key
from martlens.llm.blocks import meetings
from martlens.llm.components import components
from martlens.llm.membership import split, without
from martlens.llm.staging import documents, in_parts, staged
from martlens.llm.words import mix, word_hashes

CHUNKS = 13
CHUNK_SYMBOLS = 5
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
# Below two errors a chunk on average, some chunk has at most one.  Texts with similarity
# 0.8 differ in 13 symbols on average, with a standard deviation of 3.2.
MAX_DISTANCE = 2 * CHUNKS - 1

# Size of the blocks that large families are cut into.
BLOCK_CLASSES = 256
BLOCK_SHINGLES = 1_000_000

_MULTIPLIERS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; a shorter text is one shingle of all its words."""
    hashes, bounds = word_hashes(texts)
    for begin, end in zip(bounds[:-1], bounds[1:]):
        width = min(words, end - begin)
        if not width:
            yield hashes[:0]
            continue
        last = end - width + 1
        shingles = np.full(last - begin, width, dtype=np.uint64)
        for i in range(width):
            shingles = mix(shingles * np.uint64(31) + hashes[begin + i : last + i])
        yield np.unique(shingles)


def _set_id(shingles: np.ndarray) -> bytes:
    """128 bits that identify a set."""
    return mix(shingles ^ np.uint64(0x5BD1E995)).sum().tobytes() + mix(shingles + np.uint64(0x27D4EB2F)).sum().tobytes()


def _signature(shingles: np.ndarray) -> bytes:
    smallest = np.full(SYMBOLS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 2048):
        smallest = np.minimum(smallest, (shingles[i : i + 2048, None] * _MULTIPLIERS).min(axis=0))
    return (mix(smallest) & np.uint64(0xFFFF)).astype(np.uint16).tobytes()


def _sketcher(words: int):
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows = [(len(s), _set_id(s), _signature(s) if len(s) else b"") for s in shingle_sets(batch["text"], words)]
            sizes, ids, signatures = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "signature"],
            )

    return sketch


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """Keys of signatures (rows of symbols): one for each chunk and symbol left out of it."""
    keys = []
    for chunk in range(CHUNKS):
        symbols = signatures[:, chunk * CHUNK_SYMBOLS : (chunk + 1) * CHUNK_SYMBOLS].astype(np.uint64)
        for error in range(CHUNK_SYMBOLS):
            key = np.full(len(signatures), chunk * CHUNK_SYMBOLS + error + 1, dtype=np.uint64)
            for i in range(CHUNK_SYMBOLS):
                if i != error:
                    key = mix(key * np.uint64(31) + symbols[:, i])
            keys.append(key)
    return np.stack(keys, axis=1)


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), dtype=np.uint16).reshape(-1, SYMBOLS)
        keys = chunk_keys(signatures)
        ids = np.repeat(batch["class"].to_numpy(), keys.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], ["key", "class"])


def families(classes: DataFrame) -> DataFrame:
    """``node, component``: classes connected by keys that their signatures share."""
    entries = classes.select("class", "signature").mapInArrow(_index, "key bigint, class bigint")
    keys = staged(
        entries.groupBy("key").agg(F.min("class").alias("a"), F.max("class").alias("b"), F.count("*").alias("n")).where("a < b"),
        "shared-keys",
    )
    crowded = entries.join(keys.where("n > 2").select("key", "a"), "key").select("a", F.col("class").alias("b"))
    return components(keys.select("a", "b").unionByName(crowded))


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix that tells which sets have a Jaccard similarity of at least ``percent`` / 100."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.diag(sizes).astype(np.float64)
    off_diagonal = ~np.eye(len(sets), dtype=bool)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        begin, end = np.searchsorted(column, [first, first + 4096])
        part = np.zeros((len(sets), 4096), dtype=np.float32)
        part[row[begin:end], column[begin:end] - first] = 1
        common += (part @ part.T) * off_diagonal
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def smallest_connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it is connected to."""
    label = np.arange(len(linked))
    while True:
        smaller = np.minimum(label, np.where(linked, label, len(label)).min(axis=1, initial=len(label)))
        if (smaller == label).all():
            return label
        label = smaller


def _linker(percent: int):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 2), np.int64)]
        for _, block in rows.groupby(["family", "low", "high"], sort=False):
            block = block.drop_duplicates("class")
            sets = [np.frombuffer(s, dtype=np.uint64) for s in block["shingles"]]
            ids, label = block["class"].to_numpy(), smallest_connected(similar(sets, percent))
            found.append(np.column_stack([ids, ids[label]])[ids != ids[label]])
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return link


def _member_sets(words: int):
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = list(shingle_sets(batch["text"], words))
            same = pa.array([_set_id(s) == i for s, i in zip(found, batch["set_id"].to_pylist())], pa.bool_())
            columns = [batch[name] for name in ("class", "family", "blocks")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([s.tobytes() for s in found], pa.binary())], ["class", "family", "blocks", "shingles"]
            ).filter(same)

    return sets


def _links(texts: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """``a, b``: links that connect the classes of each group, decided on full shingle sets."""
    found = families(classes).withColumnsRenamed({"node": "class", "component": "family"})
    members = staged(found.join(classes, "class").select("class", "family", "first_id", "set_id", "n_shingles"), "members")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_CLASSES, F.sum("n_shingles") / BLOCK_SHINGLES))
    sizes = staged(members.groupBy("family").agg(blocks.alias("blocks"), F.count("*").alias("n"), F.sum("n_shingles").alias("shingles")), "families")
    tasks = sizes.agg(F.ceil(F.sum(F.col("blocks") * F.col("shingles")) / BLOCK_SHINGLES)).first()[0] or 1
    placed = join_per_key(members, sizes.select("family", "blocks", "n"), "family", "n")

    suspects, _ = split(texts, members.select("first_id"), [texts["doc_id"]])
    sets = suspects.join(placed, suspects["doc_id"] == placed["first_id"]).select("text", "class", "family", "blocks", "set_id")
    hashed = sets.mapInArrow(_member_sets(words), "class bigint, family bigint, blocks bigint, shingles binary")
    return meetings(hashed, "family", "class", tasks).groupBy("task").applyInPandas(_linker(percent), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Two documents are linked when their sets of distinct ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100.  ``component_id`` is the smallest id
    reachable by links; ``kept`` marks the documents that have it.  A text of fewer words
    is one shingle.  Null, empty and blank texts have no shingle and, like documents
    without an id, are linked with nothing and kept.  Repeated rows each get a row.
    Columns other than ``doc_id`` and ``text`` play no part.
    """
    texts = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].cast("string").alias("text"))
    schema = "doc_id bigint, n_shingles bigint, set_id binary, signature binary"
    sketches = staged(texts.mapInArrow(_sketcher(words), schema), "sketches")
    classes = staged(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
        .withColumn("class", F.monotonically_increasing_id()),
        "classes",
    )
    groups = components(staged(_links(texts, classes, words, percent), "near-links"))
    linked = staged(groups.join(classes, groups["node"] == classes["class"]).select("component", "set_id", "first_id"), "linked")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest"), F.count("*").alias("n"))
    grouped = join_per_key(linked.select("component", "set_id"), smallest, "component", "n").select("set_id", "smallest")
    single = classes.join(groups, classes["class"] == groups["node"], "left_anti").select("set_id", F.col("first_id").alias("smallest"))
    named = staged(grouped.unionByName(single), "groups")
    alone = F.col("n_shingles").eqNullSafe(0) | F.col("doc_id").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("smallest"))
    return sketches.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that ``near_duplicates`` keeps, one of each group, with all their columns."""
    gone = staged(near_duplicates(docs, words, percent).where("!kept").select(F.col("doc_id").alias("_gone_id")).distinct(), "dropped")
    return without(docs, gone, [docs["doc_id"].cast("bigint")])


def corpus_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicates of the whole ``documents`` table by shingles of four words."""
    return near_duplicates(documents(spark, source_dir), words=4)
