"""Near-duplicate embeddings, found with an index of pivot permutations.

A bounded sample of vectors serves as pivots.  Every vector is described by its nearest
pivots in order, and entered into the inverted list of each.  Vectors that share enough of
their nearest pivots are candidates, and their cosine, in double precision, decides.  A pair
that meets in several lists counts in that of its smallest common pivot alone.  Equal vectors
are compared once, and long lists are cut into blocks, so no task holds a whole hot list and
no pairs are written out: each list returns the number of links of its vectors and one link
that connects each to its group.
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
from martlens.llm.near_duplicates import smallest_connected
from martlens.llm.staging import staged
from martlens.sources.lake import join

MIN_COSINE = 0.98
NEAREST = 8
MIN_SHARED = 2
# Pivots: about four times the square root of the number of vectors, within these bounds.
PIVOTS = (32, 4096)
# A dense group gets one pivot: among many, noise would decide which are nearest.
MAX_PIVOT_COSINE = 0.9
BLOCK_VECTORS = 1024


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(vectors: Iterable) -> np.ndarray:
    return np.array([np.asarray(v, dtype=np.float64) for v in vectors])


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int = NEAREST) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, in order of their cosine."""
    return np.argsort(-(_unit(vectors) @ pivots.T), axis=1, kind="stable")[:, :count]


def spread_out(unit: np.ndarray) -> np.ndarray:
    """Unit vectors without those too near to an earlier one that stays."""
    near = unit @ unit.T > MAX_PIVOT_COSINE
    kept: list[int] = []
    for i in range(len(unit)):
        if not near[i, kept].any():
            kept.append(i)
    return unit[kept]


def _indexer(pivots: dict[int, np.ndarray]):
    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                vectors = part["vector"].to_pylist()
                order = [None] * len(vectors)
                sizes = np.array([len(v) for v in vectors])
                for size in np.unique(sizes):
                    rows = np.flatnonzero(sizes == size)
                    found = nearest_pivots(_matrix(vectors[i] for i in rows), pivots[int(size)])
                    for i, nearest in zip(rows, found):
                        order[i] = nearest
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(order, pa.list_(pa.int32()))], [*part.schema.names, "order"])

    return index


def _linker(min_cosine: float, min_shared: int):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, _, pivot, low, high), block in rows.groupby(["label", "size", "pivot", "low", "high"], sort=False):
            if len(block) < 2:
                continue
            unit = _unit(_matrix(block["vector"]))
            near = unit @ unit.T >= min_cosine
            np.fill_diagonal(near, False)
            if low != high:
                near &= block["block"].to_numpy()[:, None] != block["block"].to_numpy()
            a, b = np.nonzero(near)
            orders = np.array(block["order"].tolist())
            keep = np.zeros(len(a), dtype=bool)
            for begin in range(0, len(a), 100_000):
                first, second = orders[a[begin : begin + 100_000]], orders[b[begin : begin + 100_000]]
                common = (first[:, :, None] == second[:, None, :]).any(axis=2)
                smallest = np.where(common, first, np.iinfo(np.int32).max).min(axis=1)
                keep[begin : begin + 100_000] = (common.sum(axis=1) >= min(min_shared, first.shape[1])) & (smallest == pivot)
            linked = np.zeros_like(near)
            linked[a[keep], b[keep]] = True
            ids, copies = block["class"].to_numpy(), block["copies"].to_numpy()
            links = linked @ copies
            found.append(np.column_stack([ids, ids[smallest_connected(linked)], links])[links > 0])
        return pd.DataFrame(np.concatenate([np.zeros((0, 3), np.int64), *found]), columns=["a", "b", "links"])

    return link


def _sample_pivots(classes: DataFrame) -> dict[int, np.ndarray]:
    """Unit vectors of the pivots for each length of vectors; which vectors are taken depends on a hash of them."""
    pivots = {}
    for size, count in classes.groupBy("size").count().collect():
        wanted = int(np.clip(4 * count**0.5, *PIVOTS))
        chosen = classes.where(F.col("size") == size).orderBy(F.xxhash64("vector"), "class").limit(wanted).select("vector")
        pivots[size] = spread_out(_unit(_matrix(row["vector"] for row in chosen.collect())))
    return pivots


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, min_shared: int = MIN_SHARED) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector, repeated rows included.

    Vectors with the same label are linked when their cosine is at least ``min_cosine``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id
    reachable by links, and ``kept`` marks the vectors that have it.  Vectors that are null,
    empty or zero, that hold null or non-finite components, or whose label or id is null, are
    linked with nothing and kept.  Vectors of different lengths are never linked.
    """
    rows = vectors.select(
        vectors["vec_id"].cast("bigint").alias("vec_id"), vectors["label"].alias("label"), vectors["embedding"].cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    keyed = staged(rows.withColumn("usable", usable).withColumn("key", F.sha2(F.to_json(F.struct("label", "vector")), 256)), "vectors")
    classes = staged(
        keyed.where("usable")
        .groupBy("key")
        .agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns({"class": F.monotonically_increasing_id(), "size": F.size("vector")}),
        "vector-classes",
    )
    pivots = _sample_pivots(classes)
    kind = classes.schema["label"].dataType.simpleString()
    described = staged(
        classes.select("class", "label", "size", "copies", "vector").mapInArrow(
            _indexer(pivots), f"class bigint, label {kind}, size int, copies bigint, vector array<double>, order array<int>"
        ),
        "pivot-orders",
    )
    lists = described.withColumn("pivot", F.explode("order")).withColumn("list", F.xxhash64("label", "size", "pivot"))
    sizes = staged(lists.groupBy("list").agg(F.count("*").alias("n"), F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks")), "pivot-lists")
    tasks = sizes.agg(F.ceil(F.sum(F.col("n") * F.col("blocks")) / (2 * BLOCK_VECTORS))).first()[0] or 1
    placed = join_per_key(lists, sizes, "list", "n")
    found = meetings(placed, "list", "class", tasks).groupBy("task").applyInPandas(_linker(min_cosine, min_shared), "a bigint, b bigint, links bigint")
    links = staged(found, "vector-links")

    groups = components(links.select("a", "b"))
    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    known = staged(
        classes.select("class", "key", "first_id", "copies")
        .join(counts, F.col("class") == counts["a"], "left")
        .join(groups, F.col("class") == groups["node"], "left")
        .select("key", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class").alias("group")),
        "linked-vectors",
    )
    smallest = known.groupBy("group").agg(F.min("first_id").alias("smallest"), F.count("*").alias("n"))
    named = staged(join_per_key(known, smallest, "group", "n").select("key", "n_links", "smallest"), "vector-groups")
    component = F.when(F.col("usable"), F.col("smallest")).otherwise(F.col("vec_id"))
    return keyed.join(named, "key", "left").select(
        "vec_id",
        F.when(F.col("usable"), F.col("n_links")).otherwise(0).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def corpus_near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicates of the whole ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(join(source_dir, "embeddings.parquet")))
