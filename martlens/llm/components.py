"""Connected components of a graph given as a table of links.

Up to ``TASK_LINKS`` links are solved in the memory of one task.  More are solved by
all: two steps alternate until the links stop changing.  Every node links its larger
neighbours to the smallest node it knows, then every node links its smaller neighbours
to it.  Links never multiply, long chains shorten at an exponential rate, and the result
is one link from each node to the smallest node of its component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.skew import join_per_key
from martlens.llm.staging import staged

TASK_LINKS = 1_000_000


def _solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of all links of a partition: labels fall to the smallest neighbour's until none changes."""
    links = [np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches]
    nodes, ends = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *links]), return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before = label.copy()
        smaller = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], smaller)
        np.minimum.at(label, label[b], smaller)
        label = label[label]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[label])], ["node", "component"])


def _relink(links: DataFrame) -> DataFrame:
    """Give every ``b`` the smallest neighbour of its ``a``; a hot ``a`` is spread over several tasks."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"), F.count("*").alias("weight"))
    return join_per_key(links, smallest, "a", "weight")


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _relink(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    found = _relink(links)
    up = found.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return up.unionByName(found.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``node, component`` for every node with a link to another; ``component`` is its smallest node.

    ``links`` has two bigint columns ``a`` and ``b``, in any order and number.
    Links with a null or from a node to itself are ignored.
    """
    found = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    found = staged(found, "links")
    if found.count() <= task_links:
        return staged(found.repartition(1).mapInArrow(_solve, "node bigint, component bigint"), "components")
    before = None
    while (now := _digest(found)) != before:
        before, found = now, staged(_to_smaller(staged(_to_larger(found), "links")), "links")
    roots = found.select("b", "b").distinct()
    return staged(found.toDF("node", "component").unionByName(roots.toDF("node", "component")), "components")


def _digest(links: DataFrame) -> tuple:
    """A count and a sum of hashes that change when the links do."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
