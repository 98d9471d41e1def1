"""Intermediate tables in the cluster's shared folder.

A staged table cuts the lineage: what follows reads files that every executor
sees, so a lost executor costs only its own tasks.  Tables stay in the shared
folder until its owner clears them, because results may be read long after the
function that made them has returned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martlens.sources.lake import join, new_run_id, shared_root


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a new folder below ``spark.checkpoint.dir`` and read it back."""
    path = join(shared_root(df.sparkSession), "martlens", "llm", f"{name}-{new_run_id()}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table of a source folder."""
    return spark.read.parquet(join(source_dir, "documents.parquet"))


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Arrow batches in parts of a few rows, so that what a task derives from them stays small."""
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)
