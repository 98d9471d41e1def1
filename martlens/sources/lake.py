"""Where jobs write, and how a finished run is marked.

Jobs that materialise tables write every run into a folder of its own,
``<table root>/<run id>/``, and mark the run finished by creating an empty file
``<table root>/_committed/<run id>`` after all of its data is written.  Readers
take the newest committed run.  A rerun therefore replaces a table by adding a
newer committed run, a run stopped half-way is never read, and nothing is ever
deleted or overwritten in place.  Retiring old runs is left to the operator.

The default root is the session's ``spark.checkpoint.dir``, the shared folder a
cluster names for lineage cuts.  Files are created through Hadoop's FileSystem
API, so the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

COMMITTED = "_committed"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, where jobs keep their tables by default.

    In local mode, if no folder is configured, a fresh temporary folder is
    configured first; on a cluster a missing setting is an error, because a
    machine-local folder would not be seen by the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="martlens-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def default_lake(spark: SparkSession) -> str:
    """Default folder of the raw and analytics layers: ``<shared root>/martlens``."""
    return join(shared_root(spark), "martlens")


def join(*parts: str) -> str:
    """Join path parts with ``/`` whatever the file system."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def source_key(source_dir: str) -> str:
    """Short stable key of a source folder, so state kept for one source never mixes with another's.

    URIs with a scheme (``s3a://``, ``hdfs://``) are keyed as given; only plain
    local paths are made absolute first.
    """
    name = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    return hashlib.sha1(name.encode("utf-8")).hexdigest()[:12]


def new_run_id() -> str:
    """Sortable, unique run id: UTC time to the microsecond plus a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, target = _filesystem(spark, path)
    return bool(fs.exists(target))


def file_version(spark: SparkSession, *paths: str) -> str:
    """Short key of the sizes and modification times of files or folders, which changes when they are replaced."""
    found = []
    for path in paths:
        fs, target = _filesystem(spark, path)
        found.append((fs.getContentSummary(target).getLength(), fs.getFileStatus(target).getModificationTime()))
    return hashlib.sha1(repr(found).encode()).hexdigest()[:8]


def first_file_columns(spark: SparkSession, path: str) -> list[str]:
    """Columns in the footer of a Parquet table's first file, read without a Spark job; none if it has no file."""
    fs, target = _filesystem(spark, path)
    while fs.getFileStatus(target).isDirectory():
        inside = [s.getPath() for s in fs.listStatus(target) if s.getPath().getName()[0] not in "._"]
        if not inside:
            return []
        target = inside[0]
    parquet = spark.sparkContext._jvm.org.apache.parquet.hadoop
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(target, conf))
    try:
        return [field.getName() for field in reader.getFileMetaData().getSchema().getFields()]
    finally:
        reader.close()


def create_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically: write a hidden temporary file, then rename it into place."""
    fs, target = _filesystem(spark, path)
    jvm = spark.sparkContext._jvm
    staging = jvm.org.apache.hadoop.fs.Path(target.getParent(), "." + target.getName() + "." + uuid.uuid4().hex)
    stream = fs.create(staging, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(staging, target):
        raise RuntimeError(f"could not commit marker {path}")


def read_marker(spark: SparkSession, path: str) -> str:
    """Text of a marker file."""
    fs, target = _filesystem(spark, path)
    stream = fs.open(target)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_markers(spark: SparkSession, folder: str) -> list[str]:
    """Names of the committed markers in a folder (hidden staging files excluded)."""
    fs, target = _filesystem(spark, folder)
    if not fs.exists(target):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(target)
        if not status.getPath().getName().startswith(".")
    )


def commit_run(spark: SparkSession, table_root: str, run_id: str, text: str = "") -> None:
    """Mark a run of a table as finished."""
    create_marker(spark, join(table_root, COMMITTED, run_id), text)


def latest_run(spark: SparkSession, table_root: str) -> str | None:
    """Id of the newest committed run of a table, if any."""
    runs = list_markers(spark, join(table_root, COMMITTED))
    return runs[-1] if runs else None


def write_run(df: DataFrame, table_root: str, run_id: str, fmt: str = "parquet", **options) -> str:
    """Write one run of a table into its own folder and return that folder."""
    path = join(table_root, run_id)
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    return path


def read_latest(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest committed run of a Parquet table."""
    run = latest_run(spark, table_root)
    if run is None:
        raise FileNotFoundError(f"no committed run under {table_root}")
    return spark.read.parquet(join(table_root, run))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a new folder of the lake and read it back.

    What follows reads files that all executors see, so it neither repeats the work before
    nor loses it with an executor.
    """
    path = write_run(df, join(default_lake(df.sparkSession), "work", name), new_run_id())
    return df.sparkSession.read.schema(df.schema).parquet(path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and those above it, if absent, and return its path."""
    fs, target = _filesystem(spark, path)
    fs.mkdirs(target)
    return path


def move_into_place(spark: SparkSession, written: str, path: str) -> None:
    """Give a finished folder the name that readers watch, so that they never see half of it."""
    fs, target = _filesystem(spark, path)
    if not fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written), target):
        raise RuntimeError(f"could not move {written} to {path}")
