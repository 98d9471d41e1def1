"""Streaming readers of the raw tables and exactly-once sinks between stages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.sources.lake import _filesystem, create_marker, exists, join, list_markers, read_marker
from martlens.sources.readers import table_path
from martlens.sources.schemas import TABLE_SCHEMAS


# Session setting for the most files of a table that one micro-batch reads, and its default.
FILES_PER_TRIGGER = "spark.martlens.streaming.filesPerTrigger"
DEFAULT_FILES_PER_TRIGGER = "1000"

# Update-mode batches that may pile up before they are merged into a snapshot.
BATCHES_PER_SNAPSHOT = 20


def stream_table(spark: SparkSession, source_dir: str, name: str, at_once: bool = False) -> DataFrame:
    """Read a raw table as an unbounded stream of its files, in file order.

    With ``at_once``, one micro-batch takes all files that are new.

    A table stored as a folder of files is streamed file by file; a table
    stored as one file is picked out of its folder with a name filter.
    """
    path = table_path(source_dir, name)
    fs, hadoop_path = _filesystem(spark, path)
    files = spark.conf.get(FILES_PER_TRIGGER, DEFAULT_FILES_PER_TRIGGER)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if not at_once:
        reader = reader.option("maxFilesPerTrigger", files)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def run_until_caught_up(writer) -> None:
    """Process everything available now, in as many micro-batches as the sources ask, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_file_sink(df: DataFrame, sink_dir: str, checkpoint_dir: str) -> str:
    """Append a stream to a Parquet file sink; the sink's log makes the output exactly once."""
    run_until_caught_up(
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return sink_dir


class BatchTable:
    """A table written by ``foreachBatch``: one committed folder per micro-batch.

    A micro-batch writes into a fresh folder and is committed by a marker named
    after its zero-padded batch id; a retried batch whose marker exists is
    not written again, so a replay after a failure never doubles rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.markers = join(root, "_committed")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:020d}"
        if exists(self.spark, join(self.markers, name)):
            batch.write.format("noop").mode("overwrite").save()  # the stream's state must still move on
            return
        folder = join(self.root, f"{name}-{uuid.uuid4().hex[:8]}")
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(folder)
        create_marker(self.spark, join(self.markers, name), folder)

    def latest(self, schema) -> DataFrame:
        """The newest batch (for complete-mode results)."""
        batches = list_markers(self.spark, self.markers)
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(read_marker(self.spark, join(self.markers, batches[-1]))).select(*schema.names)

    def newest(self, schema, keys: list[str]) -> DataFrame:
        """The newest row of each key over all batches (for update-mode results).

        Once ``BATCHES_PER_SNAPSHOT`` batches have come since the last snapshot, the rows are
        written as a new one, named after its last batch; later calls start from it.
        """
        snapshots = join(self.root, "_snapshots")
        taken = list_markers(self.spark, snapshots)[-1:]
        since = [name for name in list_markers(self.spark, self.markers) if [name] > taken]
        folders = [read_marker(self.spark, join(snapshots, name)) for name in taken]
        folders += [read_marker(self.spark, join(self.markers, name)) for name in since]
        if not folders:
            return self.spark.createDataFrame([], schema)
        row = F.struct("batch_id", *[name for name in schema.names if name not in keys])
        rows = (
            self.spark.read.parquet(*folders).groupBy(*keys).agg(F.max_by(row, "batch_id").alias("row")).select(*keys, "row.*")
        )
        if len(since) >= BATCHES_PER_SNAPSHOT:
            folder = join(self.root, f"snapshot-{since[-1]}-{uuid.uuid4().hex[:8]}")
            rows.write.mode("errorifexists").parquet(folder)
            create_marker(self.spark, join(snapshots, since[-1]), folder)
            rows = self.spark.read.parquet(folder)
        return rows.select(*schema.names)
