"""Shared pieces of the streaming jobs: sources, sinks and snapshot reading.

Every stream keeps its progress in a checkpoint folder beside its output; a
query restarted with the same output resumes after the last committed batch. Append-only
results go to Spark's file sink, whose commit log makes each batch visible
exactly once. Running aggregates are emitted in update mode through
``foreachBatch`` as snapshot rows tagged with the batch id; a reader takes
the newest row per key, so a batch replayed after a failure only rewrites
identical rows.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coview.session import load_table, new_run_dir
from coview.sources.daily_table import committed_runs, read_days, write_day

# After so many batches their partial sums are merged into one table.
MERGE_EVERY = 50


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(jpath).isDirectory())


def stream_table(spark: SparkSession, tables_dir: str, name: str, *, files_per_batch: int | None = None) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet`` as a file stream.

    New files dropped into a table folder are picked up as new batches; a
    single-file table is streamed through its folder with a name filter.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = load_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def output_paths(spark: SparkSession, name: str, out_path: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Where a job writes and where it keeps its progress.

    The progress of an output is kept beside it, so a job started again with
    the same ``out_path`` goes on where it stopped.
    """
    out_path = (out_path or f"{new_run_dir(spark, name)}/rows").rstrip("/")
    return out_path, checkpoint or f"{out_path}.checkpoint"


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")


@contextmanager
def state_on_disk(spark: SparkSession):
    """Queries started inside keep their state in RocksDB rather than in executor memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def append_to_files(
    df: DataFrame, out_path: str, checkpoint: str, *, partition_by: list[str] | None = None, name: str | None = None
) -> StreamingQuery:
    """Start an exactly-once append of a stream into a Parquet folder."""
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(availableNow=True).start(out_path)


def snapshot_updates(df: DataFrame, out_path: str, checkpoint: str, *, name: str | None = None) -> StreamingQuery:
    """Start an update-mode aggregate that appends changed rows with their batch id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out_path)

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(availableNow=True).start()


def latest_snapshot(spark: SparkSession, out_path: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    """Newest value of every key among snapshot rows written by :func:`snapshot_updates`."""
    rows = spark.read.schema(schema + ", batch_id long").parquet(out_path)
    return rows.groupBy(*keys).agg(
        *[F.max_by(v, "batch_id").alias(v) for v in values]
    )


def add_up_batches(stream: DataFrame, summarise, out_path: str, checkpoint: str, keys: list[str], schema: str) -> None:
    """Run a stream whose result is the sum of what each batch adds.

    ``summarise(batch, batch_id)`` returns a batch's own sums. They are stored per
    batch, so one that is replayed after a failure replaces itself, and added up
    on reading, so no row can come too late. Every :data:`MERGE_EVERY` batches
    the sums so far are merged, which bounds what a reader has to add.
    """
    spark = stream.sparkSession

    def store(batch: DataFrame, batch_id: int) -> None:
        write_day(summarise(batch, batch_id), f"{out_path}/batches", "batch_id", batch_id)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            write_day(added_up(spark, out_path, keys, schema), f"{out_path}/merged", "batch_id", batch_id)

    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    run_to_end(query.trigger(availableNow=True).start())


def added_up(spark: SparkSession, out_path: str, keys: list[str], schema: str) -> DataFrame:
    """The sums over all batches stored by :func:`add_up_batches`."""
    merged = max(map(int, committed_runs(spark, f"{out_path}/merged")), default=-1)
    stored = f"{schema}, batch_id long, run string"
    rows = read_days(spark, f"{out_path}/batches", stored, "batch_id", "long").where(F.col("batch_id") > merged)
    if merged >= 0:
        earlier = read_days(spark, f"{out_path}/merged", stored, "batch_id", "long")
        rows = rows.unionByName(earlier.where(F.col("batch_id") == merged))
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    return rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
