"""Streaming click-log jobs: ingest, running counts, hourly views, dedup, refresh."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.operators.parsing import classify_click_lines, event_time, parse_click_lines
from coview.plans.also_viewed import also_viewed_lists
from coview.session import path_exists
from coview.sources.daily_table import read_days, write_day
from coview.sources.store import publish, store_records
from coview.streaming.common import (
    add_up_batches,
    added_up,
    append_to_files,
    latest_snapshot,
    output_paths,
    run_to_end,
    snapshot_updates,
    state_on_disk,
    stream_table,
)

VIEWS_SCHEMA = "session_id string, item_id string, log_day date"


def stream_click_interactions(
    spark: SparkSession, tables_dir: str, *, out_path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Parse click lines as they arrive and append view rows exactly once.

    Returns the sink's content; rerunning with the same ``out_path`` resumes
    without repeating or losing input.
    """
    out_path, checkpoint = output_paths(spark, "stream_clicks", out_path, checkpoint)
    views = parse_click_lines(stream_table(spark, tables_dir, "view_log"))
    run_to_end(append_to_files(views, out_path, checkpoint, partition_by=["log_day"]))
    return spark.read.schema(VIEWS_SCHEMA).parquet(out_path).select("log_day", "session_id", "item_id")


def stream_item_view_counts(
    spark: SparkSession, tables_dir: str, *, out_path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Running view count per item, kept in checkpointed state across restarts."""
    out_path, checkpoint = output_paths(spark, "stream_counts", out_path, checkpoint)
    views = parse_click_lines(stream_table(spark, tables_dir, "view_log"))
    counts = views.groupBy("item_id").agg(F.count(F.lit(1)).alias("views"))
    run_to_end(snapshot_updates(counts, out_path, checkpoint))
    return latest_snapshot(spark, out_path, ["item_id"], ["views"], "item_id string, views long")


HOURLY_SCHEMA = "hour_start timestamp, item_id string, views long"


def stream_hourly_item_views(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_path: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Item views per event-time hour, however late a line arrives.

    Each batch stores the views it adds to each hour. No counts are held in
    memory between batches, so no watermark has to close an hour.
    """
    out_path, checkpoint = output_paths(spark, "stream_hourly", out_path, checkpoint)

    def hourly(batch: DataFrame, batch_id: int) -> DataFrame:
        timed = batch.withColumn("event_time", event_time("line")).where(F.col("event_time").isNotNull())
        kept = classify_click_lines(timed).where(F.col("reject_reason").isNull())
        return kept.groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), "item_id").agg(
            F.count(F.lit(1)).alias("views")
        )

    lines = stream_table(spark, tables_dir, "view_log", files_per_batch=files_per_batch)
    keys = ["hour_start", "item_id"]
    add_up_batches(lines, hourly, out_path, checkpoint, keys, HOURLY_SCHEMA)
    return added_up(spark, out_path, keys, HOURLY_SCHEMA)


def stream_dedup_click_lines(
    spark: SparkSession,
    tables_dir: str,
    *,
    delay: str | None = None,
    out_path: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Drop resent copies of click lines, keeping the first copy per day.

    The log day and a 256-bit digest of every line seen are kept in
    checkpointed state on disk, so a line is never emitted twice, also across
    restarts. By default the state keeps every digest, which is exact whatever
    order the days arrive in. When days are known to arrive in order, ``delay``
    (for example ``"2 days"``) lets the state drop days older than that.
    """
    out_path, checkpoint = output_paths(spark, "stream_dedup", out_path, checkpoint)
    lines = stream_table(spark, tables_dir, "view_log").withColumn("_day_ts", F.col("log_day").cast("timestamp"))
    lines = lines.withColumn("_digest", F.unhex(F.sha2("line", 256)))
    if delay is not None:
        lines = lines.withWatermark("_day_ts", delay)
    unique = lines.dropDuplicates(["_day_ts", "_digest"]).select("log_day", "line", "file_name")
    with state_on_disk(spark):
        query = append_to_files(unique, out_path, checkpoint)
    run_to_end(query)
    return spark.read.schema("log_day date, line string, file_name string").parquet(out_path)


def stream_also_viewed_refresh(
    spark: SparkSession,
    tables_dir: str,
    *,
    store_path: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep also-viewed lists current as click-log files stream in.

    Each batch appends its parsed views to an interaction table, then the
    lists are recomputed over all views so far and published as the store's
    new version. The dictionary positions behind the score shift with every
    new day, so every list can change and the whole set is republished.
    """
    store_path, checkpoint = output_paths(spark, "stream_refresh", store_path, checkpoint)
    views_path, lists_path = f"{store_path}.views", f"{store_path}.lists"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_click_lines(batch).select("log_day", "session_id", "item_id")
        write_day(parsed.withColumn("batch_id", F.lit(batch_id)), views_path, "batch_id", batch_id)
        views = read_days(spark, views_path, VIEWS_SCHEMA + ", batch_id long, run string", "batch_id", "long")
        lists = also_viewed_lists(views.select("session_id", "item_id"))
        lists.write.mode("errorifexists").parquet(f"{lists_path}/version={time.time_ns():020d}")
        publish(store_records(lists, "item_id", "neighbors"), store_path)

    query = (
        stream_table(spark, tables_dir, "view_log", files_per_batch=files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(refresh)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    if not path_exists(spark, lists_path):
        return spark.createDataFrame([], "item_id string, neighbors array<string>")
    all_lists = spark.read.schema("item_id string, neighbors array<string>, version string").parquet(lists_path)
    newest = all_lists.agg(F.max("version")).first()[0]
    return all_lists.where(F.col("version") == newest).select("item_id", "neighbors")
