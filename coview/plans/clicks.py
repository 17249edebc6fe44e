"""Click-log jobs: ingest, day-by-day append, quarantine and health reports.

The click log is a table of raw lines with the day directory they were
shipped into: ``(log_day, file_name, line)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coview.functions import MISSING_ID, shard_of
from coview.operators.parsing import (
    EMPTY_ITEM,
    FIELD_COUNT,
    classify_click_lines,
    event_time,
    parse_click_lines,
    quarantine_click_lines,
)
from coview.plans.defaults import LOG_END, LOG_START
from coview.session import load_table, log_metrics, new_run_dir, spread_small
from coview.sources.daily_table import committed_runs, read_days, write_day
from coview.sources.days import MissingDaysError, as_date, day_range, in_range, missing_days, select_days

VIEWS_SCHEMA = "session_id string, item_id string, log_day date"


def click_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw click-log table ``view_log``, spread over all cores when small."""
    return spread_small(load_table(spark, tables_dir, "view_log"))


def click_views(
    spark: SparkSession,
    tables_dir: str,
    start=LOG_START,
    end=LOG_END,
    *,
    skip_missing: bool = False,
    report: list | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Parsed ``(log_day, session_id, item_id)`` view rows of a day range.

    Each day of the range is read once; a day with no lines fails the run
    unless ``skip_missing``. Drop counts by reason go to ``observation``.
    """
    lines = select_days(
        spark, load_table(spark, tables_dir, "view_log"), "log_day", start, end,
        source="view_log", skip_missing=skip_missing, report=report,
    )
    return parse_click_lines(spread_small(lines), observation=observation)


def write_by_day(df: DataFrame, path: str, day_col: str = "log_day") -> None:
    """Write rows as a Parquet table partitioned by day, without a shuffle.

    Daily inputs arrive split by day (one folder or file per day), so each
    task holds few days; it sorts its rows by day and writes one file per
    day it holds, and a large day stays spread over the tasks that read it.
    No extra job runs, so counters observed upstream count each row once.
    """
    df.sortWithinPartitions(day_col).write.mode("errorifexists").partitionBy(day_col).parquet(path)


def click_log_ingest(
    spark: SparkSession,
    tables_dir: str,
    start=LOG_START,
    end=LOG_END,
    *,
    out_path: str | None = None,
    skip_missing: bool = False,
    observation: Observation | None = None,
) -> DataFrame:
    """Parse a day range of click lines and store the views by day.

    Line counts by reject reason are gathered on ``observation`` (one is
    created if not given) while the rows are written, and logged. Returns the
    stored table, read back with an explicit schema.
    """
    out_path = out_path or new_run_dir(spark, "click_views")
    dropped = observation or Observation("click_lines_dropped")
    views = click_views(spark, tables_dir, start, end, skip_missing=skip_missing, observation=dropped)
    write_by_day(views, out_path)
    log_metrics(dropped, "click lines by reject reason")
    return spark.read.schema(VIEWS_SCHEMA).parquet(out_path).select("log_day", "session_id", "item_id")


# ----------------------------------------------------------- daily append

_DAILY_SCHEMA = "session_id string, item_id string, log_day date, run string"


def read_daily_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current content of the day-by-day interaction table."""
    return read_days(spark, table_path, _DAILY_SCHEMA, "log_day").select("log_day", "session_id", "item_id")


def append_click_days(
    spark: SparkSession,
    tables_dir: str,
    table_path: str,
    start=LOG_START,
    end=LOG_END,
    *,
    redo: tuple = (),
    skip_missing: bool = False,
) -> list:
    """Ingest one day per run into ``table_path``, resuming after a stop.

    Days that already have a committed run are skipped, so a restarted job
    resumes after the last finished day. Days in ``redo`` are computed again
    and replace their previous rows; no other day is touched. Returns the
    days processed.
    """
    redo_days = {as_date(d) for d in redo}
    done = {as_date(day) for day in committed_runs(spark, table_path)}
    todo = [d for d in day_range(start, end) if d not in done or d in redo_days]
    if not todo:
        return []
    # One gap check for the whole range, then one job per day.
    lines = click_lines(spark, tables_dir)
    gaps = set(missing_days(spark, lines, "log_day", todo[0], todo[-1]))
    if gaps & set(todo) and not skip_missing:
        raise MissingDaysError("view_log", sorted(gaps & set(todo)))
    processed = []
    for day in todo:
        if day in gaps:
            continue
        views = parse_click_lines(lines.where(in_range("log_day", day, day)))
        write_day(views, table_path, "log_day", day)
        processed.append(day)
    return processed


def click_log_daily_append(
    spark: SparkSession,
    tables_dir: str,
    start=LOG_START,
    end=LOG_END,
    *,
    table_path: str | None = None,
    redo: tuple = ("2024-04-15",),
) -> DataFrame:
    """Build the interaction table day by day, then re-run ``redo`` days.

    The default re-runs one mid-month day, as an operator would after a
    stop, and returns the table's final content.
    """
    table_path = table_path or new_run_dir(spark, "click_daily")
    append_click_days(spark, tables_dir, table_path, start, end)
    if redo:
        append_click_days(spark, tables_dir, table_path, start, end, redo=redo)
    return read_daily_table(spark, table_path)


# ------------------------------------------------------ quarantine, health


def quarantined_click_lines(spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END) -> DataFrame:
    """Malformed click lines of the range with the reason they were rejected."""
    lines = click_lines(spark, tables_dir).where(in_range("log_day", start, end))
    return quarantine_click_lines(lines)


def click_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health report of the click logs, one row per log day."""
    c = classify_click_lines(click_lines(spark, tables_dir))
    kept = F.col("reject_reason").isNull()
    return c.groupBy("log_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line").alias("distinct_lines"),
        F.count(F.when(F.col("reject_reason") == FIELD_COUNT, 1)).alias("bad_field_count"),
        F.count(F.when(kept | (F.col("reject_reason") == EMPTY_ITEM), 1)).alias("item_view_lines"),
        F.count(F.when(kept, 1)).alias("parsed_rows"),
        F.count(F.when(kept & (F.col("session_id") == MISSING_ID), 1)).alias("none_sessions"),
        F.count(F.when(kept & (F.col("session_id") == ""), 1)).alias("blank_sessions"),
    )


def late_click_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines filed in a later (or earlier) day directory than their own time."""
    lines = click_lines(spark, tables_dir)
    t = event_time("line")
    delay = F.date_diff(F.col("log_day"), F.to_date(t))
    return (
        lines.where(t.isNotNull())
        .select("log_day", delay.alias("delay_days"))
        .where(F.col("delay_days") != 0)
        .groupBy("log_day", "delay_days")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def item_daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and distinct sessions per item per log day, over every day."""
    views = parse_click_lines(click_lines(spark, tables_dir))
    return views.groupBy("log_day", "item_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("session_id").alias("sessions")
    )


def session_length_distribution(spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END) -> DataFrame:
    """How many sessions have each number of views, and the pairs they generate."""
    views = click_views(spark, tables_dir, start, end)
    per_session = views.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("item_id").alias("distinct_items")
    )
    return per_session.groupBy("views").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.col("distinct_items") * (F.col("distinct_items") - 1)).alias("pair_rows"),
    )


def item_shards(spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END) -> DataFrame:
    """Store shard of every item seen in the click logs of the range."""
    items = click_views(spark, tables_dir, start, end).select("item_id").distinct()
    return items.select("item_id", shard_of("item_id").alias("shard"))
