"""Day-partitioned tables whose days can be recomputed without deleting files.

Layout: ``<table>/<day_col>=<day>/run=<id>/part-*.parquet``. Each write of a
day goes to a new ``run`` folder. Once the write has succeeded, an empty marker
``<table>/_days/<day>@<id>`` records that the run covers the day. Readers take
the newest recorded run of every day, so rewriting a day replaces it (also with
nothing), an unfinished run is never seen, and the markers tell which days are
done.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _key(day) -> str:
    return day.isoformat() if isinstance(day, dt.date) else str(day)


def _record(spark: SparkSession, table_path: str, days: Iterable, run: str) -> None:
    for day in days:
        marker, fs = _file_system(spark, f"{table_path.rstrip('/')}/_days/{_key(day)}@{run}")
        fs.create(marker).close()


def write_day(df: DataFrame, table_path: str, day_col: str, day) -> str:
    """Write ``df`` (without the day column) as a new run of ``day``.

    ``day`` is usually a date; any value with a stable text form (such as a
    stream batch id) works as the key. An empty ``df`` empties the day.
    """
    run = f"{time.time_ns():020d}"
    cols = [c for c in df.columns if c != day_col]
    path = f"{table_path.rstrip('/')}/{day_col}={_key(day)}/run={run}"
    df.select(*cols).write.mode("errorifexists").parquet(path)
    _record(df.sparkSession, table_path, [day], run)
    return run


def write_days(df: DataFrame, table_path: str, day_col: str, days: Iterable) -> str:
    """Write rows of many days in one job, as one new run that covers ``days``.

    Days without rows are covered too, and so replace what they held before.
    """
    run = f"{time.time_ns():020d}"
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.withColumn("run", F.lit(run))
        .repartitionByRange(n, day_col)
        .write.mode("append")
        .partitionBy(day_col, "run")
        .parquet(table_path)
    )
    _record(df.sparkSession, table_path, days, run)
    return run


def committed_runs(spark: SparkSession, table_path: str) -> dict[str, str]:
    """The newest finished run by day key (a file listing, no data is read)."""
    folder, fs = _file_system(spark, f"{table_path.rstrip('/')}/_days")
    if not fs.exists(folder):
        return {}
    names = sorted(status.getPath().getName() for status in fs.listStatus(folder))
    return dict(sorted((name.rsplit("@", 1) for name in names), key=lambda pair: pair[1]))


def read_days(
    spark: SparkSession, table_path: str, schema: str, day_col: str, key_type: str = "date"
) -> DataFrame:
    """Current content: the newest finished run of every day.

    ``schema`` lists the data columns plus ``<day_col> date, run string``.
    The day-to-run map has one row per stored day, a calendar-sized table.
    """
    runs = committed_runs(spark, table_path)
    if not runs:
        return spark.createDataFrame([], schema).drop("run")
    latest = spark.createDataFrame(list(runs.items()), f"{day_col} string, run string")
    latest = F.broadcast(latest.withColumn(day_col, F.col(day_col).cast(key_type)))
    stored = spark.read.schema(schema).option("basePath", table_path).parquet(table_path)
    return stored.join(latest, [day_col, "run"], "left_semi").drop("run")
