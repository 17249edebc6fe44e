"""Daily inputs: date ranges, day-directory and day-file scans, gap checks.

Click logs arrive as one directory per day (``<base>/<yyyyMMdd>/*``) and the
sales feeds as one file or chunk folder per day (``<base>/<name>_<yyyyMMdd>.csv``).
Either way a range is read with ONE scan over the list of day paths; the day
comes from the path. Tables that already carry a day column are filtered on
it instead, which prunes partitions or row groups at the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.session import LOG

DAY_KEY_FORMAT = "%Y%m%d"


class MissingDaysError(RuntimeError):
    """Raised when days of a requested range have no input."""

    def __init__(self, source: str, days: list[dt.date]):
        self.source = source
        self.days = days
        shown = ", ".join(d.isoformat() for d in days[:10])
        more = "" if len(days) <= 10 else f" and {len(days) - 10} more"
        super().__init__(f"{source}: no input for {shown}{more}")


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value)
    if len(text) == 8 and text.isdigit():
        return dt.datetime.strptime(text, DAY_KEY_FORMAT).date()
    return dt.date.fromisoformat(text)


def day_range(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """Every day from ``start`` to ``end`` inclusive; a reversed range is an error."""
    s, e = as_date(start), as_date(end)
    if e < s:
        raise ValueError(f"reversed date range: {s} .. {e}")
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


def trailing_window(as_of: str | dt.date, days: int) -> tuple[dt.date, dt.date]:
    """The ``days`` days before ``as_of``: ``as_of - days`` to ``as_of - 1``."""
    a = as_date(as_of)
    return a - dt.timedelta(days=days), a - dt.timedelta(days=1)


def day_key(day: dt.date) -> str:
    return day.strftime(DAY_KEY_FORMAT)


def in_range(day_col: Column | str, start: str | dt.date, end: str | dt.date) -> Column:
    """Predicate for rows whose day lies in the inclusive range."""
    days = day_range(start, end)
    c = F.col(day_col) if isinstance(day_col, str) else day_col
    return c.between(F.lit(days[0]), F.lit(days[-1]))


def missing_days(
    spark: SparkSession, present: DataFrame, day_col: str, start, end
) -> list[dt.date]:
    """Days of the range with no row in ``present``.

    One aggregation gathers the distinct days present; the set is bounded by
    the length of the range (and combined per task before the shuffle), so
    it is safe to bring back to the driver.
    """
    days = day_range(start, end)
    seen = present.where(in_range(day_col, start, end)).agg(F.collect_set(day_col)).first()[0]
    have = set(seen or [])
    return [d for d in days if d not in have]


def _report(source: str, gaps: list[dt.date], report: list | None) -> None:
    if gaps:
        LOG.info("%s: skipped days without lines: %s", source, ", ".join(d.isoformat() for d in gaps))
    if report is not None:
        report.extend((source, d) for d in gaps)


def select_days(
    spark: SparkSession,
    table: DataFrame,
    day_col: str,
    start,
    end,
    *,
    source: str,
    skip_missing: bool = False,
    report: list | None = None,
) -> DataFrame:
    """Rows of a day-keyed table inside the range, after checking for gaps.

    A day with no rows fails the run unless ``skip_missing`` is set, in which
    case the skipped days are appended to ``report`` (when given).
    """
    gaps = missing_days(spark, table, day_col, start, end)
    if gaps and not skip_missing:
        raise MissingDaysError(source, gaps)
    _report(source, gaps, report)
    return table.where(in_range(day_col, start, end))


def _existing(spark: SparkSession, paths: Iterable[str]) -> dict[str, bool]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = {}
    for p in paths:
        jp = jvm.org.apache.hadoop.fs.Path(p)
        out[p] = bool(jp.getFileSystem(conf).exists(jp))
    return out


def _scan_text(spark: SparkSession, paths: list[str], day_pattern: str, day_col: str) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], f"{day_col} date, file_name string, line string")
    df = spark.read.option("recursiveFileLookup", "true").text(paths)
    path = F.col("_metadata.file_path")
    return df.select(
        F.to_date(F.regexp_extract(path, day_pattern, 1), "yyyyMMdd").alias(day_col),
        path.alias("file_name"),
        F.col("value").alias("line"),
    )


def read_day_dirs(
    spark: SparkSession,
    base: str,
    start,
    end,
    *,
    skip_missing: bool = False,
    report: list | None = None,
    day_col: str = "log_day",
) -> DataFrame:
    """Read ``<base>/<yyyyMMdd>/*`` for each day of the range, each day once.

    Returns ``(log_day, file_name, line)``.
    """
    days = day_range(start, end)
    paths = {d: f"{base.rstrip('/')}/{day_key(d)}" for d in days}
    found = _existing(spark, paths.values())
    gaps = [d for d, p in paths.items() if not found[p]]
    if gaps and not skip_missing:
        raise MissingDaysError(base, gaps)
    _report(base, gaps, report)
    keep = [p for d, p in paths.items() if found[p]]
    return _scan_text(spark, keep, r"/([0-9]{8})/[^/]*$", day_col)


def read_day_files(
    spark: SparkSession,
    base: str,
    name: str,
    start,
    end,
    *,
    skip_missing: bool = False,
    report: list | None = None,
    day_col: str = "file_day",
) -> DataFrame:
    """Read ``<base>/<name>_<yyyyMMdd>.csv`` (a file or a chunk folder) per day.

    Returns ``(file_day, file_name, line)``; lines stay raw text.
    """
    days = day_range(start, end)
    paths = {d: f"{base.rstrip('/')}/{name}_{day_key(d)}.csv" for d in days}
    found = _existing(spark, paths.values())
    gaps = [d for d, p in paths.items() if not found[p]]
    if gaps and not skip_missing:
        raise MissingDaysError(f"{base}/{name}", gaps)
    if report is not None:
        report.extend((name, d) for d in gaps)
    keep = [p for d, p in paths.items() if found[p]]
    return _scan_text(spark, keep, r"_([0-9]{8})\.csv", day_col)


def first_line_of_range(spark: SparkSession, base: str, name: str, start, end) -> str | None:
    """First line of the earliest chunk of the earliest day file in the range.

    Daily feeds repeat their header as the first line of every chunk; this
    returns that line for ``<base>/<name>_<yyyyMMdd>.csv`` files (or chunk
    folders), reading one line.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for day in day_range(start, end):
        path = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}_{day_key(day)}.csv")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        if fs.getFileStatus(path).isDirectory():
            chunks = sorted(
                st.getPath().toString() for st in fs.listStatus(path)
                if st.isFile() and not st.getPath().getName().startswith(("_", "."))
            )
            if not chunks:
                continue
            target = chunks[0]
        else:
            target = path.toString()
        row = spark.read.text(target).first()
        return None if row is None else row[0]
    return None
