"""Hot items: the largest recent sales lines per category.

Two daily CSV feeds are read over trailing windows that end the day before
``as_of``: transactions (30 days) and order records (60 days). Each sale line
takes the category of every record of its order (repeated records repeat
the line), lines in excluded categories are dropped, and the lines of each
category are ranked by quantity -- compared as *text* by default, so "9"
beats "10". The kept item ids form the category's list.

The join is on order id, which is close to unique, so it does not skew. The
ranking is a per-category top-k that Spark prunes on the map side, so the
largest category never ships all its lines to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coview.functions import all_digits, integer_text, split_fields
from coview.operators.parsing import (
    HEADER,
    ORDER_RECORD_MIN_FIELDS,
    TRANSACTION_MIN_FIELDS,
    classify_feed_lines,
    classify_order_record_lines,
    classify_transaction_lines,
    feed_header,
    parse_order_record_lines,
    parse_transaction_lines,
    quarantine_feed_lines,
)
from coview.operators.ranking import gather_list, top_k
from coview.plans.defaults import AS_OF, HOT_K, LOG_END, LOG_START, ORDER_RECORD_DAYS, TRANSACTION_DAYS
from coview.session import LOG, configure, cut_lineage, load_table, log_metrics, new_run_dir
from coview.sources.daily_table import read_days, write_days
from coview.sources.days import (
    day_range,
    first_line_of_range,
    in_range,
    read_day_files,
    trailing_window,
)
from coview.sources.store import publish, store_records

# Categories whose sales never make a hot list: a literal "null" class code
# and category 0025.
EXCLUDED_CATEGORIES = ("null", "0025")

FEEDS = {"transactions": "trans_lines", "orders": "order_lines"}
MIN_FIELDS = {"transactions": TRANSACTION_MIN_FIELDS, "orders": ORDER_RECORD_MIN_FIELDS}


def feed_lines(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Raw lines ``(file_day, file_name, line_no, line)`` of a feed."""
    return load_table(spark, tables_dir, FEEDS[feed])


def window_lines(lines: DataFrame, start, end) -> DataFrame:
    """Lines of the days ``start`` to ``end``; the range is checked, then pushed to the scan."""
    return lines.where(in_range("file_day", start, end))


def feed_window(spark: SparkSession, tables_dir: str, feed: str, start, end):
    """``(lines, header, missing days)`` of a feed's day range.

    One aggregation gathers the days present (bounded by the range length);
    it yields both the days without a file and the earliest day, whose first
    chunk's line 0 is the window's header.
    """
    lines = window_lines(feed_lines(spark, tables_dir, feed), start, end)
    present = set(lines.agg(F.collect_set("file_day")).first()[0] or [])
    gaps = [d for d in day_range(start, end) if d not in present]
    header = feed_header(lines, first_day=min(present)) if present else None
    return lines, header, gaps


def transactions(
    spark: SparkSession,
    tables_dir: str,
    start=LOG_START,
    end=LOG_END,
    *,
    observation: Observation | None = None,
    report: list | None = None,
) -> DataFrame:
    """Typed sale lines of a day range; the header comes from that range's first file.

    Days without a file are appended to ``report`` as ``("transactions", day)``.
    """
    lines, header, gaps = feed_window(spark, tables_dir, "transactions", start, end)
    if report is not None:
        report.extend(("transactions", d) for d in gaps)
    return parse_transaction_lines(lines, header, observation=observation)


def order_records(
    spark: SparkSession,
    tables_dir: str,
    start,
    end,
    *,
    observation: Observation | None = None,
    report: list | None = None,
) -> DataFrame:
    """Order id and category rows of a day range; days without a file add nothing.

    Days without a file are appended to ``report`` as ``("orders", day)``.
    """
    lines, header, gaps = feed_window(spark, tables_dir, "orders", start, end)
    if report is not None:
        report.extend(("orders", d) for d in gaps)
    return parse_order_record_lines(lines, header, observation=observation)


def record_window(as_of=AS_OF) -> tuple[dt.date, dt.date]:
    return trailing_window(as_of, ORDER_RECORD_DAYS)


def sales_window(as_of=AS_OF) -> tuple[dt.date, dt.date]:
    return trailing_window(as_of, TRANSACTION_DAYS)


def feed_observations() -> tuple[Observation, Observation]:
    """Counters of the transaction lines and the order lines that a job drops."""
    return Observation("transaction_lines_dropped"), Observation("order_lines_dropped")


def categorised_sales(
    spark: SparkSession,
    tables_dir: str,
    as_of=AS_OF,
    *,
    report: list | None = None,
    how: str = "inner",
    dropped: tuple[Observation, Observation] | None = None,
) -> DataFrame:
    """Sale lines of the window, one per matching order record, with its category.

    Days of either window with no file are skipped and listed in ``report``.
    ``dropped`` observes the transaction and order lines dropped, by reason.
    """
    dropped = dropped or feed_observations()
    ts, te = sales_window(as_of)
    rs, re_ = record_window(as_of)
    skipped: list = []
    tx = transactions(spark, tables_dir, ts, te, observation=dropped[0], report=skipped)
    rec = order_records(spark, tables_dir, rs, re_, observation=dropped[1], report=skipped)
    _log_gaps(skipped, report)
    return tx.join(rec.select("order_id", "category"), "order_id", how)


def _log_gaps(skipped: list, report: list | None) -> None:
    if skipped:
        LOG.info("skipped days without a file: %s", ", ".join(f"{feed} {day.isoformat()}" for feed, day in skipped))
    if report is not None:
        report.extend(skipped)


TRANSACTION_FILE = "PP_SOLD_TRANS"
ORDER_RECORD_FILE = "SOLD_RECORD"


def categorised_sales_from_files(
    spark: SparkSession,
    base: str,
    as_of=AS_OF,
    *,
    transaction_name: str = TRANSACTION_FILE,
    record_name: str = ORDER_RECORD_FILE,
    report: list | None = None,
    dropped: tuple[Observation, Observation] | None = None,
) -> DataFrame:
    """As :func:`categorised_sales`, reading the daily CSV files themselves.

    ``<base>/<name>_<yyyyMMdd>.csv`` files or chunk folders of the two
    trailing windows are each read with one scan; days without a file are
    skipped and listed in ``report``; each window's header is the first line
    of its earliest chunk.
    """
    ts, te = sales_window(as_of)
    rs, re_ = record_window(as_of)
    skipped: list = []
    tx_lines = read_day_files(spark, base, transaction_name, ts, te, skip_missing=True, report=skipped)
    rec_lines = read_day_files(spark, base, record_name, rs, re_, skip_missing=True, report=skipped)
    _log_gaps(skipped, report)
    dropped = dropped or feed_observations()
    header = first_line_of_range(spark, base, transaction_name, ts, te)
    tx = parse_transaction_lines(tx_lines, header, observation=dropped[0])
    header = first_line_of_range(spark, base, record_name, rs, re_)
    rec = parse_order_record_lines(rec_lines, header, observation=dropped[1])
    return tx.join(rec.select("order_id", "category"), "order_id")


def hot_items_from_daily_files(
    spark: SparkSession,
    tables_dir: str,
    as_of=AS_OF,
    *,
    k: int = HOT_K,
    store_path: str | None = None,
    report: list | None = None,
    dropped: tuple[Observation, Observation] | None = None,
) -> DataFrame:
    """Hot list per category from the daily CSV files in ``tables_dir``, published as by :func:`hot_items`."""
    dropped = dropped or feed_observations()
    sales = categorised_sales_from_files(configure(spark), tables_dir, as_of, report=report, dropped=dropped)
    return _published(spark, hot_lists(rank_hot_rows(hot_rows(sales), k)), store_path, dropped)


def _published(
    spark: SparkSession, lists: DataFrame, store_path: str | None, dropped: tuple[Observation, Observation]
) -> DataFrame:
    lists = cut_lineage(lists)
    for observation, what in zip(dropped, ("transaction", "order-record"), strict=True):
        log_metrics(observation, f"{what} lines by reject reason")
    publish(store_records(lists, "category", "items", shard=F.col("category")),
            store_path or new_run_dir(spark, "hot_store"))
    return lists


def hot_rows(sales: DataFrame) -> DataFrame:
    """Sale lines in categories that may appear on a hot list."""
    return sales.where(~F.col("category").isin(*EXCLUDED_CATEGORIES))


def rank_by_text(rows: DataFrame, k: int = HOT_K) -> DataFrame:
    """Rank lines within a category by quantity text, descending; keep rank <= k."""
    return top_k(rows, ["category"], [F.col("quantity").desc_nulls_last()], k)


def hot_lists(ranked: DataFrame, order_cols=("rank",)) -> DataFrame:
    """``(category, items)`` with item ids ordered by ``order_cols``, then id."""
    return gather_list(ranked, ["category"], "item_id", list(order_cols), "items")


# ------------------------------------------------------------------- jobs


RANKINGS = ("text", "number", "total")


def rank_hot_rows(rows: DataFrame, k: int = HOT_K, *, rank_by: str = "text", exact_k: bool = False) -> DataFrame:
    """Ranked, cut sale lines (or items, for ``total``) per category.

    ``rank_by``: ``text`` compares quantities as text (``"9"`` beats
    ``"10"``); ``number`` as integers, dropping unreadable quantities;
    ``total`` sums each item's integer quantities and ranks items, each once.
    With ``exact_k`` every list has exactly ``k`` entries (fewer if the
    category has fewer), ties broken by item id, then order id. The rank
    column is ``rank``.
    """
    if rank_by not in RANKINGS:
        raise ValueError(f"rank_by must be one of {RANKINGS}")
    if rank_by == "text":
        key = F.col("quantity").desc_nulls_last()
    else:
        rows = rows.withColumn("_q", integer_text("quantity")).where(F.col("_q").isNotNull())
        key = F.desc("_q")
    if rank_by == "total":
        rows = rows.groupBy("category", "item_id").agg(F.sum("_q").alias("_total"))
        key = F.desc("_total")
    ties = [F.asc("item_id")] + ([F.asc("order_id")] if rank_by != "total" else [])
    order = [key, *ties] if exact_k else [key]
    return top_k(rows, ["category"], order, k, exact=exact_k)


def hot_lists_as_of(
    spark: SparkSession,
    tables_dir: str,
    as_of=AS_OF,
    *,
    k: int = HOT_K,
    report: list | None = None,
    rank_by: str = "text",
    exact_k: bool = False,
    dropped: tuple[Observation, Observation] | None = None,
) -> DataFrame:
    """Hot list per category as of a day, without publishing.

    Days of the two windows without a file are skipped and appended to
    ``report``. ``rank_by`` and ``exact_k`` are those of :func:`rank_hot_rows`.
    """
    sales = hot_rows(categorised_sales(spark, tables_dir, as_of, report=report, dropped=dropped))
    return hot_lists(rank_hot_rows(sales, k, rank_by=rank_by, exact_k=exact_k))


def hot_items(
    spark: SparkSession,
    tables_dir: str,
    as_of=AS_OF,
    *,
    k: int = HOT_K,
    store_path: str | None = None,
    publish_lists: bool = True,
    report: list | None = None,
    rank_by: str = "text",
    exact_k: bool = False,
    dropped: tuple[Observation, Observation] | None = None,
) -> DataFrame:
    """Hot list per category as of a day, published with one shard per category.

    The store at ``store_path`` (a fresh folder under the shared storage
    root by default) gets the lists as its new version. ``rank_by`` and
    ``exact_k`` are those of :func:`rank_hot_rows`. The lines that were dropped
    are counted by reason and logged; pass :func:`feed_observations` as
    ``dropped`` to read the counts.
    """
    dropped = dropped or feed_observations()
    lists = hot_lists_as_of(
        spark, tables_dir, as_of, k=k, report=report, rank_by=rank_by, exact_k=exact_k, dropped=dropped
    )
    return _published(spark, lists, store_path, dropped) if publish_lists else lists


def hot_item_ranked_rows(spark: SparkSession, tables_dir: str, as_of=AS_OF, *, k: int = HOT_K) -> DataFrame:
    """The ranked sale lines behind the hot lists, for auditing."""
    ranked = rank_by_text(hot_rows(categorised_sales(spark, tables_dir, as_of)), k)
    return ranked.select("category", "item_id", "order_id", "quantity", F.col("rank").cast("int"))


def hot_items_by_number(spark: SparkSession, tables_dir: str, as_of=AS_OF, *, k: int = HOT_K) -> DataFrame:
    """Hot lists ranked by quantity as an integer; unreadable quantities dropped."""
    return hot_lists_as_of(spark, tables_dir, as_of, k=k, rank_by="number")


def hot_items_by_total(spark: SparkSession, tables_dir: str, as_of=AS_OF, *, k: int = HOT_K) -> DataFrame:
    """Hot lists ranked by each item's total integer quantity; each item once."""
    return hot_lists_as_of(spark, tables_dir, as_of, k=k, rank_by="total")


def hot_items_exact_k(spark: SparkSession, tables_dir: str, as_of=AS_OF, *, k: int = HOT_K) -> DataFrame:
    """Exactly k lines per category: quantity text, then item id, then order id."""
    return hot_lists_as_of(spark, tables_dir, as_of, k=k, exact_k=True)


def _lines_by_as_of(lines: DataFrame, days: int, first: dt.date, last: dt.date) -> DataFrame:
    """Copy each line to every as-of day in ``first..last`` whose window holds it.

    A line of ``file_day`` d belongs to the windows of as-of days d+1 .. d+days.
    """
    lo = F.greatest(F.date_add("file_day", 1), F.lit(first))
    hi = F.least(F.date_add("file_day", days), F.lit(last))
    return lines.where(lo <= hi).withColumn("as_of", F.explode(F.sequence(lo, hi)))


def _headers_by_as_of(lines: DataFrame, days: int, first: dt.date, last: dt.date) -> DataFrame:
    """``(as_of, header)``: line 0 of the earliest chunk of each window's earliest day.

    Built from one first line per day, so it has one row per as-of day.
    """
    firsts = lines.where(F.col("line_no") == 0).groupBy("file_day").agg(
        F.min_by("line", "file_name").alias("header")
    )
    return (
        _lines_by_as_of(firsts, days, first, last)
        .groupBy("as_of")
        .agg(F.min_by("header", "file_day").alias("header"))
    )


def _parsed_by_as_of(lines: DataFrame, days: int, first: dt.date, last: dt.date, feed: str) -> DataFrame:
    # The days of all windows go into the scan as a filter, and each line is
    # parsed once, before it is copied to its windows.
    lines = lines.where(in_range("file_day", first - dt.timedelta(days=days), last - dt.timedelta(days=1)))
    classify = classify_transaction_lines if feed == "transactions" else classify_order_record_lines
    parsed = classify(lines, None).where(F.col("reject_reason").isNull())
    headers = F.broadcast(_headers_by_as_of(lines, days, first, last))
    spread = _lines_by_as_of(parsed, days, first, last).join(headers, "as_of", "left")
    return spread.where(~F.coalesce(F.col("line") == F.col("header"), F.lit(False)))


def hot_items_backfill(
    spark: SparkSession,
    tables_dir: str,
    first_as_of="2024-04-22",
    last_as_of=AS_OF,
    *,
    k: int = HOT_K,
    out_path: str | None = None,
) -> DataFrame:
    """Hot lists for every as-of day of a range, as a daily history, in one job.

    Each line is copied to the as-of days whose trailing window holds it, so
    all days are ranked together (partitioned by as-of day and category)
    instead of one job per day. Each window keeps its own header. The
    history is stored as one partition per as-of day (under ``out_path``, a
    fresh folder by default); a rerun replaces the days it covers.
    """
    days = day_range(first_as_of, last_as_of)
    first, last = days[0], days[-1]
    tx = _parsed_by_as_of(feed_lines(spark, tables_dir, "transactions"), TRANSACTION_DAYS, first, last,
                          "transactions")
    rec = _parsed_by_as_of(feed_lines(spark, tables_dir, "orders"), ORDER_RECORD_DAYS, first, last, "orders")
    joined = tx.select("as_of", "order_id", "item_id", "quantity").join(
        rec.select("as_of", "order_id", "category"), ["as_of", "order_id"]
    )
    ranked = top_k(hot_rows(joined), ["as_of", "category"], [F.col("quantity").desc_nulls_last()], k)
    history = gather_list(ranked, ["as_of", "category"], "item_id", ["rank"], "items")
    out_path = out_path or new_run_dir(spark, "hot_history")
    write_days(history, out_path, "as_of", days)
    return read_days(spark, out_path, "category string, items array<string>, as_of date, run string", "as_of")


TRANSACTIONS_SCHEMA = "item_id string, order_id string, quantity string, trans_time string, file_day date"
ORDER_RECORDS_SCHEMA = "order_id string, class_code string, category string, file_day date"


def _ingest(spark: SparkSession, tables_dir: str, feed: str, start, end, path: str, observation: Observation) -> list:
    """Write the rows and the malformed lines of a feed's day range by one read; returns the days without a file.

    The folder is partitioned by ``kind`` (``rows`` or ``rejected``), then by day.
    """
    lines, header, gaps = feed_window(spark, tables_dir, feed, start, end)
    lines = classify_feed_lines(lines.select("file_day", "line"), header, feed, observation=observation)
    reason = F.col("reject_reason")
    parts = lines.where(reason.isNull() | (reason != HEADER)).withColumns(
        {"kind": F.when(reason.isNull(), "rows").otherwise("rejected"), "line": F.when(reason.isNotNull(), F.col("line"))}
    )
    parts.sortWithinPartitions("kind", "file_day").write.mode("errorifexists").partitionBy("kind", "file_day").parquet(path)
    log_metrics(observation, f"{feed} lines by reject reason")
    return gaps


def ingested(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that an ingest job stored at ``path``."""
    return spark.read.schema(f"{schema}, kind string").parquet(path).where("kind = 'rows'").drop("kind")


def rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_day, line, reject_reason)``: the malformed lines that an ingest job set aside at ``path``."""
    stored = spark.read.schema("line string, reject_reason string, file_day date, kind string").parquet(path)
    return stored.where("kind = 'rejected'").select("file_day", "line", "reject_reason")


def transactions_ingest(
    spark: SparkSession,
    tables_dir: str,
    start=LOG_START,
    end=LOG_END,
    *,
    out_path: str | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Typed transaction lines of a day range, stored by file day.

    Each file is read once. Header copies and short lines are counted on
    ``observation`` while the rows are written, and logged; short lines are stored
    with their day too, see :func:`rejected_lines`. Returns the stored rows.
    """
    out_path = out_path or new_run_dir(spark, "transactions")
    dropped = observation or Observation("transaction_lines_dropped")
    _ingest(spark, tables_dir, "transactions", start, end, out_path, dropped)
    return ingested(spark, out_path, TRANSACTIONS_SCHEMA).select(
        "file_day", "item_id", "order_id", "quantity", "trans_time"
    )


def order_records_ingest(
    spark: SparkSession,
    tables_dir: str,
    start="2024-03-02",
    end=LOG_END,
    *,
    out_path: str | None = None,
    report: list | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Order id and category rows of a day range, stored by file day.

    Days of the range without a file contribute nothing; they are logged and
    appended to ``report`` as ``("orders", day)``. Dropped lines are counted
    by reason on ``observation`` and logged; lines with too few fields or a short
    class code are stored with their day, see :func:`rejected_lines`.
    """
    out_path = out_path or new_run_dir(spark, "order_records")
    dropped = observation or Observation("order_lines_dropped")
    gaps = _ingest(spark, tables_dir, "orders", start, end, out_path, dropped)
    _log_gaps([("orders", d) for d in gaps], report)
    return ingested(spark, out_path, ORDER_RECORDS_SCHEMA).select(
        "file_day", "order_id", "class_code", "category"
    )


def transactions_with_category(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Every sale line of the window with its order's category, unmatched lines kept."""
    return categorised_sales(spark, tables_dir, as_of, how="left").select(
        "file_day", "order_id", "item_id", "quantity", "category"
    )


def unmatched_transactions(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Sale lines of the window whose order has no record in the record window."""
    ts, te = sales_window(as_of)
    rs, re_ = record_window(as_of)
    tx = transactions(spark, tables_dir, ts, te)
    rec = order_records(spark, tables_dir, rs, re_).select("order_id")
    return tx.join(rec, "order_id", "left_anti").select("file_day", "order_id", "item_id", "quantity")


def conflicting_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with more than one record, and the categories those records give."""
    lines = feed_lines(spark, tables_dir, "orders")
    rec = parse_order_record_lines(lines, feed_header(lines))
    return (
        rec.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("records"), F.array_sort(F.collect_set("category")).alias("categories"))
        .where(F.col("records") >= 2)
        .select("order_id", "records", "categories", (F.size("categories") >= 2).alias("conflicting"))
    )


# ------------------------------------------------------------ feed health


def _classified(spark: SparkSession, tables_dir: str, feed: str, lines: DataFrame | None = None) -> DataFrame:
    lines = feed_lines(spark, tables_dir, feed) if lines is None else lines
    return classify_feed_lines(lines, feed_header(lines), feed)


def quarantined_feed_lines(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Unparseable lines of the two hot-item windows, with the reason."""
    out = None
    for feed, (s, e) in (("transactions", sales_window(as_of)), ("orders", record_window(as_of))):
        lines = window_lines(feed_lines(spark, tables_dir, feed), s, e)
        q = quarantine_feed_lines(_classified(spark, tables_dir, feed, lines), feed)
        out = q if out is None else out.unionByName(q)
    return out


def feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and file day: lines, header copies, short lines, bad values, repeats."""
    out = None
    for feed in FEEDS:
        c = _classified(spark, tables_dir, feed)
        f = split_fields("line", ",")
        is_header = F.coalesce(F.col("reject_reason") == "header", F.lit(False))
        enough = ~is_header & (F.size(f) >= MIN_FIELDS[feed])
        if feed == "transactions":
            bad = enough & ~all_digits(F.get(f, 6))
        else:
            code = F.get(f, 3)
            bad = enough & ((F.length(code) < 4) | (code == "null"))
        per_day = c.groupBy("file_day").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(is_header, 1)).alias("header_lines"),
            F.count(F.when(~is_header & (F.size(f) < MIN_FIELDS[feed]), 1)).alias("short_lines"),
            F.count(F.when(bad, 1)).alias("bad_values"),
            (F.count(F.when(~is_header, 1)) - F.count_distinct(F.when(~is_header, F.col("line")))).alias(
                "repeated_lines"
            ),
        )
        q = per_day.select(F.lit(feed).alias("feed"), "*")
        out = q if out is None else out.unionByName(q)
    return out


def duplicate_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines occurring more than once in the same day of a feed."""
    out = None
    for feed in FEEDS:
        c = _classified(spark, tables_dir, feed).where(
            F.col("reject_reason").isNull() | (F.col("reject_reason") != "header")
        )
        d = (
            c.groupBy("file_day", "line")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.lit(feed).alias("feed"), "file_day", "line", "copies")
        )
        out = d if out is None else out.unionByName(d)
    return out


def feed_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chunk: does it start with the header, and how often does the header recur."""
    out = None
    for feed in FEEDS:
        lines = feed_lines(spark, tables_dir, feed)
        header = feed_header(lines)
        is_header = F.col("line") == F.lit(header)
        d = lines.groupBy("file_name").agg(
            F.min("file_day").alias("file_day"),
            F.coalesce(F.max(F.when(F.col("line_no") == 0, is_header)), F.lit(False)).alias("first_line_ok"),
            F.count(F.when((F.col("line_no") > 0) & is_header, 1)).alias("inner_headers"),
        )
        q = d.select(F.lit(feed).alias("feed"), "file_name", "file_day", "first_line_ok", "inner_headers")
        out = q if out is None else out.unionByName(q)
    return out


def missing_feed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without input between each daily source's first and last day.

    Each source contributes a calendar of its span (days, not rows) and an
    anti-join against the days present, all inside Spark.
    """
    sources = [("clicks", "view_log", "log_day"), ("transactions", "trans_lines", "file_day"),
               ("orders", "order_lines", "file_day")]
    out = None
    for name, table, col in sources:
        days = load_table(spark, tables_dir, table).select(F.col(col).alias("day"))
        span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
        calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
        gaps = calendar.join(days.distinct(), "day", "left_anti").select(F.lit(name).alias("source"), "day")
        out = gaps if out is None else out.unionByName(gaps)
    return out
