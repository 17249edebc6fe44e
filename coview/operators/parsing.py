"""Parsing of raw click-log lines and daily CSV feed lines.

Each parser first *classifies* every line (keeping a reject reason) so that
the same expression feeds the parsed rows, the quarantine of malformed lines
and the data-quality reports. Drop counts are attached with ``observe`` and
so cost no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from coview.functions import (
    ITEM_PAGE_MARKER,
    category_prefix,
    extract_item_id,
    extract_session_id,
    split_fields,
)

CLICK_FIELDS = 6
TRANSACTION_MIN_FIELDS = 7
ORDER_RECORD_MIN_FIELDS = 4
CATEGORY_WIDTH = 4

# Reject reasons of click-log lines.
FIELD_COUNT = "field_count"
NOT_ITEM_PAGE = "not_item_page"
EMPTY_ITEM = "empty_item"
# Reject reasons of feed lines.
HEADER = "header"
SHORT = "short"
SHORT_CLASS = "short_class"


def _observe(df: DataFrame, observation: Observation | None, reason: str) -> DataFrame:
    if observation is None:
        return df
    r = F.col(reason)
    return df.observe(
        observation,
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(r.isNull(), 1)).alias("kept"),
        *[
            F.count(F.when(r == name, 1)).alias(name)
            for name in (FIELD_COUNT, NOT_ITEM_PAGE, EMPTY_ITEM, HEADER, SHORT, SHORT_CLASS)
        ],
    )


# ---------------------------------------------------------------- click logs


def classify_click_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``session_id``, ``item_id`` and ``reject_reason`` to raw click lines.

    A line is kept (reason NULL) when it has exactly six ``@`` fields once
    trailing ``@`` are removed, its path field contains the item-page marker
    and an item id can be read from it. Other lines get ``field_count``,
    ``not_item_page`` or ``empty_item``.
    """
    f = split_fields(line_col, "@")
    path = F.get(F.col("_f"), CLICK_FIELDS - 1)
    item = extract_item_id(path)
    with_fields = lines.withColumn("_f", f)
    reason = (
        F.when(F.size("_f") != CLICK_FIELDS, F.lit(FIELD_COUNT))
        .when(~path.contains(ITEM_PAGE_MARKER), F.lit(NOT_ITEM_PAGE))
        .when(item.isNull(), F.lit(EMPTY_ITEM))
    )
    return with_fields.select(
        *[F.col(c) for c in lines.columns],
        extract_session_id(F.get(F.col("_f"), 2)).alias("session_id"),
        item.alias("item_id"),
        reason.alias("reject_reason"),
    )


def parse_click_lines(
    lines: DataFrame,
    *,
    day_col: str = "log_day",
    line_col: str = "line",
    observation: Observation | None = None,
) -> DataFrame:
    """Raw click lines to ``(log_day, session_id, item_id)`` view rows.

    One row per kept line; repeated lines give repeated rows.
    """
    classified = _observe(classify_click_lines(lines, line_col), observation, "reject_reason")
    return classified.where(F.col("reject_reason").isNull()).select(
        F.col(day_col).alias("log_day"), "session_id", "item_id"
    )


def quarantine_click_lines(lines: DataFrame, *, day_col: str = "log_day", line_col: str = "line") -> DataFrame:
    """Malformed click lines with their reason; other pages are not malformed."""
    classified = classify_click_lines(lines, line_col)
    return classified.where(F.col("reject_reason").isin(FIELD_COUNT, EMPTY_ITEM)).select(
        F.col(day_col).alias("log_day"), F.col(line_col).alias("line"), F.col("reject_reason").alias("reason")
    )


def event_time(line: Column | str) -> Column:
    """Time of a click line from field 0 (``yyyy-MM-dd HH:mm:ss``), or NULL."""
    first = F.get(F.split(line if isinstance(line, Column) else F.col(line), "@", -1), 0)
    return F.try_to_timestamp(first, F.lit("yyyy-MM-dd HH:mm:ss"))


# --------------------------------------------------------------- daily feeds


def feed_header(lines: DataFrame, *, day_col: str = "file_day", first_day=None) -> str | None:
    """The header of a feed: line 0 of the earliest chunk of the earliest day.

    Only that one line comes back to the driver. The earliest day is found
    from the day column alone unless the caller already knows it.
    """
    if first_day is None:
        first_day = lines.agg(F.min(day_col)).first()[0]
    if first_day is None:
        return None
    row = (
        lines.where((F.col(day_col) == F.lit(first_day)) & (F.col("line_no") == 0))
        .orderBy("file_name")
        .select("line")
        .first()
    )
    return None if row is None else row[0]


def _header_flag(line_col: str, header: str | None) -> Column:
    if header is None:
        return F.lit(False)
    return F.col(line_col) == F.lit(header)


def classify_transaction_lines(lines: DataFrame, header: str | None, *, line_col: str = "line") -> DataFrame:
    """Split transaction lines and mark headers and short lines.

    Fields: 1 item id, 5 order id, 6 quantity (raw text), 7 time.
    """
    f = F.col("_f")
    reason = (
        F.when(_header_flag(line_col, header), F.lit(HEADER))
        .when(F.size(f) < TRANSACTION_MIN_FIELDS, F.lit(SHORT))
    )
    return lines.withColumn("_f", split_fields(line_col, ",")).select(
        *[F.col(c) for c in lines.columns],
        F.get(f, 1).alias("item_id"),
        F.get(f, 5).alias("order_id"),
        F.get(f, 6).alias("quantity"),
        F.get(f, 7).alias("trans_time"),
        reason.alias("reject_reason"),
    )


def parse_transaction_lines(
    lines: DataFrame,
    header: str | None,
    *,
    day_col: str = "file_day",
    observation: Observation | None = None,
) -> DataFrame:
    """Transaction lines to ``(file_day, item_id, order_id, quantity, trans_time)``.

    Every line equal to ``header`` is dropped wherever it occurs; a header
    spelled differently stays as data. Quantity stays raw text.
    """
    c = _observe(classify_transaction_lines(lines, header), observation, "reject_reason")
    return c.where(F.col("reject_reason").isNull()).select(
        F.col(day_col).alias("file_day"), "item_id", "order_id", "quantity", "trans_time"
    )


def classify_order_record_lines(lines: DataFrame, header: str | None, *, line_col: str = "line") -> DataFrame:
    """Split order-record lines and mark headers, short lines and short class codes.

    Fields: 2 order id, 3 class code whose first four characters are the category.
    """
    f = F.col("_f")
    code = F.get(f, 3)
    reason = (
        F.when(_header_flag(line_col, header), F.lit(HEADER))
        .when(F.size(f) < ORDER_RECORD_MIN_FIELDS, F.lit(SHORT))
        .when(F.length(code) < CATEGORY_WIDTH, F.lit(SHORT_CLASS))
    )
    return lines.withColumn("_f", split_fields(line_col, ",")).select(
        *[F.col(c) for c in lines.columns],
        F.get(f, 2).alias("order_id"),
        code.alias("class_code"),
        category_prefix(code, CATEGORY_WIDTH).alias("category"),
        reason.alias("reject_reason"),
    )


def parse_order_record_lines(
    lines: DataFrame,
    header: str | None,
    *,
    day_col: str = "file_day",
    observation: Observation | None = None,
) -> DataFrame:
    """Order-record lines to ``(file_day, order_id, class_code, category)``."""
    c = _observe(classify_order_record_lines(lines, header), observation, "reject_reason")
    return c.where(F.col("reject_reason").isNull()).select(
        F.col(day_col).alias("file_day"), "order_id", "class_code", "category"
    )


def classify_feed_lines(lines: DataFrame, header: str | None, feed: str, *, observation: Observation | None = None) -> DataFrame:
    """The lines of ``transactions`` or ``orders``, split into fields, with a reason for those to drop."""
    classify = {"transactions": classify_transaction_lines, "orders": classify_order_record_lines}[feed]
    return _observe(classify(lines, header), observation, "reject_reason")


def quarantine_feed_lines(classified: DataFrame, feed: str, *, day_col: str = "file_day") -> DataFrame:
    """Rejected, non-header lines of a classified feed with their reason."""
    return classified.where(
        F.col("reject_reason").isNotNull() & (F.col("reject_reason") != HEADER)
    ).select(
        F.lit(feed).alias("feed"),
        F.col(day_col).alias("file_day"),
        F.col("line"),
        F.col("reject_reason").alias("reason"),
    )
