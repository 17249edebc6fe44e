"""Operational reports around the list jobs: feed lateness, daily category
sales and list churn between two runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.functions import integer_text
from coview.operators.parsing import feed_header, parse_transaction_lines
from coview.plans.also_viewed import click_log_lists
from coview.plans.defaults import AS_OF, LOG_END, LOG_START
from coview.plans.hot_items import categorised_sales, feed_lines


def feed_late_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines filed on a later (or earlier) day than their own time, by delay.

    Over every day of the transaction feed (header as in the feed health
    reports); lines whose time field does not read as ``yyyy-MM-dd HH:mm:ss``
    are left out. One row per (file day, delay in days) with a non-zero delay.
    """
    lines = feed_lines(spark, tables_dir, "transactions")
    tx = parse_transaction_lines(lines, feed_header(lines))
    t = F.try_to_timestamp(F.col("trans_time"), F.lit("yyyy-MM-dd HH:mm:ss"))
    return (
        tx.where(t.isNotNull())
        .select("file_day", F.date_diff(F.col("file_day"), F.to_date(t)).alias("delay_days"))
        .where(F.col("delay_days") != 0)
        .groupBy("file_day", "delay_days")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def category_daily_sales(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Sale lines and readable quantity per category and file day of the hot window.

    Lines pair with every record of their order, as in the hot lists; no
    category is excluded, so the report shows what the exclusions remove.
    """
    sales = categorised_sales(spark, tables_dir, as_of)
    return sales.groupBy("file_day", "category").agg(
        F.count(F.lit(1)).alias("sale_lines"),
        F.coalesce(F.sum(integer_text("quantity")), F.lit(0)).try_cast("long").alias("quantity"),
    )


def also_viewed_list_churn(
    spark: SparkSession,
    tables_dir: str,
    before=(LOG_START, "2024-04-15"),
    after=("2024-04-16", LOG_END),
) -> DataFrame:
    """How each item's also-viewed list changes between two runs.

    One row per item with a list in either run: the two list lengths
    (repeats counted), and the distinct neighbors added and removed. An item
    missing from a run counts as an empty list there.
    """
    old = click_log_lists(spark, tables_dir, *before).select("item_id", F.col("neighbors").alias("old"))
    new = click_log_lists(spark, tables_dir, *after).select("item_id", F.col("neighbors").alias("new"))
    empty = F.array().cast("array<string>")
    both = old.join(new, "item_id", "full_outer").select(
        "item_id", F.coalesce("old", empty).alias("old"), F.coalesce("new", empty).alias("new")
    )
    return both.select(
        "item_id",
        F.size("old").alias("before_len"),
        F.size("new").alias("after_len"),
        F.size(F.array_except("new", "old")).alias("added"),
        F.size(F.array_except("old", "new")).alias("removed"),
    )
