"""Publishing and reporting of the recommendation lists.

Publishing writes a complete new version of a sharded key-value store (see
:mod:`coview.sources.store`); the jobs here return what readers of the store
then see, read back with an explicit text schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.functions import integer_text, join_list, stamp_time
from coview.plans.also_viewed import also_viewed, click_log_lists
from coview.plans.clicks import click_views
from coview.plans.defaults import AS_OF, LOG_END, LOG_START
from coview.plans.hot_items import hot_items, transactions
from coview.session import cut_lineage, new_run_dir
from coview.sources.store import read_store, store_records, upsert


def publish_also_viewed_store(
    spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END, *, store_path: str | None = None
) -> DataFrame:
    """Publish each item's also-viewed list into one of 19 hash shards."""
    store_path = store_path or new_run_dir(spark, "also_viewed_store")
    also_viewed(spark, tables_dir, start, end, store_path=store_path)
    return read_store(spark, store_path)


def publish_hot_store(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, *, store_path: str | None = None
) -> DataFrame:
    """Publish each category's hot list, one shard per category."""
    store_path = store_path or new_run_dir(spark, "hot_store")
    hot_items(spark, tables_dir, as_of, store_path=store_path)
    return read_store(spark, store_path)


def also_viewed_store_upsert(
    spark: SparkSession,
    tables_dir: str,
    old_range=(LOG_START, "2024-04-15"),
    new_range=("2024-04-16", LOG_END),
    *,
    store_path: str | None = None,
) -> DataFrame:
    """Publish the lists of an older range, then merge a newer range's lists in.

    Keys recomputed in the newer run take its records; the rest keep theirs.
    The merge is run twice to show that a rerun changes nothing.
    """
    store_path = store_path or new_run_dir(spark, "also_viewed_upsert")
    also_viewed(spark, tables_dir, *old_range, store_path=store_path)
    new = store_records(click_log_lists(spark, tables_dir, *new_range), "item_id", "neighbors")
    upsert(spark, new, store_path)
    upsert(spark, new, store_path)
    return read_store(spark, store_path)


def export_recommendation_json(
    spark: SparkSession,
    tables_dir: str,
    start=LOG_START,
    end=LOG_END,
    *,
    out_path: str | None = None,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """One compact, time-stamped JSON line per item's also-viewed list.

    ``time`` is the run's start (in UTC, as is a ``run_time`` without a zone) in the form ``Mon Apr 01 09:30:00 UTC
    2024``, the same on every line. The JSON lines are written as text files
    under ``out_path`` (a fresh folder by default).
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=dt.timezone.utc)
    moment = F.timestamp_seconds(F.lit(int(run_time.timestamp())))
    lists = click_log_lists(spark, tables_dir, start, end)
    records = lists.select(
        F.col("item_id").alias("gno"),
        join_list("neighbors").alias("recommend_gno_list"),
        stamp_time(moment).alias("time"),
    )
    out = records.select(
        "gno", "recommend_gno_list", "time",
        F.to_json(F.struct("time", "gno", "recommend_gno_list")).alias("json"),
    )
    out = cut_lineage(out)
    out.select("json").write.mode("errorifexists").text(out_path or new_run_dir(spark, "recommendation_json"))
    return out


def store_shard_sizes(spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END) -> DataFrame:
    """Records and characters per shard of the published also-viewed store."""
    store = publish_also_viewed_store(spark, tables_dir, start, end)
    return store.groupBy("shard").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.length("value")).alias("value_chars"),
        F.max(F.length("value")).alias("max_value_chars"),
    )


def recommendation_coverage(spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END) -> DataFrame:
    """Share of viewed items that get an also-viewed list, and the mean list length."""
    none_long, none_double = F.lit(None).cast("long"), F.lit(None).cast("double")
    viewed = click_views(spark, tables_dir, start, end).agg(
        F.count_distinct("item_id").alias("viewed_items"),
        none_long.alias("listed_items"),
        none_double.alias("mean_list_length"),
    )
    lists = click_log_lists(spark, tables_dir, start, end).agg(
        none_long.alias("viewed_items"),
        F.count(F.lit(1)).alias("listed_items"),
        F.avg(F.size("neighbors")).alias("mean_list_length"),
    )
    both = viewed.unionByName(lists).agg(
        F.max("viewed_items").alias("viewed_items"),
        F.max("listed_items").alias("listed_items"),
        F.max("mean_list_length").alias("mean_list_length"),
    )
    return both.select(
        "viewed_items",
        "listed_items",
        F.try_divide(F.col("listed_items").cast("double"), F.col("viewed_items")).alias("coverage"),
        "mean_list_length",
    )


def item_views_and_sales(spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END) -> DataFrame:
    """Per item, views in the click logs next to sale lines and quantity sold."""
    views = click_views(spark, tables_dir, start, end).groupBy("item_id").agg(F.count(F.lit(1)).alias("views"))
    sales = transactions(spark, tables_dir, start, end).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("sale_lines"),
        F.coalesce(F.sum(integer_text("quantity")), F.lit(0)).try_cast("long").alias("sold_quantity"),
    )
    return views.join(sales, "item_id", "full_outer").select(
        "item_id",
        F.coalesce("views", F.lit(0)).alias("views"),
        F.coalesce("sale_lines", F.lit(0)).alias("sale_lines"),
        F.coalesce("sold_quantity", F.lit(0)).alias("sold_quantity"),
    )
