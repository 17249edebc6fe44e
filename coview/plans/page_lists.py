"""One list for each item page, merged from several kinds of recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.operators.ranking import top_k
from coview.plans.also_viewed import also_viewed_lists, click_views_for_lists
from coview.plans.defaults import AS_OF, HOT_K, LOG_END, LOG_START, NEIGHBORS_K
from coview.plans.hot_items import categorised_sales, hot_lists, hot_rows, rank_hot_rows
from coview.session import cut_lineage


def merged_list(lists: list[Column], own_id: Column, k: int) -> Column:
    """The first ``k`` different ids of several lists, taken one after the other, without ``own_id``.

    A null list counts as empty; the result is never null.
    """
    empty = F.expr("cast(array() as array<string>)")
    ids = F.concat(*[F.coalesce(one, empty) for one in lists])
    return F.slice(F.array_distinct(F.filter(ids, lambda i: i != own_id)), 1, k)


def main_categories(sales: DataFrame) -> DataFrame:
    """``(item_id, category)``: the category of most of an item's sale rows; ties go to the smallest."""
    counts = sales.groupBy("item_id", "category").agg(F.count(F.lit(1)).alias("n"))
    first = top_k(counts, ["item_id"], [F.desc("n"), F.asc("category")], 1, exact=True)
    return first.select("item_id", "category")


def item_page_lists(
    spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END, as_of=AS_OF, *, k: int = NEIGHBORS_K
) -> DataFrame:
    """For every viewed item, its also-viewed items, filled up with hot items of its category.

    ``items`` holds up to ``k`` different ids, never the item's own, and
    ``also_viewed_count`` says how many of them are also-viewed ones. An item with
    nothing to offer has an empty list.
    """
    views = cut_lineage(click_views_for_lists(spark, tables_dir, start, end))
    sales = cut_lineage(hot_rows(categorised_sales(spark, tables_dir, as_of)).select("item_id", "order_id", "category", "quantity"))
    hot = hot_lists(rank_hot_rows(sales, HOT_K))
    # At most k ids are used, besides the item's own; those also viewed were in the list before.
    hot = hot.select("category", F.slice(F.array_distinct("items"), 1, 2 * k + 1).alias("hot"))
    hot = main_categories(sales).join(hot, "category").select("item_id", "hot")
    rows = (
        views.select("item_id").distinct().join(also_viewed_lists(views), "item_id", "left").join(hot, "item_id", "left")
    )
    merged = rows.withColumn("items", merged_list([F.col("neighbors"), F.col("hot")], F.col("item_id"), k))
    also = F.coalesce(F.size(F.array_intersect("items", "neighbors")), F.lit(0))
    return merged.select("item_id", "items", F.greatest(also, F.lit(0)).alias("also_viewed_count"))
