"""Evaluation of recommendation lists by what shoppers did afterwards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.operators.pairs import view_counts
from coview.operators.ranking import gather_list
from coview.operators.skew import hot_keys, salted_join
from coview.plans.also_viewed import also_viewed_lists
from coview.plans.defaults import NEIGHBORS_K
from coview.plans.related_items import WIDE_SESSION, clean_views, rank_related_exact, reaching_pairs
from coview.session import cut_lineage, load_table
from coview.sources.interactions import interactions_from_columns

TEST_FROM = "2024-03-11"


def list_hits(lists: DataFrame, seen: DataFrame, *, wide: int = WIDE_SESSION) -> DataFrame:
    """``(method, listed, hits)``: how lists fare with later sessions.

    ``lists`` holds ``(method, item_id, neighbors)``, one row per method and item,
    and ``seen`` the distinct ``(session_id, item_id)`` of the sessions. Each of
    these rows is a case: it is listed if its item has a list that is not empty,
    and a hit if the list names another item of the session.

    A list is compared whole with the items of its session. In sessions of more
    than ``wide`` items its entries are looked up one by one.
    """
    offers = salted_join(seen, lists.where(F.size("neighbors") > 0), "item_id", spread_by=["session_id"])
    hot = hot_keys(seen, "session_id", hot_rows=wide)
    short = lambda rows: rows if hot.isEmpty() else rows.join(F.broadcast(hot), "session_id", "left_anti")
    sessions = short(seen).groupBy("session_id").agg(F.collect_list("item_id").alias("items"))
    others = F.array_remove("neighbors", F.col("item_id"))
    cases = short(offers).join(sessions, "session_id").select("method", F.arrays_overlap(others, "items").alias("hit"))
    if not hot.isEmpty():
        large = offers.join(F.broadcast(hot), "session_id", "left_semi")
        large = large.select("method", "session_id", "item_id", F.explode(F.array_distinct("neighbors")).alias("neighbor_id"))
        found = seen.select("session_id", F.col("item_id").alias("neighbor_id"), F.lit(1).alias("found"))
        looked_up = (
            large.join(found, ["session_id", "neighbor_id"], "left")
            .groupBy("method", "session_id", "item_id")
            .agg((F.count_if((F.col("found") == 1) & (F.col("neighbor_id") != F.col("item_id"))) > 0).alias("hit"))
        )
        cases = cases.unionByName(looked_up.select("method", "hit"))
    return cases.groupBy("method").agg(F.count(F.lit(1)).alias("listed"), F.count_if("hit").alias("hits"))


def most_viewed_lists(views: DataFrame, items: DataFrame, k: int = NEIGHBORS_K) -> DataFrame:
    """``(item_id, neighbors)``: for each of ``items``, the ``k`` most viewed other items; ties by id."""
    totals = views.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    # One more than the length of a list, as an item is not on its own.
    top = [r["item_id"] for r in totals.orderBy(F.desc("n"), F.asc("item_id")).limit(k + 1).collect()]
    ids = F.lit(top) if top else F.expr("cast(array() as array<string>)")
    return items.select("item_id", F.slice(F.filter(ids, lambda i: i != F.col("item_id")), 1, k).alias("neighbors"))


def recommendation_backtest(
    spark: SparkSession, tables_dir: str, *, test_from: str = TEST_FROM, k: int = NEIGHBORS_K
) -> DataFrame:
    """How often each kind of list, built from the views before a day, holds an item of a later session.

    A case is an item that a session viewed from ``test_from`` on (midnight UTC)
    together with at least one other. Returns one row per method (``also_viewed``,
    ``related_items`` and, for comparison, ``most_viewed``) with the number of
    cases, of those whose item has a list, of those whose list holds another item
    of the session, and the share of the latter in all cases.
    """
    table = load_table(spark, tables_dir, "session_views")
    split = F.lit(f"{test_from} 00:00:00").cast("timestamp")
    early, late = (
        clean_views(interactions_from_columns(table.where(when))) for when in (table.view_time < split, table.view_time >= split)
    )
    early = cut_lineage(early)
    viewed = view_counts(late).select("session_id", "item_id")
    together = viewed.groupBy("session_id").count().where("count > 1").select("session_id")
    seen = cut_lineage(viewed.join(together, "session_id", "left_semi"))
    related = gather_list(rank_related_exact(reaching_pairs(early, k), k), ["item_id"], "neighbor_id", ["position"], "neighbors")
    methods = {
        "also_viewed": also_viewed_lists(early, k, exact_k=True),
        "related_items": related,
        "most_viewed": most_viewed_lists(early, seen.select("item_id").distinct(), k),
    }
    named = [lists.select(F.lit(method).alias("method"), "item_id", "neighbors") for method, lists in methods.items()]
    hits = list_hits(reduce(DataFrame.unionByName, named), seen)
    cases = F.lit(seen.count())
    rows = spark.createDataFrame([(m,) for m in methods], "method string").join(hits, "method", "left")
    return rows.select(
        "method",
        cases.alias("cases"),
        F.coalesce("listed", F.lit(0)).alias("listed"),
        F.coalesce("hits", F.lit(0)).alias("hits"),
        F.try_divide(F.coalesce("hits", F.lit(0)).cast("double"), cases.cast("double")).alias("hit_rate"),
    )
