"""Related items: neighbors by session overlap damped by both items' popularity.

For views ``n(a,s)`` of item ``a`` in session ``s`` and ``N(a) = sum_s n(a,s)``:

    overlap(a,b) = sum of n(a,s) over the sessions holding both a and b
    score(a,b)   = overlap(a,b) / (N(a)^2 + N(b)^2)

The plan counts views per (item, session), attaches each item's norm to its
count rows, pairs the rows of each session (hot sessions split over several
tasks) and sums the overlap per pair with map-side partial aggregation, so
the pair table is shuffled once. Norms travel with the rows and are never
joined onto the (much larger) pair table. Lists of the best neighbors need not
pair everything that a very long session holds, see :func:`reaching_pairs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coview.operators.pairs import (
    cooccurrence_matrix,
    damped_overlap_score,
    item_totals,
    session_self_join,
    view_counts,
)
from coview.operators.ranking import top_k
from coview.operators.skew import PAIR_ROWS, gather, grid_join, hot_keys, lay_out, lookup_join, salted_join
from coview.plans.defaults import LOG_END, LOG_START, NEIGHBORS_K
from coview.session import cut_lineage, load_table, log_metrics
from coview.sources.interactions import interactions_from_columns, read_parquet_interactions

# Sessions of more items than this pair only what can still reach a list.
WIDE_SESSION = 1_000
# Items with more views than this have their pairs summed by several tasks.
POPULAR_ITEM = 50_000
PAIR_COLUMNS = ["item_id", "neighbor_id", "overlap", "norm", "neighbor_norm", "score"]


def clean_views(interactions: DataFrame, *, observation: Observation | None = None) -> DataFrame:
    """Drop views with a null id or an empty session id; count what was dropped."""
    s, i = F.col("session_id"), F.col("item_id")
    bad_null = s.isNull() | i.isNull()
    bad_blank = ~bad_null & (s == "")
    if observation is not None:
        interactions = interactions.observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(bad_null, 1)).alias("null_id"),
            F.count(F.when(bad_blank, 1)).alias("empty_session"),
        )
    return interactions.where(s.isNotNull() & i.isNotNull() & (s != ""))


def session_views(spark: SparkSession, tables_dir: str, *, observation: Observation | None = None) -> DataFrame:
    """Cleaned ``(session_id, item_id)`` views of the exported session-view table."""
    raw = interactions_from_columns(load_table(spark, tables_dir, "session_views"))
    return clean_views(raw, observation=observation)


def counts_with(counts: DataFrame, extra: str = "norm", *, hot_rows: int = PAIR_ROWS) -> DataFrame:
    """Materialised per-(item, session) ``counts`` with the item's ``norm`` (squared total) or
    ``sq`` (sum of squared counts), laid out by session bucket and
    checkpointed for the self-join; returned with the hot-session table.

    The layout keeps cold sessions whole (their self-join needs no shuffle)
    and deals each hot session's rows into several buckets.
    """
    hot = hot_keys(counts, "session_id", hot_rows=hot_rows, pairs=True)
    if extra == "norm":
        per_item = item_totals(counts).select("item_id", "norm")
    else:
        per_item = counts.groupBy("item_id").agg(F.sum(F.col("n") * F.col("n")).alias("sq"))
    rows = counts.join(per_item, "item_id")
    return cut_lineage(lay_out(rows, "session_id", hot, spread_by=["item_id"])), hot


def related_pairs(views: DataFrame, *, hot_rows: int = PAIR_ROWS) -> DataFrame:
    """Every ordered pair sharing a session with overlap, both norms and score."""
    return _all_pairs(cut_lineage(view_counts(views)), hot_rows)


def _all_pairs(counts: DataFrame, hot_rows: int) -> DataFrame:
    rows, hot = counts_with(counts, "norm", hot_rows=hot_rows)
    pairs = session_self_join(
        rows.select("item_id", "session_id", "_salt", "_salts", "n", "norm"),
        rows.select("item_id", "session_id", "_salt", "_salts", "norm"),
        hot=hot,
    )
    return _scored(_sums(pairs))


def _scored(sums: DataFrame) -> DataFrame:
    return sums.select(
        "item_id",
        "neighbor_id",
        "overlap",
        F.col("a_norm").alias("norm"),
        F.col("b_norm").alias("neighbor_norm"),
        damped_overlap_score(F.col("overlap"), F.col("a_norm"), F.col("b_norm")).alias("score"),
    )


def reaching_pairs(views: DataFrame, k: int = NEIGHBORS_K, *, wide: int = WIDE_SESSION, hot_rows: int = PAIR_ROWS) -> DataFrame:
    """The rows of :func:`related_pairs` that can have rank ``k`` or better, without pairing all items of wide sessions.

    Sessions of up to ``wide`` items pair as usual, at most ``wide`` rows an item.
    In wider ones, an item first meets the least viewed items only. With the small
    sessions these give a score that ``k`` of its neighbors reach at least. From
    there on, an item with w views in wide sessions needs:

    * of the items it meets in wide sessions only, those whose norm is small
      enough for an overlap of w to reach that score;
    * of those it also meets in small sessions, the ones whose known overlap plus
      w reaches it.

    All of these get their full overlap. Other pairs may be left out or have too
    small an overlap; they would not rank in either case.
    """
    counts = cut_lineage(view_counts(views))
    sizes = counts.groupBy("session_id").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > max(wide, k))
    rows = counts.join(item_totals(counts).select("item_id", "norm"), "item_id")
    if sizes.isEmpty():
        return _scored(sums_by_item(rows))
    sizes = cut_lineage(sizes.withColumn("wide", F.lit(True)))
    rows = cut_lineage(lookup_join(rows, sizes, "session_id", how="left", size="size"))
    small, large = (rows.where(which).drop("wide") for which in ("wide is null", "wide"))
    known = cut_lineage(sums_by_item(small))

    least_viewed = top_k(large, ["session_id"], [F.asc("norm"), F.asc("item_id")], k + 1, rank_col="place", exact=True)
    few = least_viewed.select("session_id", F.col("item_id").alias("neighbor_id"), F.col("norm").alias("b_norm"))
    left = large.select("session_id", "item_id", F.col("n").alias("a_n"), F.col("norm").alias("a_norm"))
    first = _sums(salted_join(left, few, "session_id", spread_by=["item_id"]).where("item_id != neighbor_id"))
    apart = large.groupBy("item_id").agg(F.sum("n").alias("apart"))
    seen = known.join(apart.select("item_id"), "item_id", "left_semi").unionByName(first)
    scores = _scored(seen.groupBy("item_id", "neighbor_id", "a_norm", "b_norm").agg(F.sum("overlap").alias("overlap")))
    reached = top_k(scores, ["item_id"], [F.desc("score"), F.asc("neighbor_id")], k, rank_col="place", exact=True)
    # A little below the score, so that rounding loses no tie.
    least = (F.col("score") * (1 - 1e-9)).alias("least")
    goals = reached.where(F.col("place") == k).select("item_id", "norm", least).join(apart, "item_id")
    goals = cut_lineage(goals.withColumn("most_norm", F.col("apart") / F.col("least") - F.col("norm")).drop("norm"))

    # Items meet by size classes of their norms, so that a rarely viewed one passes over the popular ones.
    size_class = lambda norm: F.floor(F.log2(F.greatest(norm, F.lit(1))) / 2).cast("int")
    classes = F.explode(F.sequence(F.lit(0), size_class(F.col("most_norm"))))
    searching = left.join(goals, "item_id").withColumn("class", classes).drop("least", "apart")
    met = large.select(
        "session_id", F.col("item_id").alias("neighbor_id"), F.col("norm").alias("b_norm"), size_class(F.col("norm")).alias("class")
    )
    key = ["session_id", "class"]
    hot = hot_keys(searching, key, hot_rows=hot_rows, pairs=True)
    close = grid_join(searching, met, key, left_by=["item_id"], right_by=["neighbor_id"], hot=hot)
    close = _sums(close.where("item_id != neighbor_id and b_norm <= most_norm"))

    open_pairs = known.join(goals, "item_id").where(
        "b_norm > most_norm and overlap + apart >= least * (a_norm + b_norm)"
    ).select("item_id", "neighbor_id", "b_norm")
    again = salted_join(left, open_pairs, "item_id", spread_by=["session_id"])
    again = _sums(again.join(met.select("session_id", "neighbor_id"), ["session_id", "neighbor_id"], "left_semi"))
    sums = known.unionByName(close).unionByName(again)
    return _scored(sums.groupBy("item_id", "neighbor_id", "a_norm", "b_norm").agg(F.sum("overlap").alias("overlap")))


def sums_by_item(rows: DataFrame, *, popular: int = POPULAR_ITEM) -> DataFrame:
    """Overlap and norms of every ordered pair in ``(session_id, item_id, n, norm)`` rows of sessions that are not wide.

    An item travels with the list of all items of its session, and becomes pairs
    only where all its views are. So a pair is never a shuffled row, and as an item's
    sums lie together, a ranking that follows moves no more than its best ones.
    The pairs of items with over ``popular`` views are summed per task first, as
    they would be too many for one.
    """
    sessions = rows.groupBy("session_id").agg(F.collect_list(F.struct("item_id", "n", "norm")).alias("items")).where("size(items) > 1")
    met = sessions.select(F.col("items.item_id").alias("neighbors"), F.col("items.norm").alias("norms"), F.inline("items"))
    few = F.col("norm") <= popular**2
    sums = []
    for part in (gather(met.where(few), "item_id"), met.where(~few)):
        pairs = part.select(
            "item_id", F.col("n").alias("a_n"), F.col("norm").alias("a_norm"), "norms", F.posexplode("neighbors").alias("place", "neighbor_id")
        )
        sums.append(_sums(pairs.where("item_id != neighbor_id").withColumn("b_norm", F.get("norms", "place"))))
    return sums[0].unionByName(sums[1])


def _sums(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_id", "neighbor_id", "a_norm", "b_norm").agg(F.sum("a_n").alias("overlap"))


def rank_related(pairs: DataFrame, k: int = NEIGHBORS_K) -> DataFrame:
    """Keep each item's pairs of rank <= k by score, ties included."""
    return top_k(pairs, ["item_id"], [F.desc("score")], k).select(*PAIR_COLUMNS, F.col("rank").cast("int"))


def rank_related_exact(pairs: DataFrame, k: int = NEIGHBORS_K) -> DataFrame:
    """Exactly min(k, pairs) neighbors per item; ties go to the smaller neighbor id."""
    return top_k(
        pairs, ["item_id"], [F.desc("score"), F.asc("neighbor_id")], k, rank_col="position", exact=True
    ).select(*PAIR_COLUMNS, F.col("position").cast("int"))


def preview(ranked: DataFrame, rows: int = 20) -> DataFrame:
    """A small, reproducible sample of ranked rows for a console check."""
    return ranked.orderBy("item_id", "rank", "neighbor_id").limit(rows)


# ------------------------------------------------------------------- jobs


def related_lists(views: DataFrame, dropped: Observation, *, k: int = NEIGHBORS_K, show: bool = False) -> DataFrame:
    """Rank the related items of ``views``, whose dropped rows ``dropped`` counts.

    The counts are logged once the views have been read, and with ``show`` the
    first twenty ranked rows are printed.
    """
    pairs = reaching_pairs(views, k)
    log_metrics(dropped, "dropped views")
    ranked = cut_lineage(rank_related(pairs, k))
    if show:
        preview(ranked).show(truncate=False)
    return ranked


def related_items(
    spark: SparkSession, tables_dir: str, *, k: int = NEIGHBORS_K, dropped: Observation | None = None, show: bool = True
) -> DataFrame:
    """Ten most related items per item from the exported session views.

    Pass an ``Observation`` as ``dropped`` to read how many views had no ids.
    """
    dropped = dropped or Observation("session_views_dropped")
    return related_lists(session_views(spark, tables_dir, observation=dropped), dropped, k=k, show=show)


def related_items_from_export(
    spark: SparkSession, tables_dir: str, *, k: int = NEIGHBORS_K, dropped: Observation | None = None, show: bool = True
) -> DataFrame:
    """Related items of any Parquet export at ``tables_dir``: column 0 is the session, column 1 the item."""
    dropped = dropped or Observation("exported_views_dropped")
    views = clean_views(read_parquet_interactions(spark, tables_dir), observation=dropped)
    return related_lists(views, dropped, k=k, show=show)


def related_items_exact_k(spark: SparkSession, tables_dir: str, *, k: int = NEIGHBORS_K) -> DataFrame:
    """Related items cut to exactly ten neighbors per item."""
    return rank_related_exact(reaching_pairs(session_views(spark, tables_dir), k), k)


def related_pair_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All related-item pairs with overlap, norms and score, before ranking."""
    return related_pairs(session_views(spark, tables_dir))


def session_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sparse item-by-session view-count matrix."""
    return view_counts(session_views(spark, tables_dir)).withColumnRenamed("n", "views")


def item_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, total views and its norm (the squared total)."""
    return item_totals(view_counts(session_views(spark, tables_dir)))


def item_cooccurrence_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count matrix times its transpose: co-view weight of every item pair."""
    return cooccurrence_matrix(cut_lineage(view_counts(session_views(spark, tables_dir))))


def true_cosine_neighbors(spark: SparkSession, tables_dir: str, *, k: int = NEIGHBORS_K) -> DataFrame:
    """Ten nearest items per item by cosine of their session view-count vectors."""
    laid, hot = counts_with(cut_lineage(view_counts(session_views(spark, tables_dir))), "sq")
    rows = laid.select("item_id", "session_id", "_salt", "_salts", "n", "sq")
    pairs = session_self_join(rows, rows, hot=hot)
    dots = pairs.groupBy("item_id", "neighbor_id", "a_sq", "b_sq").agg(
        F.sum(F.col("a_n") * F.col("b_n")).alias("dot")
    )
    scored = dots.select(
        "item_id",
        "neighbor_id",
        "dot",
        (F.col("dot").cast("double") / F.sqrt(F.col("a_sq").cast("double") * F.col("b_sq").cast("double"))).alias(
            "cosine"
        ),
    )
    return top_k(scored, ["item_id"], [F.desc("cosine")], k).select(
        "item_id", "neighbor_id", "dot", "cosine", F.col("rank").cast("int")
    )


def related_items_from_click_log(
    spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END, *, k: int = NEIGHBORS_K
) -> DataFrame:
    """The damped-overlap scoring applied to parsed click logs."""
    from coview.plans.clicks import click_views

    views = click_views(spark, tables_dir, start, end).where(F.col("session_id") != "")
    return rank_related(reaching_pairs(views.select("session_id", "item_id"), k), k)
