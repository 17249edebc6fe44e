"""Also-viewed lists: items viewed in the same session, ranked per item.

Definitions, for views ``n(a,s)`` of item ``a`` in session ``s``:

* ``I(x)``: position of item ``x`` when items are ordered by view count
  descending, then id; ``J(s)`` likewise over sessions (``NONE`` and ``''``
  are sessions too).
* For every item pair ``a != b`` sharing a session ``s`` there is one row
  with ``c = n(a,s) * n(b,s)``, ``D(x) = min(I(x)^2 + J(s)^2 + c^2, 2^31-1)``
  and ``score = c / (sqrt(D(b)) * sqrt(D(a)))``.
* Per item ``a``, ``rank`` = 1 + the number of its rows with a higher score;
  rows of rank <= 10 are kept, ties included. A neighbor can appear once per
  session that placed it.

How it scales
-------------
Pairing every item of a session with every other grows with the square of
the session's size, and the anonymous ``NONE`` session or a crawler can be
huge. The ranking needs far less. Within one session ``s`` and one view
count ``k = n(b,s)``, the score of ``(a, b, s)`` never increases as ``I(b)``
grows (``D(b)`` only grows and everything else is fixed), and it strictly
decreases until ``D(b)`` saturates. Hence, for each ``(s, k)`` group, the
``k_top + 1`` items of smallest ``I`` dominate every later item of the group
for every ``a``:

1. *Candidates*: per ``(s, k)`` keep the first ``k_top + 1`` items by ``I``
   (a ``row_number`` top-k, pruned map-side). Each item is paired only with
   the candidates of its sessions, and the per-item rank is taken there.
   This gives every row of rank <= k_top except rows that tie the k-th best
   score ``T(a)`` exactly.
2. *Tie recovery*: a dropped row can tie ``T(a)`` only when its ``D(b)`` is
   saturated, and then every later item of its group ties too (all have the
   same capped score). So for each ``(a, s, k)`` whose capped score equals
   ``T(a)``, the dropped items of ``(s, k)`` are joined back in. Those rows
   are part of the answer, so this step emits nothing beyond the output.

The result equals the brute-force all-pairs ranking row for row (see the
tests), while a session of m distinct items costs about
``m * (k_top + 1) * (distinct view counts in s)`` pair rows instead of ``m^2``.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coview.functions import MISSING_ID
from coview.operators.indexing import frequency_indexes
from coview.operators.pairs import (
    INT_MAX,
    capped_denominator,
    capped_score,
    index_cosine_score,
    session_self_join,
    view_counts,
)
from coview.operators.parsing import parse_click_lines
from coview.operators.ranking import gather_list, top_k
from coview.operators.skew import DEFAULT_HOT_ROWS, deal_out, hot_keys, join_laid_out, salted_join
from coview.plans.defaults import LOG_END, LOG_START, NEIGHBORS_K
from coview.session import (
    bounded_tasks,
    configure,
    cut_lineage,
    load_table,
    log_metrics,
    new_run_dir,
    spread_small,
)
from coview.sources.days import read_day_dirs
from coview.sources.interactions import interactions_from_columns
from coview.sources.store import publish, store_records

# Counted views that a task indexes, and those whose candidate pairs it makes and ranks.
# A view has more candidates in a wide session, so one of over SPLIT_ROWS items is split.
INDEXED_ROWS = 400_000
RANKED_ROWS = 100_000
SPLIT_ROWS = 5_000
# Pairs of the raw pair table that one task aggregates.
TABLE_PAIRS = 2_000_000
# A session with more items is cut into a grid whose cells have about as many pairs.
TABLE_ROWS = 1_500

SCORED_COLUMNS = ["item_id", "neighbor_id", "session_id", "click", "score", "rank"]

# Default aggregation of the raw pair table (one row per pair of items and
# session, with the number of view pairs as click): the co-view count per item pair and session, with the three
# dictionary positions the score needs.
DEFAULT_PAIR_SQL = """
SELECT item_id, neighbor_id, session_id, item_idx, neighbor_idx, session_idx, SUM(click) AS click
FROM {pairs}
GROUP BY item_id, neighbor_id, session_id, item_idx, neighbor_idx, session_idx
"""


@dataclass
class IndexedViews:
    """View counts with both dictionary positions attached.

    ``rows``: ``(item_id, session_id, n, item_idx, session_idx)``, one per
    (item, session), plus the bucket columns of their session layout;
    ``item_index`` / ``session_index``: ``(label, count, idx)``; ``hot``: the
    sessions large enough to be split across tasks when paired, ``huge`` those
    whose rows alone are too many for a task; ``size``: the number of ``rows``.
    """

    rows: DataFrame
    item_index: DataFrame
    session_index: DataFrame
    hot: DataFrame
    huge: DataFrame
    size: int
    extremes: tuple[float, float, float] = (INT_MAX, INT_MAX, INT_MAX)

    def laid(self, *cols: str) -> DataFrame:
        """``item_id``, ``session_id``, the bucket columns and ``cols``."""
        return self.rows.select("item_id", "session_id", "_salt", "_salts", *cols)

    def bounded_tasks(self) -> AbstractContextManager[None]:
        """The settings under which pairs of these views are ranked, see :func:`coview.session.bounded_tasks`."""
        return bounded_tasks(self.rows.sparkSession, self.size, RANKED_ROWS)

    def can_saturate(self, cap: float, right: IndexedViews | None = None) -> bool:
        """Whether any row's denominator can reach ``cap``.

        ``extremes`` holds the largest item position, session position and
        view count; they bound ``I^2 + J^2 + c^2`` over all pair rows (with
        ``right``, over rows pairing this table with that one). Below the cap,
        scores within a group strictly decrease and no dropped row can tie,
        so tie recovery has nothing to find.
        """
        max_i, max_j, max_n = self.extremes
        other_i, _, other_n = (right or self).extremes
        bound = max(max_i, other_i) ** 2 + max_j**2 + (max_n * other_n) ** 2
        return bound >= cap


def index_views(views: DataFrame, *, hot_rows: int = DEFAULT_HOT_ROWS, pairs: bool = False) -> IndexedViews:
    """Count views per (item, session) and attach both frequency positions.

    Counting first shrinks the data before the dictionary joins, and both
    dictionaries are numbered from the counts in one pass. The rows are
    checkpointed because several branches read them, and the hot sessions
    are found once for every session join that follows. ``pairs`` splits them
    for joins that pair all items of a session.
    """
    return index_counts(cut_lineage(view_counts(views)), hot_rows=hot_rows, pairs=pairs)


def index_counts(counts: DataFrame, *, hot_rows: int = DEFAULT_HOT_ROWS, pairs: bool = False) -> IndexedViews:
    """As :func:`index_views`, from materialised ``(item_id, session_id, n)`` rows."""
    split = TABLE_ROWS if pairs else min(hot_rows, SPLIT_ROWS)
    hot = hot_keys(counts, "session_id", hot_rows=split, pairs=pairs)
    huge = hot if pairs else hot.where(F.col("_salts") > hot_rows // split)
    size = counts.count()
    with bounded_tasks(counts.sparkSession, size, INDEXED_ROWS):
        indexes = frequency_indexes(counts, {"item": "item_id", "session": "session_id"}, weight_col="n")
        item_index = indexes.where(F.col("kind") == "item").select("label", "count", "idx")
        session_index = indexes.where(F.col("kind") == "session").select("label", "count", "idx")
        rows = counts.join(
            item_index.select(F.col("label").alias("item_id"), F.col("idx").alias("item_idx")), "item_id"
        ).join(
            session_index.select(F.col("label").alias("session_id"), F.col("idx").alias("session_idx")), "session_id"
        )
        # The last join has brought each session together already.
        rows = cut_lineage(deal_out(rows, "session_id", hot, spread_by=["item_id"]))
    top = rows.agg(F.max("item_idx"), F.max("session_idx"), F.max("n")).first()
    extremes = tuple(float(v or 0) for v in top)
    return IndexedViews(rows, item_index, session_index, hot, huge, size, extremes)


def _scored(pairs: DataFrame, cap: float) -> DataFrame:
    click = (F.col("a_n") * F.col("b_n")).cast("double")
    return pairs.select(
        "item_id",
        "neighbor_id",
        "session_id",
        click.alias("click"),
        index_cosine_score(
            click, F.col("a_item_idx"), F.col("b_item_idx"), F.col("a_session_idx"), cap
        ).alias("score"),
    )


def all_scored_pairs(ix: IndexedViews, *, cap: float = INT_MAX) -> DataFrame:
    """Every ``(item, neighbor, session)`` row with its click and score (no pruning)."""
    pairs = session_self_join(ix.laid("n", "item_idx", "session_idx"), ix.laid("n", "item_idx"), hot=ix.hot)
    return _scored(pairs, cap)


@dataclass
class _Candidates:
    scored: DataFrame  # candidate rows with click and score
    groups: DataFrame  # (session_id, k, last_idx) of groups with dropped items
    tails: DataFrame  # (neighbor_id, session_id, k, tail_idx) items that may be dropped ones


def _candidates(ix: IndexedViews, keep: int, cap: float, right: IndexedViews | None = None) -> _Candidates:
    rows = ix.laid("n", "item_idx", "session_idx")
    other = (right or ix).rows.select("item_id", "session_id", "n", "item_idx")
    w = Window.partitionBy("session_id", "n").orderBy("item_idx")
    # Only the first rows of a group are read from the window, so it is pruned
    # before the shuffle and no task sorts a whole session.
    firsts = other.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= keep)
    pairs = session_self_join(rows, firsts.select("item_id", "session_id", "n", "item_idx"), hot=ix.hot)
    groups = firsts.where(F.col("_pos") == keep).select(
        "session_id", F.col("n").alias("k"), F.col("item_idx").alias("last_idx")
    )
    tails = other.select(
        F.col("item_id").alias("neighbor_id"), "session_id", F.col("n").alias("k"), F.col("item_idx").alias("tail_idx")
    )
    return _Candidates(_scored(pairs, cap), groups, tails)


def _tied_tail_rows(
    ix: IndexedViews, cand: _Candidates, threshold: DataFrame, cap: float, first_ids: int | None = None
) -> DataFrame:
    """Dropped ``(item, neighbor, session)`` rows whose score equals ``threshold``.

    ``threshold``: ``(item_id, T)``. Returns ``item_id, neighbor_id,
    session_id, click, score``. Only sessions with a group that dropped
    items can contribute; their rows are picked bucket to bucket from the
    session layout before anything is shuffled by item. With ``first_ids`` only
    so many dropped items of a group are returned, those with the smallest ids.
    """
    tails = cand.tails
    if first_ids is not None:
        dropped = salted_join(tails, cand.groups, ["session_id", "k"], spread_by=["neighbor_id"], hot=ix.huge)
        dropped = dropped.where("tail_idx > last_idx").select(*tails.columns)
        tails = top_k(dropped, ["session_id", "k"], [F.asc("neighbor_id")], first_ids, exact=True).select(*tails.columns)
    sessions = cand.groups.select("session_id").distinct()
    in_play = join_laid_out(ix.laid("n", "item_idx", "session_idx"), sessions, "session_id", hot=ix.hot,
                            how="left_semi")
    rows = in_play.select("item_id", "session_id", "n", "item_idx", "session_idx").join(threshold, "item_id")
    per_group = salted_join(rows, cand.groups, "session_id", spread_by=["item_id"], hot=ix.huge)
    click = (F.col("n") * F.col("k")).cast("double")
    tail_score = capped_score(click, F.col("item_idx"), F.col("session_idx"), cap)
    saturated = capped_denominator(F.col("last_idx"), F.col("session_idx"), click, cap) >= F.lit(float(cap))
    tied = per_group.where(saturated & (tail_score == F.col("T"))).select(
        "item_id", "session_id", "k", "last_idx", click.alias("click"), tail_score.alias("score")
    )
    joined = salted_join(tails, tied, ["session_id", "k"], spread_by=["neighbor_id"], hot=ix.huge)
    return joined.where((F.col("tail_idx") > F.col("last_idx")) & (F.col("item_id") != F.col("neighbor_id"))).select(
        "item_id", "neighbor_id", "session_id", "click", "score"
    )


def ranked_rows(
    ix: IndexedViews,
    k: int = NEIGHBORS_K,
    *,
    cap: float = INT_MAX,
    right: IndexedViews | None = None,
    exact: bool = False,
) -> DataFrame:
    """Every ``(item, neighbor, session)`` row of rank <= k, ties included.

    With ``right``, items of ``ix`` are paired with the items of another
    interaction table that share a session id; each side keeps its own
    dictionaries and the session position comes from ``ix``. If the rows are cut
    to ``k`` by neighbor id afterwards, ``exact`` leaves out ties that cannot stay.
    """
    cand = _candidates(ix, k + 1, cap, right)
    kept = top_k(cand.scored, ["item_id"], [F.desc("score")], k).select(*SCORED_COLUMNS)
    if not ix.can_saturate(cap, right):
        return kept
    # Both the bounds and the result read these rows; without a cut all pairs would be made and ranked twice.
    with ix.bounded_tasks():
        kept = cut_lineage(kept)
    bounds = kept.groupBy("item_id").agg(F.min("score").alias("T"), F.max("rank").alias("_last_rank"))
    tied = _tied_tail_rows(ix, cand, bounds.select("item_id", "T"), cap, k + 1 if exact else None)
    tied = tied.join(bounds.select("item_id", F.col("_last_rank").alias("rank")), "item_id")
    return kept.unionByName(tied.select(*SCORED_COLUMNS))


def ranked_distinct(ix: IndexedViews, k: int = NEIGHBORS_K, *, cap: float = INT_MAX) -> DataFrame:
    """``(item_id, neighbor_id, best, rank)``: best score per neighbor, rank <= k.

    Uses the same candidates; a dropped row is dominated by k candidates of
    *different* neighbors in its group, so the same tie recovery applies.
    """
    cand = _candidates(ix, k + 1, cap)
    best = cand.scored.groupBy("item_id", "neighbor_id").agg(F.max("score").alias("best"))
    kept = top_k(best, ["item_id"], [F.desc("best")], k)
    if not ix.can_saturate(cap):
        return kept
    with ix.bounded_tasks():
        kept = cut_lineage(kept)
    bounds = kept.groupBy("item_id").agg(F.min("best").alias("T"))
    tied = _tied_tail_rows(ix, cand, bounds, cap).select(
        "item_id", "neighbor_id", F.col("score").alias("best")
    )
    merged = (
        kept.select("item_id", "neighbor_id", "best")
        .unionByName(tied)
        .groupBy("item_id", "neighbor_id")
        .agg(F.max("best").alias("best"))
    )
    return top_k(merged, ["item_id"], [F.desc("best")], k)


def neighbor_lists(rows: DataFrame, order_cols: list[str]) -> DataFrame:
    """``(item_id, neighbors)`` with neighbors ordered by ``order_cols``, then id."""
    return gather_list(rows, ["item_id"], "neighbor_id", order_cols, "neighbors")


def also_viewed_between(
    left_views: DataFrame, right_views: DataFrame, k: int = NEIGHBORS_K, *, cap: float = INT_MAX
) -> DataFrame:
    """Also-viewed lists pairing items of one interaction table with another's.

    Both inputs are ``(session_id, item_id)`` views; they are counted and
    indexed separately, and a left item's neighbors are the right items seen
    in a session with the same id.
    """
    return neighbor_lists(ranked_rows(index_views(left_views), k, cap=cap, right=index_views(right_views)), ["rank"])


def also_viewed_lists(
    views: DataFrame,
    k: int = NEIGHBORS_K,
    *,
    drop_anonymous: bool = False,
    max_session_items: int | None = None,
    distinct_neighbors: bool = False,
    exact_k: bool = False,
    hot_rows: int = DEFAULT_HOT_ROWS,
    cap: float = INT_MAX,
) -> DataFrame:
    """Also-viewed lists of ``(session_id, item_id)`` views.

    Options: ``drop_anonymous`` removes views without a session id (session
    ``NONE``) before anything else; ``max_session_items`` removes sessions
    with more distinct items than that (crawlers) before indexing;
    ``distinct_neighbors`` ranks each neighbor once, by its best score;
    ``exact_k`` cuts every list to exactly ``k`` entries, breaking ties by
    neighbor id, then session id. The lists are materialised, in tasks whose size does
    not grow with the input.
    """
    if distinct_neighbors and exact_k:
        raise ValueError("distinct_neighbors and exact_k are alternative cuts; choose one")
    if drop_anonymous:
        views = views.where(F.col("session_id") != MISSING_ID)
    counts = cut_lineage(view_counts(views))
    if max_session_items is not None:
        # A session has one count row per distinct item.
        small = counts.groupBy("session_id").agg(F.count(F.lit(1)).alias("_items")).where(F.col("_items") <= max_session_items)
        counts = counts.join(small.select("session_id"), "session_id", "left_semi")
    ix = index_counts(counts, hot_rows=hot_rows)
    with ix.bounded_tasks():
        if distinct_neighbors:
            return cut_lineage(neighbor_lists(ranked_distinct(ix, k, cap=cap), ["rank"]))
        rows = ranked_rows(ix, k, cap=cap, exact=exact_k)
        if exact_k:
            order = [F.desc("score"), F.asc("neighbor_id"), F.asc("session_id")]
            cut = top_k(rows.drop("rank"), ["item_id"], order, k, rank_col="position", exact=True)
            return cut_lineage(neighbor_lists(cut, ["position"]))
        return cut_lineage(neighbor_lists(rows, ["rank"]))


def run_pair_sql(spark: SparkSession, ix: IndexedViews, sql: str = DEFAULT_PAIR_SQL) -> DataFrame:
    """Run caller SQL over the raw pair table, in place of the default aggregation.

    The raw table has one row per session and pair of different items in it,
    with ``item_idx``, ``neighbor_idx`` and ``session_idx``; refer to it as
    ``{pairs}``. ``click`` is the number of pairs of views, the product of both
    items' views, so ``SUM(click)`` counts co-views. The built-in lists never
    materialise the table.
    """
    pairs = session_self_join(ix.laid("n", "item_idx", "session_idx"), ix.laid("n", "item_idx"), hot=ix.hot)
    raw = pairs.select(
        "item_id",
        "neighbor_id",
        "session_id",
        F.col("a_item_idx").alias("item_idx"),
        F.col("b_item_idx").alias("neighbor_idx"),
        F.col("a_session_idx").alias("session_idx"),
        (F.col("a_n") * F.col("b_n")).cast("double").alias("click"),
    )
    return spark.sql(sql, pairs=raw)


def lists_from_pair_table(aggregated: DataFrame, k: int = NEIGHBORS_K) -> DataFrame:
    """Score, rank and gather lists from an aggregated pair table."""
    scored = aggregated.select(
        "item_id",
        "neighbor_id",
        F.col("click").cast("double").alias("click"),
        index_cosine_score(F.col("click"), F.col("item_idx"), F.col("neighbor_idx"), F.col("session_idx")).alias(
            "score"
        ),
    )
    return neighbor_lists(top_k(scored, ["item_id"], [F.desc("score")], k), ["rank"])


def lists_by_pair_sql(
    spark: SparkSession, ix: IndexedViews, sql: str = DEFAULT_PAIR_SQL, k: int = NEIGHBORS_K
) -> DataFrame:
    """Lists from the raw pair table as ``sql`` aggregates it, in tasks of at most about :data:`TABLE_PAIRS` pairs."""
    items = ix.rows.groupBy("session_id").agg(F.count(F.lit(1)).alias("m"))
    pairs = items.agg(F.sum(F.col("m") * (F.col("m") - 1))).first()[0] or 0
    with bounded_tasks(spark, pairs, TABLE_PAIRS):
        return cut_lineage(lists_from_pair_table(run_pair_sql(spark, ix, sql), k))


# ------------------------------------------------------------------- jobs


def click_views_for_lists(
    spark: SparkSession,
    tables_dir: str,
    start=LOG_START,
    end=LOG_END,
    *,
    skip_missing: bool = False,
    observation: Observation | None = None,
) -> DataFrame:
    """``(session_id, item_id)`` views of the click logs of a day range."""
    from coview.plans.clicks import click_views

    return click_views(spark, tables_dir, start, end, skip_missing=skip_missing, observation=observation).select(
        "session_id", "item_id"
    )


def click_log_lists(
    spark: SparkSession,
    tables_dir: str,
    start=LOG_START,
    end=LOG_END,
    *,
    k: int = NEIGHBORS_K,
    skip_missing: bool = False,
    **options,
) -> DataFrame:
    """Also-viewed lists of a day range of click logs, without publishing.

    ``options`` are those of :func:`also_viewed_lists`. Click lines are
    counted by reject reason while the view counts are built, and logged.
    """
    dropped = Observation("click_lines_dropped")
    views = click_views_for_lists(spark, tables_dir, start, end, skip_missing=skip_missing, observation=dropped)
    lists = also_viewed_lists(views, k, **options)
    log_metrics(dropped, "click lines by reject reason")
    return lists


def also_viewed_from_day_folders(
    spark: SparkSession,
    tables_dir: str,
    start=LOG_START,
    end=LOG_END,
    *,
    k: int = NEIGHBORS_K,
    store_path: str | None = None,
    skip_missing: bool = False,
    **options,
) -> DataFrame:
    """Also-viewed lists straight from day folders ``<tables_dir>/<yyyyMMdd>/*``, published to the store.

    Each day folder of the range is read once, by one scan over the day paths.
    Dropped lines are counted by reason and logged; ``store_path`` and
    ``options`` are those of :func:`also_viewed`.
    """
    lines = spread_small(read_day_dirs(configure(spark), tables_dir, start, end, skip_missing=skip_missing))
    dropped = Observation("click_lines_dropped")
    views = parse_click_lines(lines, observation=dropped).select("session_id", "item_id")
    lists = also_viewed_lists(views, k, **options)
    log_metrics(dropped, "click lines by reject reason")
    return _published(spark, lists, store_path)


def _published(spark: SparkSession, lists: DataFrame, store_path: str | None) -> DataFrame:
    publish(store_records(lists, "item_id", "neighbors"), store_path or new_run_dir(spark, "also_viewed_store"))
    return lists


def also_viewed(
    spark: SparkSession,
    tables_dir: str,
    start=LOG_START,
    end=LOG_END,
    *,
    k: int = NEIGHBORS_K,
    store_path: str | None = None,
    skip_missing: bool = False,
    publish_lists: bool = True,
    **options,
) -> DataFrame:
    """Also-viewed lists of a month of click logs, published to the store.

    The lists are published as the new version of the sharded store at
    ``store_path`` (a fresh folder under the shared storage root by default)
    and returned. ``options`` are those of :func:`also_viewed_lists`.
    """
    lists = click_log_lists(spark, tables_dir, start, end, k=k, skip_missing=skip_missing, **options)
    if not publish_lists:
        return lists
    return _published(spark, lists, store_path)


def also_viewed_scored_pairs(spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END) -> DataFrame:
    """The ranked rows behind the lists, for inspection and tuning."""
    ix = index_views(click_views_for_lists(spark, tables_dir, start, end))
    return ranked_rows(ix).select(*SCORED_COLUMNS[:-1], F.col("rank").cast("int"))


def also_viewed_without_anonymous(spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END) -> DataFrame:
    """Lists computed without the views that have no session id."""
    return click_log_lists(spark, tables_dir, start, end, drop_anonymous=True)


def also_viewed_distinct_neighbors(spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END) -> DataFrame:
    """Lists in which each neighbor appears once, by its best score."""
    return click_log_lists(spark, tables_dir, start, end, distinct_neighbors=True)


def also_viewed_exact_k(
    spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END, *, k: int = NEIGHBORS_K
) -> DataFrame:
    """Lists cut to exactly k entries: score, then neighbor id, then session id."""
    return click_log_lists(spark, tables_dir, start, end, k=k, exact_k=True)


def also_viewed_capped_sessions(
    spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END, *, max_items: int = 50
) -> DataFrame:
    """Lists that ignore crawler-like sessions with more than ``max_items`` items."""
    return click_log_lists(spark, tables_dir, start, end, max_session_items=max_items)


def also_viewed_from_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The also-viewed scoring over the exported session-view table."""
    views = interactions_from_columns(load_table(spark, tables_dir, "session_views"))
    views = views.where(F.col("session_id").isNotNull() & F.col("item_id").isNotNull())
    return also_viewed_lists(views)


def click_frequency_index(spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END) -> DataFrame:
    """Frequency-rank dictionaries of items and sessions in the click logs."""
    counts = cut_lineage(view_counts(click_views_for_lists(spark, tables_dir, start, end)))
    indexes = frequency_indexes(counts, {"item": "item_id", "session": "session_id"}, weight_col="n")
    return indexes.select("kind", "label", "count", "idx")


def session_cooccurrence(spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END) -> DataFrame:
    """Per item pair and session: co-view count and the three dictionary positions."""
    ix = index_views(click_views_for_lists(spark, tables_dir, start, end), pairs=True)
    pairs = session_self_join(ix.laid("n", "item_idx", "session_idx"), ix.laid("n", "item_idx"), hot=ix.hot)
    return pairs.select(
        "item_id",
        "neighbor_id",
        "session_id",
        F.col("a_item_idx").alias("item_idx"),
        F.col("b_item_idx").alias("neighbor_idx"),
        F.col("a_session_idx").alias("session_idx"),
        (F.col("a_n") * F.col("b_n")).cast("double").alias("click"),
    )


def custom_pair_sql(
    spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END, *, sql: str = DEFAULT_PAIR_SQL
) -> DataFrame:
    """Also-viewed lists with the pair aggregation given as SQL over ``{pairs}``."""
    ix = index_views(click_views_for_lists(spark, tables_dir, start, end), pairs=True)
    return lists_by_pair_sql(spark, ix, sql)
