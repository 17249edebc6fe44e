"""Item-by-session matrices, session self-joins and the pair scores.

Views are counted per ``(item, session)`` before any pairing, so a session
with m views of k distinct items pairs k rows instead of m, and the co-view
count of a pair in a session is the product of the two counts rather than
a sum over repeated view pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coview.operators.skew import PAIR_ROWS, grid_join, hot_keys, join_laid_out

# Saturation point of the also-viewed denominator: the largest 32-bit integer.
INT_MAX = 2147483647.0


def view_counts(views: DataFrame, item_col: str = "item_id", session_col: str = "session_id") -> DataFrame:
    """``(item_id, session_id, n)``: views of each item in each session."""
    return views.groupBy(
        F.col(item_col).alias("item_id"), F.col(session_col).alias("session_id")
    ).agg(F.count(F.lit(1)).alias("n"))


def item_totals(counts: DataFrame) -> DataFrame:
    """``(item_id, total, norm)`` with ``norm = total * total``.

    The norm is the square of the summed views, not a sum of squares.
    """
    return counts.groupBy("item_id").agg(F.sum("n").alias("total")).select(
        "item_id", "total", (F.col("total") * F.col("total")).alias("norm")
    )


def session_self_join(
    left: DataFrame,
    right: DataFrame,
    *,
    hot_rows: int = PAIR_ROWS,
    hot: DataFrame | None = None,
    keep_self: bool = False,
) -> DataFrame:
    """Join two per-session tables on ``session_id`` with hot sessions split.

    ``left`` and ``right`` must both have ``item_id`` and ``session_id``;
    their other columns are prefixed ``a_`` and ``b_``. Returns ``item_id``,
    ``neighbor_id``, ``session_id`` and the prefixed columns. Pairs of an
    item with itself are dropped unless ``keep_self``.

    When ``left`` carries the bucket columns of :func:`lay_out` (and
    ``right`` either carries them too or ``hot`` is given), the join uses
    that layout; otherwise hot sessions are found and cut into a grid here.
    """
    bucket = ("_salt", "_salts")
    plain = ("item_id", "session_id") + bucket
    la = left.select(
        F.col("item_id"), F.col("session_id"), *[F.col(c) for c in bucket if c in left.columns],
        *[F.col(c).alias(f"a_{c}") for c in left.columns if c not in plain],
    )
    rb = right.select(
        F.col("item_id").alias("neighbor_id"), F.col("session_id"), *[F.col(c) for c in bucket if c in right.columns],
        *[F.col(c).alias(f"b_{c}") for c in right.columns if c not in plain],
    )
    if "_salt" in left.columns:
        joined = join_laid_out(la, rb, "session_id", hot=hot)
    else:
        hot = hot_keys(la, "session_id", hot_rows=hot_rows, pairs=True) if hot is None else hot
        joined = grid_join(la, rb, "session_id", left_by=["item_id"], right_by=["neighbor_id"], hot=hot)
    if not keep_self:
        joined = joined.where(F.col("item_id") != F.col("neighbor_id"))
    return joined


def capped_denominator(idx: Column, session_idx: Column, click: Column, cap: float = INT_MAX) -> Column:
    """``min(idx^2 + session_idx^2 + click^2, cap)`` in double precision."""
    return F.least(idx * idx + session_idx * session_idx + click * click, F.lit(float(cap)))


def index_cosine_score(
    click: Column, item_idx: Column, neighbor_idx: Column, session_idx: Column, cap: float = INT_MAX
) -> Column:
    """The also-viewed score of one ``(item, neighbor, session)`` row.

    ``click / (sqrt(D(neighbor)) * sqrt(D(item)))`` with ``D`` from
    :func:`capped_denominator`. Despite its history this is not a cosine: it
    uses dictionary positions as magnitudes, and once positions pass 46,340
    the cap makes most scores ``click / (2^31 - 1)``. ``cap`` is the
    saturation point, the largest 32-bit integer unless stated.
    """
    return click / (
        F.sqrt(capped_denominator(neighbor_idx, session_idx, click, cap))
        * F.sqrt(capped_denominator(item_idx, session_idx, click, cap))
    )


def capped_score(click: Column, item_idx: Column, session_idx: Column, cap: float = INT_MAX) -> Column:
    """:func:`index_cosine_score` of a row whose neighbor side is saturated."""
    return click / (F.sqrt(F.lit(float(cap))) * F.sqrt(capped_denominator(item_idx, session_idx, click, cap)))


def damped_overlap_score(overlap: Column, norm: Column, neighbor_norm: Column) -> Column:
    """``overlap / (norm + neighbor_norm)`` as a double; asymmetric in the pair."""
    return overlap.cast("double") / (norm + neighbor_norm).cast("double")


def sparse_matmul(
    left: DataFrame,
    right: DataFrame,
    *,
    hot_rows: int = PAIR_ROWS,
) -> DataFrame:
    """Product of two sparse matrices in coordinate form.

    ``left`` is ``(i, j, v)`` and ``right`` is ``(j, k, w)``; the result is
    ``(i, k, value)`` with ``value = sum_j v * w`` over the shared inner
    index, one row per non-empty cell. Inner indexes holding many entries
    are split across tasks, and partial sums are combined before the shuffle
    on the output cell.
    """
    lj = left.select("i", "j", "v")
    rj = right.select("j", "k", "w")
    hot = hot_keys(lj, "j", hot_rows=hot_rows, pairs=True)
    joined = grid_join(lj, rj, "j", left_by=["i"], right_by=["k"], hot=hot)
    return joined.groupBy("i", "k").agg(F.sum(F.col("v") * F.col("w")).alias("value"))


def cooccurrence_matrix(counts: DataFrame, *, hot_rows: int = PAIR_ROWS) -> DataFrame:
    """The item-by-session count matrix times its transpose.

    ``(item_id, neighbor_id, value)`` with ``value = sum_s n(a,s) * n(b,s)``;
    the diagonal holds ``sum_s n(a,s)^2``. Partial sums are combined per
    task before the shuffle on the pair.
    """
    pairs = session_self_join(
        counts.select("item_id", "session_id", "n"),
        counts.select("item_id", "session_id", "n"),
        hot=hot_keys(counts, "session_id", hot_rows=hot_rows, pairs=True),
        keep_self=True,
    )
    return pairs.groupBy("item_id", "neighbor_id").agg(
        F.sum(F.col("a_n") * F.col("b_n")).alias("value")
    )
