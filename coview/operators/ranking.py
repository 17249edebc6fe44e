"""Per-group top-k and ordered list gathering.

Top-k is a ``rank``/``row_number`` window followed by a filter on the rank,
which Spark plans as ``WindowGroupLimit``: each map task keeps only its
local top k (plus ties) per group before the shuffle, so a hot group does
not send all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    k: int,
    *,
    rank_col: str = "rank",
    exact: bool = False,
) -> DataFrame:
    """Rows whose rank within their ``by`` group is at most ``k``.

    ``rank`` is 1 + the number of rows of the group that sort strictly
    before, so ties share a rank, leave gaps, and are all kept (a group can
    return more than k rows). With ``exact`` the rank is a row number
    instead and ``order`` must break every tie.
    """
    fn = F.row_number() if exact else F.rank()
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= k)


def gather_list(
    df: DataFrame,
    by: list[str],
    value_col: str,
    order_cols: list[str],
    out_col: str,
) -> DataFrame:
    """One row per ``by`` group with ``value_col`` values ordered by ``order_cols``.

    Ordering is by the listed columns ascending, then by the value, so the
    list is deterministic. Used after a top-k, so each list is bounded by k
    plus ties.
    """
    s = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)], F.col(value_col).alias("_v"))
    return df.groupBy(*by).agg(
        F.transform(F.array_sort(F.collect_list(s)), lambda x: x["_v"]).alias(out_col)
    )
