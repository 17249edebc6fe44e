"""Frequency-rank dictionaries built without a single-partition window.

``idx`` numbers the distinct labels of a column from 0, most frequent first,
ties by label text. A global ``row_number`` would pull every label into one
task, so instead the counts are range-partitioned on the sort order, each
partition numbers its own rows (``monotonically_increasing_id`` holds the
position within the partition in its low 33 bits) and a running sum over
the per-partition sizes -- one small row per partition -- supplies the
offsets. The range-partitioned data is checkpointed first, so the sampled
boundaries cannot shift if a stage is recomputed after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coview.session import cut_lineage

_LOCAL_BITS = 33


def number_rows(
    df: DataFrame,
    order: list[Column],
    out_col: str,
    *,
    by: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = 0-based position of each row in ``order`` (no gaps).

    With ``by``, numbering restarts at 0 in each group. ``order`` must be a
    total order within a group for the numbering to be deterministic.
    """
    by = by or []
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full_order = [F.col(c).asc() for c in by] + order
    ranged = (
        df.repartitionByRange(n, *full_order)
        .sortWithinPartitions(*full_order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    ranged = ranged.select(
        "*",
        F.shiftright("_mid", _LOCAL_BITS).alias("_pid"),
        (F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))).alias("_local"),
    )
    # One row per (group, partition): bounded by the partition count times
    # the number of groups a partition can straddle.
    sizes = ranged.groupBy(*by, "_pid").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *by, "_pid", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    return ranged.join(F.broadcast(offsets), [*by, "_pid"]).select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_local") - F.col("_first")).alias(out_col),
    )


def frequency_indexes(counts: DataFrame, columns: dict[str, str], *, weight_col: str | None = None,
                      partitions: int | None = None) -> DataFrame:
    """``(kind, label, count, idx)`` for several label columns in one pass.

    ``columns`` maps a kind name to a label column. For each kind, ``count``
    is the number of rows holding the label (or the sum of ``weight_col``)
    and ``idx`` (a double) its 0-based position by count descending, then
    label ascending. All kinds are numbered by one range-partitioned job.
    """
    weight = F.count(F.lit(1)) if weight_col is None else F.sum(weight_col)
    per_kind = [
        counts.groupBy(F.col(col).alias("label")).agg(weight.cast("long").alias("count"))
        .select(F.lit(kind).alias("kind"), "label", "count")
        for kind, col in columns.items()
    ]
    allc = per_kind[0]
    for more in per_kind[1:]:
        allc = allc.unionByName(more)
    numbered = number_rows(allc, [F.desc("count"), F.asc("label")], "_idx", by=["kind"], partitions=partitions)
    return numbered.select("kind", "label", "count", F.col("_idx").cast("double").alias("idx"))


def frequency_index(
    values: DataFrame, label_col: str, *, weight_col: str | None = None, partitions: int | None = None
) -> DataFrame:
    """``(label, count, idx)`` for the distinct values of ``label_col``.

    ``count`` is the number of rows holding the label (or the sum of
    ``weight_col`` when rows are already counts) and ``idx`` (a double) its
    0-based position by count descending, then label ascending.
    """
    both = frequency_indexes(values, {"only": label_col}, weight_col=weight_col, partitions=partitions)
    return both.select("label", "count", "idx")
