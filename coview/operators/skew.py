"""Equi-joins that stay balanced when one key holds a large share of the rows.

A plain shuffle join sends every row of a key to one task. For the session
self-joins that generate item pairs, one session (an anonymous catch-all, a
crawler) can hold a third of all views, and its pairs would all be produced
by a single task. :func:`salted_join` spreads such keys: rows of a hot key on
the left side are dealt into several salt buckets and the right side's rows
of that key are copied once per bucket, so every bucket pairs a slice of the
left rows with all right rows on its own task. Cold keys join as usual.

Which keys are hot is decided from the data. The threshold grows with the
input so that at most ``max_hot_keys`` keys can exceed it; the hot-key table
broadcast to both sides therefore has a proven size bound.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

# A key is hot when it holds more than this many left rows (or a larger
# threshold that bounds the number of hot keys, see above).
DEFAULT_HOT_ROWS = 200_000
DEFAULT_MAX_HOT_KEYS = 10_000
DEFAULT_MAX_SALTS = 512
# In a self-join a key's pairs grow with the square of its rows: beyond this many
# rows (20 million pairs) a key is cut into a grid whose cells stay below it.
PAIR_ROWS = 4_500
MAX_PAIR_KEYS = 200_000


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def hot_keys(
    left: DataFrame,
    key: str | list[str],
    *,
    hot_rows: int = DEFAULT_HOT_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    max_salts: int = DEFAULT_MAX_SALTS,
    pairs: bool = False,
) -> DataFrame:
    """``(key, _salts)`` for the keys of ``left`` that need splitting.

    At most ``max_hot_keys`` rows, whatever the input size: if more keys than that
    hold over ``hot_rows`` rows, the threshold is raised to ``total / max_hot_keys``,
    which at most ``max_hot_keys`` keys can exceed. How many there are is known
    before any are fetched. They come back to the driver as a small local table,
    so several joins can broadcast it without recomputing the key counts.

    With ``pairs``, ``_salts`` is the number of parts that :func:`grid_join` cuts
    each side of the key into, without an upper limit.
    """
    if pairs:
        max_hot_keys = max(max_hot_keys, MAX_PAIR_KEYS)
    keys = _keys(key)
    schema = StructType([*[left.schema[k] for k in keys], StructField("_salts", IntegerType())])
    sizes = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    threshold = int(hot_rows)
    found = sizes.agg(F.count_if(F.col("_m") > threshold).alias("hot"), F.sum("_m").alias("total")).first()
    if not found["hot"]:
        return left.sparkSession.createDataFrame([], schema)
    if found["hot"] > max_hot_keys:
        threshold = max(threshold, math.ceil(found["total"] / max_hot_keys))
    salts = lambda m: math.ceil(m / hot_rows) if pairs else min(math.ceil(m / threshold), max_salts)
    rows = [(*[r[k] for k in keys], salts(r["_m"])) for r in sizes.where(F.col("_m") > threshold).collect()]
    return left.sparkSession.createDataFrame(rows, schema)


def grid_join(
    left: DataFrame, right: DataFrame, key: str | list[str], *, left_by: list[str], right_by: list[str], hot: DataFrame
) -> DataFrame:
    """Inner join whose hot keys pair many rows on both sides.

    Both sides of a key in ``hot`` (see :func:`hot_keys` with ``pairs``) are cut
    into its number of parts, by hashes of ``left_by`` and ``right_by``. Every
    left part meets every right part in a cell of its own, so each row is copied
    once for each part of the other side, and the cells keep their size however
    many rows the key has. All other keys take a plain join.
    """
    keys = _keys(key)
    if hot.isEmpty():
        return left.join(right, keys)
    hot = F.broadcast(hot)
    cold = left.join(hot, keys, "left_anti").join(right.join(hot, keys, "left_anti"), keys)
    part = lambda by: F.pmod(F.xxhash64(*by), F.col("_salts")).cast("int")
    row = left.join(hot, keys).withColumn("_salt", part(left_by))
    column = right.join(hot, keys).withColumn("_salt", part(right_by))
    return cold.unionByName(_cells(row, column, keys))


def _cells(row: DataFrame, column: DataFrame, keys: list[str]) -> DataFrame:
    """Join two sides that are dealt into ``_salt`` parts of ``_salts``, every part with every other."""
    each = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    column = column.withColumnRenamed("_salt", "_column").withColumn("_salt", each).drop("_salts")
    # An older layout by key and part would bring a whole row of cells to one task.
    row = row.withColumn("_column", each).drop("_salts").repartition(*keys, "_salt", "_column")
    return row.join(column, [*keys, "_salt", "_column"]).drop("_salt", "_column")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str | list[str],
    *,
    spread_by: list[str],
    hot: DataFrame | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    max_salts: int = DEFAULT_MAX_SALTS,
) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on ``key`` columns with hot keys split.

    ``spread_by`` names left columns whose hash deals a hot key's left rows
    into buckets. ``hot`` may be a precomputed :func:`hot_keys` table whose
    key columns are a subset of ``key``; by default it is computed from
    ``left``. Cold keys take a plain join, which keeps any partitioning the
    inputs already have on the key; only hot keys are salted. The result has
    the rows of ``left.join(right, key)``, exactly once each.
    """
    if hot is None:
        hot = hot_keys(left, key, hot_rows=hot_rows, max_hot_keys=max_hot_keys, max_salts=max_salts)
    keys = _keys(key)
    if hot.isEmpty():
        # No hot key: a plain join, which reuses any partitioning on the key.
        return left.join(right, keys)
    salt_keys = [c for c in hot.columns if c != "_salts"]
    hot = F.broadcast(hot)
    cold = left.join(hot, salt_keys, "left_anti").join(right.join(hot, salt_keys, "left_anti"), keys)
    left = left.join(hot.select(*salt_keys), salt_keys, "left_semi")
    right = right.join(hot.select(*salt_keys), salt_keys, "left_semi")
    salted_left = left.join(hot, salt_keys, "left").withColumn(
        "_salt",
        F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.col("_salts")).cast("int")
        ),
    ).drop("_salts")
    salted_right = right.join(hot, salt_keys, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col("_salts") - 1)
            )
        ),
    ).drop("_salts")
    salted = salted_left.join(salted_right, [*keys, "_salt"]).drop("_salt")
    return cold.unionByName(salted)


def gather(df: DataFrame, key: str) -> DataFrame:
    """Bring the rows of each ``key`` together, for rows that each become several there.

    The partitions are three times as many as usual, and are not merged when their rows
    look few, so that what comes of them fits a task.
    """
    return df.repartition(3 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def deal_out(df: DataFrame, key: str, hot: DataFrame, *, spread_by: list[str]) -> DataFrame:
    """Add the bucket columns ``_salt`` and ``_salts`` that :func:`join_laid_out` joins by.

    Cold keys get one bucket (``_salt = 0``); a hot key's rows are dealt
    into ``_salts`` buckets by the hash of ``spread_by``.
    """
    if hot.isEmpty():
        return df.withColumn("_salts", F.lit(1)).withColumn("_salt", F.lit(0))
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    return df.join(F.broadcast(hot), key, "left").withColumn("_salts", salts).withColumn(
        "_salt",
        F.when(F.col("_salts") == 1, F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.col("_salts")).cast("int")
        ),
    )


def lay_out(
    df: DataFrame, key: str, hot: DataFrame, *, spread_by: list[str], partitions: int | None = None
) -> DataFrame:
    """:func:`deal_out`, with ``df`` hash-partitioned on ``(key, _salt)``.

    No partition holds more than a bucket of a hot key.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return deal_out(df, key, hot, spread_by=spread_by).repartition(n, key, "_salt")


def _copy_per_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))


def join_laid_out(
    left: DataFrame, right: DataFrame, key: str, *, hot: DataFrame | None = None, how: str = "inner"
) -> DataFrame:
    """Join a table laid out by :func:`lay_out` with another on ``key``.

    If ``right`` is laid out the same way (a self-join), cold keys join
    bucket to bucket with no shuffle, and hot keys as in :func:`grid_join`.
    Otherwise ``hot`` must be the table the layout was built from; right rows
    are copied once per bucket of their key. When ``hot`` is given and empty,
    the join is a plain bucket-to-bucket join. ``how`` may be ``left_semi`` for a
    right side that is not laid out, to keep the left rows whose key occurs on
    the right.
    Returns the join's rows exactly once each, without the bucket columns.
    """
    no_hot = hot is not None and hot.isEmpty()
    if "_salt" in right.columns and no_hot:
        return left.join(right.drop("_salts"), [key, "_salt"]).drop("_salt", "_salts")
    if "_salt" in right.columns:
        cold = left.where(F.col("_salts") == 1).join(
            right.where(F.col("_salts") == 1).drop("_salts"), [key, "_salt"]
        )
        warm = _cells(left.where(F.col("_salts") > 1), right.where(F.col("_salts") > 1), [key])
        return cold.drop("_salt", "_salts").unionByName(warm)
    if no_hot:
        return left.join(right.withColumn("_salt", F.lit(0)), [key, "_salt"], how).drop("_salt", "_salts")
    salts = right.join(F.broadcast(hot), key, "left").withColumn("_salts", F.coalesce(F.col("_salts"), F.lit(1)))
    return left.join(_copy_per_bucket(salts).drop("_salts"), [key, "_salt"], how).drop("_salt", "_salts")


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    how: str = "inner",
    size: str | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """Join ``left`` to a table with at most one row per ``key``, hot keys split.

    The rows of keys that hold more than ``hot_rows`` of the left rows stay
    where they are: the few matching right rows (at most ``max_hot_keys``) are
    broadcast to them. All other rows take a shuffle join. ``how`` may be
    ``inner`` or ``left``; null keys match nothing. ``size`` names a column of
    ``right`` that holds the number of left rows of the key, if it is known; the
    left rows are then not counted, and the column is left out of the result.
    """
    if size is None:
        hot = hot_keys(left.where(F.col(key).isNotNull()), key, hot_rows=hot_rows, max_hot_keys=max_hot_keys)
    else:
        top = right.where(F.col(size) > hot_rows).orderBy(F.desc(size)).limit(max_hot_keys).select(key).collect()
        hot = left.sparkSession.createDataFrame(top, StructType([right.schema[key]]))
        right = right.drop(size)
    if hot.isEmpty():
        return left.join(right, key, how)
    hot = F.broadcast(hot.select(key))
    cold = left.join(hot, key, "left_anti").join(right, key, how)
    warm = left.join(hot, key, "left_semi").join(F.broadcast(right.join(hot, key, "left_semi")), key, how)
    return cold.unionByName(warm)
