"""What came before each row of an ordered group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coview.session import cut_lineage


def latest_value(
    rows: DataFrame, keys: list[str], order: list[str], value: Column, name: str, *, own: bool = True
) -> DataFrame:
    """Add ``name``: the latest value of ``value`` that is not null, in the order of each group.

    A row's own value counts unless ``own`` is false. Rows that are equal in
    ``keys`` and ``order`` should have equal values, or the choice is open.

    Rows are dealt into ranges of (keys, order), so a group that holds most of
    the rows is spread over many tasks. Each range passes on what its last group
    ends with, which is one row per range, however large the groups are.
    """
    group = F.struct(*keys)
    rows = rows.withColumn("_value", value).repartitionByRange(*keys, *order)
    rows = cut_lineage(rows.withColumn("_range", F.spark_partition_id()))

    known = F.when(F.col("_value").isNotNull(), F.struct(*keys, *order))
    ends = rows.groupBy("_range").agg(
        F.max(group).alias("group"), F.max_by(F.struct(group.alias("group"), "_value"), known).alias("last")
    )
    ends = ends.select("_range", "group", F.when(F.expr("last.group <=> group"), F.col("last._value")).alias("end"))
    so_far = F.last("end", ignorenulls=True).over(Window.partitionBy("group").orderBy("_range"))
    ends = ends.select("_range", F.struct("group", so_far.alias("end")).alias("end"))
    passed = ends.select("_range", F.lag("end").over(Window.orderBy("_range")).alias("_passed"))

    before = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    within = rows.withColumn(name, F.last("_value", ignorenulls=True).over(before))
    handed = F.when(group.eqNullSafe(F.col("_passed.group")), F.col("_passed.end"))
    # One row per range: as small as the number of shuffle partitions.
    joined = within.join(F.broadcast(passed), "_range", "left")
    return joined.withColumn(name, F.coalesce(name, handed)).drop("_range", "_passed", "_value")
