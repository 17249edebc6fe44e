"""(session, item) interaction sources: Parquet exports and header-less CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.functions import split_fields


def interactions_from_columns(df: DataFrame, session_pos: int = 0, item_pos: int = 1) -> DataFrame:
    """Use the columns at two positions as ``session_id`` and ``item_id`` text.

    Numbers are rendered as decimal text; other columns are pruned away so
    the Parquet scan reads only these two.
    """
    cols = df.columns
    return df.select(
        F.col(cols[session_pos]).cast("string").alias("session_id"),
        F.col(cols[item_pos]).cast("string").alias("item_id"),
    )


def read_parquet_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Parquet export whose column 0 is the session and column 1 the item."""
    return interactions_from_columns(spark.read.parquet(path))


def parse_csv_interactions(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Header-less CSV lines: field 0 is the session, field 3 the item.

    Lines are split on ``,`` with no quote handling; lines with fewer than
    four fields are dropped.
    """
    f = split_fields(line_col, ",")
    return (
        lines.select(f.alias("_f"))
        .where(F.size("_f") >= 4)
        .select(F.get("_f", 0).alias("session_id"), F.get("_f", 3).alias("item_id"))
    )


def read_csv_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a header-less CSV export of interactions as raw text lines."""
    return parse_csv_interactions(spark.read.text(path))
