"""Sharded key-value store of recommendation lists, published as versions.

A store is a folder of Parquet records ``(shard, key, value)``. A publication
writes a complete version to ``<store>/version=<v>/shard=<s>/``; an update writes
only the records that it changes, to ``<store>/changes=<v>/shard=<s>/``. Readers
take the newest complete version and the changes after it, so a reader never sees
a half-written store, a failed run leaves the previous content in place, and
nothing is deleted. Older versions stay for rollback until an operator expires
them. After :data:`COMPACT_AFTER` updates the store is written as a whole again,
which bounds what a reader has to merge.

Records are streamed to the writer partitioned by shard; no shard is ever
gathered into one in-memory collection.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.functions import join_list, shard_of
from coview.session import cut_lineage, path_exists

# Tasks, and so files, that share the writing of a shard.
WRITERS_PER_SHARD = 8
# Updates after which the store is written as a whole.
COMPACT_AFTER = 10
RECORD = "shard string, key string, value string"


def _new_version() -> str:
    return f"{time.time_ns():020d}"


def store_records(lists: DataFrame, key_col: str, items_col: str, *, shard=None) -> DataFrame:
    """Turn ``(key, items array)`` rows into ``(shard, key, value)`` records.

    ``shard`` defaults to the 19-way string-hash shard of the key; pass a
    column (for example the key itself) to route differently.
    """
    key = F.col(key_col)
    return lists.select(
        (shard if shard is not None else shard_of(key)).alias("shard"),
        key.cast("string").alias("key"),
        join_list(items_col).alias("value"),
    )


def _write(records: DataFrame, path: str) -> None:
    (
        records.select("shard", "key", "value")
        .repartition("shard", F.pmod(F.xxhash64("key"), F.lit(WRITERS_PER_SHARD)))
        .sortWithinPartitions("shard", "key")
        .write.mode("errorifexists")
        .partitionBy("shard")
        .parquet(path)
    )


def publish(records: DataFrame, store_path: str) -> str:
    """Write ``(shard, key, value)`` records as the store's newest version.

    Returns the version written.
    """
    version = _new_version()
    _write(records, f"{store_path.rstrip('/')}/version={version}")
    return version


def _committed(spark: SparkSession, store_path: str, kind: str) -> list[str]:
    """Versions of the folders ``<kind>=<version>`` that were written to the end, oldest first.

    They are listed from the file system (one call, no data read). Only folders
    with Spark's ``_SUCCESS`` marker count, so a failed run is never picked, and
    an empty publication still replaces the content.
    """
    if not path_exists(spark, store_path):
        return []
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store_path.rstrip('/')}/{kind}=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(m.getPath().getParent().getName().split("=", 1)[1] for m in fs.globStatus(pattern) or [])


def latest_version(spark: SparkSession, store_path: str) -> str | None:
    """Newest committed version or update of a store, or None if nothing was published yet."""
    return max(_committed(spark, store_path, "version") + _committed(spark, store_path, "changes"), default=None)


def _updates(spark: SparkSession, store_path: str, upto: str | None = None) -> tuple[str | None, list[str]]:
    """The complete version that a reader starts from, and the updates after it."""
    seen = lambda kind: [v for v in _committed(spark, store_path, kind) if upto is None or v <= upto]
    base = max(seen("version"), default=None)
    return base, [v for v in seen("changes") if base is None or v > base]


def _read(spark: SparkSession, path: str) -> DataFrame:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not any(st.isDirectory() for st in fs.listStatus(folder)):
        return spark.createDataFrame([], RECORD)
    # The schema is explicit so that shards such as "0001" stay text.
    return spark.read.schema(RECORD).option("basePath", path).parquet(path).select("shard", "key", "value")


def read_store(spark: SparkSession, store_path: str, version: str | None = None) -> DataFrame:
    """Read a store as it is now, or as it was at the given version, as text columns."""
    root = store_path.rstrip("/")
    base, updates = _updates(spark, root, version)
    records = _read(spark, f"{root}/version={base}") if base else spark.createDataFrame([], RECORD)
    if not updates:
        return records
    changed = spark.read.schema(f"{RECORD}, changes string").option("basePath", root).parquet(
        *[f"{root}/changes={v}" for v in updates]
    )
    newest = changed.groupBy("key").agg(F.max_by(F.struct("shard", "value"), "changes").alias("r"))
    newest = newest.select("r.shard", "key", "r.value")
    return records.join(newest, "key", "left_anti").select("shard", "key", "value").unionByName(newest)


def upsert(spark: SparkSession, records: DataFrame, store_path: str) -> str | None:
    """Merge newer records into a store by key and return the version that holds them.

    A key present in ``records`` takes the new record; every other key keeps its
    own. Only records that differ from the store's are written, so running the
    same merge again writes nothing. No key appears twice afterwards, even when
    the store or the new records repeated one.
    """
    fresh, record = F.col("_fresh"), F.struct("value", "shard")
    both = records.select("shard", "key", "value", F.lit(True).alias("_fresh")).unionByName(
        read_store(spark, store_path).withColumn("_fresh", F.lit(False))
    )
    merged = both.groupBy("key").agg(
        F.min(F.when(fresh, record)).alias("new"),
        F.min(F.when(~fresh, record)).alias("old"),
        F.count_if(~fresh).alias("copies"),
    )
    merged = merged.withColumn("r", F.coalesce("new", "old")).where("copies != 1 or not r <=> old")
    changed = cut_lineage(merged.select("r.shard", "key", "r.value"))
    if not changed.isEmpty():
        _write(changed, f"{store_path.rstrip('/')}/changes={_new_version()}")
        if len(_updates(spark, store_path)[1]) >= COMPACT_AFTER:
            publish(read_store(spark, store_path), store_path)
    return latest_version(spark, store_path)
