"""Session settings and the shared storage folder the jobs write into."""

from __future__ import annotations

import logging
import math
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. Adaptive execution re-plans joins and splits
# skewed partitions at run time; dates and stamps are rendered in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir``, or else a folder in the
    warehouse (``spark.sql.warehouse.dir``), which every executor can reach too.
    The jobs never fall back to a machine's temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/coview-shared"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`storage_root` for one job run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{storage_root(spark)}/coview-runs/{name}-{stamp}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    A reliable checkpoint survives the loss of the executors that computed
    it, unlike a local one, so iterative jobs can recover mid-way.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int, rows_per_task: int) -> Iterator[None]:
    """Let the shuffles of a large step have a partition for every ``rows_per_task`` of its ``rows``.

    Adaptive execution merges partitions by their size before a step, down to one for
    each core, so the tasks of a step whose joins multiply the rows would grow with the
    input. Queries are planned when they run: this holds for what is materialised
    inside (see :func:`cut_lineage`). Steps with few rows keep the session's settings.
    """
    tasks = math.ceil(rows / rows_per_task)
    if tasks <= spark.sparkContext.defaultParallelism:
        yield
        return
    partitions, merge = "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"
    before = {key: spark.conf.get(key) for key in (partitions, merge)}
    spark.conf.set(partitions, str(max(tasks, int(before[partitions]))))
    spark.conf.set(merge, "false")
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (a metadata call, no scan)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath))


LOG = logging.getLogger("coview")


def log_metrics(observation, what: str) -> dict:
    """Log the metrics of an ``Observation`` whose action has run, and return them."""
    metrics = dict(observation.get)
    LOG.info("%s: %s", what, metrics)
    return metrics


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``, with the session set up for the jobs."""
    configure(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread_small(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores over all cores.

    For inputs whose per-row work is heavy (parsing long log lines), a small
    table stored as one file with few row groups would otherwise be parsed
    by one or two tasks. Large inputs have many splits and pass unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
