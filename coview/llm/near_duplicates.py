"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 75 %; linked documents form components.

Classic banding needs a fresh group of MinHash values for each of its tables.
Here two small collections of band keys are computed per document, and every
pair of keys, one from each collection, is the key of a table: 43 bands of five
values and 14 bands of two (243 values) give 602 tables of seven values. A pair
at the threshold shares no table with a probability of about 2e-5.

How the work is kept small:

* Documents with equal shingle sets are collapsed first, with partial
  aggregation, so large groups of copies cost one row.
* Documents that meet in a table are gathered into families, first by a few
  tables, which bring most of a large group together, then by all.
* The second key is only combined with first keys that several families share.
* Within a family,
  whole shingle sets are compared, most similar sketches first, and only
  documents that are not connected yet. A large family is dealt into blocks and
  each pair of blocks is one group, so that no task holds a whole family; only a
  spanning forest of the confirmed links leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.llm.common import saved
from coview.llm.shingles import MinHasher, fingerprint, overlap_percent_reached, shingle_set
from coview.operators.graph import connected_components
from coview.operators.skew import lookup_join
from coview.session import load_table

PERCENT = 75
# Number of bands and MinHash values per band of the two collections.
FIRST_BANDS, FIRST_VALUES = 43, 5
SECOND_BANDS, SECOND_VALUES = 14, 2
# Bands of both collections used in the successive steps.
STEPS = [(6, 6), (FIRST_BANDS, SECOND_BANDS)]
# Documents of a family that one task compares with each other or another block.
BLOCK = 1000
# Sketch values: a pair at the threshold falls below this share of equal values
# with a probability under 1e-6, so pairs below it are not compared in full.
SKETCH_VALUES = FIRST_BANDS * FIRST_VALUES + SECOND_BANDS * SECOND_VALUES
LEAST_EQUAL = PERCENT / 100 - 5 * (PERCENT / 100 * (1 - PERCENT / 100) / SKETCH_VALUES) ** 0.5

_CHUNK = 128
_SIGNATURE = ["n_shingles", "digest", "first", "second"]


def _band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band from the MinHash values of each row."""
    parts = values.astype(np.uint64).reshape(len(values), bands, -1)
    keys = np.zeros(parts.shape[:2], dtype=np.uint64)
    for k in range(parts.shape[2]):
        keys = (keys ^ parts[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _signatures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    hasher = MinHasher(SKETCH_VALUES)
    for texts in batches:
        parts = []
        for start in range(0, max(1, len(texts)), _CHUNK):
            sets = [shingle_set(text) for text in texts.iloc[start : start + _CHUNK]]
            full = [s for s in sets if len(s)]
            first, second = iter(()), iter(())
            if full:
                values, split = hasher(full), FIRST_BANDS * FIRST_VALUES
                first = iter(_band_keys(values[:, :split], FIRST_BANDS))
                second = iter(_band_keys(values[:, split:], SECOND_BANDS))
            rows = [(len(s), fingerprint(s), next(first), next(second)) if len(s) else (0, None, None, None) for s in sets]
            parts.append(pd.DataFrame(rows, columns=_SIGNATURE))
        yield pd.concat(parts, ignore_index=True)


def _merged(distinct: DataFrame, families: DataFrame, first_bands: int, second_bands: int) -> DataFrame:
    """``families (doc_id, family)`` after joining those that meet in a table."""
    named = lambda keys, n: F.transform(F.slice(keys, 1, n), lambda key, i: F.xxhash64(i, key))
    first = distinct.select("doc_id", named("first", first_bands).alias("keys")).join(families, "doc_id")
    first = first.select("doc_id", "family", F.explode("keys").alias("key"))
    ends = [F.min("family").alias("head"), F.max("family").alias("last"), F.count(F.lit(1)).alias("n")]
    mixed = saved(first.groupBy("key").agg(*ends).where("head != last").select("key", "n"), "shared-bands")
    met = lookup_join(first, mixed, "key", size="n").groupBy("doc_id", "family").agg(F.collect_list("key").alias("keys"))
    second = distinct.select("doc_id", named("second", second_bands).alias("others"))
    tables = (
        second.join(met, "doc_id")
        .select("family", "others", F.explode("keys").alias("key"))
        .select("family", "key", F.explode("others").alias("other"))
        .select("family", F.xxhash64("key", "other").alias("table"))
    )
    tables = saved(tables, "band-tables")
    heads = saved(tables.groupBy("table").agg(*ends).where("head != last").drop("last"), "band-heads")
    edges = lookup_join(tables, heads, "table", size="n").where("family != head").select("family", "head").distinct()
    joined = connected_components(saved(edges, "band-edges"), "family", "head").withColumnRenamed("vertex", "family")
    reached = lookup_join(families, joined, "family", how="left")
    return reached.select("doc_id", F.coalesce("component", "family").alias("family"))


def _families(distinct: DataFrame) -> DataFrame:
    """``(doc_id, family)`` of the documents in families of more than one."""
    families = distinct.select("doc_id", F.col("doc_id").alias("family")).distinct()
    for bands in STEPS:
        families = saved(_merged(distinct, families, *bands), "families")
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return lookup_join(families, sizes.withColumn("members", F.col("n")), "family", size="n")


def link_within(ids: list, texts: list, blocks: list) -> list[tuple]:
    """Spanning forest of the links among one or between two blocks of documents.

    With two block numbers in ``blocks`` only documents of different blocks are
    compared.
    """
    sets = [shingle_set(text) for text in texts]
    sketches = np.vstack(
        [MinHasher(SKETCH_VALUES)(sets[k : k + _CHUNK]) for k in range(0, len(sets), _CHUNK)]
    ).astype(np.uint16)
    sizes, block = np.array([len(s) for s in sets]), np.array(blocks)
    across = len(set(blocks)) > 1
    left, right, equal = [], [], []
    for k in range(len(sets) - 1):
        rest = np.arange(k + 1, len(sets))
        fits = np.minimum(sizes[rest], sizes[k]) * 100 >= PERCENT * np.maximum(sizes[rest], sizes[k])
        if across:
            fits &= block[rest] != block[k]
        rest = rest[fits]
        same = np.count_nonzero(sketches[rest] == sketches[k], axis=1)
        near = same >= LEAST_EQUAL * SKETCH_VALUES
        left.append(np.full(np.count_nonzero(near), k))
        right.append(rest[near])
        equal.append(same[near])
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    if left:
        left, right = np.concatenate(left), np.concatenate(right)
        for p in np.argsort(-np.concatenate(equal), kind="stable"):
            a, b = int(left[p]), int(right[p])
            ra, rb = root(a), root(b)
            if ra != rb and overlap_percent_reached(sets[a], sets[b], PERCENT):
                parent[ra] = rb
                links.append((ids[a], ids[b]))
    return links


def _confirmed(group: pd.DataFrame) -> pd.DataFrame:
    links = link_within(group["doc_id"].tolist(), group["text"].tolist(), group["block"].tolist())
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links(documents: DataFrame, families: DataFrame) -> DataFrame:
    """Confirmed links ``(a, b)`` that connect each component within ``families (doc_id, family, members)``."""
    members = families.withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int")).withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    )
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        documents.join(members.hint("merge"), "doc_id")
        .select("doc_id", "text", "family", "block", others.alias("other"))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .groupBy("family", "low", "high")
        .applyInPandas(_confirmed, "a long, b long")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``docs`` needs an integer ``doc_id`` and a ``text``; other columns are
    ignored. ``component_id`` is the smallest id that links reach, and the row
    with that id is kept. A null text, or one without words, has no shingles and
    is its own component. Rows that repeat a ``doc_id`` are one document with
    several texts. A row without an id is kept and has no component.
    """
    documents = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sign = F.pandas_udf(_signatures, "n_shingles long, digest binary, first array<long>, second array<long>")
    signed = saved(documents.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*"), "signatures")
    named = signed.where(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
    classes = saved(named.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "shingle-classes")
    distinct = named.join(classes, ["digest", "doc_id"], "left_semi").dropDuplicates(["digest", "doc_id"])
    families = saved(_families(distinct), "families")
    links = saved(_links(documents, families), "near-links")
    components = connected_components(links, "a", "b").withColumnRenamed("vertex", "doc_id")
    reached = classes.join(components, "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("reached")
    )
    return lookup_join(signed.select("doc_id", "n_shingles", "digest"), reached, "digest", how="left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("reached", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("reached", "doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(load_table(spark, tables_dir, "documents"))
