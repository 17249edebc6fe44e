"""Merkle manifest of a dataset: one root digest, and a proof for every document.

The documents of each source form a tree, in ascending order of their ids: every
three neighboring digests are hashed to one, level by level, until one is left.
The digests of the sources, in order of their names, form a tree in the same way.

The trees are stored by content: a record leads from a digest to the digests it
was made of. A document is proved from the root down: the base-3 digits of its
rank choose a child at each level, and the children not chosen are collected.
Reversed, these are what it takes to compute the root from the document.
Records are kept in bundles of six levels, and documents under the same node share
that part of the way, so a join on digests brings all of them six levels down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.llm.common import saved
from coview.operators.indexing import number_rows
from coview.session import new_run_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 3
# Levels built by one task at a time, from up to FAN ** LEVELS digests.
LEVELS = 6
_RECORDS = "array<struct<digest:binary,children:array<binary>>>"
_NODES = f"tree long, place long, height int, size long, digest binary, records {_RECORDS}"
_COLUMNS = ["tree", "place", "height", "size", "digest", "records"]


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields, each as its UTF-8 length, a colon and its text, or ``-`` if null."""
    text = [field.cast("string") for field in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.unhex(F.sha2(F.concat(*marked), 256))


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest on top of each run of digests, up to LEVELS levels above, with the records of all nodes below it."""
    for batch in batches:
        rows = []
        for tree, place, height, size, digests in batch.itertuples(index=False):
            level, records = list(digests), {}
            for _ in range(LEVELS):
                if size == 1:
                    break
                runs = [level[i : i + FAN] for i in range(0, len(level), FAN)]
                level = [hashlib.sha256("".join(d.hex() for d in run).encode()).digest() for run in runs]
                height, size = height + 1, -(-size // FAN)
                records.update(zip(level, runs, strict=True))
            rows.append((tree, place, height, size, level[0], [{"digest": d, "children": c} for d, c in records.items()]))
        yield pd.DataFrame(rows, columns=_COLUMNS, dtype=object)


@dataclass
class Trees:
    """``roots (tree, height, digest)`` and the folders of their records, lowest levels first."""

    roots: DataFrame
    folders: list[str]

    def records(self, step: int) -> DataFrame:
        """``(digest, records)``: the nodes up to LEVELS levels below a digest; equal subtrees are stored once."""
        nodes = self.roots.sparkSession.read.schema(_NODES).parquet(self.folders[step])
        return nodes.select("digest", "records").dropDuplicates(["digest"])


def build_trees(leaves: DataFrame) -> Trees:
    """Trees over ``leaves (tree, place, size, digest)``, whose places count from 0 to ``size`` - 1."""
    spark = leaves.sparkSession
    nodes, roots, folders = leaves.withColumn("height", F.lit(0)), None, []
    while True:
        runs = nodes.groupBy("tree", F.floor(F.col("place") / FAN**LEVELS).alias("place")).agg(
            F.max("height").alias("height"),
            F.max("size").alias("size"),
            F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("run"),
        )
        built = runs.select("tree", "place", "height", "size", F.col("run.digest").alias("digests")).mapInPandas(_levels, _NODES)
        folders.append(new_run_dir(spark, "manifest-nodes"))
        built.write.parquet(folders[-1])
        tops = spark.read.schema(_NODES).parquet(folders[-1]).drop("records")
        done = tops.where("size = 1").select("tree", "height", "digest")
        roots = done if roots is None else roots.unionByName(done)
        nodes = tops.where("size > 1")
        if nodes.isEmpty():
            return Trees(roots, folders)


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From a digest down ``levels`` levels, to every child or to the wanted places only."""
    for batch in batches:
        for tree, place, digest, levels, path, records, wanted in batch.itertuples(index=False):
            children = {r["digest"]: r["children"] for r in records}
            here = [(place, digest, list(path))]
            for left in reversed(range(levels)):
                chosen = None if wanted is None else {w // FAN**left for w in wanted}
                here = [
                    (at * FAN + digit, child, [*way, {"before": b"".join(run[:digit]), "after": b"".join(run[digit + 1 :])}])
                    for at, node, way in here
                    for run in [list(children[node])]
                    for digit, child in enumerate(run)
                    if chosen is None or at * FAN + digit in chosen
                ]
            yield pd.DataFrame([(tree, *row) for row in here], columns=["tree", "place", "digest", "path"], dtype=object)


_STEPS = "array<struct<before:binary,after:binary>>"


def descend(trees: Trees, paths: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """``(tree, place, digest, path)`` of the leaves below the roots, with the digests not chosen on the way.

    ``paths (tree, path)`` holds the way that leads to each root. A step of a path
    has the digests ``before`` and ``after`` the chosen one, joined together, and
    the steps run from the top down. ``wanted (tree, place)`` restricts the
    descent to some leaves.
    """
    columns = ["tree", "place", "digest", "path"]
    starts = trees.roots.join(paths, "tree").withColumn("place", F.lit(0).cast("long"))
    here = None
    for step in reversed(range(len(trees.folders))):
        base = step * LEVELS
        # Trees whose roots were built in this step begin here; the others come from above.
        own = starts.where((F.col("height") > base) & (F.col("height") <= base + LEVELS))
        own = own.select(*columns, (F.col("height") - base).alias("levels"))
        here = own if here is None else own.unionByName(here.withColumn("levels", F.lit(LEVELS)))
        here = here.join(trees.records(step), "digest")
        if wanted is None:
            here = here.withColumn("wanted", F.lit(None).cast("array<long>"))
        else:
            # At most FAN ** LEVELS places of the next lower step for each node.
            below = F.floor(F.col("place") / FAN**base).alias("below")
            node = F.floor(F.col("place") / FAN ** (base + LEVELS)).alias("place")
            asked = wanted.select("tree", node, below).groupBy("tree", "place").agg(F.collect_set("below").alias("wanted"))
            here = here.join(asked, ["tree", "place"])
        here = here.select("tree", "place", "digest", "levels", "path", "records", "wanted").mapInPandas(
            _walk, f"tree long, place long, digest binary, path {_STEPS}"
        )
    # A tree of one leaf has no nodes.
    return here.unionByName(starts.where("height = 0").select(*columns))


def folded(path: Column, leaf: Column) -> Column:
    """The root that follows from a leaf and its path."""
    parent = lambda node, step: F.unhex(F.sha2(hex_text(F.concat(step["before"], node, step["after"])), 256))
    return F.aggregate(F.reverse(path), leaf, parent)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests of a path, from the leaf's neighbors to those below the root."""
    siblings = F.aggregate(F.reverse(path), F.lit(b""), lambda all_, step: F.concat(all_, step["before"], step["after"]))
    return F.sha2(hex_text(siblings), 256)


def prove_documents(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """Per document, its digests in the manifest of ``docs`` and whether its received form agrees with the root.

    ``received`` names, for fields that were sent or stored elsewhere, the columns
    of ``docs`` that hold them as they came back; the other fields count as
    unchanged. ``folded_root`` is computed from the received form and the proof.

    Every row is a leaf. Rows without an id come first in their source, and rows
    that share an id are ordered by their digests. Rows without a source form a
    tree of their own, before the others. Other columns are ignored.
    """
    spark = docs.sparkSession
    received = received or {}
    # No name starts with an empty text, so rows without a source sort first.
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source"),
        F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest([F.col(f) for f in FIELDS]).alias("leaf"),
        leaf_digest([F.col(received.get(f, f)) for f in FIELDS]).alias("received"),
    )
    order = [F.asc("source"), F.asc("doc_id"), F.asc("leaf"), F.asc("received")]
    ranked = saved(number_rows(rows, order, "rank"), "manifest-leaves")
    sources = ranked.groupBy("source").agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("size"))
    # A source's tree goes by the rank of its first document.
    leaves = saved(
        ranked.join(sources, "source").select("tree", (F.col("rank") - F.col("tree")).alias("place"), "size", *ranked.columns),
        "manifest-places",
    )
    trees = build_trees(leaves.select("tree", "place", "size", F.col("leaf").alias("digest")))
    subroots = saved(number_rows(trees.roots.select("tree", "digest"), [F.asc("tree")], "place"), "manifest-sources")
    top = build_trees(subroots.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(subroots.count()).alias("size"), "digest"))
    # None if there are no documents.
    root = top.roots.select("digest").first()
    start = spark.range(1).select(F.col("id").alias("tree"), F.expr(f"cast(array() as {_STEPS})").alias("path"))
    above = descend(top, start).select("place", "path").join(subroots, "place")
    found = descend(trees, above.select("tree", "path")).select("tree", "place", "path")
    proved = (
        leaves.join(found, ["tree", "place"])
        .join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
        .withColumn("root", F.lit(root and bytes(root["digest"])))
        .withColumn("folded", folded(F.col("path"), F.col("received")))
    )
    return proved.select(
        "doc_id",
        *[hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
        proof_digest(F.col("path")).alias("proof_sha256"),
        hex_text(F.col("folded")).alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )
