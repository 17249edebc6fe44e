"""Exact duplicates of a growing corpus, screened by static binary fuse filters.

Texts are equal when they are identical without white space. The documents
archived so far form an immutable snapshot: one row per distinct text, dealt
into buckets by its SHA-256 digest, and one binary fuse filter per bucket (nine
bits a text, no false negatives, about 0.4 % false positives). A new batch is
grouped by digest on its own first. Its distinct digests then pass the filters:

* negatives are certainly new and never touch the snapshot;
* positives join the snapshot's bucket, and the bytes of both texts are compared.

Groups that reach into the snapshot are merged with it. Text itself is only
moved for the byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.llm.common import WHITE_SPACE, saved
from coview.operators.skew import lookup_join
from coview.session import load_table

# Distinct texts per bucket and filter.
BUCKET_TEXTS = 50_000
LEAST_BUCKETS = 16


def _scrambled(keys: np.ndarray, seed: int) -> np.ndarray:
    keys = keys + np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return keys ^ (keys >> np.uint64(33))


@dataclass
class FuseFilter:
    """A three-wise binary fuse filter with one byte per slot over 64-bit keys.

    A key has a slot in each of three successive segments; the exclusive or of
    the three bytes equals the key's fingerprint.
    """

    seed: int
    segment: int
    segments: int
    slots: np.ndarray

    @staticmethod
    def places(hashed: np.ndarray, segment: int, segments: int) -> np.ndarray:
        start = (((hashed >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)).astype(np.int64) * segment
        mask = segment - 1
        low = hashed.astype(np.int64)
        return np.stack([start + (low & mask), start + segment + (low >> 12 & mask), start + 2 * segment + (low >> 22 & mask)])

    @staticmethod
    def fingerprints(hashed: np.ndarray) -> np.ndarray:
        return (hashed ^ (hashed >> np.uint64(40))).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """A filter of the given distinct keys (at least one)."""
        n = len(keys)
        segment = 1 << min(10, max(2, int(np.log(n) / np.log(3.33) + 2.25)))
        factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
        segments = max(1, int(np.ceil(n * factor / segment)))
        for seed in range(1000):
            slots = cls._solve(_scrambled(keys, seed), segment, segments)
            if slots is not None:
                return cls(seed, segment, segments, slots)
            if seed % 10 == 9:
                segments += 1 + segments // 20
        raise ValueError("the keys are not distinct")

    @classmethod
    def _solve(cls, hashed: np.ndarray, segment: int, segments: int) -> np.ndarray | None:
        """Slot bytes, or None if some keys cannot be separated with this seed.

        Peeling takes all keys that are alone in a slot at once; filling the
        slots in the reverse order of these steps leaves each key right.
        """
        places = cls.places(hashed, segment, segments)
        size = (segments + 2) * segment
        count = np.bincount(places.ravel(), minlength=size)
        owner = np.zeros(size, dtype=np.int64)
        number = np.arange(len(hashed))
        for row in places:
            np.bitwise_xor.at(owner, row, number)
        steps, left = [], len(hashed)
        alone = np.flatnonzero(count == 1)
        while len(alone):
            taken, first = np.unique(owner[alone], return_index=True)
            steps.append((taken, alone[first]))
            left -= len(taken)
            touched = places[:, taken]
            for row in touched:
                np.subtract.at(count, row, 1)
                np.bitwise_xor.at(owner, row, taken)
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        if left:
            return None
        slots, prints = np.zeros(size, dtype=np.uint8), cls.fingerprints(hashed)
        for taken, place in reversed(steps):
            slots[place] = 0
            a, b, c = places[:, taken]
            slots[place] = prints[taken] ^ slots[a] ^ slots[b] ^ slots[c]
        return slots

    def __contains__(self, key: int) -> bool:
        return bool(self.contains(np.array([key], dtype=np.uint64))[0])

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """True for every key of the filter, and for one in 256 others."""
        hashed = _scrambled(keys, self.seed)
        a, b, c = self.places(hashed, self.segment, self.segments)
        return self.slots[a] ^ self.slots[b] ^ self.slots[c] == self.fingerprints(hashed)


def _filter_of_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    made = FuseFilter.build(np.unique(rows["key"].to_numpy().view(np.uint64)))
    return pd.DataFrame(
        {
            "bucket": rows["bucket"].iloc[:1],
            "seed": made.seed,
            "segment": made.segment,
            "segments": made.segments,
            "slots": [made.slots.tobytes()],
        }
    )


def build_filters(snapshot: DataFrame) -> DataFrame:
    """One filter per ``bucket`` over the ``key`` column of a snapshot."""
    return snapshot.select("bucket", "key").groupBy("bucket").applyInPandas(
        _filter_of_bucket, "bucket long, seed long, segment long, segments long, slots binary"
    )


def _screened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the digests that their bucket's filter, which comes first, may contain."""
    filters: dict[int, FuseFilter] = {}
    for batch in batches:
        for bucket, rows in batch.groupby("bucket", sort=False):
            made = rows[rows["slots"].notna()]
            for row in made.itertuples():
                slots = np.frombuffer(row.slots, dtype=np.uint8)
                filters = {bucket: FuseFilter(int(row.seed), int(row.segment), int(row.segments), slots)}
            rows = rows[rows["slots"].isna()]
            if bucket in filters and len(rows):
                yield rows.loc[filters[bucket].contains(rows["key"].to_numpy(dtype=np.int64).view(np.uint64)), ["digest"]]


def screen(batch: DataFrame, filters: DataFrame) -> DataFrame:
    """The digests of ``batch (bucket, key, digest)`` that the snapshot may hold."""
    keyed = filters.withColumn("key", F.lit(0).cast("long")).withColumn("digest", F.lit(None).cast("string"))
    both = keyed.unionByName(batch.select("bucket", "key", "digest"), allowMissingColumns=True)
    laid = both.repartition("bucket").sortWithinPartitions("bucket", F.col("slots").isNull())
    return laid.mapInPandas(_screened, "digest string")


def _normalised(text: str) -> Column:
    return F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def _groups(rows: DataFrame) -> DataFrame:
    """One row per digest: the longest text's first id, and the number of rows."""
    best = F.max(F.struct("chars", (-F.col("doc_id")).alias("order"))).alias("best")
    return rows.groupBy("digest").agg(best, F.count(F.lit(1)).alias("n"))


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("digest")
    return groups.withColumn("key", key).withColumn("bucket", F.pmod(F.shiftright(key, 8), F.lit(buckets)))


def exact_duplicates(docs: DataFrame, archived: Column | None = None) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    ``archived`` tells which rows belong to the snapshot; the others are the new
    batch. The result does not depend on it. By default the halves of a hash of
    ``doc_id`` take the two parts. Of equal texts, the one with the most
    characters, white space included, stays, and of those the one with the
    smallest id. Null texts count as empty, and rows without an id come last.
    Rows that repeat an id are kept or dropped together. Other columns than
    ``doc_id`` and ``text`` are ignored.
    """
    archived = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0 if archived is None else archived
    rows = saved(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(archived, F.lit(False)).alias("archived"),
            F.sha2(_normalised("text").cast("binary"), 256).alias("digest"),
            F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"),
        ),
        "text-digests",
    )
    buckets = LEAST_BUCKETS + rows.count() // BUCKET_TEXTS
    snapshot = saved(_bucketed(_groups(rows.where("archived")), buckets), "snapshot")
    batch = saved(_bucketed(_groups(rows.where("not archived")), buckets), "batch-groups")

    found = screen(batch, build_filters(snapshot))
    meeting = saved(
        found.join(batch.select("digest", F.col("best").alias("new_best"), F.col("n").alias("new_n")), "digest").join(
            snapshot.select("digest", "best", "n"), "digest"
        ),
        "possible-copies",
    )
    pairs = meeting.select("digest", F.explode(F.array(-F.col("best.order"), -F.col("new_best.order"))).alias("doc_id"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _normalised("text").alias("body"))
    differing = (
        texts.join(pairs.hint("merge"), "doc_id")
        .where(F.sha2(F.col("body").cast("binary"), 256) == F.col("digest"))
        .groupBy("digest")
        .agg((F.min("body") != F.max("body")).alias("differ"))
        .where("differ")
    )
    merged = saved(
        meeting.join(differing, "digest", "left_anti").select(
            "digest", F.greatest("best", "new_best").alias("best"), (F.col("n") + F.col("new_n")).alias("n")
        ),
        "merged-groups",
    )
    alone = snapshot.withColumn("archived", F.lit(True)).unionByName(batch.withColumn("archived", F.lit(False)))
    both = merged.withColumn("archived", F.explode(F.array(F.lit(True), F.lit(False))))
    groups = alone.drop("bucket", "key").join(merged, "digest", "left_anti").unionByName(both)
    # A digest names one group of the snapshot and one of the batch, the same one if they were merged.
    part = F.concat("digest", F.when(F.col("archived"), "-archived").otherwise("-new")).alias("part")
    return lookup_join(rows.select("doc_id", "digest", part), groups.select(part, "best", "n", F.col("n").alias("rows")), "part", size="rows").select(
        "doc_id",
        (-F.col("best.order")).alias("keep_id"),
        F.col("n").alias("group_size"),
        F.col("doc_id").eqNullSafe(-F.col("best.order")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts in the whole ``documents`` table."""
    return exact_duplicates(load_table(spark, tables_dir, "documents"))
