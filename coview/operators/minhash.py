"""Similar-set search with MinHash signatures and banding (LSH).

For sets ``S(x)`` (the sessions that viewed item ``x``), the Jaccard
similarity ``|S(a) & S(b)| / |S(a) | S(b)|`` equals the chance that the two
sets share their minimum under a random hash. Each item gets ``bands * rows``
minimum hashes in a single aggregation; items whose hashes agree on all rows
of some band become candidates, so pairs are only formed inside matching
band buckets instead of over all items. Candidates are checked first by the
share of equal hashes and then by their exact overlap, so every reported
pair and similarity is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coview.operators.skew import DEFAULT_HOT_ROWS, salted_join
from coview.session import cut_lineage


def signatures(sets: DataFrame, key: str, member: str, num_hashes: int) -> DataFrame:
    """``(key, sig, size)``: ``num_hashes`` seeded minimum hashes and the set size."""
    distinct = sets.select(key, member).distinct()
    mins = [F.min(F.xxhash64(F.lit(seed), F.col(member))) for seed in range(num_hashes)]
    return distinct.groupBy(key).agg(F.array(*mins).alias("sig"), F.count(F.lit(1)).alias("size"))


def band_candidates(
    sigs: DataFrame, key: str, bands: int, rows: int, *, hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame:
    """Distinct ``(left, right)`` pairs, ``left < right``, sharing a whole band.

    A bucket holding very many items (many sets with the same minimum
    hashes) is split across tasks by the salted join.
    """
    bucketed = sigs.select(
        key,
        F.posexplode(
            F.array(*[F.xxhash64(F.slice("sig", b * rows + 1, rows)) for b in range(bands)])
        ).alias("band", "bucket"),
    )
    left = bucketed.select(F.col(key).alias("left"), "band", "bucket")
    right = bucketed.select(F.col(key).alias("right"), "band", "bucket")
    return (
        salted_join(left, right, ["band", "bucket"], spread_by=["left"], hot_rows=hot_rows)
        .where(F.col("left") < F.col("right"))
        .select("left", "right")
        .distinct()
    )


def similar_pairs(
    sets: DataFrame,
    key: str,
    member: str,
    *,
    threshold: float = 0.5,
    bands: int = 32,
    rows: int = 4,
    prefilter: float = 0.35,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """``(left, right, jaccard)`` for pairs with exact Jaccard >= ``threshold``.

    With 32 bands of 4 hashes a pair at similarity 0.7 becomes a candidate
    with probability above 0.9998. Candidates whose share of equal hashes is
    below ``prefilter`` are dropped before the exact check.
    """
    # Checkpointed: the signatures feed the bucket statistics, the candidate
    # join and the estimates, and are the costly part to compute.
    sigs = cut_lineage(signatures(sets, key, member, bands * rows))
    cand = band_candidates(sigs, key, bands, rows, hot_rows=hot_rows)
    s_left = sigs.select(F.col(key).alias("left"), F.col("sig").alias("ls"), F.col("size").alias("lsize"))
    s_right = sigs.select(F.col(key).alias("right"), F.col("sig").alias("rs"), F.col("size").alias("rsize"))
    equal = F.aggregate(
        F.zip_with("ls", "rs", lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda acc, x: acc + x
    )
    scored = cand.join(s_left, "left").join(s_right, "right").select(
        "left", "right", "lsize", "rsize", (equal / F.lit(float(bands * rows))).alias("estimate")
    ).where(F.col("estimate") >= prefilter)
    # Exact overlap: walk the smaller set of each pair and probe the other.
    members = sets.select(F.col(key).alias("owner"), F.col(member).alias("m")).distinct()
    oriented = scored.select(
        "left", "right", "lsize", "rsize",
        F.when(F.col("lsize") <= F.col("rsize"), F.col("left")).otherwise(F.col("right")).alias("small"),
        F.when(F.col("lsize") <= F.col("rsize"), F.col("right")).otherwise(F.col("left")).alias("big"),
    )
    walked = oriented.join(members.withColumnRenamed("owner", "small"), "small")
    shared = walked.join(members.withColumnRenamed("owner", "big"), ["big", "m"], "left_semi")
    inter = shared.groupBy("left", "right", "lsize", "rsize").agg(F.count(F.lit(1)).alias("inter"))
    exact = inter.select(
        "left", "right",
        (F.col("inter") / (F.col("lsize") + F.col("rsize") - F.col("inter"))).alias("jaccard"),
    )
    return exact.where(F.col("jaccard") >= threshold)
