"""Graph algorithms on edge DataFrames: connected components and walk scores.

Both iterate joins and aggregations over the edge list and cut their
lineage with reliable checkpoints every few rounds, so a long run neither
grows an unbounded plan nor loses its progress with an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coview.session import cut_lineage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", *, max_rounds: int = 200) -> DataFrame:
    """``(vertex, component)``: component = the smallest vertex id linked by a path.

    Min-label propagation with pointer jumping: each round a vertex takes
    the smallest label among itself and its neighbors, then the label of its
    label. Labels only decrease and always name a vertex of the same
    component, so at the fixpoint every component carries its minimum id.
    Each round is two joins and two aggregations; the jumping step makes
    long paths converge in a logarithmic number of rounds.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = cut_lineage(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut_lineage(
        edges.select(F.col(src).alias("v")).unionByName(edges.select(F.col(dst).alias("v"))).distinct()
        .select("v", F.col("v").alias("label"))
    )
    for _ in range(max_rounds):
        offers = both.join(labels.select(F.col("v").alias("a"), F.col("label").alias("offer")), "a").groupBy(
            F.col("b").alias("v")
        ).agg(F.min("offer").alias("offer"))
        stepped = labels.join(offers, "v", "left").select(
            "v", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        jumped = stepped.join(
            stepped.select(F.col("v").alias("label"), F.col("label").alias("next")), "label", "left"
        ).select("v", F.least("label", F.coalesce("next", "label")).alias("label"))
        jumped = cut_lineage(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "v").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))


def walk_round(vertices: DataFrame, weighted: DataFrame, x: DataFrame, base: float, damping: float) -> DataFrame:
    """One round ``base + damping * P x`` of :func:`walk_scores`.

    With the hints, all rounds shuffle alike and share the shuffled edges and vertices. Spark would
    otherwise collect the smaller side on the driver and broadcast it, in every round, or sort both.
    """
    scores = x.select(F.col("v").alias("u"), "x").hint("shuffle_hash")
    flow = weighted.join(scores, "u").groupBy("v").agg(F.sum(F.col("w") * F.col("x")).alias("flow"))
    return vertices.join(flow.hint("shuffle_hash"), "v", "left").select(
        "v", (F.lit(base) + F.lit(damping) * F.coalesce("flow", F.lit(0.0))).alias("x")
    )


def walk_scores(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    *,
    damping: float = 0.85,
    tol: float = 1e-10,
    check_every: int = 10,
    max_rounds: int = 1000,
) -> DataFrame:
    """``(vertex, score)``: the stationary random-walk (PageRank) score.

    Solves ``r(v) = (1-d)/V + d * sum_{u->v} r(u)/outdeg(u) + d * D/V`` with
    ``D`` the score held by vertices without out-edges and ``sum r = 1``.
    With uniform teleport and uniform redistribution of the dangling mass,
    ``r`` is the normalised fixpoint of ``x = (1-d)/V + d * P x`` in which
    dangling vertices simply leak mass; iterating that needs no global sum
    per round. Rounds are chained lazily and checkpointed every
    ``c = check_every`` rounds, when the L1 change over those rounds is
    measured. The iteration contracts by ``d`` per round in L1, so stopping
    at a change below ``tol`` leaves an L1 error below
    ``tol * d^c / (1 - d^c)`` (about ``0.25 * tol`` for the defaults).

    Edges and vertices are shuffled once for these ``c`` rounds, which then
    shuffle nothing but the sums that flow along the edges.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).distinct()
    vertices = cut_lineage(e.select(F.col("u").alias("v")).unionByName(e.select("v")).distinct())
    n = vertices.count()
    if n == 0:
        return vertices.select(F.col("v").alias("vertex"), F.lit(0.0).alias("score"))
    outdeg = e.groupBy("u").agg(F.count(F.lit(1)).alias("deg"))
    weighted = cut_lineage(e.join(outdeg, "u").select("u", "v", (1.0 / F.col("deg")).alias("w")))
    base = (1.0 - damping) / n
    x = cut_lineage(vertices.select("v", F.lit(1.0 / n).alias("x")))
    rounds = 0
    while True:
        prev = x
        for _ in range(check_every):
            x = walk_round(vertices, weighted, x, base, damping)
        rounds += check_every
        x = cut_lineage(x)
        change = x.join(prev.withColumnRenamed("x", "p").hint("shuffle_hash"), "v").agg(F.sum(F.abs(F.col("x") - F.col("p")))).first()[0]
        if change < tol:
            break
        if rounds >= max_rounds:
            raise RuntimeError(f"walk scores did not settle in {max_rounds} rounds: last change {change}")
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("v").alias("vertex"), (F.col("x") / F.lit(total)).alias("score"))
