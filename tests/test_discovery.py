import random
from collections import defaultdict

import numpy as np
import pytest

from coview.operators.graph import connected_components, walk_round, walk_scores
from coview.operators.minhash import similar_pairs


def _edges(seed, n=60, m=70):
    rnd = random.Random(seed)
    return [(f"v{rnd.randint(0, n):03d}", f"v{rnd.randint(0, n):03d}") for _ in range(m)]


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    edges = _edges(seed)
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == _components(edges)


def test_components_of_a_long_path(spark):
    edges = [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(40)]
    df = spark.createDataFrame(edges, "src string, dst string")
    assert {r.component for r in connected_components(df).collect()} == {"p000"}


def test_walk_scores_match_linear_solve(spark):
    edges = sorted(set(_edges(4, n=25, m=60)))
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.score for r in walk_scores(df).collect()}
    verts = sorted({v for e in edges for v in e})
    pos = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    m = np.zeros((n, n))
    for a, targets in out.items():
        for b in targets:
            m[pos[b], pos[a]] += 1.0 / len(targets)
    dangling = np.array([0.0 if out.get(v) else 1.0 for v in verts])
    # r = 0.15/n + 0.85 (M r + (dangling . r)/n); with sum(r) = 1.
    a = np.eye(n) - 0.85 * m - 0.85 * np.outer(np.ones(n), dangling) / n
    r = np.linalg.solve(a, np.full(n, 0.15 / n))
    for v in verts:
        assert got[v] == pytest.approx(r[pos[v]], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)


def test_minhash_pairs_are_exact_and_complete(spark):
    rnd = random.Random(8)
    sets = {}
    base = [f"s{j}" for j in range(30)]
    for i in range(25):
        if i % 5 == 0:
            sets[f"i{i:02d}"] = set(rnd.sample(base, 12))
        else:
            src = sets[f"i{i - i % 5:02d}"]
            sets[f"i{i:02d}"] = set(rnd.sample(sorted(src), 10)) | {f"x{i}"}
    rows = [(k, s) for k, v in sets.items() for s in v]
    df = spark.createDataFrame(rows, "item string, sess string")
    got = {(r.left, r.right): r.jaccard for r in similar_pairs(df, "item", "sess", threshold=0.5).collect()}
    exact = {}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            exact[(a, b)] = j
    for pair, j in exact.items():
        if j >= 0.7:
            assert pair in got
    for pair, j in got.items():
        assert j == pytest.approx(exact[pair]) and j >= 0.5


def test_minhash_salted_buckets_give_the_same_pairs(spark):
    rnd = random.Random(12)
    # Made-up sets: many items viewed in the same two sessions share every bucket.
    rows = [(f"i{i:02d}", s) for i in range(30) for s in ("s1", "s2")]
    rows += [(f"j{i:02d}", f"t{rnd.randint(0, 40)}") for i in range(30) for _ in range(3)]
    df = spark.createDataFrame(rows, "item string, sess string")
    plain = {(r.left, r.right) for r in similar_pairs(df, "item", "sess").collect()}
    salted = {(r.left, r.right) for r in similar_pairs(df, "item", "sess", hot_rows=5).collect()}
    assert plain == salted and len(plain) >= 30 * 29 // 2


def test_walk_rounds_broadcast_nothing(spark):
    values = spark.createDataFrame([("a", 0.5), ("b", 0.5)], "v string, x double")
    weighted = spark.createDataFrame([("a", "b", 1.0)], "u string, v string, w double")
    after = walk_round(values.select("v"), weighted, walk_round(values.select("v"), weighted, values, 0.1, 0.5), 0.1, 0.5)
    assert {r.v: round(r.x, 9) for r in after.collect()} == {"a": 0.1, "b": 0.15}
    plan = after._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "SortMergeJoin" not in plan
