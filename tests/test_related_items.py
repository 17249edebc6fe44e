import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from coview.plans import related_items as R

FIXTURE = [
    ("s1", "A"), ("s1", "A"), ("s1", "B"), ("s1", "C"),
    ("s2", "A"), ("s2", "B"), ("s2", "B"),
    ("s3", "A"), ("s3", "C"),
    ("s4", "D"),
]


def _brute(views, k=10):
    n = Counter(views)
    total = Counter(i for _, i in views)
    by_s = defaultdict(dict)
    for (s, i), c in n.items():
        by_s[s][i] = c
    overlap = Counter()
    for members in by_s.values():
        for a, na in members.items():
            for b in members:
                if a != b:
                    overlap[(a, b)] += na
    rows = {}
    for (a, b), ov in overlap.items():
        rows[(a, b)] = (ov, total[a] ** 2, total[b] ** 2, ov / (total[a] ** 2 + total[b] ** 2))
    out = {}
    for (a, b), (ov, na, nb, sc) in rows.items():
        rank = 1 + sum(1 for (x, _), v in rows.items() if x == a and v[3] > sc)
        if rank <= k:
            out[(a, b)] = (ov, na, nb, sc, rank)
    return out


def _spark_rows(spark, views, **kw):
    df = spark.createDataFrame(views, "session_id string, item_id string")
    got = R.rank_related(R.related_pairs(df, **kw)).collect()
    return {(r.item_id, r.neighbor_id): (r.overlap, r.norm, r.neighbor_norm, r.score, r.rank) for r in got}


def test_hand_fixture(spark):
    got = _spark_rows(spark, FIXTURE)
    assert {k: (v[0], v[1] + v[2], round(v[3], 6), v[4]) for k, v in got.items()} == {
        ("A", "C"): (3, 20, 0.15, 1), ("A", "B"): (3, 25, 0.12, 2),
        ("B", "A"): (3, 25, 0.12, 1), ("B", "C"): (1, 13, 0.076923, 2),
        ("C", "A"): (2, 20, 0.1, 1), ("C", "B"): (1, 13, 0.076923, 2),
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_brute_force(spark, seed):
    rnd = random.Random(seed)
    views = [(f"s{rnd.randint(0, 12)}", f"i{rnd.randint(0, 30)}") for _ in range(400)]
    assert _spark_rows(spark, views) == _brute(views)
    assert _spark_rows(spark, views, hot_rows=5) == _brute(views)


@pytest.mark.parametrize("wide", [2, 4, 12])
def test_pruned_pairs_rank_alike(spark, wide):
    """Long sessions, some items in nearly all of them, many ties, and items that meet in short sessions too."""
    rnd = random.Random(wide)
    views = [(f"s{rnd.randint(0, 40)}", f"i{int(60 * rnd.random() ** 3)}") for _ in range(500)]
    views += [("crawler", f"i{j}") for j in range(90)] + [("robot", f"i{j}") for j in range(40, 130)] + [("robot", "i50")] * 3
    df = spark.createDataFrame(views, "session_id string, item_id string")
    for k in (1, 3):
        got = R.rank_related(R.reaching_pairs(df, k, wide=max(wide, k), hot_rows=5), k).collect()
        assert {(r.item_id, r.neighbor_id): (r.overlap, r.norm, r.neighbor_norm, r.score, r.rank) for r in got} == _brute(views, k)


@pytest.mark.parametrize("popular", [0, 12, 10**6])
def test_pairs_travel_as_lists(spark, popular):
    """Pairs are made where their sums are: no join makes them, whether their item counts as popular or not."""
    rnd = random.Random(3)
    views = [(f"s{rnd.randint(0, 12)}", f"i{rnd.randint(0, 30)}") for _ in range(400)]
    counts = R.view_counts(spark.createDataFrame(views, "session_id string, item_id string"))
    rows = R.cut_lineage(counts.join(R.item_totals(counts).select("item_id", "norm"), "item_id"))
    sums = R.sums_by_item(rows, popular=popular)
    assert "Join" not in sums._jdf.queryExecution().executedPlan().toString()
    got = {(r.item_id, r.neighbor_id): (r.overlap, r.a_norm, r.b_norm) for r in sums.collect()}
    assert sums.count() == len(got) and got == {pair: row[:3] for pair, row in _brute(views, 10**6).items()}


def test_ties_keep_all_neighbors(spark):
    views = [("s", f"i{j:02d}") for j in range(12)]
    got = _spark_rows(spark, views)
    assert len(got) == 12 * 11 and {v[4] for v in got.values()} == {1}


def test_clean_views_drops_null_and_blank(spark):
    df = spark.createDataFrame(
        [("s1", "A"), ("", "A"), (None, "A"), ("s1", None), ("s1", ""), ("S1", "A")],
        "session_id string, item_id string",
    )
    kept = sorted(tuple(r) for r in R.clean_views(df).collect())
    assert kept == [("S1", "A"), ("s1", ""), ("s1", "A")]


def test_exact_k_positions(spark):
    views = [("s", f"i{j:02d}") for j in range(12)]
    df = spark.createDataFrame(views, "session_id string, item_id string")
    got = R.rank_related_exact(R.related_pairs(df)).where(F.col("item_id") == "i00").orderBy("position").collect()
    assert [r.neighbor_id for r in got] == [f"i{j:02d}" for j in range(1, 11)]
    assert [r.position for r in got] == list(range(1, 11))


def test_preview_is_ordered_and_short(spark):
    df = spark.createDataFrame(FIXTURE, "session_id string, item_id string")
    rows = R.preview(R.rank_related(R.related_pairs(df)), 3).collect()
    assert [(r.item_id, r.rank) for r in rows] == [("A", 1), ("A", 2), ("B", 1)]
