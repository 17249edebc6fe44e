import random

import pytest
from pyspark.sql import functions as F

from coview.plans import also_viewed as av
from tests import brute


def _views(seed, sessions=6, big=40):
    """Made-up views: one large session, several small ones, NONE and ''."""
    rnd = random.Random(seed)
    items = [f"i{j:03d}" for j in range(60)]
    views = []
    for j in range(big):
        views += [("big", items[j])] * rnd.choice([1, 1, 1, 2, 3])
    for s in range(sessions):
        for _ in range(rnd.randint(1, 8)):
            views.append((f"s{s}", rnd.choice(items[:20])))
    for _ in range(15):
        views.append(("NONE", rnd.choice(items)))
    views += [("", "i001"), ("", "i002"), ("", "i002")]
    return views


def _spark_lists(spark, views, **kw):
    df = spark.createDataFrame(views, "session_id string, item_id string")
    return {r.item_id: list(r.neighbors) for r in av.also_viewed_lists(df, **kw).collect()}


FIXTURE = [
    ("s1", "A"), ("s1", "A"), ("s1", "B"), ("s1", "C"),
    ("s2", "A"), ("s2", "B"), ("s2", "B"),
    ("s3", "A"), ("s3", "C"),
    ("s4", "D"),
]


def test_hand_fixture(spark):
    got = _spark_lists(spark, FIXTURE)
    assert got == {"A": ["B", "B", "C", "C"], "B": ["A", "A", "C"], "C": ["A", "B", "A"]}


def test_hand_fixture_scores(spark):
    df = spark.createDataFrame(FIXTURE, "session_id string, item_id string")
    rows = av.ranked_rows(av.index_views(df)).where(F.col("item_id") == "A").orderBy("rank").collect()
    assert [(r.neighbor_id, r.session_id, r.click, r.rank) for r in rows] == [
        ("B", "s1", 2.0, 1), ("B", "s2", 2.0, 2), ("C", "s1", 2.0, 3), ("C", "s3", 1.0, 4)
    ]
    assert rows[0].score == pytest.approx(0.447214, abs=1e-6)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pruned_equals_brute_force(spark, seed):
    views = _views(seed)
    assert _spark_lists(spark, views) == brute.also_viewed_lists(views)


@pytest.mark.parametrize("cap", [60.0, 400.0, 2000.0])
def test_saturated_ties_are_recovered(spark, cap):
    views = _views(7)
    expected = brute.also_viewed_lists(views, cap=cap)
    assert _spark_lists(spark, views, cap=cap) == expected
    if cap < 1000:
        assert max(len(v) for v in expected.values()) > 10


def test_salted_join_path_gives_same_rows(spark):
    views = _views(11)
    assert _spark_lists(spark, views, hot_rows=3) == brute.also_viewed_lists(views)


@pytest.mark.parametrize("cap", [60.0, 2147483647.0])
def test_distinct_neighbors_brute_force(spark, cap):
    views = _views(5)
    df = spark.createDataFrame(views, "session_id string, item_id string")
    got = {
        r.item_id: list(r.neighbors)
        for r in av.neighbor_lists(av.ranked_distinct(av.index_views(df), cap=cap), ["rank"]).collect()
    }
    assert got == brute.also_viewed_distinct(views, cap=cap)


def test_scored_rows_have_no_self_pairs_and_are_symmetric(spark):
    views = _views(3)
    df = spark.createDataFrame(views, "session_id string, item_id string")
    rows = av.all_scored_pairs(av.index_views(df))
    assert rows.where(F.col("item_id") == F.col("neighbor_id")).count() == 0
    a = rows.select("item_id", "neighbor_id", "session_id", "score")
    b = rows.select(
        F.col("neighbor_id").alias("item_id"), F.col("item_id").alias("neighbor_id"), "session_id", "score"
    )
    assert a.exceptAll(b).count() == 0


def test_empty_input(spark):
    df = spark.createDataFrame([], "session_id string, item_id string")
    assert av.also_viewed_lists(df).count() == 0


def test_custom_sql_default_matches_lists(spark):
    views = _views(2, big=15)
    df = spark.createDataFrame(views, "session_id string, item_id string")
    ix = av.index_views(df)
    via_sql = {r.item_id: list(r.neighbors) for r in av.lists_from_pair_table(av.run_pair_sql(spark, ix)).collect()}
    assert via_sql == brute.also_viewed_lists(views)


def _brute_between(left, right, k=10, cap=brute.INT_MAX):
    import math
    from collections import Counter, defaultdict

    nl, nr = Counter(left), Counter(right)
    il = brute.frequency_positions(Counter(i for _, i in left))
    ir = brute.frequency_positions(Counter(i for _, i in right))
    js = brute.frequency_positions(Counter(s for s, _ in left))
    by_s = defaultdict(list)
    for (s, b), c in nr.items():
        by_s[s].append((b, c))
    rows = defaultdict(list)
    for (s, a), na in nl.items():
        for b, nb in by_s.get(s, []):
            if a == b:
                continue
            c = float(na * nb)
            da = min(il[a] ** 2 + js[s] ** 2 + c * c, cap)
            db = min(ir[b] ** 2 + js[s] ** 2 + c * c, cap)
            rows[a].append((b, c / (math.sqrt(db) * math.sqrt(da))))
    out = {}
    for a, rs in rows.items():
        kept = [(1 + sum(1 for r in rs if r[1] > sc), b) for b, sc in rs]
        kept = sorted(x for x in kept if x[0] <= k)
        if kept:
            out[a] = [b for _, b in kept]
    return out


@pytest.mark.parametrize("cap", [80.0, 2147483647.0])
def test_two_tables_brute_force(spark, cap):
    left, right = _views(21), _views(22)
    ldf = spark.createDataFrame(left, "session_id string, item_id string")
    rdf = spark.createDataFrame(right, "session_id string, item_id string")
    got = {r.item_id: list(r.neighbors) for r in av.also_viewed_between(ldf, rdf, cap=cap).collect()}
    assert got == _brute_between(left, right, cap=cap)


def test_same_lists_after_reshuffling_input(spark):
    views = _views(4)
    df = spark.createDataFrame(views, "session_id string, item_id string")
    base = {r.item_id: list(r.neighbors) for r in av.also_viewed_lists(df).collect()}
    shuffled = df.repartition(5).orderBy(F.rand(7))
    assert {r.item_id: list(r.neighbors) for r in av.also_viewed_lists(shuffled).collect()} == base


def test_lists_from_day_folders_match_table(spark, sf001, scratch):
    import os

    from coview.plans.also_viewed import also_viewed_from_day_folders, click_log_lists

    base = f"{scratch}/logs"
    for r in spark.read.parquet(f"{sf001}/view_log.parquet").collect():
        folder = f"{base}/{r.log_day:%Y%m%d}"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/{r.file_name}", "a") as fh:
            fh.write(r.line + "\n")
    got = {r.item_id: list(r.neighbors) for r in also_viewed_from_day_folders(spark, base).collect()}
    want = {r.item_id: list(r.neighbors) for r in click_log_lists(spark, sf001).collect()}
    assert got == want and got


@pytest.mark.parametrize("cap", [60.0, 400.0])
def test_tie_recovery_with_hot_sessions(spark, cap):
    views = _views(13)
    assert _spark_lists(spark, views, cap=cap, hot_rows=3) == brute.also_viewed_lists(views, cap=cap)
    df = spark.createDataFrame(views, "session_id string, item_id string")
    got = {r.item_id: list(r.neighbors)
           for r in av.also_viewed_lists(df, cap=cap, hot_rows=3, distinct_neighbors=True).collect()}
    assert got == brute.also_viewed_distinct(views, cap=cap)


def test_tasks_grow_in_number_with_the_views(spark, monkeypatch):
    """Many views are ranked in many tasks, whatever adaptive execution would merge."""
    views = _views(5)
    merged = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    counted = len(set(views))
    monkeypatch.setattr(av, "RANKED_ROWS", 2)
    df = spark.createDataFrame(views, "session_id string, item_id string")
    lists = av.also_viewed_lists(df, cap=200)
    assert lists.rdd.getNumPartitions() >= counted / 2 > 8
    assert {r.item_id: list(r.neighbors) for r in lists.collect()} == brute.also_viewed_lists(views, cap=200)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == merged


def test_pairs_are_ranked_once_with_ties(spark):
    """The rows kept and the bounds of their ties come from one ranking of the pairs."""
    df = spark.createDataFrame(_views(6), "session_id string, item_id string")
    rows = av.ranked_rows(av.index_views(df), cap=200)
    assert "rank(score" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_pair_table_is_aggregated_in_bounded_tasks(spark, monkeypatch):
    views = _views(8)
    monkeypatch.setattr(av, "TABLE_PAIRS", 100)
    df = spark.createDataFrame(views, "session_id string, item_id string")
    lists = av.lists_by_pair_sql(spark, av.index_views(df, pairs=True))
    assert lists.rdd.getNumPartitions() > 8
    assert {r.item_id: list(r.neighbors) for r in lists.collect()} == brute.also_viewed_lists(views)
