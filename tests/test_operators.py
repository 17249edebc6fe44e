import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from coview.operators.indexing import frequency_index, frequency_indexes, number_rows
from coview.operators.skew import hot_keys, salted_join


def test_number_rows_matches_row_number(spark):
    rnd = random.Random(3)
    data = [(f"g{rnd.randint(0, 2)}", rnd.randint(0, 50), f"l{i:04d}") for i in range(700)]
    df = spark.createDataFrame(data, "g string, c int, label string")
    got = number_rows(df, [F.desc("c"), F.asc("label")], "pos", by=["g"], partitions=7)
    w = Window.partitionBy("g").orderBy(F.desc("c"), F.asc("label"))
    want = df.withColumn("pos", F.row_number().over(w) - 1)
    assert got.select("g", "label", "pos").exceptAll(want.select("g", "label", "pos")).count() == 0
    assert got.count() == 700


def test_frequency_index_orders_by_count_then_label(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("b",), ("10",), ("9",)], "x string")
    got = [(r.label, r["count"], r.idx) for r in frequency_index(df, "x").orderBy("idx").collect()]
    assert got == [("b", 2, 0.0), ("c", 2, 1.0), ("10", 1, 2.0), ("9", 1, 3.0), ("a", 1, 4.0)]


def test_frequency_indexes_per_kind(spark):
    df = spark.createDataFrame([("i1", "s1", 2), ("i2", "s1", 1), ("i1", "s2", 5)], "item string, sess string, n long")
    got = {(r.kind, r.label): (r["count"], r.idx)
           for r in frequency_indexes(df, {"item": "item", "session": "sess"}, weight_col="n").collect()}
    assert got == {("item", "i1"): (7, 0.0), ("item", "i2"): (1, 1.0),
                   ("session", "s2"): (5, 0.0), ("session", "s1"): (3, 1.0)}


def test_salted_join_equals_plain_join(spark):
    rnd = random.Random(5)
    left = spark.createDataFrame([("hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 9)}", i) for i in range(300)],
                                 "k string, a int")
    right = spark.createDataFrame([("hot", j) for j in range(20)] + [(f"k{j % 10}", 100 + j) for j in range(30)],
                                  "k string, b int")
    hot = hot_keys(left, "k", hot_rows=10)
    assert {r.k for r in hot.collect()} >= {"hot"}
    salted = salted_join(left, right, "k", spread_by=["a"], hot=hot)
    plain = left.join(right, "k")
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain.select(*salted.columns)).count() == 0


def test_hot_keys_are_bounded(spark):
    df = spark.range(5000).select((F.col("id") % 100).cast("string").alias("k"))
    assert hot_keys(df, "k", hot_rows=1, max_hot_keys=10).count() <= 10


def test_sparse_matmul_matches_dense(spark):
    import numpy as np

    from coview.operators.pairs import sparse_matmul

    rnd = random.Random(9)
    a = [(i, j, float(rnd.randint(1, 4))) for i in range(6) for j in range(5) if rnd.random() < 0.4]
    b = [(j, k, float(rnd.randint(1, 4))) for j in range(5) for k in range(4) if rnd.random() < 0.5]
    left = spark.createDataFrame(a, "i int, j int, v double")
    right = spark.createDataFrame(b, "j int, k int, w double")
    got = {(r.i, r.k): r.value for r in sparse_matmul(left, right, hot_rows=1).collect()}
    da, db = np.zeros((6, 5)), np.zeros((5, 4))
    for i, j, v in a:
        da[i, j] = v
    for j, k, w in b:
        db[j, k] = w
    dense = da @ db
    want = {(i, k): dense[i, k] for i in range(6) for k in range(4) if dense[i, k] != 0}
    assert got == want


def test_session_of_twenty_thousand_items_is_split(spark):
    from pyspark.sql import functions as F

    from coview.operators.pairs import session_self_join
    from coview.operators.skew import hot_keys

    rows = spark.range(20_000).select(F.col("id").cast("string").alias("item_id"), F.lit("s").alias("session_id"))
    small = spark.range(50).select(F.col("id").cast("string").alias("item_id"), F.lit("t").alias("session_id"))
    hot = hot_keys(rows.unionByName(small), "session_id", hot_rows=4_500, pairs=True).collect()
    assert [(r.session_id, r._salts) for r in hot] == [("s", 5)]
    few = rows.limit(40).unionByName(small)
    pairs = session_self_join(few, few, hot_rows=10)
    assert pairs.count() == pairs.distinct().count() == 40 * 39 + 50 * 49


def test_grid_copies_rows_once_for_each_part(spark):
    from coview.operators.skew import PAIR_ROWS, _cells, grid_join

    rows = spark.range(45_000).select(F.lit("s").alias("k"), F.col("id").alias("a"))
    hot = hot_keys(rows, "k", hot_rows=PAIR_ROWS, pairs=True)
    assert [r._salts for r in hot.collect()] == [10]
    part = (F.col("a") % 10).cast("int")
    dealt = rows.withColumn("_salt", part).withColumn("_salts", F.lit(10))
    cells = _cells(dealt, dealt.where("a < 10").withColumnRenamed("a", "b"), ["k"])
    assert cells.count() == cells.distinct().count() == 450_000
    few = rows.where("a < 60").unionByName(spark.createDataFrame([("t", 1), ("t", 2), (None, 3)], "k string, a long"))
    other = few.withColumnRenamed("a", "b")
    small = hot_keys(few, "k", hot_rows=7, pairs=True)
    joined = grid_join(few, other, "k", left_by=["a"], right_by=["b"], hot=small)
    assert joined.count() == 60 * 60 + 4 and joined.exceptAll(few.join(other, "k")).count() == 0


def test_lookup_join_splits_hot_keys(spark):
    from coview.operators.skew import lookup_join

    left = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 1), (None, 2), ("c", 3)], "k string, v long")
    right = spark.createDataFrame([("a", 10, 50), ("b", 20, 1), ("d", 30, 0)], "k string, w long, n long")
    want = sorted(map(str, left.join(right.drop("n"), "k", "left").collect()))
    for args in ({"hot_rows": 5}, {"hot_rows": 5, "size": "n"}, {"hot_rows": 500}):
        table = right if "size" in args else right.drop("n")
        assert sorted(map(str, lookup_join(left, table, "k", how="left", **args).collect())) == want


def test_unsettled_walk_scores_raise(spark):
    import pytest

    from coview.operators.graph import walk_scores

    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "src string, dst string")
    with pytest.raises(RuntimeError, match="did not settle"):
        walk_scores(edges, max_rounds=10)
