import random

import pytest
from pyspark.sql import functions as F

from coview.operators.ordered import latest_value


def _expected(rows, own):
    latest, found = {}, []
    for key, place, value in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])):
        before = latest.get(key)
        if value is not None:
            latest[key] = value
        found.append((key, place, latest.get(key) if own else before))
    return found


@pytest.mark.parametrize("own", [True, False])
def test_values_pass_through_ranges_of_a_large_group(spark, own):
    rng = random.Random(3)
    rows = [("hot", i, f"v{i}" if rng.random() < 0.01 else None) for i in range(3000)]
    rows += [(f"k{rng.randrange(40)}", 5000 + i, rng.choice([None, f"w{i}"])) for i in range(500)]
    rows += [(None, 9000, "n"), (None, 9001, None), ("alone", 1, None)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = latest_value(spark.createDataFrame(rows, "k string, p int, v string"), ["k"], ["p"], F.col("v"), "found", own=own)
        ranges = spark.createDataFrame(rows, "k string, p int, v string").repartitionByRange("k", "p")
        hot = ranges.where("k = 'hot'").select(F.spark_partition_id()).distinct().count()
        got = df.select("k", "p", "found").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert hot > 3
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, _expected(rows, own)))
    assert df.columns == ["k", "p", "v", "found"]


def test_no_rows(spark):
    empty = spark.createDataFrame([], "k string, p int, v string")
    assert latest_value(empty, ["k"], ["p"], F.col("v"), "found").count() == 0
