from coview.plans.evaluation import list_hits


def test_list_hits_in_sessions_of_any_size(spark):
    seen = spark.createDataFrame([("s", "A"), ("s", "B"), ("s", "C"), ("t", "A"), ("t", "D")], "session_id string, item_id string")
    lists = [("m", "A", ["A", "C"]), ("m", "B", ["B"]), ("m", "D", []), ("n", "D", ["A", "A"])]
    lists = spark.createDataFrame(lists, "method string, item_id string, neighbors array<string>")
    for wide in (1, 2, 100):
        assert {tuple(r) for r in list_hits(lists, seen, wide=wide).collect()} == {("m", 3, 1), ("n", 1, 1)}
    plan = list_hits(lists, seen)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan
