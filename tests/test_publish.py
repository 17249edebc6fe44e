import datetime as dt
import json

from pyspark.sql import functions as F

from coview.plans import publish
from coview.sources.store import read_store


def test_json_export_lines(spark, sf001, scratch):
    out = f"{scratch}/json"
    df = publish.export_recommendation_json(
        spark, sf001, out_path=out, run_time=dt.datetime(2024, 4, 1, 9, 30)
    )
    rows = df.collect()
    assert rows and all(r.time == "Mon Apr 01 09:30:00 UTC 2024" for r in rows)
    for r in rows:
        obj = json.loads(r.json)
        assert list(obj) == ["time", "gno", "recommend_gno_list"]
        assert obj["gno"] == r.gno and obj["recommend_gno_list"] == r.recommend_gno_list
        assert ", " not in r.json.replace(r.recommend_gno_list, "")
    written = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert len(written) == len(rows)


def test_store_holds_one_record_per_key_with_valid_shards(spark, sf001, scratch):
    store = f"{scratch}/store"
    publish.publish_also_viewed_store(spark, sf001, store_path=store)
    publish.publish_also_viewed_store(spark, sf001, store_path=store)
    df = read_store(spark, store)
    assert df.count() == df.select("key").distinct().count()
    assert {r.shard for r in df.select("shard").distinct().collect()} <= {str(i) for i in range(1, 20)}
    assert df.where(F.col("value") == "").count() == 0
