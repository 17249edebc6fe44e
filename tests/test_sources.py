import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from coview.plans import clicks
from coview.sources.daily_table import read_days, write_day
from coview.sources.days import MissingDaysError, day_range, missing_days, read_day_dirs, read_day_files
from coview.sources.interactions import parse_csv_interactions, read_parquet_interactions
from coview.sources.store import latest_version, publish, read_store, store_records, upsert


def test_day_range_rejects_reversed():
    assert len(day_range("2024-04-01", "2024-04-30")) == 30
    assert day_range("20240105", "20240105") == [dt.date(2024, 1, 5)]
    with pytest.raises(ValueError):
        day_range("2024-04-02", "2024-04-01")


def _write_text(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_day_dirs_read_each_day_once(spark, scratch):
    base = f"{scratch}/logs"
    for d in ("20240101", "20240102", "20240103", "20240104"):
        _write_text(f"{base}/{d}/web01.log", [f"line-{d}"])
    df = read_day_dirs(spark, base, "2024-01-01", "2024-01-03")
    got = sorted((r.log_day.isoformat(), r.line) for r in df.collect())
    assert got == [("2024-01-01", "line-20240101"), ("2024-01-02", "line-20240102"), ("2024-01-03", "line-20240103")]
    with pytest.raises(MissingDaysError):
        read_day_dirs(spark, base, "2024-01-03", "2024-01-06")
    report = []
    assert read_day_dirs(spark, base, "2024-01-03", "2024-01-06", skip_missing=True, report=report).count() == 2
    assert [d for _, d in report] == [dt.date(2024, 1, 5), dt.date(2024, 1, 6)]


def test_day_files_chunks(spark, scratch):
    base = f"{scratch}/feeds"
    _write_text(f"{base}/PP_SOLD_TRANS_20240301.csv/part-00000", ["h", "a"])
    _write_text(f"{base}/PP_SOLD_TRANS_20240301.csv/part-00001", ["h", "b"])
    _write_text(f"{base}/PP_SOLD_TRANS_20240302.csv", ["h", "c"])
    df = read_day_files(spark, base, "PP_SOLD_TRANS", "2024-03-01", "2024-03-02")
    assert sorted(r.line for r in df.collect()) == ["a", "b", "c", "h", "h", "h"]
    assert {r.file_day for r in df.collect()} == {dt.date(2024, 3, 1), dt.date(2024, 3, 2)}


def test_missing_days(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 3),)], "d date")
    assert missing_days(spark, df, "d", "2024-01-01", "2024-01-04") == [dt.date(2024, 1, 2), dt.date(2024, 1, 4)]


def test_store_round_trip_keeps_text_shards(spark, scratch):
    store = f"{scratch}/store"
    lists = spark.createDataFrame([("0001", ["a", "b"]), ("0002", ["c"])], "category string, items array<string>")
    publish(store_records(lists, "category", "items", shard=F.col("category")), store)
    got = sorted(tuple(r) for r in read_store(spark, store).collect())
    assert got == [("0001", "0001", "a,b"), ("0002", "0002", "c")]
    # A new publication replaces the whole content.
    publish(store_records(lists.limit(0), "category", "items", shard=F.col("category")), store)
    assert read_store(spark, store).count() == 0
    assert latest_version(spark, f"{scratch}/none") is None


def test_store_upsert_is_idempotent(spark, scratch):
    store = f"{scratch}/kv"
    old = spark.createDataFrame([("1", "a", "x"), ("2", "b", "y")], "shard string, key string, value string")
    new = spark.createDataFrame([("2", "b", "z"), ("3", "c", "w")], "shard string, key string, value string")
    publish(old, store)
    upsert(spark, new, store)
    first = sorted(tuple(r) for r in read_store(spark, store).collect())
    upsert(spark, new, store)
    assert sorted(tuple(r) for r in read_store(spark, store).collect()) == first
    assert first == [("1", "a", "x"), ("2", "b", "z"), ("3", "c", "w")]


def test_store_updates_write_changed_keys_only(spark, scratch, monkeypatch):
    from coview.sources import store as st

    monkeypatch.setattr(st, "COMPACT_AFTER", 3)
    store, schema = f"{scratch}/kv", "shard string, key string, value string"
    rows = lambda **values: spark.createDataFrame([("01", k, v) for k, v in values.items()], schema)
    content = lambda version=None: {r.key: r.value for r in read_store(spark, store, version).collect()}
    folders = lambda kind: sorted(f for f in os.listdir(store) if f.startswith(kind))
    assert upsert(spark, rows(), store) is None
    first = upsert(spark, rows(a="1", b="2", c="3"), store)
    second = upsert(spark, rows(a="1", b="5"), store)
    written = spark.read.schema(schema).parquet(f"{store}/changes={second}").collect()
    assert [(r.key, r.value) for r in written] == [("b", "5")]
    assert upsert(spark, rows(a="1", b="5"), store) == second and len(folders("changes")) == 2
    assert content() == {"a": "1", "b": "5", "c": "3"} and content(first) == {"a": "1", "b": "2", "c": "3"}
    assert not folders("version")
    upsert(spark, rows(d="4"), store)
    assert len(folders("version")) == 1 and content() == {"a": "1", "b": "5", "c": "3", "d": "4"}
    assert {r.shard for r in read_store(spark, store).collect()} == {"01"}
    # A publication replaces the content, updates included; a repeated key is merged.
    publish(spark.createDataFrame([("01", "x", "2"), ("02", "x", "1")], schema), store)
    upsert(spark, rows(y="7"), store)
    assert sorted(map(tuple, read_store(spark, store).collect())) == [("01", "y", "7"), ("02", "x", "1")]


def test_daily_table_rerun_replaces_day(spark, scratch):
    path = f"{scratch}/daily"
    schema = "v string, d date, run string"
    a = spark.createDataFrame([("x",), ("y",)], "v string")
    write_day(a, path, "d", dt.date(2024, 1, 1))
    write_day(a.limit(1), path, "d", dt.date(2024, 1, 2))
    write_day(spark.createDataFrame([("z",)], "v string"), path, "d", dt.date(2024, 1, 1))
    got = sorted((r.d.isoformat(), r.v) for r in read_days(spark, path, schema, "d").collect())
    assert got == [("2024-01-01", "z"), ("2024-01-02", "x")]


def test_daily_append_resumes_and_reruns(spark, sf001, scratch):
    path = f"{scratch}/interactions"
    done = clicks.append_click_days(spark, sf001, path, "2024-04-01", "2024-04-03")
    assert len(done) == 3
    assert clicks.append_click_days(spark, sf001, path, "2024-04-01", "2024-04-05") == [
        dt.date(2024, 4, 4), dt.date(2024, 4, 5)
    ]
    assert clicks.append_click_days(spark, sf001, path, "2024-04-01", "2024-04-05", redo=("2024-04-02",)) == [
        dt.date(2024, 4, 2)
    ]
    stored = clicks.read_daily_table(spark, path)
    direct = clicks.click_views(spark, sf001, "2024-04-01", "2024-04-05")
    assert stored.count() == direct.count()
    assert stored.exceptAll(direct).count() == 0


def test_interaction_readers(spark, scratch):
    p = f"{scratch}/sv.parquet"
    spark.createDataFrame([("s1", 5, "x"), (None, 6, "y")], "tsid string, gno long, other string").write.parquet(p)
    got = {tuple(r) for r in read_parquet_interactions(spark, p).collect()}
    assert got == {(None, "6"), ("s1", "5")}
    lines = spark.createDataFrame([("s1,app,t,10",), ("s2,,t,11",), ("short,1",), ("s3,a,b,12,,",)], "value string")
    assert sorted(tuple(r) for r in parse_csv_interactions(lines).collect()) == [
        ("s1", "10"), ("s2", "11"), ("s3", "12")
    ]


def test_unfinished_publication_is_ignored(spark, scratch):
    store = f"{scratch}/kv2"
    good = spark.createDataFrame([("1", "a", "x")], "shard string, key string, value string")
    version = publish(good, store)
    # A newer version folder without a commit marker, as left by a failed run.
    broken = f"{store}/version={int(version) + 1:020d}/shard=1"
    os.makedirs(broken)
    spark.createDataFrame([("b", "y")], "key string, value string").toPandas().to_parquet(f"{broken}/part.parquet")
    assert latest_version(spark, store) == version
    assert [tuple(r) for r in read_store(spark, store).collect()] == [("1", "a", "x")]


def test_daily_table_sees_finished_runs_only(spark, scratch):
    from coview.sources.daily_table import committed_runs, write_days

    path, schema = f"{scratch}/t", "v string, d date, run string"
    one, two = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = spark.createDataFrame([("a", one), ("b", two)], "v string, d date")
    write_days(rows, path, "d", [one, two])
    # A run that stopped before it was recorded.
    rows.where("v = 'a'").drop("d").write.parquet(f"{path}/d=2024-01-01/run=99999999999999999999")
    assert sorted(r.v for r in read_days(spark, path, schema, "d").collect()) == ["a", "b"]
    write_days(rows.where("v = 'a'"), path, "d", [one, two])
    assert [r.v for r in read_days(spark, path, schema, "d").collect()] == ["a"]
    write_day(rows.limit(0), path, "d", one)
    assert read_days(spark, path, schema, "d").count() == 0
    assert set(committed_runs(spark, path)) == {"2024-01-01", "2024-01-02"}
