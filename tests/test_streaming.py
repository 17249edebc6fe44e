import datetime as dt
import os

from pyspark.sql import functions as F

from coview.operators.parsing import parse_click_lines
from coview.streaming import clicks as sc
from tests.tables import write_tables


def _split_by_day(spark, src_dir, root, days):
    """Copy view_log into a folder table with one file per log day."""
    lines = spark.read.parquet(f"{src_dir}/view_log.parquet")
    for d in days:
        lines.where(F.col("log_day") == F.lit(d)).coalesce(1).write.mode("append").parquet(
            f"{root}/view_log.parquet"
        )
    return root


def test_stream_ingest_resumes_without_repeats(spark, sf001, scratch):
    days = sorted(r[0] for r in spark.read.parquet(f"{sf001}/view_log.parquet").select("log_day").distinct().collect())
    root = f"{scratch}/tables"
    _split_by_day(spark, sf001, root, days[:10])
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    first = sc.stream_click_interactions(spark, root, out_path=out, checkpoint=ckpt).count()
    _split_by_day(spark, sf001, root, days[10:])
    final = sc.stream_click_interactions(spark, root, out_path=out, checkpoint=ckpt)
    again = sc.stream_click_interactions(spark, root, out_path=out, checkpoint=ckpt)
    expected = parse_click_lines(spark.read.parquet(f"{sf001}/view_log.parquet"))
    assert 0 < first < final.count()
    assert final.count() == again.count() == expected.count()
    assert final.exceptAll(expected).count() == 0


def test_stream_counts_match_batch(spark, sf001):
    got = sc.stream_item_view_counts(spark, sf001)
    want = parse_click_lines(spark.read.parquet(f"{sf001}/view_log.parquet")).groupBy("item_id").count()
    assert got.exceptAll(want.withColumnRenamed("count", "views")).count() == 0
    assert got.count() == want.count()


def test_stream_dedup_keeps_one_copy(spark, sf001):
    got = sc.stream_dedup_click_lines(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/view_log.parquet")
    assert got.count() == raw.select("log_day", "line").distinct().count()
    assert got.groupBy("log_day", "line").count().where("count > 1").count() == 0


def test_stream_hourly_late_lines_counted(spark, scratch):
    # Made-up lines: the second is filed two days after its own time.
    lines = [
        ("2024-04-01", "2024-04-01 10:15:00@c@uid=1&ts_id=a1@GET@200@/item/show?X"),
        ("2024-04-03", "2024-04-01 10:45:00@c@uid=2&ts_id=b2@GET@200@/item/show?X"),
        ("2024-04-03", "not-a-time@c@uid=2&ts_id=b2@GET@200@/item/show?X"),
    ]
    root = write_tables(spark, f"{scratch}/t", views=[(dt.date.fromisoformat(d), "f", ln) for d, ln in lines])
    got = [tuple(r) for r in sc.stream_hourly_item_views(spark, root).collect()]
    assert got == [(dt.datetime(2024, 4, 1, 10, 0), "X", 2)]
    assert os.path.isdir(root)


def test_refresh_over_daily_batches_equals_batch_lists(spark, sf001, scratch):
    from coview.plans.also_viewed import also_viewed_lists

    days = sorted(r[0] for r in spark.read.parquet(f"{sf001}/view_log.parquet").select("log_day").distinct().collect())
    root = _split_by_day(spark, sf001, f"{scratch}/tables", days[:6])
    got = sc.stream_also_viewed_refresh(spark, root, files_per_batch=2)
    lines = spark.read.parquet(f"{root}/view_log.parquet")
    want = also_viewed_lists(parse_click_lines(lines).select("session_id", "item_id"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_stream_transactions_and_category_sales(spark, sf001):
    from coview.operators.parsing import feed_header, parse_order_record_lines, parse_transaction_lines
    from coview.streaming import feeds

    lines = spark.read.parquet(f"{sf001}/trans_lines.parquet")
    want = parse_transaction_lines(lines, feed_header(lines))
    got = feeds.stream_transactions_ingest(spark, sf001)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0

    rec_lines = spark.read.parquet(f"{sf001}/order_lines.parquet")
    rec = parse_order_record_lines(rec_lines, feed_header(rec_lines))
    joined = want.join(rec.select("order_id", "category"), "order_id")
    expect = {r.category: r["count"] for r in joined.groupBy("category").count().collect()}
    sales = {r.category: r.sale_lines for r in feeds.stream_category_sales(spark, sf001).collect()}
    assert sales == expect


def test_hourly_views_over_daily_batches_keep_late_lines(spark, sf001, scratch):
    from coview.operators.parsing import classify_click_lines, event_time

    days = sorted(r[0] for r in spark.read.parquet(f"{sf001}/view_log.parquet").select("log_day").distinct().collect())
    root = _split_by_day(spark, sf001, f"{scratch}/tables", days)
    got = sc.stream_hourly_item_views(spark, root, files_per_batch=1)
    lines = spark.read.parquet(f"{sf001}/view_log.parquet").withColumn("t", event_time("line"))
    kept = classify_click_lines(lines.where(F.col("t").isNotNull())).where(F.col("reject_reason").isNull())
    want = kept.groupBy(F.date_trunc("hour", "t").alias("hour_start"), "item_id").agg(F.count(F.lit(1)).alias("views"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def _days_of(spark, src, table, column):
    return sorted(r[0] for r in spark.read.parquet(f"{src}/{table}.parquet").select(column).distinct().collect())


def _copy_days(spark, src, root, table, column, days):
    """Add one file per day of a table to a folder table."""
    rows = spark.read.parquet(f"{src}/{table}.parquet")
    for day in days:
        rows.where(F.col(column) == F.lit(day)).coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")


def _same_after_restart(spark, src, scratch, job, inputs):
    """Run a job on the first half of the days, add the rest, run it again, and compare with one run."""
    root, out = f"{scratch}/tables", f"{scratch}/out"
    halves = [(table, column, _days_of(spark, src, table, column)) for table, column in inputs]
    for half in (0, 1):
        for table, column, days in halves:
            part = days[: len(days) // 2] if half == 0 else days[len(days) // 2 :]
            _copy_days(spark, src, root, table, column, part)
        got = job(spark, root, out_path=out)
        rows = got.count()
    again = job(spark, root, out_path=out)
    want = job(spark, src)
    assert rows == want.count() > 0
    assert got.exceptAll(want).count() == 0 and again.exceptAll(want).count() == 0 and again.count() == rows


CLICKS, SALES, RECORDS = ("view_log", "log_day"), ("trans_lines", "file_day"), ("order_lines", "file_day")


def test_click_jobs_go_on_after_a_restart(spark, sf001, scratch):
    _same_after_restart(spark, sf001, f"{scratch}/a", sc.stream_item_view_counts, [CLICKS])
    _same_after_restart(spark, sf001, f"{scratch}/b", sc.stream_hourly_item_views, [CLICKS])
    lines = lambda *args, **kwargs: sc.stream_dedup_click_lines(*args, **kwargs).select("log_day", "line")
    _same_after_restart(spark, sf001, f"{scratch}/c", lines, [CLICKS])


def test_feed_jobs_go_on_after_a_restart(spark, sf001, scratch):
    from coview.streaming import feeds

    _same_after_restart(spark, sf001, f"{scratch}/a", feeds.stream_transactions_ingest, [SALES])
    _same_after_restart(spark, sf001, f"{scratch}/b", feeds.stream_category_sales, [SALES, RECORDS])


def test_record_that_arrives_after_its_sale_counts(spark, scratch):
    from coview.streaming import feeds

    # Made-up feed lines: the order record is filed two days after the sale.
    sale, record = dt.date(2024, 4, 1), dt.date(2024, 4, 3)
    head = "trans_id,g_no,seller_id,buyer_id,price,ctrl_no,g_num,trans_time,pay_type"
    first = [(sale, "s/0", 0, head), (sale, "s/0", 1, "PT1,77,s,b,5,900,3,2024-04-01 10:00:00,card")]
    records = [(sale, "r/0", 0, "rec_no,buyer_id,ctrl_no,g_class,bid_time,amount,status")]
    root, out = f"{scratch}/t", f"{scratch}/out"
    schema = "file_day date, file_name string, line_no int, line string"
    spark.createDataFrame(first, schema).write.parquet(f"{root}/trans_lines.parquet")
    spark.createDataFrame(records, schema).write.parquet(f"{root}/order_lines.parquet")
    assert feeds.stream_category_sales(spark, root, out_path=out).count() == 0
    late = [(record, "r/1", 1, "R1,b,900,00120001,2024-04-01 09:00:00,5,ok")]
    spark.createDataFrame(late, schema).write.mode("append").parquet(f"{root}/order_lines.parquet")
    assert [tuple(r) for r in feeds.stream_category_sales(spark, root, out_path=out).collect()] == [("0012", 1, 3)]


def test_line_six_days_late_counts_in_its_hour(spark, scratch, monkeypatch):
    from coview.streaming import common

    monkeypatch.setattr(common, "MERGE_EVERY", 2)
    line = "2024-04-01 10:{:02d}:00@c@uid=1&ts_id=a1@GET@200@/item/show?X"
    days = [dt.date(2024, 4, d) for d in (1, 2, 9, 7)]
    root = f"{scratch}/t"
    for k, day in enumerate(days):
        rows = [(day, "f", line.format(k)), (day, "f", f"{day} 12:00:00@c@uid=1&ts_id=a1@GET@200@/item/show?Y")]
        spark.createDataFrame(rows, "log_day date, file_name string, line string").coalesce(1).write.mode("append").parquet(
            f"{root}/view_log.parquet"
        )
    got = {tuple(r) for r in sc.stream_hourly_item_views(spark, root, files_per_batch=1).collect()}
    assert (dt.datetime(2024, 4, 1, 10), "X", 4) in got and len(got) == 5
