import pytest
from pyspark.sql import functions as F

from coview.plans import hot_items as H
from tests.tables import RECORD_HEADER, TRANS_HEADER, day, feed_rows, write_tables

# Made-up sales: (item, order, quantity text) and order records (order, class code).
SALES = [("A", "c1", "9"), ("B", "c2", "10"), ("A", "c3", "2"), ("C", "c4", "5"),
         ("D", "c5", "7"), ("E", "c6", "3"), ("F", "c7", "1")]
RECORDS = [("c1", "00010002"), ("c2", "00010003"), ("c3", "00010002"), ("c4", "00250001"),
           ("c6", "00020001"), ("c6", "00020001"), ("c7", "null")]


def _trans_line(i, item, order, qty):
    return f"PT{i:04d},{item},S1,B1,1.00,{order},{qty},2024-04-10 10:00:00,card"


def _record_line(i, order, code):
    return f"R{i:04d},B1,{order},{code},2024-04-05 09:00:00,10,paid"


@pytest.fixture(scope="module")
def sales_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("sales"))
    tx_lines = [_trans_line(i, *s) for i, s in enumerate(SALES)]
    # Odd rows: a header copy mid-file, a header spelled with spaces, a short line.
    tx_lines += [TRANS_HEADER, TRANS_HEADER.replace(",", ", "), "PT9,X,S1"]
    rec_lines = [_record_line(i, *r) for i, r in enumerate(RECORDS)] + ["R99,B1,c9,12", "R98,B1"]
    trans = feed_rows(day("2024-04-10"), "PP_SOLD_TRANS", tx_lines, TRANS_HEADER)
    # An older day outside the transaction window must not be read.
    trans += feed_rows(day("2024-03-01"), "PP_SOLD_TRANS", [_trans_line(50, "Z", "c1", "99")], TRANS_HEADER)
    orders = feed_rows(day("2024-04-05"), "SOLD_RECORD", rec_lines, RECORD_HEADER)
    return write_tables(spark, root, trans=trans, orders=orders)


def _lists(df):
    return {r.category: list(r.items) for r in df.collect()}


def test_rank_by_text(spark, sales_dir):
    assert _lists(H.hot_items(spark, sales_dir)) == {"0001": ["A", "A", "B"], "0002": ["E", "E"]}


def test_rank_by_number(spark, sales_dir):
    assert _lists(H.hot_items_by_number(spark, sales_dir)) == {"0001": ["B", "A", "A"], "0002": ["E", "E"]}


def test_rank_by_total(spark, sales_dir):
    assert _lists(H.hot_items_by_total(spark, sales_dir)) == {"0001": ["A", "B"], "0002": ["E"]}


def test_exact_k_and_ranked_rows(spark, sales_dir):
    assert _lists(H.hot_items_exact_k(spark, sales_dir, k=2)) == {"0001": ["A", "A"], "0002": ["E", "E"]}
    rows = H.hot_item_ranked_rows(spark, sales_dir).where(F.col("category") == "0002").collect()
    assert sorted((r.item_id, r.order_id, r.quantity, r.rank) for r in rows) == [
        ("E", "c6", "3", 1), ("E", "c6", "3", 1)
    ]


def test_ingest_drops_headers_and_short_lines(spark, sales_dir):
    tx = H.transactions(spark, sales_dir, "2024-04-01", "2024-04-30")
    items = sorted(r.item_id for r in tx.collect())
    assert items == sorted([s[0] for s in SALES] + [" g_no"])
    quarantined = H.quarantined_feed_lines(spark, sales_dir).collect()
    assert sorted((q.feed, q.reason) for q in quarantined) == [
        ("orders", "short"), ("orders", "short_class"), ("transactions", "short")
    ]


def test_transactions_with_category_keeps_unmatched(spark, sales_dir):
    rows = H.transactions_with_category(spark, sales_dir).collect()
    by_order = {}
    for r in rows:
        by_order.setdefault(r.order_id, []).append(r.category)
    assert by_order["c5"] == [None]
    assert by_order["c6"] == ["0002", "0002"]
    unmatched = {r.order_id for r in H.unmatched_transactions(spark, sales_dir).collect()}
    assert unmatched == {"c5", " ctrl_no"}


def test_backfill_matches_single_day(spark, sales_dir):
    hist = H.hot_items_backfill(spark, sales_dir, "2024-04-29", "2024-05-01")
    last = {r.category: list(r.items) for r in hist.where(F.col("as_of") == F.lit(day("2024-05-01"))).collect()}
    assert last == _lists(H.hot_items(spark, sales_dir))
    days = {r.as_of for r in hist.select("as_of").distinct().collect()}
    assert days == {day("2024-04-29"), day("2024-04-30"), day("2024-05-01")}


def test_backfill_rerun_replaces_days(spark, sales_dir, scratch):
    out = f"{scratch}/history"
    first = H.hot_items_backfill(spark, sales_dir, "2024-04-30", "2024-05-01", out_path=out).count()
    again = H.hot_items_backfill(spark, sales_dir, "2024-04-30", "2024-05-01", out_path=out).count()
    assert first == again == 4


def test_conflicting_records(spark, sales_dir):
    rows = {r.order_id: (r.records, list(r.categories), r.conflicting)
            for r in H.conflicting_order_records(spark, sales_dir).collect()}
    assert rows == {"c6": (2, ["0002"], False)}


def test_reversed_range_is_rejected(spark, sales_dir):
    with pytest.raises(ValueError):
        H.transactions(spark, sales_dir, "2024-04-30", "2024-04-01")


def test_list_churn_counts_changes(spark, odd):
    from coview.plans import also_viewed, reports

    churn = {r.item_id: r for r in reports.also_viewed_list_churn(spark, odd).collect()}
    old = {r.item_id: list(r.neighbors) for r in also_viewed.also_viewed(spark, odd, "2024-04-01", "2024-04-15").collect()}
    new = {r.item_id: list(r.neighbors) for r in also_viewed.also_viewed(spark, odd, "2024-04-16", "2024-04-30").collect()}
    assert set(churn) == set(old) | set(new)
    for item, row in churn.items():
        a, b = old.get(item, []), new.get(item, [])
        assert (row.before_len, row.after_len) == (len(a), len(b))
        assert row.added == len(set(b) - set(a)) and row.removed == len(set(a) - set(b))


def test_cut_off_keeps_29_lines(spark):
    rows = [("0001", f"i{q}", f"o{q}", str(q)) for q in range(10, 41)]
    df = spark.createDataFrame(rows, "category string, item_id string, order_id string, quantity string")
    lists = _lists(H.hot_lists(H.rank_by_text(df)))
    assert len(lists["0001"]) == 29 and lists["0001"][0] == "i40"


def test_text_rank_ties_keep_every_line(spark):
    rows = [("0001", f"i{j:02d}", f"o{j}", "5") for j in range(40)]
    df = spark.createDataFrame(rows, "category string, item_id string, order_id string, quantity string")
    assert len(_lists(H.hot_lists(H.rank_by_text(df)))["0001"]) == 40


def test_ingest_counts_dropped_lines(spark, sales_dir, scratch):
    from pyspark.sql import Observation

    obs = Observation("dropped")
    H.transactions_ingest(spark, sales_dir, "2024-04-01", "2024-04-30", out_path=f"{scratch}/tx", observation=obs)
    metrics = obs.get
    assert metrics["header"] == 2 and metrics["short"] == 1 and metrics["kept"] == len(SALES) + 1


def test_hot_items_from_daily_files_match_tables(spark, sf001, scratch):
    import os

    base = f"{scratch}/feeds"
    for table, name in (("trans_lines", "PP_SOLD_TRANS"), ("order_lines", "SOLD_RECORD")):
        rows = spark.read.parquet(f"{sf001}/{table}.parquet").collect()
        chunks = {}
        for r in rows:
            chunks.setdefault(r.file_name, []).append((r.line_no, r.line))
        for file_name, lines in chunks.items():
            day_file, chunk = file_name.split("/")
            path = f"{base}/{day_file}/{chunk}"
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w") as fh:
                fh.write("\n".join(line for _, line in sorted(lines)) + "\n")
    from_files = _lists(H.hot_items_from_daily_files(spark, base))
    from_tables = _lists(H.hot_lists_as_of(spark, sf001))
    assert from_files == from_tables and from_files


def test_rank_options_combine_with_exact_k(spark, sales_dir):
    by_number = _lists(H.hot_lists_as_of(spark, sales_dir, k=2, rank_by="number", exact_k=True))
    assert by_number == {"0001": ["B", "A"], "0002": ["E", "E"]}
    by_total = _lists(H.hot_lists_as_of(spark, sales_dir, k=1, rank_by="total", exact_k=True))
    assert by_total == {"0001": ["A"], "0002": ["E"]}
    with pytest.raises(ValueError):
        H.rank_hot_rows(spark.createDataFrame([], "category string, item_id string, quantity string"),
                        rank_by="price")


def test_ingest_reads_once_and_keeps_rejects(spark, odd, scratch):
    from pyspark.sql import Observation

    counts = Observation("lines_read")
    rows = H.transactions_ingest(spark, odd, out_path=f"{scratch}/sales", observation=counts)
    bad = H.rejected_lines(spark, f"{scratch}/sales")
    days = H.window_lines(H.feed_lines(spark, odd, "transactions"), "2024-04-01", "2024-04-30")
    assert counts.get["lines"] == days.count()
    assert rows.count() == counts.get["kept"] > 0
    assert bad.count() == counts.get["short"] > 0
    assert {(r.file_day, r.line) for r in bad.collect()} <= {(r.file_day, r.line) for r in days.collect()}
    records = H.order_records_ingest(spark, odd, out_path=f"{scratch}/records")
    assert records.count() > 0
    assert {r.reject_reason for r in H.rejected_lines(spark, f"{scratch}/records").collect()} <= {"short", "short_class"}
