"""Streaming sales-feed jobs: transaction ingest and running category sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.functions import integer_text
from coview.operators.parsing import (
    classify_transaction_lines,
    feed_header,
    parse_order_record_lines,
    parse_transaction_lines,
    quarantine_feed_lines,
)
from coview.plans.hot_items import FEEDS, TRANSACTIONS_SCHEMA, feed_lines
from coview.streaming.common import (
    add_up_batches,
    added_up,
    append_to_files,
    output_paths,
    run_to_end,
    state_on_disk,
    stream_table,
)


def _stream_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified transaction lines as a stream.

    The header is the first line of the feed's earliest file, taken from the
    feed as stored when the stream starts.
    """
    header = feed_header(feed_lines(spark, tables_dir, "transactions"))
    return classify_transaction_lines(stream_table(spark, tables_dir, "trans_lines"), header)


def stream_transactions_ingest(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_path: str | None = None,
    checkpoint: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Parse transaction files as they arrive, exactly once across restarts.

    Short lines go to a quarantine sink of their own, by default beside
    ``out_path``. Started again with the same ``out_path``, the job goes on
    with the files that are new.
    """
    out_path, checkpoint = output_paths(spark, "stream_transactions", out_path, checkpoint)
    quarantine_path = quarantine_path or f"{out_path}.quarantine"
    classified = _stream_transactions(spark, tables_dir)
    rows = classified.where(F.col("reject_reason").isNull()).select(
        "file_day", "item_id", "order_id", "quantity", "trans_time"
    )
    bad = quarantine_feed_lines(classified, "transactions")
    q1 = append_to_files(rows, out_path, checkpoint, partition_by=["file_day"])
    q2 = append_to_files(bad, quarantine_path, f"{checkpoint}.quarantine")
    run_to_end(q1)
    run_to_end(q2)
    return spark.read.schema(TRANSACTIONS_SCHEMA).parquet(out_path).select(
        "file_day", "item_id", "order_id", "quantity", "trans_time"
    )


SALES_SCHEMA = "category string, sale_lines long, quantity long"


def stream_category_sales(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_path: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running sale lines and quantity per category.

    Both feeds are streamed and joined by order id. The sale lines and order
    records seen so far are kept as state on disk, by order, so a batch reads only
    what belongs to its own orders, and a pair counts once, whichever of the two
    arrives first and however late the other is. Every record of an order repeats
    its sale lines; lines without a record are left out.
    """
    out_path, checkpoint = output_paths(spark, "stream_category_sales", out_path, checkpoint)
    headers = {feed: feed_header(feed_lines(spark, tables_dir, feed)) for feed in FEEDS}
    lines = {feed: stream_table(spark, tables_dir, table, files_per_batch=files_per_batch) for feed, table in FEEDS.items()}
    sales = parse_transaction_lines(lines["transactions"], headers["transactions"]).select("order_id", "quantity")
    records = parse_order_record_lines(lines["orders"], headers["orders"]).select("order_id", "category")

    def summarise(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.groupBy("category").agg(
            F.count(F.lit(1)).alias("sale_lines"),
            F.coalesce(F.sum(integer_text("quantity")), F.lit(0)).try_cast("long").alias("quantity"),
        )

    with state_on_disk(spark):
        add_up_batches(sales.join(records, "order_id"), summarise, out_path, checkpoint, ["category"], SALES_SCHEMA)
    return added_up(spark, out_path, ["category"], SALES_SCHEMA)
