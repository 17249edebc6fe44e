"""Build small Parquet tables shaped like the production inputs, for tests."""

import datetime as dt
import os

TRANS_HEADER = "trans_id,g_no,seller_id,buyer_id,price,ctrl_no,g_num,trans_time,pay_type"
RECORD_HEADER = "rec_no,buyer_id,ctrl_no,g_class,bid_time,amount,status"


def feed_rows(day, name, lines, header):
    """Rows (file_day, file_name, line_no, line) of one chunk with its header."""
    file_name = f"{name}_{day.strftime('%Y%m%d')}.csv/part-00000"
    out = [(day, file_name, 0, header)]
    out += [(day, file_name, i + 1, line) for i, line in enumerate(lines)]
    return out


def write_tables(spark, root, *, trans=None, orders=None, views=None, sessions=None):
    """Write the given row lists as ``<root>/<table>.parquet`` files."""
    os.makedirs(root, exist_ok=True)
    if trans is not None:
        spark.createDataFrame(trans, "file_day date, file_name string, line_no int, line string") \
            .coalesce(1).write.parquet(os.path.join(root, "trans_lines.parquet"))
    if orders is not None:
        spark.createDataFrame(orders, "file_day date, file_name string, line_no int, line string") \
            .coalesce(1).write.parquet(os.path.join(root, "order_lines.parquet"))
    if views is not None:
        spark.createDataFrame(views, "log_day date, file_name string, line string") \
            .coalesce(1).write.parquet(os.path.join(root, "view_log.parquet"))
    if sessions is not None:
        spark.createDataFrame(sessions, "tsid string, gno long, view_time timestamp, device string") \
            .coalesce(1).write.parquet(os.path.join(root, "session_views.parquet"))
    return root


def day(s):
    return dt.date.fromisoformat(s)
