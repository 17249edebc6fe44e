import datetime as dt

import pytest
from pyspark.sql import functions as F

from coview.functions import (
    category_prefix,
    extract_item_id,
    extract_session_id,
    integer_text,
    shard_of,
    split_fields,
    stamp_time,
    string_hash32,
)
from coview.operators.parsing import classify_click_lines, parse_click_lines

# Made-up click-log lines covering the parser's edge cases:
# (line, expected session, expected item or None when the line is dropped).
CLICK_CASES = [
    ("x@x@a=1&ts_id=s1&b=2@x@x@/item/show?A", "s1", "A"),
    ("x@x@a=1@x@x@/item/show?A", "NONE", "A"),
    ("x@x@ts_id=&@x@x@/item/show?A", "NONE", "A"),
    ("x@x@ts_id=&a=1@x@x@/item/show?A", "", "A"),
    ("x@x@posts_id=9&ts_id=s1@x@x@/item/show?A", "9", "A"),
    ("x@x@ts_id=s1@x@x@/item/show?A&ref=top", "s1", "A&ref=top"),
    ("x@x@ts_id=s1@x@x@/item/show?A@@", "s1", "A"),
    ("x@x@TS_ID=s1@x@x@/item/show?A", "NONE", "A"),
    ("x@x@ts_id=s1@x@x@/item/show?", None, None),
    ("x@x@ts_id=s1@x@x@/item/show?show?A", None, None),
    ("x@x@ts_id=s1@x@x@/cart?A", None, None),
    ("x@x@ts_id=s1@x@x@/item/show?A@y", None, None),
    ("", None, None),
]


def test_click_line_cases(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 4, 1), line) for line, _, _ in CLICK_CASES], "log_day date, line string"
    )
    got = {(r.session_id, r.item_id) for r in parse_click_lines(df).collect()}
    expected = {(s, i) for _, s, i in CLICK_CASES if i is not None}
    assert got == expected
    reasons = {r.line: r.reject_reason for r in classify_click_lines(df).collect()}
    assert reasons["x@x@ts_id=s1@x@x@/item/show?A@y"] == "field_count"
    assert reasons["x@x@ts_id=s1@x@x@/item/show?"] == "empty_item"
    assert reasons["x@x@ts_id=s1@x@x@/cart?A"] == "not_item_page"


def test_repeated_lines_repeat_rows(spark):
    line = CLICK_CASES[0][0]
    df = spark.createDataFrame([(dt.date(2024, 4, 1), line)] * 3, "log_day date, line string")
    assert parse_click_lines(df).count() == 3


def test_split_fields_drops_only_trailing_empties(spark):
    df = spark.createDataFrame([("a@b@@",), ("a@@b",), ("@a",)], "s string")
    got = [r[0] for r in df.select(split_fields("s", "@")).collect()]
    assert got == [["a", "b"], ["a", "", "b"], ["", "a"]]


@pytest.mark.parametrize(
    "key,hash_value,shard",
    [("", 0, "10"), ("A", 65, "15"), ("hello", 99162322, "12"),
     ("21701234567890", -603872781, "9"), ("polygenelubricants", -2147483648, "2")],
)
def test_string_hash_and_shard(spark, key, hash_value, shard):
    row = spark.createDataFrame([(key,)], "k string").select(string_hash32("k"), shard_of("k")).first()
    assert row[0] == hash_value
    assert row[1] == shard


def test_hash_counts_utf16_code_units(spark):
    text = "a\U0001F600"
    expected = 0
    for unit in text.encode("utf-16-be").hex(" ", 2).split():
        expected = (expected * 31 + int(unit, 16)) & 0xFFFFFFFF
    expected = expected - (1 << 32) if expected >= 1 << 31 else expected
    got = spark.createDataFrame([(text,)], "k string").select(string_hash32("k")).first()[0]
    assert got == expected


def test_shards_stay_in_range(spark):
    df = spark.range(2000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("k"))
    shards = {r[0] for r in df.select(shard_of("k")).distinct().collect()}
    assert shards <= {str(i) for i in range(1, 20)}


def test_stamp_time_format(spark):
    row = spark.createDataFrame([(dt.datetime(2024, 4, 1, 9, 30),)], "t timestamp").select(stamp_time("t")).first()
    assert row[0] == "Mon Apr 01 09:30:00 UTC 2024"


def test_category_prefix_and_integer_text(spark):
    df = spark.createDataFrame([("00010002", " 7"), (" 000", "n/a"), ("12", "3.0"), ("null", "-4"), ("", "")],
                               "code string, q string")
    rows = df.select(category_prefix("code"), integer_text("q")).collect()
    assert [tuple(r) for r in rows] == [("0001", 7), (" 000", None), (None, None), ("null", -4), (None, None)]


def test_extractors_on_nulls(spark):
    df = spark.createDataFrame([(None,)], "s string")
    row = df.select(extract_session_id("s"), extract_item_id("s")).first()
    assert row[1] is None
