"""Key hashing, shard routing and time stamps as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shards are (h rem SHARD_MODULUS) + SHARD_OFFSET, where the remainder keeps
# the sign of h: 19 shards named "1" to "19".
SHARD_MODULUS = 10
SHARD_OFFSET = 10

# Text form of a time stamp in exported records, e.g. "Mon Apr 01 09:30:00 UTC 2024".
STAMP_FORMAT = "EEE MMM dd HH:mm:ss zzz yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def string_hash32(key: Column | str) -> Column:
    """32-bit string hash: ``h = 31*h + code unit`` over UTF-16 code units.

    This is the JVM's ``String.hashCode``, evaluated on the executors through
    the built-in ``reflect`` SQL function, so characters beyond U+FFFF count
    as two code units. NULL keys hash to 0.
    """
    return F.call_function("reflect", F.lit("java.util.Objects"), F.lit("hashCode"), _col(key)).cast("int")


def shard_of(key: Column | str) -> Column:
    """Store shard of a key as decimal text, ``"1"`` to ``"19"``."""
    h = string_hash32(key)
    return ((h % SHARD_MODULUS) + SHARD_OFFSET).cast("string")


def stamp_time(ts: Column | str) -> Column:
    """Render a timestamp like ``Mon Apr 01 09:30:00 UTC 2024``.

    The time is the one in UTC, whatever the session's time zone.
    """
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
    return F.date_format(utc, STAMP_FORMAT)
