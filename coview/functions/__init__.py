"""Column-level building blocks: text parsing, key hashing, time stamps."""

from coview.functions.keys import shard_of, stamp_time, string_hash32
from coview.functions.text import (
    ITEM_PAGE_MARKER,
    MISSING_ID,
    all_digits,
    category_prefix,
    extract_item_id,
    extract_session_id,
    integer_text,
    join_list,
    split_fields,
    text_between,
)

__all__ = [
    "ITEM_PAGE_MARKER",
    "MISSING_ID",
    "all_digits",
    "category_prefix",
    "extract_item_id",
    "extract_session_id",
    "integer_text",
    "join_list",
    "shard_of",
    "split_fields",
    "stamp_time",
    "string_hash32",
    "text_between",
]
