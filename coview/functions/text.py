"""Column expressions for splitting and picking apart raw log and feed lines.

Everything here is a plain ``Column`` built from ``pyspark.sql.functions`` so
that it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker that identifies an item page in the path field of a click-log line.
ITEM_PAGE_MARKER = "/item/show?"
# Text that precedes the item id inside an item-page path.
ITEM_ID_MARKER = "show?"
# Key of the session id inside the tracking-parameter field.
SESSION_KEY = "ts_id="
# Session id given to a view whose line carries no usable session id.
MISSING_ID = "NONE"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str) -> Column:
    """Split ``line`` on the single character ``sep``, ignoring quotes.

    Trailing empty fields are dropped first, which is how the upstream log
    writers' own split behaves: ``"a@b@@"`` has two fields, ``"a@@b"`` three.
    """
    return F.split(F.rtrim(_col(line), F.lit(sep)), re.escape(sep), -1)


def text_between(value: Column | str, marker: str) -> Column:
    """Text after the first ``marker`` up to the next ``marker`` or the end.

    Empty when ``marker`` does not occur. The match is a plain,
    case-sensitive substring match (no regular expression).
    """
    return F.split_part(_col(value), F.lit(marker), F.lit(2))


def extract_session_id(tracking: Column | str) -> Column:
    """Session id from the ``k=v&k=v`` tracking field of a click-log line.

    The value after the first ``ts_id=`` is cut at the first ``&``. When the
    key is absent, or its value is empty or only ``&`` characters, the view
    has no session and gets :data:`MISSING_ID`. ``ts_id=&a=1`` yields the
    empty string, which is kept as a session of its own.
    """
    seg = text_between(tracking, SESSION_KEY)
    return F.when(seg.rlike(r"^&*\z"), F.lit(MISSING_ID)).otherwise(F.substring_index(seg, "&", 1))


def extract_item_id(path: Column | str) -> Column:
    """Item id of an item-page path; NULL when it is missing or empty.

    Further URL parameters stay in the id (``show?A&ref=top`` gives
    ``A&ref=top``); a doubled marker (``show?show?A``) gives no id.
    """
    seg = text_between(path, ITEM_ID_MARKER)
    return F.nullif(seg, F.lit(""))


def category_prefix(class_code: Column | str, width: int = 4) -> Column:
    """First ``width`` characters of a class code, NULL if it is shorter."""
    c = _col(class_code)
    return F.when(F.length(c) >= width, F.substring(c, 1, width))


def join_list(items: Column | str, sep: str = ",") -> Column:
    """Join an array of strings into one delimited string."""
    return F.array_join(_col(items), sep)


def integer_text(value: Column | str) -> Column:
    """Parse text that is an optional ``-`` and decimal digits once trimmed.

    Returns a decimal of up to 38 digits; anything else (empty, ``n/a``, ``3.0``) is NULL.
    """
    t = F.trim(_col(value))
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("decimal(38,0)"))


def all_digits(value: Column | str) -> Column:
    """True when the trimmed text is one or more decimal digits."""
    return F.trim(_col(value)).rlike(r"^[0-9]+\z")
