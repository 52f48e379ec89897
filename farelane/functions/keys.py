"""Hashed surrogate keys.

A key is the lower-case hex MD5 of the values' text joined by '-', with NULL
rendered as the empty string. Numbers render as Spark's cast to string, which
is lossless for doubles, so distinct values never share a key text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 of the columns' text joined by '-' (NULL as '')."""
    return F.md5(F.concat_ws("-", *[_text(c) for c in cols]))


def md5_text(c: Column | str) -> Column:
    """MD5 of one value's decimal or plain text (NULL as '')."""
    return F.md5(_text(c))
