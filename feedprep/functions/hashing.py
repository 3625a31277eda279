"""Stable bucket hashing of feature values.

``md5_bucket(s, n)`` is the integer value of the first 15 hex digits of the
lower-case MD5 of the UTF-8 text ``s``, modulo ``n``. Fifteen hex digits
(60 bits) always fit a signed 64-bit integer, so the rule is the same in any
SQL engine; crosses join their parts' text with the unit separator chr(31).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CROSS_SEPARATOR = "\x1f"


def value_text(value: Column) -> Column:
    """The text a value is hashed as: integers in plain decimal, text as is."""
    return value.cast("string")


def md5_bucket(text: Column, buckets: int) -> Column:
    """``int(md5(text)[:15], 16) % buckets`` as a bigint in [0, buckets)."""
    prefix = F.substring(F.md5(text), 1, 15)
    return F.pmod(F.conv(prefix, 16, 10).cast("bigint"), F.lit(buckets).cast("bigint"))


def cross_bucket(left: Column, right: Column, buckets: int) -> Column:
    """Bucket of the pair (left, right), hashed as ``text(left) + chr(31) + text(right)``."""
    return md5_bucket(F.concat(value_text(left), F.lit(CROSS_SEPARATOR), value_text(right)), buckets)
