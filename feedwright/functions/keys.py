"""Surrogate keys and version ids, all computed JVM-side with ``md5``.

The feed gives no natural key, so every raw row carries ``primary_key``: the MD5 of its key
columns written as text and concatenated with no separator, **last column first**.  A missing
value is written as the text ``None``.  Because there is no separator, different tuples can
collide (``('c', 'ab')`` and ``('bc', 'a')`` both hash ``abc``); existing keys, including the
excluded duplicate base, depend on this exact text, so it is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*columns) -> Column:
    """MD5 hex of the columns as text, in reverse of the given order, NULL written as 'None'."""
    parts = [F.coalesce(_as_col(c).cast("string"), F.lit("None")) for c in reversed(columns)]
    return F.md5(F.concat(*parts))


def timestamp_text(ts) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` plus '.' and the fraction without trailing zeros when nonzero.

    Spark's own timestamp-to-text cast already drops trailing zeros of the fraction.
    """
    return _as_col(ts).cast("string")


def scd_id(key="primary_key", ts="updated_at") -> Column:
    """Version id of a history row: MD5 of the key, a '|' and the version time as text."""
    return F.md5(F.concat(_as_col(key), F.lit("|"), timestamp_text(ts)))


def packed_id(text) -> Column:
    """An id as bytes, 16 of them for a UUID in lower case, so that shuffles send less than half of its text.

    Other texts are followed by 17 zero bytes, so that none is taken for a UUID.
    """
    c = _as_col(text)
    is_uuid = c.rlike("^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\\z")
    return F.when(is_uuid, F.unhex(F.translate(c, "-", ""))).otherwise(F.concat(c.cast("binary"), F.lit(bytes(17))))


def unpacked_id(packed) -> Column:
    """The text that ``packed_id`` was given."""
    c = _as_col(packed)
    text = F.substr(c, F.lit(1), F.length(c) - 17).cast("string")
    return F.when(F.length(c) == 16, uuid_text(F.lower(F.hex(c)))).otherwise(text)


def uuid_text(hex32: Column) -> Column:
    """Lay out 32 hex digits as 8-4-4-4-12, the shape of the feed's own row ids."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )
