"""Hash keys and NULL tests over key columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_key(*parts: str | Column) -> Column:
    """Lower-case hex MD5 of the parts' UTF-8 bytes, concatenated with no separator.

    ``concat`` (not ``concat_ws``) keeps the SQL rule that any NULL part makes
    the key NULL.  Without a separator ``('AB', 'C')`` and ``('A', 'BC')`` hash
    alike; that is deliberate, so keys agree with the ones already published.
    """
    cols = [_col(p) for p in parts]
    joined = cols[0] if len(cols) == 1 else F.concat(*cols)
    return F.md5(joined)


def any_null(*cols: str | Column) -> Column:
    """True when any of the columns is NULL."""
    return reduce(lambda a, b: a | b, [_col(c).isNull() for c in cols])
