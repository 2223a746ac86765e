"""Typing of raw text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: str | Column) -> Column:
    """``''`` becomes NULL; everything else is kept as it is."""
    return F.nullif(_col(c), F.lit(""))


def strict_int(c: str | Column) -> Column:
    """Integer from text: ``''`` or NULL give NULL, spaces around the digits are
    allowed, and any other text fails the query (ANSI cast, never ``try_cast``)."""
    return F.trim(empty_to_null(c)).cast("int")


def day_first_date(c: str | Column) -> Column:
    """Date from ``day/month/year`` text, each part taken as written.

    ``'5/8/2022'`` is 2022-08-05 and ``'05/08/22'`` is 0022-08-05: the year is
    not widened.  ``''`` and NULL give NULL; an impossible date such as
    ``'31/02/2023'`` or non-numeric parts fail the query.
    """
    text = empty_to_null(c)
    parts = F.split(text, "/", 3)
    return F.when(text.isNull(), F.lit(None).cast("date")).otherwise(
        F.make_date(
            F.get(parts, 2).cast("int"),
            F.get(parts, 1).cast("int"),
            F.get(parts, 0).cast("int"),
        )
    )
