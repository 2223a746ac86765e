"""Helpers the corpus operators share: free column names, stored results."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.session import scratch_dir

# ASCII white space ends a word; everything else belongs to one.
WORD = r"[^\x20\x09-\x0D]+"
# Marks that ``may_match`` spreads keys over, one bit each.
MARKS = 1 << 26


def free_name(taken: Iterable[str], name: str) -> str:
    """``name``, or ``name`` with underscores if a column is called that."""
    used = {column.lower() for column in taken}
    while name.lower() in used:
        name += "_"
    return name


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Later steps start from the files instead of repeating ``df``'s plan, also
    after executors are lost.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_words(text: Column) -> Column:
    """Number of words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def same(left: DataFrame, right: DataFrame, names: Iterable[str]) -> Column:
    """Join condition: all ``names`` equal, NULL matching NULL."""
    condition = F.lit(True)
    for name in names:
        condition = condition & left[name].eqNullSafe(right[name])
    return condition


def may_match(rows: DataFrame, wanted: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """``rows`` with the column ``flag``, false only where ``wanted`` has no row of the same ``keys``.

    A join moves both of its sides, also the rows that match nothing.  This tells
    most of those apart where they are, so that long texts stay in place.  The marks
    that travel take 8 MB at most; the more keys are wanted, the more rows are
    flagged for nothing, so a join has to follow.
    """
    number, part, marks = (free_name([*rows.columns, flag], name) for name in ("number", "part", "marks"))
    hashed = (F.pmod(F.xxhash64(*keys), F.lit(MARKS)) + 1).alias(number)
    place = F.bitmap_bit_position(number)
    marked = wanted.select(hashed).groupBy(F.bitmap_bucket_number(number).alias(part)).agg(F.bitmap_construct_agg(place).alias(marks))
    byte = F.conv(F.hex(F.substring(marks, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    told = rows.select("*", hashed).withColumn(part, F.bitmap_bucket_number(number)).join(F.broadcast(marked), part, "left")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return told.withColumn(flag, found).select(*rows.columns, flag)
