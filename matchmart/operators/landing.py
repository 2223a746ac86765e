"""Idempotent landing: first arrival per key, anti-join against the target, append.

Parquet tables have no unique index, so ``INSERT ... ON CONFLICT DO NOTHING``
is rebuilt from Spark operators:

1. ``first_arrivals`` keeps, per key, the first row in arrival order.  It is a
   ``row_number() = 1`` filter, which Catalyst turns into a ``WindowGroupLimit``
   that runs once before the shuffle and once after it, so a hot key holding a
   large share of the rows is cut to one row per map task before it moves.
   Rows with a NULL key part never conflict (SQL equality) and all pass.
2. ``unseen`` removes rows whose key is already in the target with a left anti
   join on plain equality, which also lets NULL-key rows through.
3. ``LandingTable.append`` checks required columns and appends.  The target
   table is the deduplication state, so replaying a batch inserts nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchmart.functions.keys import any_null


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def first_arrivals(batch: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Rows that come first in ``order`` for their ``key``; NULL-key rows all stay.

    ``order`` must make rows unique within a key (for example delivery time,
    file and line), so the choice never depends on task scheduling.
    """
    # A NULL-key row gets its own window partition by adding its arrival
    # position to the partition key; every other row shares the bare key.
    solo = F.when(any_null(*key), F.struct(*[F.col(c) if isinstance(c, str) else c for c in order]))
    w = Window.partitionBy(*key, solo.alias("_solo")).orderBy(*_order_cols(order))
    return (
        batch.withColumn("_arrival", F.row_number().over(w))
        .where(F.col("_arrival") == 1)
        .drop("_arrival")
    )


def unseen(batch: DataFrame, target: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``target`` (NULL keys never match)."""
    if target is None:
        return batch
    return batch.join(target.select(*key), on=list(key), how="left_anti")


def require_not_null(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Fail the write when a required column is NULL, naming table and column."""
    out = df
    for c in columns:
        out = out.withColumn(
            c,
            F.when(
                F.col(c).isNull(),
                F.raise_error(F.lit(f"NULL in required column {table}.{c}")),
            ).otherwise(F.col(c)),
        )
    return out


@dataclass
class LandingTable:
    """An append-only Parquet table at ``path`` with a fixed schema.

    The schema is always given on read, so nothing is inferred (a season code
    such as ``'2324'`` stays text).
    """

    path: str
    schema: T.StructType
    key: Sequence[str]
    required: Sequence[str] = field(default_factory=list)
    name: str = "table"

    def ensure(self, spark: SparkSession) -> None:
        """Create the table, empty, if nothing exists at its path yet."""
        empty = spark.createDataFrame([], self.schema)
        empty.write.mode("ignore").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)

    def append(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append ``rows`` (already filtered to unseen keys) after the NULL guard.

        ``partition_by`` repartitions before the write so that, for example, a
        match's events go to one file and a match is committed whole.
        """
        out = require_not_null(rows.select(*self.schema.fieldNames()), self.required, self.name)
        if partition_by:
            out = out.repartition(*partition_by)
        out.write.mode("append").parquet(self.path)


def append_counted(table: LandingTable, rows: DataFrame, partition_by: Sequence[str] = ()) -> int:
    """Append ``rows`` and return how many were written, observed during the write itself."""
    landed = Observation("landed")
    table.append(rows.observe(landed, F.count(F.lit(1)).alias("rows")), partition_by=partition_by)
    return int(landed.get["rows"])
