"""Every delivered version of a fixture, with the time span in which it held.

The landing keeps a fixture's first line for good.  The history keeps them all:
the first line of each delivery is the fixture's state from then on, and equal
successive states form one version.  A return to older values is a new version.

The history is a table.  ``extend`` adds deliveries to it by treating its versions
as states of their own, so older lines need not be read again, and repeating a
delivery changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.operators.landing import first_arrivals
from matchmart.operators.match_landing import NON_KEY_CELLS, has_division
from matchmart.schemas import FIXTURE_KEY

REPORTED = ["fthg", "ftag", "ftr"]


def states(lines: DataFrame) -> DataFrame:
    """A fixture's cells from each delivery on; lines without division or full key have none."""
    full_key = reduce(lambda a, b: a & b, [F.col(name).isNotNull() for name in FIXTURE_KEY])
    first = first_arrivals(
        lines.where(has_division() & full_key), [*FIXTURE_KEY, "delivered_at"], ["source_file", "line_no", "row_id"]
    )
    return first.select(*FIXTURE_KEY, F.col("delivered_at").alias("valid_from"), *NON_KEY_CELLS)


def versions(changes: DataFrame) -> DataFrame:
    """Numbered versions with their time spans, from states in any order."""
    in_time = Window.partitionBy(*FIXTURE_KEY).orderBy("valid_from")
    cells = F.struct(*NON_KEY_CELLS)
    began = changes.withColumn("_same", F.lag(cells).over(in_time).eqNullSafe(cells)).where("not _same").drop("_same")
    until = F.lead("valid_from").over(in_time)
    return began.select(
        *FIXTURE_KEY,
        F.row_number().over(in_time).alias("version"),
        "valid_from",
        until.alias("valid_to"),
        until.isNull().alias("is_current"),
        *NON_KEY_CELLS,
    )


def extend(spark: SparkSession, lines: DataFrame, warehouse, name: str = "fixture_history") -> DataFrame:
    """Add delivered ``lines`` to the history table and return it.

    Lines may repeat earlier deliveries in full.  New ones must be later than all
    that the table has seen, since it no longer knows states that changed nothing.
    A new version of the table is written only if a fixture has a new version.
    """
    if warehouse.latest_version(spark, name) is None:
        return warehouse.publish(versions(states(lines)), name)
    old = warehouse.table(spark, name)
    known = old.select(*FIXTURE_KEY, "valid_from", *NON_KEY_CELLS)
    # A known version and a repeated delivery give the same state at the same time.
    both = states(lines).unionByName(known).dropDuplicates([*FIXTURE_KEY, "valid_from"])
    new = versions(both)
    if new.join(old, [*FIXTURE_KEY, "valid_from"], "left_anti").isEmpty():
        return old
    return warehouse.publish(new, name)


# Reference SQL (DuckDB dialect) over ``match_rows``.
_CELLS = ", ".join(f'"{name}"' for name in NON_KEY_CELLS)
FIXTURE_HISTORY_SQL = f"""
with states as (
  select *, row({_CELLS}) as cells from match_rows
  where div <> '' and date is not null and hometeam is not null and awayteam is not null
  qualify row_number() over (partition by div, date, hometeam, awayteam, delivered_at
                             order by source_file, line_no, row_id) = 1
), changes as (
  select *, lag(cells) over fixture as before, row_number() over fixture as nth from states
  window fixture as (partition by div, date, hometeam, awayteam order by delivered_at)
)
select div, date, hometeam, awayteam, row_number() over fixture as version, delivered_at as valid_from,
       lead(delivered_at) over fixture as valid_to, lead(delivered_at) over fixture is null as is_current, fthg, ftag, ftr
from changes where nth = 1 or before is distinct from cells
window fixture as (partition by div, date, hometeam, awayteam order by delivered_at)
"""
