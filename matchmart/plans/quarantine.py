"""Marts from valid results only, with the bad rows set aside and explained.

Landed rows are text, so every cause is judged on the text, before typing: a cell
that cannot be typed would otherwise stop the whole run.  The models are built
from the other rows in a candidate warehouse, tested there, and published only if
every declared test passes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions.keys import md5_key
from matchmart.plans import models, refresh
from matchmart.schemas import FIXTURE_KEY

RESULTS = ("H", "D", "A")


def no_date(text: Column) -> Column:
    """True unless ``day/month/year`` names a day of the calendar."""
    day, month, year = (F.get(F.split(text, "/", 3), F.lit(i)).try_cast("int") for i in range(3))
    return F.format_string("%04d-%d-%d", year, month, day).try_cast("date").isNull()


def no_count(text: Column) -> Column:
    """True for text that is neither empty nor, without outer spaces, a 32-bit integer."""
    return F.coalesce(text != "", F.lit(False)) & F.trim(text).try_cast("int").isNull()


def judge(raw: DataFrame) -> DataFrame:
    """Landed rows with ``faults``: the staged column each breaks and its landed text.

    A match id that several rows share is a fault of them all.  Only shared ids
    are joined back, and only to rows that have an id.
    """
    keyed = raw.withColumn("_id", md5_key(*FIXTURE_KEY))
    shared = keyed.where("_id is not null").groupBy("_id").count().where("count > 1").select("_id", F.lit(True).alias("_shared"))
    rows = keyed.where("_id is not null").join(shared, "_id", "left")
    rows = rows.unionByName(keyed.where("_id is null").withColumn("_shared", F.lit(True)))
    causes = [("match_id", F.col("_id"), F.col("_shared").isNotNull()), ("match_date", F.col("date"), no_date(F.col("date")))]
    causes += [(name, F.col(cell), F.col(cell).isNull()) for name, cell in (("home_team", "hometeam"), ("away_team", "awayteam"))]
    causes += [("result", F.col("ftr"), ~F.coalesce(F.col("ftr").isin(*RESULTS), F.lit(False)))]
    causes += [(name, F.col(cell), no_count(F.col(cell))) for name, cell in models.COUNT_CELLS.items()]
    faults = [F.when(bad, F.struct(F.lit(name).alias("column_name"), value.alias("value"))) for name, value, bad in causes]
    return rows.select(*raw.columns, F.array_compact(F.array(*faults)).alias("faults"))


def quarantined(judged: DataFrame) -> DataFrame:
    """One row per fault: the key as landed, where it came from, the column and its text."""
    return judged.select(*FIXTURE_KEY, "source_season", "ingested_at", F.inline("faults"))


def refresh_valid(spark: SparkSession, raw: DataFrame, warehouse: refresh.Warehouse) -> DataFrame:
    """Set bad rows aside, publish marts of the others, and return the rows set aside.

    If a declared test fails on the others, the marts stay as they were.
    """
    judged = warehouse.publish(judge(raw), "judged_matches")
    aside = warehouse.publish(quarantined(judged), "quarantined_matches")
    candidate = refresh.Warehouse(warehouse.path(f"candidate-{uuid.uuid4().hex[:12]}"))
    valid = judged.where(F.size("faults") == 0).drop("faults")
    built = refresh.build_marts(spark, valid, candidate)
    refresh.check_models(built, warehouse)
    warehouse.adopt(spark, candidate, refresh.TABLE_MODELS)
    for name in refresh.TABLE_MODELS:
        warehouse.table(spark, name).createOrReplaceTempView(name)
    return aside


# Reference SQL (DuckDB dialect) for the rows set aside, over ``raw_matches``.
_COUNTS_SQL = "\n".join(
    f"""union all select *, '{name}', "{cell}" from landed
  where "{cell}" <> '' and (not regexp_full_match(trim("{cell}"), '[+-]?[0-9]+') or try_cast(trim("{cell}") as integer) is null)"""
    for name, cell in models.COUNT_CELLS.items()
)
QUARANTINED_SQL = f"""
with landed as (select *, md5(div || date || hometeam || awayteam) as id from raw_matches),
faults as (
select *, 'match_id' as column_name, id as value from landed
  where id is null or id in (select id from landed group by id having count(*) > 1)
union all select *, 'match_date', date from landed
  where date is null or not regexp_full_match(date, '[0-9]+/[0-9]+/[0-9]+')
     or try_cast(lpad(split_part(date, '/', 3), 4, '0') || '-' || split_part(date, '/', 2) || '-' || split_part(date, '/', 1) as date) is null
union all select *, 'home_team', hometeam from landed where hometeam is null
union all select *, 'away_team', awayteam from landed where awayteam is null
union all select *, 'result', ftr from landed where ftr is null or ftr not in ('H', 'D', 'A')
{_COUNTS_SQL}
)
select div, date, hometeam, awayteam, source_season, ingested_at, column_name, value from faults
"""
