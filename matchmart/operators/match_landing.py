"""Landing of CSV result lines into the raw matches table.

A delivered line lands when its division cell is neither NULL nor ``''`` and
its fixture ``(div, date, hometeam, awayteam)`` — raw text, case, spaces and
Unicode form significant — has not landed before.  The first line in arrival
order wins for good: a later line of the same fixture, even with a corrected
score, is ignored.  A line with a NULL key part never conflicts and always
lands, though a replay of its delivery does not land it again.  The landed row keeps the 24 cells exactly as delivered, its season and
the delivery time as ``ingested_at``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions.keys import any_null
from matchmart.operators.landing import LandingTable, first_arrivals, unseen
from matchmart.session import checkpoint_root
from matchmart.schemas import (
    FIXTURE_KEY,
    RAW_CELLS,
    RAW_MATCHES_REQUIRED,
    RAW_MATCHES_SCHEMA,
)

# Arrival order of delivered result lines: drop time, then file, then line.
LINE_ARRIVAL_ORDER = ["delivered_at", "source_file", "line_no"]
DELIVERY = ["source_file", "delivered_at"]
NON_KEY_CELLS = [c for c in RAW_CELLS if c not in FIXTURE_KEY]


def has_division(div: str | Column = "div") -> Column:
    """The row-filter of the landing: a division cell that is neither NULL nor ''."""
    c = F.col(div) if isinstance(div, str) else div
    return c.isNotNull() & (c != "")


def as_raw_rows(lines: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Project delivered lines onto the raw table's columns."""
    stamp = F.col("delivered_at") if ingested_at is None else ingested_at
    return lines.select(
        *RAW_CELLS,
        "source_season",
        stamp.cast("timestamp").alias("ingested_at"),
    )


def landing_lines(
    lines: DataFrame,
    landed: DataFrame | None = None,
    order: Sequence[str | Column] = LINE_ARRIVAL_ORDER,
    stamped: bool = False,
) -> DataFrame:
    """Delivered lines (all columns kept) that land on top of ``landed``.

    A line with a NULL key part conflicts with no fixture, but the same line
    delivered at the same time does not land a second time.  ``stamped`` says
    that the load times in ``landed`` are not delivery times; such a line then
    counts as the same whenever it was delivered.
    """
    fetched = lines.where(has_division())
    new = unseen(first_arrivals(fetched, FIXTURE_KEY, order), landed, FIXTURE_KEY)
    if landed is None:
        return new
    cells = [*RAW_CELLS, "source_season"]
    line = F.struct(*cells) if stamped else F.struct(*cells, F.col("delivered_at").cast("timestamp").alias("ingested_at"))
    known = landed.where(any_null(*FIXTURE_KEY)).select(
        (F.struct(*cells) if stamped else F.struct(*cells, "ingested_at")).alias("_known")
    )
    # Only lines with a NULL key part have a value to compare.
    compared = new.withColumn("_line", F.when(any_null(*FIXTURE_KEY), line))
    return compared.join(known, F.col("_line") == F.col("_known"), "left_anti").drop("_line")


def land_result_lines(lines: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """The raw rows that a landing of ``lines`` on top of ``landed`` appends."""
    return as_raw_rows(landing_lines(lines, landed))


def load_audit(lines: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Per delivery ``(source_file, delivered_at)``: lines fetched and fixtures inserted.

    Both sides are aggregated before they meet, so the join only sees one row
    per delivery on each side.
    """
    fetched = lines.groupBy(*DELIVERY).agg(
        F.count_if(has_division()).cast("bigint").alias("fetched")
    )
    inserted = landing_lines(lines, landed).groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("inserted")
    )
    return (
        fetched.join(inserted, on=DELIVERY, how="left")
        .select(*DELIVERY, "fetched", F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"))
    )


def ignored_corrections(lines: DataFrame) -> DataFrame:
    """Delivered lines the landing ignored although they differ from the landed row.

    Only lines with a full key can be ignored.  The landed side holds one row
    per key, so the equi-join is many-to-one; adaptive execution splits a hot
    key's partition on the probe side.
    """
    full_key = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in FIXTURE_KEY])
    candidates = lines.where(has_division() & full_key)
    winners = landing_lines(lines).where(full_key).select(
        *FIXTURE_KEY,
        *[F.col(c).alias(f"landed_{c}") for c in NON_KEY_CELLS],
        *[F.col(c).alias(f"landed_{c}") for c in LINE_ARRIVAL_ORDER],
    )
    same_line = reduce(
        lambda a, b: a & b, [F.col(c) == F.col(f"landed_{c}") for c in LINE_ARRIVAL_ORDER]
    )
    same_cells = reduce(
        lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"landed_{c}")) for c in NON_KEY_CELLS]
    )
    return (
        candidates.join(winners, on=FIXTURE_KEY, how="inner")
        .where(~same_line & ~same_cells)
        .select(
            *FIXTURE_KEY,
            "source_file",
            "delivered_at",
            "line_no",
            F.col("landed_fthg"),
            F.col("landed_ftag"),
            F.col("landed_ftr"),
            F.col("fthg").alias("new_fthg"),
            F.col("ftag").alias("new_ftag"),
            F.col("ftr").alias("new_ftr"),
        )
    )


def raw_matches_table(path: str) -> LandingTable:
    return LandingTable(
        path=path,
        schema=RAW_MATCHES_SCHEMA,
        key=FIXTURE_KEY,
        required=RAW_MATCHES_REQUIRED,
        name="raw_matches",
    )


def land_into(
    spark: SparkSession,
    lines: DataFrame,
    table: LandingTable,
    order: Sequence[str] = LINE_ARRIVAL_ORDER,
    audit_by: Sequence[str] = DELIVERY,
    audit: bool = False,
    stamp: Column | None = None,
) -> DataFrame | None:
    """Run one landing of delivered ``lines`` into ``table``; returns the load audit.

    ``order`` is the arrival order and identifies a line (for season files:
    drop time, path, file and record number).  The table is created if absent
    and its keys are read once, when the append is planned.

    With ``audit`` the lines and their land/skip decision are first
    checkpointed to the shared checkpoint folder, so the audit reports what
    this run inserted rather than re-evaluating the anti join against the
    grown table.  Without it the landing is a single append job.

    ``stamp`` sets the load time of the landed rows (for example
    ``F.current_timestamp()`` or an injected clock); by default it is each
    line's delivery time.
    """
    checkpoint_root(spark)
    table.ensure(spark)
    landed = table.read(spark)
    if not audit:
        table.append(as_raw_rows(landing_lines(lines, landed, order, stamp is not None), stamp))
        return None
    winners = landing_lines(lines, landed, order, stamp is not None).select(*order, F.lit(True).alias("_lands"))
    decided = (
        lines.join(winners, on=list(order), how="left")
        .withColumn("_lands", F.coalesce("_lands", F.lit(False)))
        .checkpoint(eager=True)
    )
    table.append(as_raw_rows(decided.where("_lands"), stamp))
    return decided.groupBy(*audit_by).agg(
        F.count_if(has_division()).cast("bigint").alias("fetched"),
        F.count_if("_lands").cast("bigint").alias("inserted"),
    )


# Arrival order of parsed season-file records: drop time, path, then the file
# (its id, or its full location when read from a folder) and record number.
SEASON_RECORD_ORDER = ["delivered_at", "path", "file_id", "record_no"]
SEASON_FOLDER_ORDER = ["delivered_at", "path", "file_path", "record_no"]


def land_season_records(
    records: DataFrame, landed: DataFrame | None = None, order: Sequence[str] = SEASON_RECORD_ORDER
) -> DataFrame:
    """The raw rows a landing of parsed season-file records appends on top of ``landed``."""
    return as_raw_rows(landing_lines(records, landed, order))


# Reference SQL (DuckDB dialect) for the landed raw table over ``match_rows``:
# the first line per full key in arrival order, every NULL-key line, and the
# delivery time as load time.  Tests compare ``land_result_lines`` with it.
RAW_MATCHES_SQL = """
select div, date, time, hometeam, awayteam, fthg, ftag, ftr, hthg, htag, htr,
       referee, hs, "as", hst, ast, hf, af, hc, ac, hy, ay, hr, ar,
       source_season, delivered_at as ingested_at
from (
  select *, row_number() over (
      partition by div, date, hometeam, awayteam,
        case when div is null or date is null or hometeam is null or awayteam is null
             then row_id end
      order by delivered_at, source_file, line_no) as arrival
  from match_rows
  where div is not null and div <> ''
) where arrival = 1
"""

# Reference SQL for the per-delivery load audit.
LOAD_AUDIT_SQL = f"""
with landed_lines as (
  select source_file, delivered_at, count(*) as inserted from (
    select *, row_number() over (
        partition by div, date, hometeam, awayteam,
          case when div is null or date is null or hometeam is null or awayteam is null
               then row_id end
        order by delivered_at, source_file, line_no) as arrival
    from match_rows where div is not null and div <> '')
  where arrival = 1 group by all
)
select d.source_file, d.delivered_at,
       cast(count(*) filter (where div is not null and div <> '') as bigint) as fetched,
       cast(coalesce(any_value(l.inserted), 0) as bigint) as inserted
from match_rows d left join landed_lines l using (source_file, delivered_at)
group by d.source_file, d.delivered_at
"""

# Reference SQL for ignored corrections: non-landed full-key lines whose
# non-key cells differ from the landed line of the same fixture.
IGNORED_CORRECTIONS_SQL = """
with lines as (
  select *, row_number() over (
      partition by div, date, hometeam, awayteam
      order by delivered_at, source_file, line_no) as arrival
  from match_rows
  where div is not null and div <> '' and date is not null
    and hometeam is not null and awayteam is not null
), winners as (select * from lines where arrival = 1)
select l.div, l.date, l.hometeam, l.awayteam, l.source_file, l.delivered_at, l.line_no,
       w.fthg as landed_fthg, w.ftag as landed_ftag, w.ftr as landed_ftr,
       l.fthg as new_fthg, l.ftag as new_ftag, l.ftr as new_ftr
from lines l join winners w using (div, date, hometeam, awayteam)
where l.arrival > 1 and not (
  l.time is not distinct from w.time and l.fthg is not distinct from w.fthg
  and l.ftag is not distinct from w.ftag and l.ftr is not distinct from w.ftr
  and l.hthg is not distinct from w.hthg and l.htag is not distinct from w.htag
  and l.htr is not distinct from w.htr and l.referee is not distinct from w.referee
  and l.hs is not distinct from w.hs and l."as" is not distinct from w."as"
  and l.hst is not distinct from w.hst and l.ast is not distinct from w.ast
  and l.hf is not distinct from w.hf and l.af is not distinct from w.af
  and l.hc is not distinct from w.hc and l.ac is not distinct from w.ac
  and l.hy is not distinct from w.hy and l.ay is not distinct from w.ay
  and l.hr is not distinct from w.hr and l.ar is not distinct from w.ar)
"""
