"""The whole landing of the JSON feed, run after run, into two kept tables.

A run sees the newest version of every file delivered by then.  It lands the
documents of unseen matches, then the events of every match that has a document
but no events yet.  Event files without a document wait; files of loaded matches
are dropped by their match id, before any event is parsed.

Landed rows carry the time of their run.  That tells which run loaded a match, also
after a stop between the two tables, so repeating a run reports the same and lands
nothing.  A match's events are written by one task and committed together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.operators import document_landing
from matchmart.operators.landing import first_arrivals, unseen
from matchmart.plans.refresh import Warehouse
from matchmart.schemas import EVENT_DOCS_KEY, MATCH_DOCS_KEY
from matchmart.session import checkpoint_root


def land_feed(
    spark: SparkSession, documents: DataFrame, events: DataFrame, warehouse: Warehouse, run_at: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """One run over all files delivered before the UTC time ``run_at``; returns both tables."""
    checkpoint_root(spark)
    at = F.to_timestamp(F.lit(run_at.isoformat()))
    docs_table = document_landing.match_documents_table(warehouse.path("match_documents"))
    events_table = document_landing.events_table(warehouse.path("events"))
    docs_table.ensure(spark)
    events_table.ensure(spark)

    seen = documents.where(F.col("delivered_at") < at)
    newest = first_arrivals(seen, MATCH_DOCS_KEY, [F.desc("delivered_at"), F.col("match_json")])
    new = document_landing.land_match_documents(newest, docs_table.read(spark))
    docs_table.append(new.withColumn("ingested_at", at))

    pending = waiting_matches(docs_table.read(spark), events_table.read(spark))
    files = events.where(F.col("delivered_at") < at).join(pending, "match_id", "left_semi")
    last = files.groupBy("match_id").agg(F.max("delivered_at").alias("delivered_at"))
    chosen = files.join(last, ["match_id", "delivered_at"], "left_semi").repartition("match_id")
    once = first_arrivals(document_landing.event_rows(chosen), EVENT_DOCS_KEY, ["event_json"])
    events_table.append(once.withColumn("ingested_at", at))
    return docs_table.read(spark), events_table.read(spark)


def waiting_matches(documents: DataFrame, events: DataFrame) -> DataFrame:
    """``match_id`` of the landed documents without a landed event.

    Events are cut to one row per match before they move.  The repeated ids of all
    events would shrink so well on the way that a task or two had to sort them all.
    """
    return unseen(documents.select("match_id"), events.select("match_id").distinct(), ["match_id"])


def catch_up(spark: SparkSession, documents: DataFrame, events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """One run at the end of every calendar year with a delivery; returns what each one did.

    Per run and competition season: ``matches`` with a document, ``already_loaded``
    before the run, ``newly_loaded`` by it, still ``pending``, and ``events_inserted``.
    """
    delivered = [table.select(F.year("delivered_at").alias("run_year")) for table in (documents, events)]
    years = sorted(row.run_year for row in delivered[0].union(delivered[1]).distinct().collect())
    docs, loaded = (table(warehouse.path(name)) for table, name in (
        (document_landing.match_documents_table, "match_documents"), (document_landing.events_table, "events")
    ))
    for year in years:
        land_feed(spark, documents, events, warehouse, dt.datetime(year + 1, 1, 1))
    docs.ensure(spark)
    loaded.ensure(spark)
    return run_report(docs.read(spark), loaded.read(spark), years)


def run_report(docs: DataFrame, events: DataFrame, years: list[int]) -> DataFrame:
    """What the run of each year did, from the run times that landed rows carry."""
    ran = [F.lit(year) for year in years]
    per_match = events.groupBy("match_id").agg(F.min("ingested_at").alias("loaded_at"), F.count("*").alias("n"))
    year_of = {name: F.year(name) - 1 for name in ("ingested_at", "loaded_at")}
    matches = docs.join(per_match, "match_id", "left").select(
        "competition_id", "season_id", "n", year_of["ingested_at"].alias("landed"), year_of["loaded_at"].alias("loaded")
    )
    runs = matches.withColumn("run_year", F.explode(F.array(*ran) if ran else F.array().cast("array<int>")))
    is_new = F.col("loaded") == F.col("run_year")
    return (
        runs.where("landed <= run_year")
        .groupBy("run_year", "competition_id", "season_id")
        .agg(
            F.count("*").alias("matches"),
            F.count_if(F.col("loaded") < F.col("run_year")).alias("already_loaded"),
            F.count_if(is_new).alias("newly_loaded"),
            F.count_if(F.col("loaded").isNull() | (F.col("loaded") > F.col("run_year"))).alias("pending"),
            F.coalesce(F.sum(F.when(is_new, F.col("n"))), F.lit(0)).cast("long").alias("events_inserted"),
        )
    )


# Reference SQL (DuckDB dialect) over the delivered tables.  A match loads in the
# first year by whose end both its document and its events have been delivered.
JSON_FEED_REFRESH_SQL = """
with years as (select year(delivered_at) as run_year from match_documents
               union select year(delivered_at) from event_documents),
first_docs as (select match_id, min(year(delivered_at)) as landed from match_documents group by 1),
first_events as (select match_id, min(year(delivered_at)) as came from event_documents group by 1),
docs as (
  select m.match_id, f.landed, m.competition_id, m.season_id from match_documents m join first_docs f using (match_id)
  where year(m.delivered_at) = f.landed
  qualify row_number() over (partition by m.match_id order by delivered_at desc, match_json) = 1
),
loads as (select d.*, greatest(landed, came) as loaded from docs d left join first_events e using (match_id)
          where came is not null union all
          select d.*, null from docs d where match_id not in (select match_id from first_events)),
files as (
  select l.match_id, count(distinct json_extract_string(event_json, '$.id')) as n
  from loads l join event_documents e using (match_id)
  where e.delivered_at = (select max(delivered_at) from event_documents o
                          where o.match_id = l.match_id and year(o.delivered_at) <= l.loaded)
  group by 1
)
select run_year, competition_id, season_id, count(*) as matches,
       count(*) filter (where loaded < run_year) as already_loaded,
       count(*) filter (where loaded = run_year) as newly_loaded,
       count(*) filter (where loaded is null or loaded > run_year) as pending,
       coalesce(sum(n) filter (where loaded = run_year), 0) as events_inserted
from years join loads on landed <= run_year left join files using (match_id)
group by all
"""
