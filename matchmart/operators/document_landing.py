"""Landing of JSON match documents and match event documents.

Match documents land once per match id: the first delivered version wins
(earliest delivery, then the smallest document text), and later versions —
even with a changed score — are never applied.

Event files land once per match: a match lands from its earliest delivery,
and every later delivery of the same match is skipped whole, even a fuller one.  Within the landed delivery each
event id lands once.  An event without an id fails the whole load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions.documents import parse_document, required_field
from matchmart.operators.landing import LandingTable, append_counted, first_arrivals, unseen
from matchmart.schemas import (
    EVENT_DOCS_KEY,
    EVENT_DOCS_SCHEMA,
    MATCH_DOCS_KEY,
    MATCH_DOCS_SCHEMA,
)
from matchmart.session import checkpoint_root

EVENT_DELIVERY = ["match_id", "delivered_at"]


def match_document_rows(documents: DataFrame) -> DataFrame:
    """Delivered match documents parsed to VARIANT, with the id checked present."""
    doc = parse_document("match_json")
    return documents.select(
        "match_id",
        "competition_id",
        "season_id",
        "delivered_at",
        "match_json",
        doc.alias("match_doc"),
    ).withColumn("match_id", required_field("match_doc", "$.match_id", "bigint", "match_id"))


def land_match_documents(documents: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Match documents that a landing on top of ``landed`` inserts, one per new match id."""
    rows = match_document_rows(documents)
    firsts = first_arrivals(rows, MATCH_DOCS_KEY, ["delivered_at", "match_json"])
    return unseen(firsts, landed, MATCH_DOCS_KEY).select(
        "match_id",
        "competition_id",
        "season_id",
        "match_doc",
        F.col("delivered_at").cast("timestamp").alias("ingested_at"),
    )


def first_deliveries(events: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """``(match_id, delivered_at)`` of the delivery each match lands from.

    That is the delivery it already landed from, so the rest of a delivery that
    arrives in parts still lands, and else its earliest one.  Both come from
    aggregates with one row per match.
    """
    earliest = events.groupBy("match_id").agg(F.min("delivered_at").alias("delivered_at"))
    if landed is None:
        return earliest
    loaded = landed.groupBy("match_id").agg(F.min("ingested_at").alias("loaded_at"))
    return earliest.join(loaded, "match_id", "left").select(
        "match_id", F.coalesce("loaded_at", "delivered_at").alias("delivered_at")
    )


def event_rows(events: DataFrame) -> DataFrame:
    """Delivered events parsed to VARIANT with their id; a missing id fails the load."""
    doc = parse_document("event_json")
    return events.select(
        "match_id",
        "delivered_at",
        "event_json",
        doc.alias("event_doc"),
    ).withColumn("event_id", required_field("event_doc", "$.id", "string", "an event id"))


def land_events(events: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Events that a landing on top of ``landed`` inserts.

    The delivered rows are first cut to each new match's earliest delivery
    (a left semi join whose build side has one row per match), and only those
    are parsed, so skipped deliveries cost no JSON parsing.  They are then
    hash-partitioned by match once: that partitioning already serves the
    per-event deduplication (its key starts with the match), and it keeps each
    match's events in one task, so one file and one commit hold a match whole.
    Repeated event ids within the delivery keep the smallest document text.
    """
    chosen = events.join(first_deliveries(events, landed), EVENT_DELIVERY, "left_semi").repartition("match_id")
    once = unseen(first_arrivals(event_rows(chosen), EVENT_DOCS_KEY, ["event_json"]), landed, EVENT_DOCS_KEY)
    return once.select(
        "match_id",
        "event_id",
        "event_doc",
        F.col("delivered_at").cast("timestamp").alias("ingested_at"),
    )


def event_load_audit(events: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Per event-file delivery: events fetched and inserted, and whether it was skipped.

    Skipped deliveries are only counted; their documents are not read.
    """
    fetched = events.groupBy(*EVENT_DELIVERY).agg(F.count(F.lit(1)).alias("fetched"))
    inserted = (
        land_events(events, landed)
        .groupBy("match_id", F.col("ingested_at").alias("delivered_at"))
        .agg(F.count(F.lit(1)).alias("inserted"))
    )
    return fetched.join(inserted, EVENT_DELIVERY, "left").select(
        *EVENT_DELIVERY,
        "fetched",
        F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
        F.col("inserted").isNull().alias("skipped"),
    )


def pending_event_matches(documents: DataFrame, events: DataFrame, at: dt.datetime) -> DataFrame:
    """Requested matches (documents delivered by ``at``) with no events delivered before ``at``."""
    clock = F.to_timestamp(F.lit(at.strftime("%Y-%m-%d %H:%M:%S.%f")))
    requested = (
        documents.where(F.col("delivered_at") <= clock)
        .groupBy("match_id")
        .agg(F.min("delivered_at").alias("requested_at"))
    )
    loaded = events.where(F.col("delivered_at") < clock).select("match_id").distinct()
    return requested.join(loaded, "match_id", "left_anti").select(
        "match_id", F.col("requested_at").cast("timestamp").alias("requested_at")
    )


def match_documents_table(path: str) -> LandingTable:
    return LandingTable(path, MATCH_DOCS_SCHEMA, MATCH_DOCS_KEY, MATCH_DOCS_SCHEMA.fieldNames(), "match_documents")


def events_table(path: str) -> LandingTable:
    return LandingTable(path, EVENT_DOCS_SCHEMA, EVENT_DOCS_KEY, EVENT_DOCS_SCHEMA.fieldNames(), "events")


def land_match_documents_into(spark: SparkSession, documents: DataFrame, table: LandingTable) -> int:
    """Append unseen match documents to ``table``; returns the number inserted.

    The table's match ids are read once, when the append is planned, and the
    count is observed on the append job, so the landing is a single job.
    """
    checkpoint_root(spark)
    table.ensure(spark)
    return append_counted(table, land_match_documents(documents, table.read(spark)))


def land_events_into(spark: SparkSession, events: DataFrame, table: LandingTable) -> int:
    """Append the events of matches not loaded yet; returns the number inserted.

    The loaded match ids are read once, before anything is written.  The
    landed rows come partitioned by match, so each match's events are written
    by one task and a match is never half landed by this job's commit.
    """
    checkpoint_root(spark)
    table.ensure(spark)
    return append_counted(table, land_events(events, table.read(spark)))


# Reference SQL (DuckDB dialect) for the landed documents and events over the
# delivered tables; the document text is compared as a JSON value.
LANDED_MATCH_DOCUMENTS_SQL = """
select match_id, competition_id, season_id, match_json as match_doc, delivered_at as ingested_at
from (select *, row_number() over (partition by match_id order by delivered_at, match_json) as arrival
      from match_documents)
where arrival = 1
"""

LANDED_EVENTS_SQL = """
select match_id, event_id, event_json as event_doc, delivered_at as ingested_at
from (
  select e.*, json_extract_string(e.event_json, '$.id') as event_id,
         row_number() over (partition by e.match_id, json_extract_string(e.event_json, '$.id')
                            order by e.event_json) as arrival
  from event_documents e
  join (select match_id, min(delivered_at) as first_at from event_documents group by match_id) f
    on e.match_id = f.match_id and e.delivered_at = f.first_at)
where arrival = 1
"""

EVENT_LOAD_AUDIT_SQL = """
select d.match_id, d.delivered_at, count(*) as fetched,
       case when d.delivered_at = any_value(f.first_at)
            then count(distinct json_extract_string(d.event_json, '$.id')) else 0 end as inserted,
       d.delivered_at > any_value(f.first_at) as skipped
from event_documents d
join (select match_id, min(delivered_at) as first_at from event_documents group by match_id) f
  using (match_id)
group by d.match_id, d.delivered_at
"""

PENDING_EVENT_MATCHES_SQL = """
select match_id, min(delivered_at) as requested_at
from match_documents
where delivered_at <= TIMESTAMPTZ '{at}+00'
  and match_id not in (select match_id from event_documents where delivered_at < TIMESTAMPTZ '{at}+00')
group by match_id
"""
