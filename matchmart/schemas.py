"""Column lists and table schemas shared by the landing jobs and the models."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 result-feed CSV columns that are kept, as the file headers spell them
# (case-sensitive, in file order).  They land under their lower-case names.
CSV_KEPT_HEADERS = [
    "Div", "Date", "Time", "HomeTeam", "AwayTeam",
    "FTHG", "FTAG", "FTR", "HTHG", "HTAG", "HTR",
    "Referee", "HS", "AS", "HST", "AST", "HF", "AF",
    "HC", "AC", "HY", "AY", "HR", "AR",
]

RAW_CELLS = [h.lower() for h in CSV_KEPT_HEADERS]

# Unique key of a landed fixture, as raw text (the season is not part of it).
FIXTURE_KEY = ["div", "date", "hometeam", "awayteam"]

# The landed raw matches table: 24 text cells plus provenance.
RAW_MATCHES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_CELLS]
    + [
        T.StructField("source_season", T.StringType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)
RAW_MATCHES_REQUIRED = ["source_season", "ingested_at"]

# Landed JSON match documents, one per match id; the document stays semi-structured.
MATCH_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType(), False),
        T.StructField("competition_id", T.LongType(), False),
        T.StructField("season_id", T.LongType(), False),
        T.StructField("match_doc", T.VariantType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)
MATCH_DOCS_KEY = ["match_id"]

# Landed JSON events, one per (match id, event id).
EVENT_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType(), False),
        T.StructField("event_id", T.StringType(), False),
        T.StructField("event_doc", T.VariantType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)
EVENT_DOCS_KEY = ["match_id", "event_id"]

# Delivered CSV result lines as the feed hands them over: provenance, season,
# the 24 kept cells.  Streams read drops of such rows with this schema.
DELIVERED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("delivered_at", T.TimestampType(), True),
        T.StructField("source_season", T.StringType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in RAW_CELLS]
)

# Delivered JSON match documents, one row per array element delivered.
DELIVERED_MATCH_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType(), True),
        T.StructField("competition_id", T.LongType(), True),
        T.StructField("season_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("delivered_at", T.TimestampType(), True),
        T.StructField("match_json", T.StringType(), True),
    ]
)

# Delivered JSON events, one row per array element of a match's event file.
DELIVERED_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("delivered_at", T.TimestampType(), True),
        T.StructField("event_json", T.StringType(), True),
    ]
)
