"""Analyses of the landed JSON feed: typed fields, shots, passes, line-ups, coverage.

``docs`` is the landed match-document table (``match_id, competition_id,
season_id, match_doc VARIANT, ingested_at``) and ``events`` the landed event
table (``match_id, event_id, event_doc VARIANT, ingested_at``).  Fields are
read with ``variant_get``; aggregates are partial-then-final, so the club that
appears in a large share of matches is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions.documents import as_text, elements, field, has_field

SHOT, PASS, STARTING_XI, HALF_END = "Shot", "Pass", "Starting XI", "Half End"
GOAL = "Goal"
MINUTES_PER_BAND, LAST_BAND = 15, 6


def _type(doc: str = "event_doc") -> Column:
    return field(doc, "$.type.name", "string")


def match_document_fields(docs: DataFrame) -> DataFrame:
    """Typed match columns: teams, score, date, venue and officials."""
    d = "match_doc"
    return docs.select(
        "match_id",
        F.to_date(field(d, "$.match_date", "string")).alias("match_date"),
        field(d, "$.kick_off", "string").alias("kick_off"),
        field(d, "$.competition.competition_id", "bigint").alias("competition_id"),
        field(d, "$.season.season_id", "bigint").alias("season_id"),
        field(d, "$.home_team.home_team_id", "bigint").alias("home_team_id"),
        field(d, "$.home_team.home_team_name", "string").alias("home_team_name"),
        field(d, "$.away_team.away_team_id", "bigint").alias("away_team_id"),
        field(d, "$.away_team.away_team_name", "string").alias("away_team_name"),
        field(d, "$.home_score", "int").alias("home_score"),
        field(d, "$.away_score", "int").alias("away_score"),
        field(d, "$.stadium.name", "string").alias("stadium_name"),
        field(d, "$.referee.name", "string").alias("referee_name"),
        F.to_timestamp(field(d, "$.last_updated", "string")).alias("last_updated"),
    )


def event_document_fields(events: DataFrame) -> DataFrame:
    """Typed event columns: order, clock, type, team, player and pitch location."""
    e = "event_doc"
    return events.select(
        "match_id",
        "event_id",
        field(e, "$.index", "int").alias("event_index"),
        field(e, "$.period", "int").alias("period"),
        field(e, "$.minute", "int").alias("minute"),
        field(e, "$.second", "int").alias("second"),
        _type(e).alias("type_name"),
        field(e, "$.team.id", "bigint").alias("team_id"),
        field(e, "$.team.name", "string").alias("team_name"),
        field(e, "$.player.id", "bigint").alias("player_id"),
        field(e, "$.location[0]", "double").alias("location_x"),
        field(e, "$.location[1]", "double").alias("location_y"),
        field(e, "$.possession", "int").alias("possession"),
        field(e, "$.play_pattern.name", "string").alias("play_pattern"),
    )


def match_event_counts(events: DataFrame) -> DataFrame:
    """Landed events per match, team and event type."""
    return (
        events.select(
            "match_id",
            field("event_doc", "$.team.id", "bigint").alias("team_id"),
            _type().alias("type_name"),
        )
        .groupBy("match_id", "team_id", "type_name")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def possession_share(events: DataFrame) -> DataFrame:
    """Share of each match's events per possession team.

    The per-match total is a window over the aggregated rows (a few per
    match), not over the events.
    """
    per_team = (
        events.select("match_id", field("event_doc", "$.possession_team.id", "bigint").alias("team_id"))
        .groupBy("match_id", "team_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    total = F.sum("events").over(Window.partitionBy("match_id"))
    return per_team.select("match_id", "team_id", "events", (F.col("events") / total).alias("share"))


def shots(events: DataFrame) -> DataFrame:
    """Shot events with team, player, clock, xg and whether it was a goal."""
    e = "event_doc"
    return events.where(_type(e) == SHOT).select(
        "match_id",
        "event_id",
        field(e, "$.team.id", "bigint").alias("team_id"),
        field(e, "$.player.id", "bigint").alias("player_id"),
        field(e, "$.minute", "int").alias("minute"),
        field(e, "$.shot.xg", "double").alias("xg"),
        (F.coalesce(field(e, "$.shot.outcome.name", "string") == GOAL, F.lit(False))).alias("is_goal"),
        e,
    )


def shot_freeze_frame_players(events: DataFrame) -> DataFrame:
    """One row per player captured in each shot's freeze frame."""
    frames = shots(events).select(
        "match_id", "event_id", F.explode(elements("event_doc", "$.shot.freeze_frame")).alias("p")
    )
    return frames.select(
        "match_id",
        "event_id",
        field("p", "$.player.id", "bigint").alias("player_id"),
        field("p", "$.teammate", "boolean").alias("teammate"),
        field("p", "$.location[0]", "double").alias("location_x"),
        field("p", "$.location[1]", "double").alias("location_y"),
    )


def starting_lineups(events: DataFrame) -> DataFrame:
    """One row per player of each team's starting line-up."""
    e = "event_doc"
    xi = events.where(_type(e) == STARTING_XI).select(
        "match_id",
        field(e, "$.team.id", "bigint").alias("team_id"),
        field(e, "$.tactics.formation", "int").alias("formation"),
        F.explode(elements(e, "$.tactics.lineup")).alias("p"),
    )
    return xi.select(
        "match_id",
        "team_id",
        "formation",
        field("p", "$.player.id", "bigint").alias("player_id"),
        field("p", "$.position.name", "string").alias("position_name"),
        field("p", "$.jersey_number", "int").alias("jersey_number"),
    )


def _events_landed_at(events: DataFrame) -> DataFrame:
    return events.groupBy("match_id").agg(
        F.min("ingested_at").alias("events_landed_at"), F.count(F.lit(1)).alias("events")
    )


def event_delivery_lag(docs: DataFrame, events: DataFrame) -> DataFrame:
    """Whole days from each match's date (00:00 UTC) to the landing of its events."""
    fields = match_document_fields(docs).select("match_id", "match_date")
    landed = _events_landed_at(events)
    lag_us = F.unix_micros("events_landed_at") - F.unix_micros(F.col("match_date").cast("timestamp"))
    return fields.join(landed, "match_id").select(
        "match_id",
        "match_date",
        "events_landed_at",
        F.floor(lag_us / F.lit(86_400_000_000)).cast("int").alias("lag_days"),
    )


def _team_shots(events: DataFrame) -> DataFrame:
    """One row per match with events; ``teams`` has shots, goals and xg of each of its teams.

    All events count towards it, so a match without a shot has a row too and the
    documents are parsed once.
    """
    e = "event_doc"
    shot = _type(e) == SHOT
    scored = shot & (field(e, "$.shot.outcome.name", "string") == GOAL)
    per_team = (
        events.select(
            "match_id",
            field(e, "$.team.id", "bigint").alias("team_id"),
            shot.alias("shot"),
            scored.alias("scored"),
            F.when(shot, field(e, "$.shot.xg", "double")).alias("xg"),
        )
        .groupBy("match_id", "team_id")
        .agg(F.sum("xg").alias("xg"), F.count_if("shot").alias("shots"), F.count_if("scored").alias("goals"))
    )
    return per_team.groupBy("match_id").agg(F.collect_list(F.struct("team_id", "xg", "shots", "goals")).alias("teams"))


def _of_team(team_id: str, value: str) -> Column:
    """``value`` of one team in ``teams``; 0 if no event names it."""
    found = F.get(F.filter("teams", lambda team: team.team_id == F.col(team_id)), F.lit(0))
    return F.coalesce(found[value], F.lit(0))


def _match_sides(docs: DataFrame, *keep: str) -> DataFrame:
    """Two rows per match document: venue, own team id and the opponent's id."""
    home = F.struct(F.lit("home").alias("venue"), F.col("home_team_id").alias("team_id"),
                    F.col("away_team_id").alias("opponent_id"))
    away = F.struct(F.lit("away").alias("venue"), F.col("away_team_id").alias("team_id"),
                    F.col("home_team_id").alias("opponent_id"))
    return docs.select("match_id", "match_date", *keep, F.inline(F.array(home, away)))


def xg_differential(docs: DataFrame, events: DataFrame) -> DataFrame:
    """Per match and side: xg for and against, shots and goals.

    Events are aggregated to one row per match before they meet the documents.
    """
    matches = match_document_fields(docs).join(_team_shots(events), "match_id")
    return _match_sides(matches, "teams").select(
        "match_id",
        "venue",
        "team_id",
        _of_team("team_id", "xg").alias("xg_for"),
        _of_team("opponent_id", "xg").alias("xg_against"),
        (_of_team("team_id", "xg") - _of_team("opponent_id", "xg")).alias("xg_diff"),
        _of_team("team_id", "shots").alias("shots"),
        _of_team("team_id", "goals").alias("goals"),
        "match_date",
    )


def team_rolling_xg(docs: DataFrame, events: DataFrame, matches: int = 5) -> DataFrame:
    """Rolling xg for and against over each team's current and previous matches.

    The window holds one small row per match, thousands of times fewer than
    events, so even a team in a large share of all matches fits one task.
    """
    xg = xg_differential(docs, events).select("team_id", "match_id", "match_date", "xg_for", "xg_against")
    order = [F.col("match_date").asc_nulls_last(), F.col("match_id").asc_nulls_last()]
    last = Window.partitionBy("team_id").orderBy(*order).rowsBetween(-(matches - 1), 0)
    sums = [F.sum(name).over(last).alias(f"{name}_last_{matches}") for name in ("xg_for", "xg_against")]
    return xg.select("*", *sums)


def player_shot_summary(events: DataFrame) -> DataFrame:
    """Shots, goals, total xg and matches per player who took a shot."""
    return (
        shots(events)
        .where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(
            F.count(F.lit(1)).alias("shots"),
            F.count_if("is_goal").cast("bigint").alias("goals"),
            F.sum("xg").alias("xg_total"),
            F.count_distinct("match_id").alias("matches"),
        )
    )


def pass_completion(events: DataFrame) -> DataFrame:
    """Passes, completed passes (no outcome) and completion rate per match and team."""
    e = "event_doc"
    passes = events.where(_type(e) == PASS).select(
        "match_id",
        field(e, "$.team.id", "bigint").alias("team_id"),
        (~has_field(e, "$.pass.outcome")).alias("completed"),
    )
    totals = passes.groupBy("match_id", "team_id").agg(
        F.count(F.lit(1)).alias("passes"), F.count_if("completed").cast("bigint").alias("completed")
    )
    return totals.withColumn("completion_rate", F.col("completed") / F.col("passes").cast("double"))


def score_reconciliation(docs: DataFrame, events: DataFrame) -> DataFrame:
    """Matches whose document score differs from the goals counted in their events."""
    scores = match_document_fields(docs).join(_team_shots(events), "match_id").select(
        "match_id",
        "home_score",
        "away_score",
        _of_team("home_team_id", "goals").alias("home_event_goals"),
        _of_team("away_team_id", "goals").alias("away_event_goals"),
    )
    return scores.where(
        ~F.col("home_score").eqNullSafe(F.col("home_event_goals"))
        | ~F.col("away_score").eqNullSafe(F.col("away_event_goals"))
    )


def incomplete_event_files(events: DataFrame) -> DataFrame:
    """Per landed match: event count, greatest index, and whether the file is complete.

    Complete means the indexes are exactly 1..events (none missing or
    repeated) and a second-half end event is present.
    """
    e = "event_doc"
    idx = field(e, "$.index", "int")
    second_half_end = (_type(e) == HALF_END) & (field(e, "$.period", "int") == 2)
    per_match = events.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.max(idx).alias("max_index"),
        F.min(idx).alias("_min"),
        F.count(idx).alias("_with_index"),
        F.count_distinct(idx).alias("_distinct"),
        F.max(F.coalesce(second_half_end, F.lit(False))).alias("_ended"),
    )
    complete = (
        (F.col("_with_index") == F.col("events"))
        & (F.col("_distinct") == F.col("events"))
        & (F.col("_min") == 1)
        & (F.col("max_index") == F.col("events"))
        & F.col("_ended")
    )
    return per_match.select("match_id", "events", "max_index", F.coalesce(complete, F.lit(False)).alias("complete"))


def competition_coverage(seasons: DataFrame, docs: DataFrame, events: DataFrame) -> DataFrame:
    """Landed documents, matches with events and event count per competition season."""
    offered = seasons.select("competition_id", "season_id", "competition_name", "season_name").distinct()
    per_match = _events_landed_at(events).select("match_id", "events")
    covered = (
        docs.select("match_id", "competition_id", "season_id")
        .join(per_match, "match_id", "left")
        .groupBy("competition_id", "season_id")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count("events").alias("matches_with_events"),
            F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events"),
        )
    )
    return offered.join(covered, ["competition_id", "season_id"], "left").select(
        "competition_id",
        "season_id",
        "competition_name",
        "season_name",
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce("matches_with_events", F.lit(0)).cast("bigint").alias("matches_with_events"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
    )


def goals_by_minute_band(events: DataFrame) -> DataFrame:
    """Shots, goals and xg per fifteen-minute band; 90 minutes and later fall in band 6."""
    band = F.least(F.floor(F.col("minute") / MINUTES_PER_BAND), F.lit(LAST_BAND)).cast("int")
    return (
        shots(events)
        .where(F.col("minute").isNotNull())
        .groupBy(band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("shots"),
            F.count_if("is_goal").cast("bigint").alias("goals"),
            F.sum("xg").alias("xg"),
        )
    )


def document_teams(docs: DataFrame) -> DataFrame:
    """Team ids of the JSON feed with their match count and most used name."""
    d = "match_doc"
    home = F.struct(field(d, "$.home_team.home_team_id", "bigint").alias("team_id"),
                    field(d, "$.home_team.home_team_name", "string").alias("team_name"))
    away = F.struct(field(d, "$.away_team.away_team_id", "bigint").alias("team_id"),
                    field(d, "$.away_team.away_team_name", "string").alias("team_name"))
    appearances = docs.select("match_id", F.inline(F.array(home, away))).where(F.col("team_id").isNotNull())
    per_name = appearances.groupBy("team_id", "team_name").agg(
        F.count_distinct("match_id").alias("docs")
    )
    best = Window.partitionBy("team_id").orderBy(F.col("docs").desc(), F.col("team_name").asc_nulls_last())
    names = (
        per_name.withColumn("_rank", F.row_number().over(best))
        .groupBy("team_id")
        .agg(
            F.max(F.when(F.col("_rank") == 1, F.col("team_name"))).alias("team_name"),
            F.count("team_name").alias("name_count"),
        )
    )
    matches = appearances.groupBy("team_id").agg(F.count_distinct("match_id").alias("matches"))
    return names.join(matches, "team_id").select("team_id", "team_name", "name_count", "matches")


def documents_as_text(landed: DataFrame, doc_column: str) -> DataFrame:
    """The landed table with its VARIANT document rendered as JSON text."""
    return landed.withColumn(doc_column, as_text(doc_column))


# Reference SQL (DuckDB dialect) for the analyses, over the views ``docs``
# (landed match documents, ``match_doc`` as JSON text) and ``events`` (landed
# events, ``event_doc`` as JSON text); ``json_sql`` chains them as CTEs.
MATCH_DOCUMENT_FIELDS_SQL = """
select match_id,
       cast(json_extract_string(match_doc, '$.match_date') as date) as match_date,
       json_extract_string(match_doc, '$.kick_off') as kick_off,
       cast(json_extract(match_doc, '$.competition.competition_id') as bigint) as competition_id,
       cast(json_extract(match_doc, '$.season.season_id') as bigint) as season_id,
       cast(json_extract(match_doc, '$.home_team.home_team_id') as bigint) as home_team_id,
       json_extract_string(match_doc, '$.home_team.home_team_name') as home_team_name,
       cast(json_extract(match_doc, '$.away_team.away_team_id') as bigint) as away_team_id,
       json_extract_string(match_doc, '$.away_team.away_team_name') as away_team_name,
       cast(json_extract(match_doc, '$.home_score') as int) as home_score,
       cast(json_extract(match_doc, '$.away_score') as int) as away_score,
       json_extract_string(match_doc, '$.stadium.name') as stadium_name,
       json_extract_string(match_doc, '$.referee.name') as referee_name,
       cast(json_extract_string(match_doc, '$.last_updated') as timestamp) as last_updated
from docs
"""

EVENT_FIELDS_SQL = """
select match_id, event_id,
       cast(json_extract(event_doc, '$.index') as int) as event_index,
       cast(json_extract(event_doc, '$.period') as int) as period,
       cast(json_extract(event_doc, '$.minute') as int) as minute,
       cast(json_extract(event_doc, '$.second') as int) as second,
       json_extract_string(event_doc, '$.type.name') as type_name,
       cast(json_extract(event_doc, '$.team.id') as bigint) as team_id,
       json_extract_string(event_doc, '$.team.name') as team_name,
       cast(json_extract(event_doc, '$.player.id') as bigint) as player_id,
       cast(json_extract(event_doc, '$.location[0]') as double) as location_x,
       cast(json_extract(event_doc, '$.location[1]') as double) as location_y,
       cast(json_extract(event_doc, '$.possession') as int) as possession,
       json_extract_string(event_doc, '$.play_pattern.name') as play_pattern
from events
"""

SHOTS_SQL = """
select match_id, event_id,
       cast(json_extract(event_doc, '$.team.id') as bigint) as team_id,
       cast(json_extract(event_doc, '$.player.id') as bigint) as player_id,
       cast(json_extract(event_doc, '$.minute') as int) as minute,
       cast(json_extract(event_doc, '$.shot.xg') as double) as xg,
       coalesce(json_extract_string(event_doc, '$.shot.outcome.name') = 'Goal', false) as is_goal
from events where json_extract_string(event_doc, '$.type.name') = 'Shot'
"""

MATCH_EVENT_COUNTS_SQL = """
select match_id, team_id, type_name, count(*) as events from event_fields group by all
"""

POSSESSION_SHARE_SQL = """
select match_id, team_id, events, events / sum(events) over (partition by match_id) as share
from (select match_id, cast(json_extract(event_doc, '$.possession_team.id') as bigint) as team_id,
             count(*) as events
      from events group by all)
"""

SHOT_FREEZE_FRAME_PLAYERS_SQL = """
select match_id, event_id,
       cast(json_extract(p, '$.player.id') as bigint) as player_id,
       cast(json_extract(p, '$.teammate') as boolean) as teammate,
       cast(json_extract(p, '$.location[0]') as double) as location_x,
       cast(json_extract(p, '$.location[1]') as double) as location_y
from (select match_id, event_id, unnest(json_extract(event_doc, '$.shot.freeze_frame[*]')) as p
      from events where json_extract_string(event_doc, '$.type.name') = 'Shot')
"""

STARTING_LINEUPS_SQL = """
select match_id, team_id, formation,
       cast(json_extract(p, '$.player.id') as bigint) as player_id,
       json_extract_string(p, '$.position.name') as position_name,
       cast(json_extract(p, '$.jersey_number') as int) as jersey_number
from (select match_id, cast(json_extract(event_doc, '$.team.id') as bigint) as team_id,
             cast(json_extract(event_doc, '$.tactics.formation') as int) as formation,
             unnest(json_extract(event_doc, '$.tactics.lineup[*]')) as p
      from events where json_extract_string(event_doc, '$.type.name') = 'Starting XI')
"""

EVENT_DELIVERY_LAG_SQL = """
select f.match_id, f.match_date, e.landed_at as events_landed_at,
       cast(floor((epoch_us(e.landed_at) - epoch_us(cast(f.match_date as timestamptz))) / 86400000000) as int)
         as lag_days
from match_fields f
join (select match_id, min(ingested_at) as landed_at from events group by 1) e using (match_id)
"""

XG_DIFFERENTIAL_SQL = """
with sides as (
  select match_id, 'home' as venue, home_team_id as team_id, away_team_id as opponent_id from match_fields
  union all
  select match_id, 'away', away_team_id, home_team_id from match_fields
), team_shots as (
  select match_id, team_id, sum(xg) as xg, count(*) as shots, count(*) filter (where is_goal) as goals
  from shots group by all
)
select s.match_id, s.venue, s.team_id,
       coalesce(o.xg, 0.0) as xg_for, coalesce(a.xg, 0.0) as xg_against,
       coalesce(o.xg, 0.0) - coalesce(a.xg, 0.0) as xg_diff,
       coalesce(o.shots, 0) as shots, coalesce(o.goals, 0) as goals
from sides s
left join team_shots o on o.match_id = s.match_id and o.team_id = s.team_id
left join team_shots a on a.match_id = s.match_id and a.team_id = s.opponent_id
where s.match_id in (select match_id from events)
"""

TEAM_ROLLING_XG_SQL = """
select x.team_id, x.match_id, f.match_date, x.xg_for, x.xg_against,
       sum(x.xg_for) over w as xg_for_last_5, sum(x.xg_against) over w as xg_against_last_5
from xg_differential x join match_fields f using (match_id)
window w as (partition by x.team_id order by f.match_date asc nulls last, x.match_id
             rows between 4 preceding and current row)
"""

PLAYER_SHOT_SUMMARY_SQL = """
select player_id, count(*) as shots, count(*) filter (where is_goal) as goals,
       sum(xg) as xg_total, count(distinct match_id) as matches
from shots where player_id is not null group by all
"""

PASS_COMPLETION_SQL = """
select match_id, team_id, count(*) as passes, count(*) filter (where completed) as completed,
       (count(*) filter (where completed)) / count(*) as completion_rate
from (select match_id, cast(json_extract(event_doc, '$.team.id') as bigint) as team_id,
             json_extract(event_doc, '$.pass.outcome') is null as completed
      from events where json_extract_string(event_doc, '$.type.name') = 'Pass')
group by all
"""

SCORE_RECONCILIATION_SQL = """
with goals as (select match_id, team_id, count(*) filter (where is_goal) as goals from shots group by all),
m as (
  select f.match_id, f.home_score, f.away_score,
         coalesce((select goals from goals g where g.match_id = f.match_id and g.team_id = f.home_team_id), 0)
           as home_event_goals,
         coalesce((select goals from goals g where g.match_id = f.match_id and g.team_id = f.away_team_id), 0)
           as away_event_goals
  from match_fields f where f.match_id in (select match_id from events)
)
select * from m
where home_score is distinct from home_event_goals or away_score is distinct from away_event_goals
"""

INCOMPLETE_EVENT_FILES_SQL = """
select match_id, count(*) as events, max(event_index) as max_index,
       coalesce(count(event_index) = count(*) and count(distinct event_index) = count(*)
                and min(event_index) = 1 and max(event_index) = count(*)
                and bool_or(coalesce(type_name = 'Half End' and period = 2, false)), false) as complete
from event_fields group by match_id
"""

COMPETITION_COVERAGE_SQL = """
with per_match as (select match_id, count(*) as n from events group by 1),
covered as (
  select d.competition_id, d.season_id, count(*) as matches, count(p.n) as matches_with_events,
         coalesce(sum(p.n), 0) as events
  from docs d left join per_match p using (match_id) group by all
)
select c.competition_id, c.season_id, c.competition_name, c.season_name,
       coalesce(v.matches, 0) as matches, coalesce(v.matches_with_events, 0) as matches_with_events,
       cast(coalesce(v.events, 0) as bigint) as events
from (select distinct competition_id, season_id, competition_name, season_name from competition_seasons) c
left join covered v using (competition_id, season_id)
"""

GOALS_BY_MINUTE_BAND_SQL = """
select cast(least(minute // 15, 6) as int) as band, count(*) as shots,
       count(*) filter (where is_goal) as goals, sum(xg) as xg
from shots where minute is not null group by 1
"""

DOCUMENT_TEAMS_SQL = """
with app as (
  select match_id, cast(json_extract(match_doc, '$.home_team.home_team_id') as bigint) as team_id,
         json_extract_string(match_doc, '$.home_team.home_team_name') as team_name from docs
  union all
  select match_id, cast(json_extract(match_doc, '$.away_team.away_team_id') as bigint),
         json_extract_string(match_doc, '$.away_team.away_team_name') from docs
), per_name as (
  select team_id, team_name, count(distinct match_id) as n from app where team_id is not null group by all
)
select team_id,
       (select team_name from per_name p2 where p2.team_id = p.team_id
        order by n desc, team_name asc nulls last limit 1) as team_name,
       count(team_name) as name_count,
       (select count(distinct match_id) from app a where a.team_id = p.team_id) as matches
from per_name p group by team_id
"""


def json_sql(docs_sql: str, events_sql: str, body: str) -> str:
    """``body`` preceded by the landed documents, events and their typed views as CTEs."""
    views = {
        "docs": docs_sql,
        "events": events_sql,
        "match_fields": MATCH_DOCUMENT_FIELDS_SQL,
        "event_fields": EVENT_FIELDS_SQL,
        "shots": SHOTS_SQL,
        "xg_differential": XG_DIFFERENTIAL_SQL,
    }
    ctes = ",\n".join(f"{name} as ({sql})" for name, sql in views.items())
    body = body.strip()
    if body.lower().startswith("with "):
        return f"with {ctes},\n{body[5:]}"
    return f"with {ctes}\n{body}"
