"""Job entry points: one ``(spark, tables_dir) -> DataFrame`` function per job.

``tables_dir`` is the folder holding the feed tables as
``{name}.parquet``.  Jobs that land data write under a fresh folder inside the
shared checkpoint root (see ``matchmart.session``) and return the table they
wrote; the others return a lazy DataFrame.

Jobs with a parameter (a clock or a date) take it as a keyword whose default
is one of the constants below.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.operators import document_landing, fixture_history as history, match_landing, quality
from matchmart.plans import events, json_feed, models, players, quarantine, ratings, refresh, results, schedule
from matchmart.session import scratch_dir
from matchmart.sources import season_files
from matchmart.sources.tables import read_table

# Default clock for freshness and the gated refresh (just after the last
# delivery of the result feed), default date for as-of form, and default clock
# for pending event files (early in the JSON feed, while files are missing).
DEFAULT_NOW = dt.datetime(2026, 2, 1, 0, 0, 0)
DEFAULT_AS_OF = dt.date(2025, 12, 31)
DEFAULT_PENDING_AT = dt.datetime(2015, 12, 1, 0, 0, 0)


# ---------------------------------------------------------------- landing


def raw_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw matches table a landing of all delivered result lines yields."""
    return match_landing.land_result_lines(read_table(spark, tables_dir, "match_rows"))


def land_match_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every delivered result line into a new raw matches table; return it."""
    table = match_landing.raw_matches_table(scratch_dir(spark, "raw_matches"))
    match_landing.land_into(spark, read_table(spark, tables_dir, "match_rows"), table)
    return table.read(spark)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines fetched and fixtures inserted per delivered CSV file."""
    return match_landing.load_audit(read_table(spark, tables_dir, "match_rows"))


def ignored_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines that differ from the landed row of their fixture."""
    return match_landing.ignored_corrections(read_table(spark, tables_dir, "match_rows"))


# ---------------------------------------------------------------- models


def stg_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.stg_matches(raw_matches(spark, tables_dir))


def dim_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.dim_teams(stg_matches(spark, tables_dir))


def fct_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = stg_matches(spark, tables_dir)
    return models.fct_matches(stg, models.dim_teams(stg))


def team_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.team_matches(fct_matches(spark, tables_dir))


def team_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.team_form(team_matches(spark, tables_dir))


def home_away_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.home_away_splits(team_matches(spark, tables_dir))


def mart_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.mart_preview(home_away_splits(spark, tables_dir))


# ---------------------------------------------------------------- quality


def model_graph(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All five models over the landed raw table, as lazy DataFrames."""
    stg = stg_matches(spark, tables_dir)
    teams = models.dim_teams(stg)
    fact = models.fct_matches(stg, teams)
    sides = models.team_matches(fact)
    return {
        "stg_matches": stg,
        "dim_teams": teams,
        "fct_matches": fact,
        "team_form": models.team_form(sides),
        "home_away_splits": models.home_away_splits(sides),
    }


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_counts(model_graph(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_values(model_graph(spark, tables_dir))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unaccepted_values(stg_matches(spark, tables_dir), "result", ("H", "D", "A"))


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    built = model_graph(spark, tables_dir)
    return quality.orphans(
        built["fct_matches"], ["home_team_id", "away_team_id"], built["dim_teams"], "team_id", "match_id"
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of all declared tests, written whatever they found; ``check`` on the command line also fails."""
    warehouse = refresh.Warehouse(scratch_dir(spark, "quality"))
    return warehouse.publish(quality.quality_report(model_graph(spark, tables_dir)), "quality_report")


def source_freshness(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return quality.freshness(raw_matches(spark, tables_dir), now)


def freshness_by_division(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return quality.freshness_by(raw_matches(spark, tables_dir), now, "div")


def quarantined_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish marts of the valid results; return the faults of the rows set aside."""
    warehouse = refresh.Warehouse(scratch_dir(spark, "quarantined"))
    return quarantine.refresh_valid(spark, land_match_results(spark, tables_dir), warehouse)


def fixture_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered version of each fixture with the time span in which it held."""
    warehouse = refresh.Warehouse(scratch_dir(spark, "history"))
    kept = history.extend(spark, read_table(spark, tables_dir, "match_rows"), warehouse)
    return kept.drop(*[name for name in match_landing.NON_KEY_CELLS if name not in history.REPORTED])


def scheduled_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of all recurring runs that the delivered result lines call for."""
    warehouse = refresh.Warehouse(scratch_dir(spark, "scheduled"))
    return schedule.catch_up(spark, read_table(spark, tables_dir, "match_rows"), warehouse)


# ---------------------------------------------------------------- result analyses


def _sides_with_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.team_matches(fct_matches(spark, tables_dir), keep=["division", "source_season"])


def league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.league_table(_sides_with_season(spark, tables_dir))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.head_to_head(team_matches(spark, tables_dir))


def referee_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.referee_summary(stg_matches(spark, tables_dir))


def team_discipline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.team_discipline(stg_matches(spark, tables_dir))


def shooting_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.shooting_efficiency(fct_matches(spark, tables_dir))


def halftime_fulltime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.halftime_fulltime(stg_matches(spark, tables_dir))


def division_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.division_season_summary(fct_matches(spark, tables_dir))


def team_season_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.team_season_splits(_sides_with_season(spark, tables_dir))


def unbeaten_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.unbeaten_runs(team_matches(spark, tables_dir))


def team_form_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Form as of a date.  A form frame only looks back, and undated matches
    sort last, so the form of matches up to ``as_of`` is computed from those
    matches alone: the later ones never enter the window."""
    sides = team_matches(spark, tables_dir)
    dated = sides.where(F.col("match_date") <= F.lit(as_of))
    return results.team_form_as_of(models.team_form(dated), as_of)


def cumulative_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.cumulative_points(_sides_with_season(spark, tables_dir))


def team_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = stg_matches(spark, tables_dir)
    return results.team_name_variants(models.dim_teams(stg), stg)


def suspicious_match_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.suspicious_match_dates(raw_matches(spark, tables_dir))


def result_goal_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.result_goal_mismatches(stg_matches(spark, tables_dir))


# ---------------------------------------------------------------- JSON feed


def landed_match_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match documents a landing of every delivery keeps (document as VARIANT)."""
    return document_landing.land_match_documents(read_table(spark, tables_dir, "match_documents"))


def landed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events a landing of every delivered event file keeps (document as VARIANT)."""
    return document_landing.land_events(read_table(spark, tables_dir, "event_documents"))


def land_match_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every delivered match document into a new table; return it with text documents."""
    table = document_landing.match_documents_table(scratch_dir(spark, "match_documents"))
    document_landing.land_match_documents_into(spark, read_table(spark, tables_dir, "match_documents"), table)
    return events.documents_as_text(table.read(spark), "match_doc")


def land_event_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every delivered event file into a new table; return it with text documents."""
    table = document_landing.events_table(scratch_dir(spark, "events"))
    document_landing.land_events_into(spark, read_table(spark, tables_dir, "event_documents"), table)
    return events.documents_as_text(table.read(spark), "event_doc")


def event_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_landing.event_load_audit(read_table(spark, tables_dir, "event_documents"))


def pending_event_matches(
    spark: SparkSession, tables_dir: str, at: dt.datetime = DEFAULT_PENDING_AT
) -> DataFrame:
    return document_landing.pending_event_matches(
        read_table(spark, tables_dir, "match_documents"),
        read_table(spark, tables_dir, "event_documents"),
        at,
    )


def match_document_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.match_document_fields(landed_match_documents(spark, tables_dir))


def event_document_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.event_document_fields(landed_events(spark, tables_dir))


def match_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.match_event_counts(landed_events(spark, tables_dir))


def possession_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.possession_share(landed_events(spark, tables_dir))


def shot_freeze_frame_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.shot_freeze_frame_players(landed_events(spark, tables_dir))


def starting_lineups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.starting_lineups(landed_events(spark, tables_dir))


def event_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.event_delivery_lag(landed_match_documents(spark, tables_dir), landed_events(spark, tables_dir))


def xg_differential(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.xg_differential(
        landed_match_documents(spark, tables_dir), landed_events(spark, tables_dir)
    ).drop("match_date")


def team_rolling_xg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.team_rolling_xg(landed_match_documents(spark, tables_dir), landed_events(spark, tables_dir))


def player_shot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.player_shot_summary(landed_events(spark, tables_dir))


def pass_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.pass_completion(landed_events(spark, tables_dir))


def score_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.score_reconciliation(landed_match_documents(spark, tables_dir), landed_events(spark, tables_dir))


def incomplete_event_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.incomplete_event_files(landed_events(spark, tables_dir))


def competition_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.competition_coverage(
        read_table(spark, tables_dir, "competition_seasons"),
        landed_match_documents(spark, tables_dir),
        landed_events(spark, tables_dir),
    )


def goals_by_minute_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.goals_by_minute_band(landed_events(spark, tables_dir))


def document_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.document_teams(landed_match_documents(spark, tables_dir))


# ---------------------------------------------------------------- season files


def scan_season_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw season CSV files parsed by their own headers into the 24 kept cells."""
    files = read_table(spark, tables_dir, "season_files").select("file_id", "path", "content")
    return season_files.parse_season_files(files)


# ---------------------------------------------------------------- publishing and the full run


def build_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the result lines, publish all five models and report their row counts."""
    warehouse = refresh.Warehouse(scratch_dir(spark, "warehouse"))
    table = warehouse.raw_matches()
    match_landing.land_into(spark, read_table(spark, tables_dir, "match_rows"), table)
    built = refresh.build_marts(spark, table.read(spark), warehouse)
    return refresh.model_counts(built)


def gated_refresh(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The full run's stage report (the run's failure is reported, not raised, here)."""
    warehouse = refresh.Warehouse(scratch_dir(spark, "warehouse"))
    return refresh.gated_refresh(
        spark, read_table(spark, tables_dir, "match_rows"), warehouse, now, raise_on_error=False
    )


# An analyst's preview of the splits mart over the published tables.
PREVIEW_SQL = "select * from home_away_splits order by team asc nulls last, venue asc nulls last limit 10"


def adhoc_mart_sql(spark: SparkSession, tables_dir: str, sql: str = PREVIEW_SQL) -> DataFrame:
    """Publish the models, then run an analyst's SQL over them."""
    warehouse = refresh.Warehouse(scratch_dir(spark, "warehouse"))
    table = warehouse.raw_matches()
    match_landing.land_into(spark, read_table(spark, tables_dir, "match_rows"), table)
    refresh.build_marts(spark, table.read(spark), warehouse)
    return refresh.run_sql(spark, warehouse, sql)


def referee_home_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.referee_home_bias(stg_matches(spark, tables_dir))


def late_fixture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.late_fixture_report(raw_matches(spark, tables_dir))


def json_feed_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each yearly run of the JSON landing loaded and left pending."""
    delivered = [read_table(spark, tables_dir, name) for name in ("match_documents", "event_documents")]
    return json_feed.catch_up(spark, *delivered, refresh.Warehouse(scratch_dir(spark, "json-feed")))


def player_per_90(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_per_90(landed_events(spark, tables_dir))


def player_threat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_threat(landed_events(spark, tables_dir))


def team_xg_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.team_xg_points(landed_match_documents(spark, tables_dir), landed_events(spark, tables_dir))


def schedule_adjusted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.schedule_adjusted_ratings(fct_matches(spark, tables_dir))
