import pytest
from oracle import duck

from matchmart import jobs
from matchmart.plans import results

SQL = {
    "league_table": results.LEAGUE_TABLE_SQL,
    "head_to_head": results.HEAD_TO_HEAD_SQL,
    "referee_summary": results.REFEREE_SUMMARY_SQL,
    "team_discipline": results.TEAM_DISCIPLINE_SQL,
    "shooting_efficiency": results.SHOOTING_EFFICIENCY_SQL,
    "halftime_fulltime": results.HALFTIME_FULLTIME_SQL,
    "division_season_summary": results.DIVISION_SEASON_SUMMARY_SQL,
    "team_season_splits": results.TEAM_SEASON_SPLITS_SQL,
    "unbeaten_runs": results.UNBEATEN_RUNS_SQL,
    "cumulative_points": results.CUMULATIVE_POINTS_SQL,
    "suspicious_match_dates": results.SUSPICIOUS_MATCH_DATES_SQL,
    "result_goal_mismatches": results.RESULT_GOAL_MISMATCHES_SQL,
    "referee_home_bias": results.REFEREE_HOME_BIAS_SQL,
    "late_fixture_report": results.LATE_FIXTURE_REPORT_SQL,
}


def test_head_to_head_is_symmetric(spark, sf001):
    rows = {(r.team, r.opponent): r for r in jobs.head_to_head(spark, sf001).collect()}
    for (a, b), r in rows.items():
        other = rows[(b, a)]
        assert (r.wins, r.played, r.draws) == (other.losses, other.played, other.draws)


def test_team_season_splits_sum_to_pooled(spark, sf001):
    by_season = jobs.team_season_splits(spark, sf001).groupBy("team", "venue").sum("matches_played", "points")
    pooled = jobs.home_away_splits(spark, sf001).select("team", "venue", "matches_played", "points")
    assert sorted(map(tuple, by_season.collect()), key=str) == sorted(map(tuple, pooled.collect()), key=str)
