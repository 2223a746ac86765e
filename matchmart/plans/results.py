"""Analyses over the result models: tables, records, discipline, shooting, runs.

All of them start from the staged matches, the fact or its two-sided
restatement and use grouped aggregates (partial then final, so a hot group is
combined on the map side before it is shuffled) or windows over small
aggregated groups.
"""

from __future__ import annotations

import datetime as dt
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchmart.functions.keys import md5_key
from matchmart.functions.parsing import day_first_date
from matchmart.operators import sequences
from matchmart.plans.models import form_chunks, form_order, venue_record


def _side_totals(sides: DataFrame, by: list[str]) -> DataFrame:
    return sides.groupBy(*by).agg(
        F.count(F.lit(1)).alias("played"),
        F.sum("win").cast("bigint").alias("wins"),
        F.sum("draw").cast("bigint").alias("draws"),
        F.sum("loss").cast("bigint").alias("losses"),
        F.coalesce(F.sum("goals_for"), F.lit(0)).cast("bigint").alias("goals_for"),
        F.coalesce(F.sum("goals_against"), F.lit(0)).cast("bigint").alias("goals_against"),
        F.sum("points").cast("bigint").alias("points"),
    )


def league_table(sides: DataFrame) -> DataFrame:
    """Standings per division and season; ``sides`` must carry division and season.

    The rank window runs over one row per team after the aggregate, so each
    window partition is one league season.
    """
    totals = _side_totals(
        sides.where(F.col("team").isNotNull()), ["division", "source_season", "team"]
    ).withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
    standing = Window.partitionBy("division", "source_season").orderBy(
        F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc()
    )
    return totals.select(
        "division", "source_season", "team", "played", "wins", "draws", "losses",
        "goals_for", "goals_against", "goal_diff", "points",
        F.rank().over(standing).cast("int").alias("position"),
    )


def head_to_head(sides: DataFrame) -> DataFrame:
    """Record of every ordered pair of teams that met, all seasons pooled."""
    met = sides.where(F.col("team").isNotNull() & F.col("opponent").isNotNull())
    return _side_totals(met, ["team", "opponent"]).select(
        "team", "opponent", "played", "wins", "draws", "losses", "points", "goals_for", "goals_against"
    )


def referee_summary(stg: DataFrame) -> DataFrame:
    """Matches, result split and cards per referee."""
    zero = F.lit(0)
    return (
        stg.where(F.col("referee").isNotNull())
        .groupBy("referee")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("result") == "H").cast("bigint").alias("home_wins"),
            F.count_if(F.col("result") == "D").cast("bigint").alias("draws"),
            F.count_if(F.col("result") == "A").cast("bigint").alias("away_wins"),
            F.sum(F.coalesce("home_yellow_cards", zero) + F.coalesce("away_yellow_cards", zero))
            .cast("bigint").alias("yellow_cards"),
            F.sum(F.coalesce("home_red_cards", zero) + F.coalesce("away_red_cards", zero))
            .cast("bigint").alias("red_cards"),
        )
    )


def _per_side(df: DataFrame, keep: list[str], fields: dict[str, tuple[str, str]]) -> DataFrame:
    """Two rows per input row, one per side, with ``name: (home_col, away_col)`` fields."""

    def side(i: int) -> F.Column:
        return F.struct(*[F.col(cols[i]).alias(name) for name, cols in fields.items()])

    return df.select(*keep, F.inline(F.array(side(0), side(1))))


def team_discipline(stg: DataFrame) -> DataFrame:
    """Yellow and red cards per team and season (NULL counts as 0)."""
    sides = _per_side(
        stg,
        ["source_season"],
        {
            "team": ("home_team", "away_team"),
            "yellow": ("home_yellow_cards", "away_yellow_cards"),
            "red": ("home_red_cards", "away_red_cards"),
        },
    )
    return (
        sides.where(F.col("team").isNotNull())
        .groupBy("team", "source_season")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.coalesce(F.sum("yellow"), F.lit(0)).cast("bigint").alias("yellow_cards"),
            F.coalesce(F.sum("red"), F.lit(0)).cast("bigint").alias("red_cards"),
        )
    )


def shooting_efficiency(fact: DataFrame) -> DataFrame:
    """Shots, shots on target, goals, accuracy and conversion per team and season."""
    sides = _per_side(
        fact,
        ["source_season"],
        {
            "team": ("home_team", "away_team"),
            "shots": ("home_shots", "away_shots"),
            "on_target": ("home_shots_on_target", "away_shots_on_target"),
            "goals": ("home_goals", "away_goals"),
        },
    )
    counted = sides.where(
        F.col("team").isNotNull()
        & F.col("shots").isNotNull()
        & F.col("on_target").isNotNull()
        & F.col("goals").isNotNull()
    )
    totals = counted.groupBy("team", "source_season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("shots").cast("bigint").alias("shots"),
        F.sum("on_target").cast("bigint").alias("shots_on_target"),
        F.sum("goals").cast("bigint").alias("goals"),
    )
    shots = F.col("shots").cast("double")
    return totals.select(
        "team", "source_season", "matches", "shots", "shots_on_target", "goals",
        F.when(F.col("shots") != 0, F.col("shots_on_target") / shots).alias("shot_accuracy"),
        F.when(F.col("shots") != 0, F.col("goals") / shots).alias("conversion"),
    )


def halftime_fulltime(stg: DataFrame) -> DataFrame:
    """Number of staged matches per (half-time result, full-time result)."""
    return stg.groupBy("result_ht", "result").agg(F.count(F.lit(1)).alias("matches"))


def division_season_summary(fact: DataFrame) -> DataFrame:
    """Matches, goals per match and result shares per division and season."""
    scored = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    totals = fact.groupBy("division", "source_season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(scored).cast("bigint").alias("scored_matches"),
        F.coalesce(F.sum(F.when(scored, F.col("home_goals") + F.col("away_goals"))), F.lit(0))
        .cast("bigint").alias("goals"),
        F.count_if(F.col("result") == "H").alias("_h"),
        F.count_if(F.col("result") == "D").alias("_d"),
        F.count_if(F.col("result") == "A").alias("_a"),
    )
    n = F.col("matches").cast("double")
    return totals.select(
        "division", "source_season", "matches", "scored_matches", "goals",
        F.when(F.col("scored_matches") > 0, F.col("goals") / F.col("scored_matches").cast("double"))
        .alias("goals_per_match"),
        (F.col("_h") / n).alias("home_win_share"),
        (F.col("_d") / n).alias("draw_share"),
        (F.col("_a") / n).alias("away_win_share"),
    )


def team_season_splits(sides: DataFrame) -> DataFrame:
    """Home and away record per team and season, by the pooled mart's rules."""
    return venue_record(sides, ["team", "venue", "source_season"])


def unbeaten_runs(sides: DataFrame) -> DataFrame:
    """Longest unbeaten and longest winning run per team, in form order.

    Gaps and islands: the running count of rows that break a run is constant
    along a run, so each run is one group of a grouped count.  Both kinds of
    run are counted in one pass.
    """
    ordered = sides.where(F.col("team").isNotNull()).select(
        "team", "match_date", "match_id", "opponent", "goals_for", "goals_against", "points"
    )
    unbeaten = F.coalesce(F.col("points") > 0, F.lit(False))
    winning = F.coalesce(F.col("points") == 3, F.lit(False))
    breaks = {"losses_so_far": (~unbeaten).cast("int"), "non_wins_so_far": (~winning).cast("int")}
    marked = sequences.running_totals(ordered, ["team"], form_order(), form_chunks(), breaks)
    kinds = F.array(
        F.struct(F.lit("unbeaten").alias("kind"), F.col("losses_so_far").alias("run"), unbeaten.alias("inside")),
        F.struct(F.lit("winning").alias("kind"), F.col("non_wins_so_far").alias("run"), winning.alias("inside")),
    )
    runs = marked.select("team", F.inline(kinds)).groupBy("team", "kind", "run").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if("inside").alias("length")
    )
    is_unbeaten = F.col("kind") == "unbeaten"
    return runs.groupBy("team").agg(
        F.sum(F.when(is_unbeaten, F.col("matches"))).alias("matches"),
        F.max(F.when(is_unbeaten, F.col("length"))).alias("longest_unbeaten"),
        F.max(F.when(~is_unbeaten, F.col("length"))).alias("longest_winning"),
    )


def team_form_as_of(form: DataFrame, as_of: dt.date) -> DataFrame:
    """Each team's last form row dated on or before ``as_of``.

    ``row_number() = 1`` over a descending order plans as a ``WindowGroupLimit``
    that keeps one row per team before and after the shuffle.
    """
    dated = form.where(
        F.col("team").isNotNull()
        & F.col("match_date").isNotNull()
        & (F.col("match_date") <= F.lit(as_of))
    )
    latest = Window.partitionBy("team").orderBy(
        *[c.desc_nulls_first() for c in _desc_form_order()]
    )
    return (
        dated.withColumn("_latest", F.row_number().over(latest))
        .where("_latest = 1")
        .select("team", "match_id", "match_date", "points_last_5", "goal_diff_last_5")
    )


def _desc_form_order() -> list[F.Column]:
    return [F.col(c) for c in ("match_date", "match_id", "opponent", "goals_for", "goals_against", "points")]


def cumulative_points(sides: DataFrame) -> DataFrame:
    """Running points per team within each division season, match by match."""
    group = ["division", "source_season", "team"]
    kept = sides.where(F.col("team").isNotNull()).select(
        *group, "match_id", "match_date", "opponent", "goals_for", "goals_against", "points"
    )
    counted = sequences.running_totals(
        kept, group, form_order(), form_chunks(), {"cumulative_points": "points"}, position="matches_so_far"
    )
    return counted.select(
        *group, "match_id", "match_date", "points", "matches_so_far",
        F.col("cumulative_points").cast("bigint").alias("cumulative_points"),
    )


def _normal_name_udf():
    """NFC composition, surrounding white space removed, full case folding.

    Spark has no Unicode normalization function, so this small vectorised
    helper runs on the distinct names only.  It is built inside a function so
    that it ships to the executors by value.
    """

    def normalise(names: pd.Series) -> pd.Series:
        import unicodedata as _ud

        return names.map(lambda s: None if s is None else _ud.normalize("NFC", s).strip().casefold())

    return F.pandas_udf(normalise, T.StringType())


def normal_team_name(name: F.Column) -> F.Column:
    """The normal form of a team name (see ``team_name_variants``)."""
    return _normal_name_udf()(name)


def team_name_variants(teams: DataFrame, stg: DataFrame) -> DataFrame:
    """Names that collapse to one normal form with another name.

    The dimension holds each name once, so the Python helper runs once per
    distinct name; match counts come from one exploded scan of staging.
    """
    named = teams.where(F.col("team_name").isNotNull()).select(
        "team_name", normal_team_name("team_name").alias("normal_name")
    )
    shared = Window.partitionBy("normal_name")
    variants = named.withColumn("_names", F.count(F.lit(1)).over(shared)).where("_names >= 2")
    appearances = (
        stg.select(F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team_name"))
        .where(F.col("team_name").isNotNull())
        .groupBy("team_name")
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    return variants.join(appearances, "team_name", "left").select(
        "normal_name", "team_name", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")
    )


def suspicious_match_dates(raw: DataFrame) -> DataFrame:
    """Staged rows whose date is missing or outside the two years of their season.

    A season code ``'YYZZ'`` covers the calendar years 20YY and 20ZZ; a
    two-digit year read as year 15 is the typical catch.  The key and date are
    staged with the same expressions as ``stg_matches`` so the raw date text
    can ride along.
    """
    staged = raw.select(
        md5_key("div", "date", "hometeam", "awayteam").alias("match_id"),
        F.col("div").alias("division"),
        "source_season",
        F.col("date").alias("raw_date"),
        day_first_date("date").alias("match_date"),
    )
    first_year = F.lit(2000) + F.expr("try_cast(substr(source_season, 1, 2) as int)")
    second_year = F.lit(2000) + F.expr("try_cast(substr(source_season, 3, 2) as int)")
    year = F.year("match_date")
    in_season = F.coalesce((year == first_year) | (year == second_year), F.lit(False))
    return staged.where(F.col("match_date").isNull() | ~in_season)


def result_goal_mismatches(stg: DataFrame) -> DataFrame:
    """Staged rows whose result letter disagrees with the full-time goals."""
    implied = (
        F.when(F.col("home_goals") > F.col("away_goals"), F.lit("H"))
        .when(F.col("home_goals") == F.col("away_goals"), F.lit("D"))
        .otherwise(F.lit("A"))
    )
    scored = stg.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    return scored.select(
        "match_id", "division", "match_date", "home_goals", "away_goals", "result",
        implied.alias("implied_result"),
    ).where(~F.col("result").eqNullSafe(F.col("implied_result")))


# Reference SQL (DuckDB dialect) for the analyses, over the model views of
# ``matchmart.plans.models.model_sql``.
LEAGUE_TABLE_SQL = """
with totals as (
  select division, source_season, team, count(*) as played,
         cast(sum(win) as bigint) as wins, cast(sum(draw) as bigint) as draws,
         cast(sum(loss) as bigint) as losses,
         cast(coalesce(sum(goals_for), 0) as bigint) as goals_for,
         cast(coalesce(sum(goals_against), 0) as bigint) as goals_against,
         cast(sum(points) as bigint) as points
  from team_matches where team is not null group by all
)
select division, source_season, team, played, wins, draws, losses, goals_for, goals_against,
       goals_for - goals_against as goal_diff, points,
       cast(1 + (select count(*) from totals o
                 where o.division = t.division and o.source_season = t.source_season
                   and (o.points > t.points
                        or (o.points = t.points and o.goals_for - o.goals_against > t.goals_for - t.goals_against)
                        or (o.points = t.points and o.goals_for - o.goals_against = t.goals_for - t.goals_against
                            and o.goals_for > t.goals_for))) as int) as position
from totals t
"""

HEAD_TO_HEAD_SQL = """
select team, opponent, count(*) as played, cast(sum(win) as bigint) as wins,
       cast(sum(draw) as bigint) as draws, cast(sum(loss) as bigint) as losses,
       cast(sum(points) as bigint) as points,
       cast(coalesce(sum(goals_for), 0) as bigint) as goals_for,
       cast(coalesce(sum(goals_against), 0) as bigint) as goals_against
from team_matches where team is not null and opponent is not null group by all
"""

REFEREE_SUMMARY_SQL = """
select referee, count(*) as matches,
       count(*) filter (where result = 'H') as home_wins,
       count(*) filter (where result = 'D') as draws,
       count(*) filter (where result = 'A') as away_wins,
       cast(sum(coalesce(home_yellow_cards, 0) + coalesce(away_yellow_cards, 0)) as bigint) as yellow_cards,
       cast(sum(coalesce(home_red_cards, 0) + coalesce(away_red_cards, 0)) as bigint) as red_cards
from stg_matches where referee is not null group by referee
"""

TEAM_DISCIPLINE_SQL = """
with sides as (
  select home_team as team, source_season, home_yellow_cards as y, home_red_cards as r from stg_matches
  union all
  select away_team, source_season, away_yellow_cards, away_red_cards from stg_matches
)
select team, source_season, count(*) as matches,
       cast(coalesce(sum(y), 0) as bigint) as yellow_cards,
       cast(coalesce(sum(r), 0) as bigint) as red_cards
from sides where team is not null group by all
"""

SHOOTING_EFFICIENCY_SQL = """
with sides as (
  select home_team as team, source_season, home_shots as s, home_shots_on_target as t, home_goals as g
  from fct_matches
  union all
  select away_team, source_season, away_shots, away_shots_on_target, away_goals from fct_matches
), totals as (
  select team, source_season, count(*) as matches, cast(sum(s) as bigint) as shots,
         cast(sum(t) as bigint) as shots_on_target, cast(sum(g) as bigint) as goals
  from sides
  where team is not null and s is not null and t is not null and g is not null
  group by all
)
select *, case when shots <> 0 then shots_on_target / shots end as shot_accuracy,
       case when shots <> 0 then goals / shots end as conversion
from totals
"""

HALFTIME_FULLTIME_SQL = """
select result_ht, result, count(*) as matches from stg_matches group by all
"""

DIVISION_SEASON_SUMMARY_SQL = """
select division, source_season, count(*) as matches,
       count(*) filter (where home_goals is not null and away_goals is not null) as scored_matches,
       cast(coalesce(sum(home_goals + away_goals), 0) as bigint) as goals,
       sum(home_goals + away_goals) / nullif(count(*) filter (where home_goals is not null
                                                              and away_goals is not null), 0)
         as goals_per_match,
       (count(*) filter (where result = 'H')) / count(*) as home_win_share,
       (count(*) filter (where result = 'D')) / count(*) as draw_share,
       (count(*) filter (where result = 'A')) / count(*) as away_win_share
from fct_matches group by all
"""

TEAM_SEASON_SPLITS_SQL = """
select team, venue, source_season, count(*) as matches_played,
       cast(sum(win) as bigint) as wins, cast(sum(draw) as bigint) as draws,
       cast(sum(loss) as bigint) as losses,
       cast(sum(goals_for) as bigint) as goals_for,
       cast(sum(goals_against) as bigint) as goals_against,
       cast(sum(points) as bigint) as points,
       cast(((200 * sum(points) + count(*)) // (2 * count(*))) / 100.0 as decimal(3,2))
         as avg_points_per_match
from team_matches group by team, venue, source_season
"""

UNBEATEN_RUNS_SQL = """
with ordered as (
  select team, points,
         sum(case when points > 0 then 0 else 1 end) over w as breaks_unbeaten,
         sum(case when points = 3 then 0 else 1 end) over w as breaks_winning
  from team_form where team is not null
  window w as (partition by team order by match_date asc nulls last, match_id asc nulls last,
               opponent asc nulls last, goals_for asc nulls last,
               goals_against asc nulls last, points asc nulls last
               rows between unbounded preceding and current row)
), u as (
  select team, max(n) as longest_unbeaten from (
    select team, breaks_unbeaten, count(*) as n from ordered where points > 0 group by all)
  group by team
), wn as (
  select team, max(n) as longest_winning from (
    select team, breaks_winning, count(*) as n from ordered where points = 3 group by all)
  group by team
)
select t.team, count(*) as matches,
       cast(coalesce(any_value(u.longest_unbeaten), 0) as bigint) as longest_unbeaten,
       cast(coalesce(any_value(wn.longest_winning), 0) as bigint) as longest_winning
from ordered t left join u using (team) left join wn using (team)
group by t.team
"""

TEAM_FORM_AS_OF_SQL = """
select team, match_id, match_date, points_last_5, goal_diff_last_5 from (
  select *, row_number() over (partition by team
      order by match_date desc nulls first, match_id desc nulls first, opponent desc nulls first,
               goals_for desc nulls first, goals_against desc nulls first,
               points desc nulls first) as latest
  from team_form
  where team is not null and match_date is not null and match_date <= DATE '{as_of}')
where latest = 1
"""

CUMULATIVE_POINTS_SQL = """
select division, source_season, team, match_id, match_date, points,
       row_number() over w as matches_so_far,
       cast(sum(points) over (w rows between unbounded preceding and current row) as bigint)
         as cumulative_points
from team_matches where team is not null
window w as (partition by division, source_season, team
             order by match_date asc nulls last, match_id asc nulls last,
                      opponent asc nulls last, goals_for asc nulls last,
                      goals_against asc nulls last, points asc nulls last)
"""

SUSPICIOUS_MATCH_DATES_SQL = """
select * from (
  select md5(div || date || hometeam || awayteam) as match_id, div as division, source_season,
         date as raw_date,
         case when nullif(date, '') is not null then make_date(
           cast(split_part(date, '/', 3) as int), cast(split_part(date, '/', 2) as int),
           cast(split_part(date, '/', 1) as int)) end as match_date
  from raw_matches)
where match_date is null
   or coalesce(year(match_date) not in (2000 + try_cast(substr(source_season, 1, 2) as int),
                                        2000 + try_cast(substr(source_season, 3, 2) as int)),
               true)
"""

RESULT_GOAL_MISMATCHES_SQL = """
select match_id, division, match_date, home_goals, away_goals, result,
       case when home_goals > away_goals then 'H' when home_goals = away_goals then 'D'
            else 'A' end as implied_result
from stg_matches
where home_goals is not null and away_goals is not null
  and result is distinct from (case when home_goals > away_goals then 'H'
                                    when home_goals = away_goals then 'D' else 'A' end)
"""


def referee_home_bias(stg: DataFrame) -> DataFrame:
    """Per referee, division and season: home win share and cards per side, next to
    the division season's own shares, to spot officials who lean one way.

    Two partial-then-final aggregates (referee level and division-season
    level) meet in one join on (division, source_season), whose right side has
    one row per division season.
    """
    zero = F.lit(0)

    def tallies(df: DataFrame, by: list[str]) -> DataFrame:
        return df.groupBy(*by).agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("result") == "H").alias("_home_wins"),
            F.sum(F.coalesce("home_yellow_cards", zero)).alias("_home_yellows"),
            F.sum(F.coalesce("away_yellow_cards", zero)).alias("_away_yellows"),
        )

    per_referee = tallies(stg.where(F.col("referee").isNotNull()), ["referee", "division", "source_season"])
    per_league = tallies(stg, ["division", "source_season"]).select(
        "division",
        "source_season",
        (F.col("_home_wins") / F.col("matches").cast("double")).alias("division_home_win_share"),
    )
    n = F.col("matches").cast("double")
    return per_referee.join(per_league, ["division", "source_season"], "left").select(
        "referee",
        "division",
        "source_season",
        "matches",
        (F.col("_home_wins") / n).alias("home_win_share"),
        "division_home_win_share",
        (F.col("_home_yellows") / n).alias("home_yellows_per_match"),
        (F.col("_away_yellows") / n).alias("away_yellows_per_match"),
    )


def late_fixture_report(raw: DataFrame) -> DataFrame:
    """Per load time of the raw table: fixtures landed, and how many of them were
    played before the previous load — late results the feed re-sent or added.

    The window orders one row per load time (a small aggregate), not the rows.
    """
    staged = raw.select("ingested_at", day_first_date("date").alias("match_date"))
    loads = staged.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("fixtures"))
    previous = loads.select(
        "ingested_at",
        F.lag("ingested_at").over(Window.orderBy("ingested_at")).alias("previous_load"),
    )
    late = (
        staged.join(previous, "ingested_at")
        .groupBy("ingested_at")
        .agg(
            F.count_if(
                F.col("previous_load").isNotNull()
                & (F.col("match_date").cast("timestamp") < F.col("previous_load"))
            ).alias("late_fixtures"),
            F.max("previous_load").alias("previous_load"),
        )
    )
    return loads.join(late, "ingested_at").select(
        F.col("ingested_at").alias("loaded_at"),
        "previous_load",
        "fixtures",
        F.col("late_fixtures").cast("bigint").alias("late_fixtures"),
    )


REFEREE_HOME_BIAS_SQL = """
with r as (
  select referee, division, source_season, count(*) as matches,
         count(*) filter (where result = 'H') as hw,
         sum(coalesce(home_yellow_cards, 0)) as hy, sum(coalesce(away_yellow_cards, 0)) as ay
  from stg_matches where referee is not null group by all
), l as (
  select division, source_season,
         (count(*) filter (where result = 'H')) / count(*) as division_home_win_share
  from stg_matches group by all
)
select r.referee, r.division, r.source_season, r.matches, r.hw / r.matches as home_win_share,
       l.division_home_win_share, r.hy / r.matches as home_yellows_per_match,
       r.ay / r.matches as away_yellows_per_match
from r left join l on r.division is not distinct from l.division
                  and r.source_season is not distinct from l.source_season
"""

LATE_FIXTURE_REPORT_SQL = """
with s as (
  select ingested_at,
         case when nullif(date, '') is not null then make_date(
           cast(split_part(date, '/', 3) as int), cast(split_part(date, '/', 2) as int),
           cast(split_part(date, '/', 1) as int)) end as match_date
  from raw_matches
), loads as (
  select ingested_at, count(*) as fixtures, lag(ingested_at) over (order by ingested_at) as previous_load
  from s group by ingested_at
)
select l.ingested_at as loaded_at, l.previous_load, l.fixtures,
       (select count(*) from s where s.ingested_at = l.ingested_at and l.previous_load is not null
          and cast(s.match_date as timestamptz) < l.previous_load) as late_fixtures
from loads l
"""
