"""The recurring run: due times, what a run lands, stale data and repeated runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchmart import jobs


def _at(*parts):
    return dt.datetime(*parts)


def _match(day, delivered_at, **cells):
    return dict(div="E0", date=day, hometeam="Ash", awayteam="Birch", fthg="1", ftag="0", ftr="H", delivered_at=delivered_at) | cells


def _clocks(df):
    return [row[0] for row in df.select(F.date_format("run_at", "yyyy-MM-dd HH:mm")).orderBy("run_at").collect()]


def test_all_runs_land_what_one_landing_does(spark, sf001):
    log = jobs.scheduled_refresh(spark, sf001)
    assert log.agg(F.sum("inserted")).first()[0] == jobs.land_match_results(spark, sf001).count()
    assert log.where("(freshness = 'error') <> (failed_checks is null)").count() == 0
