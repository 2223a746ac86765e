"""Versions of fixtures over successive deliveries."""

import datetime as dt

import pytest
from oracle import duck, rows_equal, tables_dir

from matchmart import jobs
from matchmart.operators import fixture_history


def _line(day, **cells):
    return dict(div="E0", date="1/8/2025", hometeam="Ash", awayteam="Birch", delivered_at=dt.datetime(2025, 8, day)) | cells


LINES = [
    _line(1, fthg="1"), _line(1, fthg="7", line_no=50), _line(2, fthg="1"), _line(3, fthg="2"), _line(4, fthg="1"),
    _line(5, fthg="1", referee=None), _line(5, hometeam=None), _line(5, div=""), _line(4, hometeam="Cedar"),
]


def _spans(history):
    rows = history.where("hometeam = 'Ash'").orderBy("version").collect()
    return [(row.version, row.valid_from.day, row.valid_to and row.valid_to.day, row.is_current, row.fthg) for row in rows]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_job_equals_sql_and_the_landing(spark, size):
    folder = tables_dir(size)
    found = jobs.fixture_history(spark, folder)
    ok, why = rows_equal(found.collect(), duck(folder).execute(fixture_history.FIXTURE_HISTORY_SQL).fetchall())
    assert ok, why
    landed = jobs.raw_matches(spark, folder).where("date is not null and hometeam is not null and awayteam is not null")
    first = found.where("version = 1").drop("version", "valid_to", "is_current").withColumnRenamed("valid_from", "ingested_at")
    assert first.exceptAll(landed.select(first.columns)).count() == 0 and first.count() == landed.count()
