"""Yearly runs of the JSON landing into kept tables."""

import datetime as dt
import json

import pytest
from oracle import duck, rows_equal, tables_dir

from matchmart import jobs
from matchmart.plans import json_feed
from matchmart.schemas import DELIVERED_EVENTS_SCHEMA, DELIVERED_MATCH_DOCS_SCHEMA


def _at(year, month=1):
    return dt.datetime(year, month, 5)


def _feed(spark):
    docs = [
        (match, 37, 4, "matches/37/4.json", at, json.dumps({"match_id": match, "home_score": score}))
        for match, at, score in [(1, _at(2020), 0), (1, _at(2020, 6), 5), (1, _at(2021), 9), (2, _at(2021), 1), (3, _at(2022), 2)]
    ]
    events = [
        (match, f"events/{match}.json", at, json.dumps({"id": number, "index": 1}))
        for match, at, number in [
            (1, _at(2020), "cut"), (1, _at(2020, 3), "a"), (1, _at(2020, 3), "a"), (1, _at(2020, 3), "b"), (1, _at(2021), "late"),
            (3, _at(2020), "early"), (4, _at(2021), "no document"),
        ]
    ]
    return spark.createDataFrame(docs, DELIVERED_MATCH_DOCS_SCHEMA), spark.createDataFrame(events, DELIVERED_EVENTS_SCHEMA)


def test_events_move_as_one_row_per_match(spark):
    # One task deals out 10,000 events of two matches.
    events = spark.range(0, 10000, 1, 1).selectExpr("id % 2 as match_id")
    documents = spark.range(5).withColumnRenamed("id", "match_id")
    waiting = json_feed.waiting_matches(documents, events)
    assert sorted(row.match_id for row in waiting.collect()) == [2, 3, 4]
    plan = waiting._jdf.queryExecution().optimizedPlan().toString().splitlines()
    anti = next(i for i, line in enumerate(plan) if "LeftAnti" in line)
    assert any("Aggregate [match_id" in line for line in plan[anti:])


def test_job_equals_sql(spark, sf001):
    found = jobs.json_feed_refresh(spark, sf001).collect()
    ok, why = rows_equal(found, duck(sf001).execute(json_feed.JSON_FEED_REFRESH_SQL).fetchall())
    assert ok, why
    assert all(row.matches == row.already_loaded + row.newly_loaded + row.pending for row in found)
