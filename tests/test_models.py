import datetime as dt
from decimal import Decimal

import pytest
from oracle import duck

from matchmart import jobs
from matchmart.functions.parsing import day_first_date, strict_int

# A hand-worked league: a sliding frame, a frame across two seasons and blank goals.
GOLDEN = """
Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR
E0,06/08/2022,Ash,Birch,2,0,H
E0,13/08/2022,Cedar,Ash,1,1,D
E0,20/08/2022,Ash,Cedar,0,3,A
E0,27/08/2022,Birch,Ash,1,2,A
E0,03/09/2022,Birch,Cedar,,,D
E0,12/08/2023,Ash,Birch,1,1,D
E0,19/08/2023,Cedar,Ash,0,4,A
E0,26/08/2023,Ash,Cedar,1,0,H
"""

GOLDEN_FORM = """
Ash,2022-08-06,Birch,2,0,3,2,3,2
Ash,2022-08-13,Cedar,1,1,1,0,4,2
Ash,2022-08-20,Cedar,0,3,0,-3,4,-1
Ash,2022-08-27,Birch,2,1,3,1,7,0
Ash,2023-08-12,Birch,1,1,1,0,8,0
Ash,2023-08-19,Cedar,4,0,3,4,8,2
Ash,2023-08-26,Cedar,1,0,3,1,10,3
Birch,2022-08-06,Ash,0,2,0,-2,0,-2
Birch,2022-08-27,Ash,1,2,0,-1,0,-3
Birch,2022-09-03,Cedar,,,1,,1,-3
Birch,2023-08-12,Ash,1,1,1,0,2,-3
Cedar,2022-08-13,Ash,1,1,1,0,1,0
Cedar,2022-08-20,Ash,3,0,3,3,4,3
Cedar,2022-09-03,Birch,,,1,,5,3
Cedar,2023-08-19,Ash,0,4,0,-4,5,-1
Cedar,2023-08-26,Ash,0,1,0,-1,5,-2
"""

GOLDEN_SPLITS = """
Ash,away,3,2,1,0,7,2,7,2.33
Ash,home,4,2,1,1,4,4,7,1.75
Birch,away,2,0,1,1,1,3,1,0.50
Birch,home,2,0,1,1,1,2,1,0.50
Cedar,away,3,1,1,1,3,1,4,1.33
Cedar,home,2,0,1,1,1,5,1,0.50
"""


def _season(date):
    return "2223" if date.endswith("2022") else "2324"


def _cell(v):
    if v == "":
        return None
    if "-" in v[1:] and v[:4].isdigit():
        return dt.date.fromisoformat(v)
    try:
        return int(v)
    except ValueError:
        try:
            return Decimal(v)
        except Exception:
            return v


def _table(text):
    return sorted(tuple(_cell(c) for c in line.split(",")) for line in text.strip().splitlines())


def test_day_first_dates(spark):
    df = spark.createDataFrame([("5/8/2022",), ("05/08/22",), ("",), (None,)], "d string")
    got = [r[0] for r in df.select(day_first_date("d")).collect()]
    assert got == [dt.date(2022, 8, 5), dt.date(22, 8, 5), None, None]


def test_impossible_date_fails(spark):
    df = spark.createDataFrame([("31/02/2023",)], "d string")
    with pytest.raises(Exception):
        df.select(day_first_date("d")).collect()


def test_strict_integers(spark):
    df = spark.createDataFrame([("",), (" 3 ",), (None,), ("12",)], "v string")
    assert [r[0] for r in df.select(strict_int("v")).collect()] == [None, 3, None, 12]
    with pytest.raises(Exception):
        spark.createDataFrame([("3.0",)], "v string").select(strict_int("v")).collect()


def test_landing_dedup_is_limited_before_the_shuffle(spark, sf001):
    plan = jobs.raw_matches(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_form_plan_sums_in_one_window_per_block_without_python(spark, sf001):
    plan = jobs.team_form(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    sum_windows = [ln for ln in plan.splitlines() if "Window [" in ln and "sum(points" in ln]
    assert len(sum_windows) == 1
    assert "sum(goal_diff" in sum_windows[0] and "_seq_block" in sum_windows[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
