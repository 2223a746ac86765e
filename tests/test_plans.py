"""Plan properties that matter at scale: pruning, pushdown, no Python and no products."""

from matchmart import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_reads_only_needed_columns_and_pushes_the_division_filter(spark, sf001):
    plan = _plan(jobs.home_away_splits(spark, sf001))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    assert "oddsh" not in scan and "referee" not in scan and "hf:" not in scan
    assert "IsNotNull(div)" in plan


def test_no_python_or_cartesian_products_in_result_jobs(spark, sf001):
    for name in ("fct_matches", "league_table", "head_to_head", "quality_report", "cumulative_points"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_event_jobs_parse_documents_once_per_landed_event(spark, sf001):
    plan = jobs.landed_events(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    parse = [i for i, ln in enumerate(lines) if "parseJson" in ln]
    semi = [i for i, ln in enumerate(lines) if "LeftSemi" in ln]
    assert len(parse) == 1 and semi and parse[0] < semi[0]


def test_form_as_of_matches_full_form(spark, sf001):
    import datetime as dt

    from matchmart.plans import results

    day = dt.date(2025, 11, 1)
    full = results.team_form_as_of(jobs.team_form(spark, sf001), day)
    assert sorted(map(tuple, jobs.team_form_as_of(spark, sf001, day).collect()), key=str) == sorted(
        map(tuple, full.collect()), key=str
    )


def test_shot_jobs_parse_events_once(spark, sf001):
    documents = jobs.landed_match_documents(spark, sf001)
    parsed = documents._jdf.queryExecution().optimizedPlan().toString().count("parseJson")
    for name in ("xg_differential", "team_rolling_xg", "score_reconciliation"):
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == parsed + 1, name
