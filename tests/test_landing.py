import pytest
from builders import DELIVERY_1, DELIVERY_2, result_lines
from oracle import assert_matches_sql, duck

from matchmart import jobs
from matchmart.operators import match_landing


def _line(**cells):
    base = dict(div="E0", date="06/08/2022", hometeam="Ash", awayteam="Birch", fthg="2", ftag="0", ftr="H")
    base.update(cells)
    return base


def test_first_arrival_wins_and_null_keys_always_land(spark):
    lines = result_lines(spark, [
        _line(line_no=1),
        _line(line_no=2, fthg="3", ftr="H"),                        # same fixture, corrected later in the file
        _line(line_no=3, delivered_at=DELIVERY_2, fthg="0", ftr="A"),  # and in a later delivery
        _line(line_no=4, awayteam=None),
        _line(line_no=5, awayteam=None),
        _line(line_no=6, div=""),                                    # empty division: dropped
        _line(line_no=7, div=None),
        _line(line_no=8, hometeam="Ash "),                           # trailing space: another fixture
    ])
    landed = match_landing.land_result_lines(lines).collect()
    assert len(landed) == 4
    first = [r for r in landed if r.hometeam == "Ash" and r.awayteam == "Birch"]
    assert [(r.fthg, r.ftr) for r in first] == [("2", "H")]
    assert sum(1 for r in landed if r.awayteam is None) == 2


def test_rerun_inserts_nothing_and_audit_counts(spark, scratch):
    lines = result_lines(spark, [_line(line_no=1), _line(line_no=2, date="13/08/2022"), _line(line_no=3, div="")])
    table = match_landing.raw_matches_table(scratch("raw"))
    audit1 = {(r.source_file, r.fetched, r.inserted) for r in match_landing.land_into(spark, lines, table, audit=True).collect()}
    audit2 = {(r.source_file, r.fetched, r.inserted) for r in match_landing.land_into(spark, lines, table, audit=True).collect()}
    assert audit1 == {("2223/E0.csv", 2, 2)}
    assert audit2 == {("2223/E0.csv", 2, 0)}
    assert table.read(spark).count() == 2


def test_null_key_lines_land_once_per_delivery(spark, scratch):
    from pyspark.sql import functions as F

    lines = result_lines(spark, [
        _line(awayteam=None), _line(awayteam=None, fthg="9"), _line(awayteam=None, fthg=None, delivered_at=DELIVERY_2),
    ])
    for stamp in (None, F.lit(DELIVERY_2)):
        table = match_landing.raw_matches_table(scratch("raw"))
        for _ in range(2):
            match_landing.land_into(spark, lines, table, stamp=stamp)
            assert table.read(spark).count() == 3


def test_required_columns_are_enforced(spark, scratch):
    lines = result_lines(spark, [_line(source_season=None)])
    table = match_landing.raw_matches_table(scratch("raw"))
    with pytest.raises(Exception, match="source_season"):
        match_landing.land_into(spark, lines, table)


def test_repartitioning_changes_nothing(spark, sf001):
    rows = jobs.raw_matches(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/match_rows.parquet")
    again = match_landing.land_result_lines(lines.repartition(17, "line_no"))
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_landing_matches_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_matches_sql(jobs.raw_matches(spark, tables), duck(tables), match_landing.RAW_MATCHES_SQL)


def test_landing_job_writes_the_same_table(spark, sf001):
    assert_matches_sql(jobs.land_match_results(spark, sf001), duck(sf001), match_landing.RAW_MATCHES_SQL)


def test_load_audit_matches_sql_and_laws(spark, odd):
    audit = jobs.load_audit(spark, odd)
    assert_matches_sql(audit, duck(odd), match_landing.LOAD_AUDIT_SQL)
    rows = audit.collect()
    assert all(r.inserted <= r.fetched for r in rows)
    assert sum(r.inserted for r in rows) == jobs.raw_matches(spark, odd).count()


def test_ignored_corrections_match_sql(spark, odd):
    got = jobs.ignored_corrections(spark, odd)
    assert got.count() > 0
    assert_matches_sql(got, duck(odd), match_landing.IGNORED_CORRECTIONS_SQL)


def test_injected_load_time(spark, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    clock = dt.datetime(2030, 1, 1, 12, 0)
    table = match_landing.raw_matches_table(scratch("raw"))
    match_landing.land_into(spark, result_lines(spark, [_line()]), table, stamp=F.lit(clock))
    assert [r.ingested_at for r in table.read(spark).collect()] == [clock]
