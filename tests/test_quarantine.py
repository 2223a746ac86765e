"""Bad rows set aside with their reasons, marts from the others."""

import pytest
from builders import result_lines
from oracle import duck, rows_equal
from matchmart.operators import match_landing
from matchmart.plans import quarantine

GOOD = dict(div="E0", date="06/08/2022", hometeam="Ash", awayteam="Birch", fthg=" 2 ", ftag="0", ftr="H", hs="", hf="n/a")


def _raw(spark, *changes):
    lines = [GOOD | dict(date=f"{i + 1:02}/09/2022") | change for i, change in enumerate(changes)]
    return match_landing.land_result_lines(result_lines(spark, lines))


def test_all_sharers_of_an_id_and_rows_without_one(spark):
    # Without a separator the keys of the first two rows are the same text.
    twins = [dict(div="E0", date="1/9/2022", hometeam="Ash"), dict(div="E", date="01/9/2022", hometeam="Ash"), dict(awayteam=None), {}]
    found = quarantine.quarantined(quarantine.judge(_raw(spark, *twins))).collect()
    assert sorted((row.div, row.column_name) for row in found) == [
        ("E", "match_id"), ("E0", "away_team"), ("E0", "match_id"), ("E0", "match_id")
    ]
