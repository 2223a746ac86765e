import datetime as dt
import os

import pytest
from builders import result_lines


def _lines(spark, extra=()):
    base = [
        dict(div="E0", date="06/08/2022", hometeam="Ash", awayteam="Birch", fthg="2", ftag="0", ftr="H"),
        dict(div="E0", date="13/08/2022", hometeam="Birch", awayteam="Ash", fthg="1", ftag="1", ftr="D"),
    ]
    return result_lines(spark, base + list(extra))


def test_command_line_lists_and_runs_jobs(spark, sf001, capsys):
    from matchmart.__main__ import main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "team_form" in listed and "league_table" in listed and "raw_matches" in listed
    assert main(["job", "halftime_fulltime", "--tables", sf001]) == 0
    assert "result_ht" in capsys.readouterr().out
