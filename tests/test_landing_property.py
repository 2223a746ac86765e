"""Landing agrees with a plain-Python statement of the rule on random small deliveries."""

import datetime as dt

from builders import result_lines
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from matchmart.operators import match_landing
from matchmart.schemas import RAW_CELLS

TIMES = [dt.datetime(2025, 8, 4, 6), dt.datetime(2025, 8, 11, 6), dt.datetime(2025, 8, 18, 6)]

line = st.fixed_dictionaries({
    "div": st.sampled_from(["E0", "E1", "", None]),
    "date": st.sampled_from(["01/08/2025", "08/08/2025", None]),
    "hometeam": st.sampled_from(["Ash", "Birch", "ash", None]),
    "awayteam": st.sampled_from(["Cedar", "Birch", None]),
    "fthg": st.sampled_from(["0", "1", "2", ""]),
    "delivered_at": st.sampled_from(TIMES),
    "source_file": st.sampled_from(["2526/E0.csv", "2526/E1.csv"]),
})


def _expected(lines):
    seen, out = set(), []
    ordered = sorted(lines, key=lambda d: (d["delivered_at"], d["source_file"], d["line_no"]))
    for d in ordered:
        if d["div"] in (None, ""):
            continue
        key = (d["div"], d["date"], d["hometeam"], d["awayteam"])
        if None in key:
            out.append(d)
        elif key not in seen:
            seen.add(key)
            out.append(d)
    return sorted(
        (tuple(d.get(c, "") for c in RAW_CELLS) + ("2223", d["delivered_at"]) for d in out), key=str
    )


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=12))
def test_landing_matches_the_rule(spark, lines):
    for n, d in enumerate(lines):
        d["line_no"] = n + 1
    got = match_landing.land_result_lines(result_lines(spark, lines)).collect()
    assert sorted(map(tuple, got), key=str) == _expected(lines)
