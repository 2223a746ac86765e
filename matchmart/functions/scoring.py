"""Points and outcome flags from the recorded result letter.

Points always come from the result letter, never from the goals: ``H`` is a
home win, ``A`` an away win and ``D`` a draw.  Any other value, ``''`` or NULL
scores 0 and counts as neither a win, a draw nor a loss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIN_POINTS = 3
DRAW_POINTS = 1

HOME_WIN, DRAW, AWAY_WIN = "H", "D", "A"


def _own_and_other(venue: str) -> tuple[str, str]:
    return (HOME_WIN, AWAY_WIN) if venue == "home" else (AWAY_WIN, HOME_WIN)


def points_for(result: Column, venue: str) -> Column:
    """Points the ``venue`` side ('home' or 'away') takes from ``result``."""
    own, _ = _own_and_other(venue)
    return (
        F.when(result == own, F.lit(WIN_POINTS))
        .when(result == DRAW, F.lit(DRAW_POINTS))
        .otherwise(F.lit(0))
    )


def outcome_flags(result: Column, venue: str) -> tuple[Column, Column, Column]:
    """(win, draw, loss) as 1/0 integers for the ``venue`` side."""
    own, other = _own_and_other(venue)

    def flag(letter: str) -> Column:
        return F.when(result == letter, F.lit(1)).otherwise(F.lit(0))

    return flag(own), flag(DRAW), flag(other)
