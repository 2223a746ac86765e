"""Small input tables built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from matchmart.schemas import DELIVERED_LINES_SCHEMA, RAW_CELLS

DELIVERY_1 = dt.datetime(2025, 8, 4, 6, 0)
DELIVERY_2 = dt.datetime(2025, 8, 11, 6, 0)


def result_lines(spark, lines):
    """Delivered result lines from dicts of cells; unspecified cells are ''."""
    rows = []
    for i, line in enumerate(lines):
        cells = [line.get(c, "") for c in RAW_CELLS]
        rows.append(
            (
                line.get("row_id", i),
                line.get("source_file", "2223/E0.csv"),
                line.get("line_no", i + 1),
                line.get("delivered_at", DELIVERY_1),
                line.get("source_season", "2223"),
                *cells,
            )
        )
    return spark.createDataFrame(rows, DELIVERED_LINES_SCHEMA)


def league(spark, csv_text, season_of=lambda date: "2223"):
    """Result lines from a small CSV text with the columns Div..FTR."""
    header, *body = [ln.split(",") for ln in csv_text.strip().splitlines()]
    names = [h.lower() for h in header]
    lines = []
    for n, cells in enumerate(body):
        d = dict(zip(names, cells))
        d["line_no"] = n + 1
        d["source_season"] = season_of(d["date"])
        lines.append(d)
    return result_lines(spark, lines)
