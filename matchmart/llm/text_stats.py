"""Counts over whole texts that quality rules and classifiers build on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from matchmart.llm.words import SPACES, covered, run_hashes, utf8, word_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
CONTINUATION = bytes(range(0x80, 0xC0))
UPPER = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
MARKS = b"!?.,;:"

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_digits",
    "n_marks",
    "n_distinct",
)


def _count(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def repeated_words(hashes: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words covered by a ``window``-word run that occurs twice or more."""
    runs = run_hashes(hashes, window)
    order = np.argsort(runs)
    ranked = runs[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(runs), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return int(np.count_nonzero(covered(np.flatnonzero(twice), window, len(hashes))))


def count_text(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one UTF-8 text."""
    hashes = word_hashes(text)
    joined = text.translate(None, SPACES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(hashes),
        len(joined.translate(None, CONTINUATION)),
        _count(joined, SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(hashes),
        len(lines),
        _count(joined, UPPER),
        _count(joined, DIGITS),
        _count(joined, MARKS),
        int(np.count_nonzero(np.diff(np.sort(hashes)))) + bool(len(hashes)),
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_stats(text: pa.Array) -> pa.Array:
    """``COUNTS`` of a string column as one struct; NULL counts as empty."""
    rows = [count_text(value) for value in utf8(text)]
    columns = zip(*rows) if rows else ((),) * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], names=list(COUNTS))
