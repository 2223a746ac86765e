"""Column expressions: keys, parsing, scoring, CSV text and JSON documents.

Every function returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so the expressions stay inside whole-stage code generation.
"""

from matchmart.functions.keys import any_null, md5_key
from matchmart.functions.parsing import day_first_date, empty_to_null, strict_int
from matchmart.functions.scoring import outcome_flags, points_for

__all__ = [
    "any_null",
    "day_first_date",
    "empty_to_null",
    "md5_key",
    "outcome_flags",
    "points_for",
    "strict_int",
]
