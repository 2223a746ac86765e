"""Semi-structured JSON documents as VARIANT values and typed fields read from them.

A document is parsed once into ``VARIANT`` (a binary encoding with field
offsets), so every later field read is a lookup rather than a re-parse of the
text.  A repeated key keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_document(text: str | Column) -> Column:
    """JSON text to ``VARIANT``; malformed text fails the query."""
    return F.parse_json(_col(text))


def field(doc: str | Column, path: str, type_: str) -> Column:
    """The value at JSON ``path`` (such as ``'$.team.id'``) cast to ``type_``; NULL if absent."""
    return F.variant_get(_col(doc), path, type_)


def required_field(doc: str | Column, path: str, type_: str, what: str) -> Column:
    """Like ``field`` but a missing value fails the query with a message naming ``what``."""
    value = field(doc, path, type_)
    return F.when(value.isNull(), F.raise_error(F.lit(f"document without {what}"))).otherwise(value)


def has_field(doc: str | Column, path: str) -> Column:
    """True when ``path`` exists in the document (a JSON null counts as present)."""
    return F.variant_get(_col(doc), path, "variant").isNotNull()


def elements(doc: str | Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>`` (NULL when absent), for ``explode``."""
    return F.variant_get(_col(doc), path, "array<variant>")


def as_text(doc: str | Column) -> Column:
    """The document as compact JSON text."""
    return F.to_json(_col(doc))
