"""Readers: feed tables, raw CSV season files and JSON document files."""

from matchmart.sources.tables import FEED_TABLES, read_table

__all__ = ["FEED_TABLES", "read_table"]
