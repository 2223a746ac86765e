"""Reading the delivered feed tables.

Each feed arrives as one Parquet table per name under a folder.  Only the
columns a job selects are read (Catalyst prunes the scan's ``ReadSchema``) and
its filters reach the scan as ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart.session import configure

# Feed tables: CSV result lines, raw CSV season files, JSON match documents,
# JSON event documents and the competition seasons the JSON feed offers.
FEED_TABLES = (
    "match_rows",
    "season_files",
    "match_documents",
    "event_documents",
    "competition_seasons",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The feed table ``name`` stored as ``{tables_dir}/{name}.parquet``."""
    configure(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
