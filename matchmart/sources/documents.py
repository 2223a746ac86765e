"""JSON document files: match files per competition season, event files per match.

A match file ``.../matches/{competition_id}/{season_id}.json`` and an event
file ``.../events/{match_id}.json`` each hold one JSON array.  A file is read
whole (one row), parsed once into VARIANT and exploded into one row per
element; the tags come from the file's path.  Files of matches that are loaded
already are never opened, and a requested file that does not exist fails the
read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions.documents import elements, parse_document, required_field
from matchmart.session import configure

MATCH_FILE = r"matches/(\d+)/(\d+)\.json$"

# The JSON feed's default selection: competition 37, season 4.
DEFAULT_COMPETITION_SEASONS = [(37, 4)]
EVENT_FILE = r"events/(\d+)\.json$"


def _read_whole(spark: SparkSession, paths: list[str]) -> DataFrame:
    configure(spark)
    if not paths:
        raise ValueError("no files requested")
    return spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("value"),
    )


def _elements(files: DataFrame) -> DataFrame:
    return files.select(
        "file_path", "delivered_at", F.explode(elements(parse_document("value"), "$")).alias("doc")
    )


def read_match_document_files(
    spark: SparkSession,
    root: str,
    competition_seasons: Iterable[tuple[int, int]] | None = None,
    deliveries: str = "*",
) -> DataFrame:
    """One row per match document in the requested competition seasons' files.

    ``deliveries`` is the glob of delivery folders below ``root`` (every
    delivery by default); a requested file missing from all of them fails.
    """
    wanted = DEFAULT_COMPETITION_SEASONS if competition_seasons is None else competition_seasons
    paths = [f"{root.rstrip('/')}/{deliveries}/matches/{c}/{s}.json" for c, s in wanted]
    docs = _elements(_read_whole(spark, paths))
    return docs.select(
        required_field("doc", "$.match_id", "bigint", "match_id").alias("match_id"),
        F.regexp_extract("file_path", MATCH_FILE, 1).cast("bigint").alias("competition_id"),
        F.regexp_extract("file_path", MATCH_FILE, 2).cast("bigint").alias("season_id"),
        F.col("doc").alias("match_doc"),
        "delivered_at",
    )


def _event_file_paths(spark: SparkSession, root: str, deliveries: str) -> DataFrame:
    """``match_id`` and ``path`` of every event file, from one listing that opens none."""
    files = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/{deliveries}/events/*.json")
    number = F.regexp_extract("path", EVENT_FILE, 1)
    return files.where(number != "").select(number.cast("bigint").alias("match_id"), "path")


def read_event_files(
    spark: SparkSession, root: str, matches: DataFrame, loaded: DataFrame | None = None, deliveries: str = "*"
) -> DataFrame:
    """One row per event in the files of those ``matches`` that are not in ``loaded``.

    Both have a column ``match_id``.  The match id of an event comes from the file
    name; an element without ``id`` fails, and so does a match without a file.
    """
    configure(spark)
    pending = matches.select("match_id").distinct()
    if loaded is not None:
        pending = pending.join(loaded.select("match_id").distinct(), "match_id", "left_anti")
    found = pending.join(_event_file_paths(spark, root, deliveries), "match_id", "left").collect()
    missing = sorted(row.match_id for row in found if row.path is None)
    if missing:
        raise FileNotFoundError(f"no event file of {len(missing)} matches, the first is {missing[0]}")
    none = "file_path string, delivered_at timestamp, value string"
    files = _read_whole(spark, [row.path for row in found]) if found else spark.createDataFrame([], none)
    return _elements(files).select(
        F.regexp_extract("file_path", EVENT_FILE, 1).cast("bigint").alias("match_id"),
        required_field("doc", "$.id", "string", "an event id").alias("event_id"),
        F.col("doc").alias("event_doc"),
        "delivered_at",
    )
