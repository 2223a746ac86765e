"""Session settings the jobs rely on, and the shared scratch folder.

The jobs need these settings whatever session they are handed:

* ANSI mode, so a malformed count such as ``'3.0'`` fails the cast instead of
  silently turning into NULL;
* the UTC session zone, so delivery and load times read the same everywhere;
* last-value-wins for repeated JSON keys, so a document with a repeated key
  parses the way JSON readers conventionally treat it.

Landing jobs and streams write tables and checkpoints.  They go under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system on a
cluster), never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Whole documents travel to Python workers, so a batch holds few of them.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on; returns the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: jobs that write must not fall back to a
    machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that write tables or checkpoints"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/matchmart/{purpose}-{uuid.uuid4().hex[:12]}"
