"""Football results and match-event analytics on Spark.

The package lands two feeds idempotently — CSV result lines and JSON match and
event documents — types them into a team dimension and a match fact, builds the
rolling-form and home/away marts plus a set of result and event analyses, and
checks every refresh for freshness, NULLs, duplicates, invalid values and
broken references.  Every transform is a ``DataFrame -> DataFrame`` function
built from Spark's own DataFrame operators, so Catalyst plans, prunes and
pushes down the whole graph.

Layout:

* ``matchmart.functions``  column expressions (keys, parsing, scoring, JSON)
* ``matchmart.sources``    readers for tables, season CSV files and JSON files
* ``matchmart.operators``  idempotent landing and data-quality checks
* ``matchmart.plans``      models, marts, analyses and the gated refresh
* ``matchmart.streaming``  incremental landing with Structured Streaming
* ``matchmart.jobs``       one ``(spark, tables_dir)`` entry point per job
"""

from matchmart.session import configure, scratch_dir

__all__ = ["configure", "scratch_dir"]
