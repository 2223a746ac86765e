"""Command line: run the gated refresh or any job over a folder of feed tables.

    python -m matchmart refresh --tables DIR --warehouse DIR [--now 2026-02-01T00:00:00]
    python -m matchmart scheduled --tables DIR --warehouse DIR
    python -m matchmart check --tables DIR --warehouse DIR
    python -m matchmart job NAME --tables DIR [--out DIR]
    python -m matchmart list

``refresh`` lands the delivered result lines into the warehouse's raw table,
checks freshness, publishes the models and runs every declared test; it exits
with status 1 when a stage ends in 'error'.  ``scheduled`` does every recurring run
that is due and not in the warehouse's log yet.  ``check`` only runs the declared
tests, writes their report and exits with status 1 if one failed.  ``job`` runs one job from
``matchmart.jobs`` and prints its first rows, or writes them as Parquet to
``--out``.  The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings apply; ``spark.checkpoint.dir`` must name a shared
folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from matchmart import jobs
from matchmart.operators import quality
from matchmart.plans import refresh, schedule
from matchmart.session import configure
from matchmart.sources.tables import read_table


def _jobs() -> dict[str, object]:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
        and fn.__annotations__["return"] == "DataFrame"
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="matchmart")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="land, check freshness, build and test")
    run.add_argument("--tables", required=True)
    run.add_argument("--warehouse", required=True)
    run.add_argument("--now", default=None, help="clock for freshness (ISO, UTC); default: current time")
    for name, what in (("scheduled", "do the recurring runs that are due"), ("check", "run the declared tests")):
        command = sub.add_parser(name, help=what)
        command.add_argument("--tables", required=True)
        command.add_argument("--warehouse", required=True)
    one = sub.add_parser("job", help="run one job")
    one.add_argument("name")
    one.add_argument("--tables", required=True)
    one.add_argument("--out", default=None, help="write the result as Parquet here instead of printing")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_jobs())))
        return 0

    spark = configure(SparkSession.builder.appName("matchmart").getOrCreate())
    if args.command == "refresh":
        now = dt.datetime.fromisoformat(args.now) if args.now else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        lines = read_table(spark, args.tables, "match_rows")
        try:
            report = refresh.gated_refresh(spark, lines, refresh.Warehouse(args.warehouse), now)
        except refresh.RefreshFailed as failed:
            for stage, status in failed.report:
                print(f"{stage}\t{status}")
            return 1
        for row in report.collect():
            print(f"{row.stage}\t{row.status}")
        return 0

    if args.command == "scheduled":
        lines = read_table(spark, args.tables, "match_rows")
        log = schedule.catch_up(spark, lines, refresh.Warehouse(args.warehouse)).orderBy("run_at").collect()
        for row in log:
            print(*row, sep="\t")
        return int(bool(log) and log[-1].status == "error")
    if args.command == "check":
        try:
            refresh.check_models(jobs.model_graph(spark, args.tables), refresh.Warehouse(args.warehouse))
        except quality.QualityGateFailed as failed:
            print(failed)
            return 1
        return 0

    fn = _jobs().get(args.name)
    if fn is None:
        parser.error(f"unknown job {args.name!r}; see 'python -m matchmart list'")
    result = fn(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
