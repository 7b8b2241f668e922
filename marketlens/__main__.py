"""Command line: run the daily refresh or any job over a folder of feeds.

    python -m marketlens list
    python -m marketlens query agg_funnel_month --feeds /data/feeds --out /data/out/funnel
    python -m marketlens refresh --inbound /landing/2025-01-31 --root /warehouse/marketlens \\
        --as-of 2025-01-31 --run-id 20250131
    python -m marketlens schedule --inbound /landing/2025-01-31 --root /warehouse/scheduled \\
        --run-date 2025-01-31 --run-id 31

On a cluster, ship the package with ``--py-files`` and submit this file:

    spark-submit --py-files marketlens.zip marketlens/__main__.py refresh ...
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from marketlens import jobs
from marketlens.session import RECOMMENDED_SETTINGS


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters) == ["spark", "feeds_dir"]
        and name != "raw_feeds"
    )


def session():
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName("marketlens")
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs that 'query' can run")
    q = sub.add_parser("query", help="run one job over a folder of raw feed tables")
    q.add_argument("name", choices=job_names())
    q.add_argument("--feeds", required=True, help="folder holding <feed>.parquet tables")
    q.add_argument("--out", help="write the result as Parquet here (default: show it)")
    r = sub.add_parser("refresh", help="run or resume the daily refresh")
    r.add_argument("--inbound", required=True, help="folder holding the <feed>.csv files")
    r.add_argument("--root", required=True, help="warehouse folder of the stored layers")
    r.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    r.add_argument("--run-id", required=True)
    r.add_argument("--warn-only", nargs="*", default=[], help="rules that report but do not block")
    c = sub.add_parser("schedule", help="run or resume one scheduled refresh, with its month-end step")
    c.add_argument("--inbound", required=True, help="folder holding the <feed>.csv files")
    c.add_argument("--root", required=True, help="folder of the stored layers, exports and archives")
    c.add_argument("--run-date", required=True, type=dt.date.fromisoformat)
    c.add_argument("--run-id", required=True, type=int, help="number of the run, larger than all before")
    c.add_argument("--warn-only", nargs="*", default=[], help="rules that report but do not block")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = session()
    if args.command == "query":
        result = getattr(jobs, args.name)(spark, args.feeds)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(50, truncate=False)
        return 0
    if args.command == "schedule":
        from marketlens.plans.schedule import scheduled_refresh

        served = scheduled_refresh(spark, args.inbound, args.root, args.run_date, args.run_id, tuple(args.warn_only))
        served.show(truncate=False)
        rows = served.collect()
        return 0 if rows and not any(r.delayed for r in rows) else 2
    from marketlens.plans.refresh import daily_refresh

    stages = daily_refresh(spark, args.inbound, args.root, args.as_of, args.run_id, tuple(args.warn_only))
    stages.show(truncate=False)
    statuses = {r.stage: r.status for r in stages.collect()}
    return 0 if statuses.get("export") == "done" else 2


if __name__ == "__main__":
    sys.exit(main())
