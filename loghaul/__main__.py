"""Command line for the scheduled loads.

    python -m loghaul hourly   --tables DIR --lake DIR --time "2025-05-06 05:00 -0700"
    python -m loghaul backfill --tables DIR --lake DIR --start "..." --end "..."
    python -m loghaul daily    --tables DIR --lake DIR --time "2025-05-07 00:00 -0700"
    python -m loghaul daily-backfill --tables DIR --lake DIR --start "..." --end "..."
    python -m loghaul next-hour --tables DIR --lake DIR [--cursor access_hourly]
    python -m loghaul pending  --lake DIR --start "..." --end "..."
    python -m loghaul audit    --tables DIR --start "..." --end "..."

Run it with spark-submit on a cluster; the session comes from the submit
configuration, and `spark.checkpoint.dir` must name shared storage.  Each
command prints a one-line JSON summary; a failed load exits non-zero and
leaves the ledger unchanged, so the scheduler can simply retry.
"""

from __future__ import annotations

import argparse
import json
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="loghaul", description="Web-hosting log loads on Spark")
    sub = p.add_subparsers(dest="command", required=True)

    def add(name: str, tables: bool = True, lake: bool = True, time: bool = False, span: bool = False):
        c = sub.add_parser(name)
        if tables:
            c.add_argument("--tables", required=True, help="folder holding the feed tables")
            c.add_argument("--server-format", default="parquet", choices=["parquet", "avro"])
            c.add_argument("--server-root", action="append", default=[], metavar="FEED=FOLDER",
                           help="folder tree of one server feed; repeat for each feed")
        if lake:
            c.add_argument("--lake", required=True, help="shared folder for output tables and load state")
            c.add_argument("--table", help="catalog table for the access logs, instead of the lake's folder")
        if time:
            c.add_argument("--time", required=True, help="process time 'yyyy-MM-dd HH:mm Z'")
        if span:
            c.add_argument("--start", required=True)
            c.add_argument("--end", required=True)
        c.add_argument("--zone", default="-07:00", help="fixed offset of folder names and zone-less times")
        c.add_argument("--boundary", default="exact", choices=["exact", "truncated"])
        c.add_argument("--allow-missing", action="store_true")
        c.add_argument("--fail-on-reject", action="store_true")
        return c

    add("hourly", time=True)
    add("backfill", span=True)
    add("daily", time=True)
    add("daily-backfill", span=True)
    add("next-hour").add_argument("--cursor", default="access_hourly")
    next_day = add("next-day")
    next_day.add_argument("--cursor", default="wordpress_daily")
    next_day.add_argument("--event-lag-days", type=int, default=0)
    add("erase", tables=False).add_argument("--account", required=True)
    add("pending", tables=False, span=True).add_argument("--job", default="access_hourly")
    add("audit", lake=False, span=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    from loghaul.plans import erasure, loads, ops, wordpress
    from loghaul.sources.feeds import FeedTables
    from loghaul.sources.lake import Lake

    spark = SparkSession.builder.appName(f"loghaul-{args.command}").getOrCreate()
    tables = (FeedTables(args.tables, server_format=args.server_format,
                         server_roots=dict(r.split("=", 1) for r in args.server_root))
              if hasattr(args, "tables") else None)
    lake = (Lake(spark, args.lake, {"access_logs": args.table} if args.table else None)
            if hasattr(args, "lake") else None)
    opts = loads.LoadOptions(zone=args.zone, boundary=args.boundary, allow_missing=args.allow_missing,
                             on_error="fail" if args.fail_on_reject else "quarantine")
    if args.command == "hourly":
        out = loads.load_hours(spark, tables, lake, [loads.times.as_instant(args.time)], opts)
    elif args.command == "backfill":
        hours = loads.times.hour_range(loads.times.as_instant(args.start), loads.times.as_instant(args.end))
        out = loads.load_hours(spark, tables, lake, hours, opts)
    elif args.command == "daily":
        out = wordpress.load_days(spark, tables, lake, [loads.times.as_instant(args.time)], args.boundary,
                                  args.zone, opts.on_error, opts.allow_missing)
    elif args.command == "daily-backfill":
        days = loads.times.day_range(loads.times.as_instant(args.start), loads.times.as_instant(args.end), args.zone)
        out = wordpress.load_days(spark, tables, lake, days, args.boundary, args.zone, opts.on_error,
                                  opts.allow_missing)
    elif args.command == "next-hour":
        out = {r["job_id"]: r["n_rows"] for r in ops.load_next_hour(spark, tables, lake, args.cursor,
                                                                     opts=opts).collect()}
    elif args.command == "next-day":
        out = {r["job_id"]: r["n_rows"] for r in ops.load_next_site_day(
            spark, tables, lake, args.cursor, event_lag_days=args.event_lag_days, allow_missing=args.allow_missing,
            zone=args.zone).collect()}
    elif args.command == "erase":
        out = [r.asDict() for r in erasure.erase_account(lake, args.account).collect()]
    elif args.command == "pending":
        out = [r["job_id"] for r in ops.pending_hours(spark, lake.read_ledger(), args.start, args.end,
                                                      job=args.job, zone=args.zone).orderBy("hour").collect()]
    else:
        out = [r.asDict() for r in ops.load_audit(spark, tables, args.start, args.end, opts)
               .where("status != 'ok'").orderBy("job_id", "feed").collect()]
    print(json.dumps({"command": args.command, "result": out}, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
