"""Access-log loads: one hour, a range of hours, and the event-hour rebucketing.

The hourly load reads each feed's folder for the process time T (JSON feeds:
T's day folder; server feeds: T's hour folder, a day earlier for feeds filed a
day behind), maps every record onto the access-log schema, keeps the records
of T's hour and replaces partition `job_id = T` of the access-log table.  It is
a union of filtered scans: no shuffle.

A backfill is one job over a range of hours.  It reads every folder the hourly
loads of the range would read, once, and gives each row the hours whose
hourly load would keep it (in 'truncated' mode a row in the last minute of an
hour also belongs to the next one).  The result equals the union of the hourly
loads without rescanning a JSON day folder 24 times.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loghaul import schemas
from loghaul.functions import times
from loghaul.operators import normalize as N
from loghaul.operators import windows
from loghaul.sources.feeds import (
    ACCESS_FEEDS,
    FeedTables,
    JsonFeed,
    ServerFeed,
    feed_folder,
    folder_predicate,
)
from loghaul.sources.lake import Lake, new_run_id

HOURLY_JOB = "access_hourly"
HOUR = timedelta(hours=1)


class MissingInputError(RuntimeError):
    """A feed folder the load needs holds no rows."""


@dataclass(frozen=True)
class LoadOptions:
    zone: str = times.LOG_ZONE
    boundary: str = windows.EXACT
    event_lag_days: dict[str, int] = field(default_factory=dict)  # feed name -> days
    allow_missing: bool = False
    on_error: str = "quarantine"  # or "fail"

    def lag(self, feed_name: str) -> int:
        return self.event_lag_days.get(feed_name, 0)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _split(feeds: Sequence) -> tuple[list[JsonFeed], list[ServerFeed]]:
    return [f for f in feeds if isinstance(f, JsonFeed)], [f for f in feeds if isinstance(f, ServerFeed)]


# ---------------------------------------------------------------------------
# Reading the folders a set of hours needs
# ---------------------------------------------------------------------------


def _days_predicate(days: set[tuple[int, int, int]]) -> Column:
    """Rows filed in any of `days` (year, month, day).

    The IN-lists per folder column push into the scan (or prune folders) and
    over-select at most across month ends; the day key check is then exact and
    evaluates as a hash-set lookup however long the range is.
    """
    if not days:
        return F.lit(False)
    days = sorted(days)
    superset = (F.col("year").isin(sorted({y for y, _, _ in days}))
                & F.col("month").isin(sorted({m for _, m, _ in days}))
                & F.col("day").isin(sorted({d for _, _, d in days})))
    key = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
    return superset & key.isin([y * 10000 + m * 100 + d for y, m, d in days])


def _hours_predicate(folders: Sequence[dict[str, int]]) -> Column:
    """Rows filed in any of the hour folders.

    The hour folders of each day form a range of its own, so that every folder
    column keeps a condition that prunes folders or reaches the scan.
    """
    by_hours: dict[tuple[int, ...], set[tuple[int, int, int]]] = {}
    days: dict[tuple[int, int, int], list[int]] = {}
    for f in folders:
        days.setdefault((f["year"], f["month"], f["day"]), []).append(f["hour"])
    for day, hours in days.items():
        by_hours.setdefault(tuple(sorted(set(hours))), set()).add(day)
    return reduce(lambda a, b: a | b, (_days_predicate(group) & F.col("hour").isin(list(hours))
                                       for hours, group in by_hours.items()), F.lit(False))


def classified_input(spark: SparkSession, tables: FeedTables, hours: Sequence[datetime],
                     feeds: Sequence = ACCESS_FEEDS, zone: str = times.LOG_ZONE) -> DataFrame:
    """Classified rows of every folder that the hourly loads of `hours` read.

    Folder selection is a predicate on the folder columns, so Hive-style folder
    directories are pruned and flat tables get the filter pushed into the scan.
    Server rows are additionally restricted to their exact hour folders.
    """
    json_feeds, server_feeds = _split(feeds)
    parts = []
    for feed in json_feeds:
        days = {tuple(feed_folder(feed, h, zone).values()) for h in hours}
        msgs = tables.read(spark, feed.table).where(_days_predicate(days))
        parts.append(N.classify_json_feed(msgs, feed, zone))
    if server_feeds:
        cond = F.lit(False)
        for feed in server_feeds:
            folders = [feed_folder(feed, h, zone) for h in hours]
            where = folder_predicate(folders[0]) if len(hours) == 1 else _hours_predicate(folders)
            cond = cond | ((F.col("feed") == feed.name) & where)
        logs = tables.read(spark, "server_logs").where(cond)
        parts.append(N.classify_server_logs(logs, server_feeds, zone))
    return union_all(parts)


def present_folders(spark: SparkSession, tables: FeedTables, hours: Sequence[datetime],
                    feeds: Sequence = ACCESS_FEEDS, zone: str = times.LOG_ZONE) -> set[tuple]:
    """(feed, year, month, day, hour-or-None) of every non-empty folder the loads of `hours` read.

    One job: the distinct folder keys of the needed folders.  The result is
    bounded by the number of folders (feeds x hours), not by the rows in them.
    """
    json_feeds, server_feeds = _split(feeds)
    parts = []
    for feed in json_feeds:
        days = {tuple(feed_folder(feed, h, zone).values()) for h in hours}
        parts.append(tables.read(spark, feed.table).where(_days_predicate(days))
                     .select(F.lit(feed.name).alias("feed"), "year", "month", "day",
                             F.lit(None).cast("int").alias("hour")))
    if server_feeds:
        cond = F.lit(False)
        for feed in server_feeds:
            folders = [feed_folder(feed, h, zone) for h in hours]
            cond = cond | ((F.col("feed") == feed.name) & _hours_predicate(folders))
        parts.append(tables.read(spark, "server_logs").where(cond).select("feed", "year", "month", "day", "hour"))
    return {tuple(r) for r in union_all(parts).distinct().collect()}


def missing_inputs(spark: SparkSession, tables: FeedTables, hours: Sequence[datetime],
                   feeds: Sequence = ACCESS_FEEDS, zone: str = times.LOG_ZONE) -> dict[str, list[str]]:
    """Per hour label, the feeds whose folder for that hour holds no rows (hours with none omitted)."""
    present = present_folders(spark, tables, hours, feeds, zone)
    out: dict[str, list[str]] = {}
    for h in hours:
        for feed in feeds:
            f = feed_folder(feed, h, zone)
            key = (feed.name, f["year"], f["month"], f["day"], f.get("hour") if isinstance(feed, ServerFeed) else None)
            if key not in present:
                out.setdefault(times.hour_label(h, zone), []).append(feed.name)
    return out


def missing_feeds(spark: SparkSession, tables: FeedTables, t: datetime, feeds: Sequence = ACCESS_FEEDS,
                  zone: str = times.LOG_ZONE) -> list[str]:
    """Feeds whose folder for `t` holds no rows."""
    return missing_inputs(spark, tables, [t], feeds, zone).get(times.hour_label(t, zone), [])


# ---------------------------------------------------------------------------
# Assigning rows to the hours that keep them
# ---------------------------------------------------------------------------


def _feed_case(feeds: Sequence, value) -> Column:
    expr = None
    for f in feeds:
        v = value(f)
        expr = F.when(F.col("feed") == f.name, v) if expr is None else expr.when(F.col("feed") == f.name, v)
    return expr


def _folder_matches(hour: Column, feeds: Sequence, zone: str) -> Column:
    """Whether the row's folder is the one the hourly load of `hour` reads."""

    def match(feed) -> Column:
        if isinstance(feed, ServerFeed):
            return times.folder_hour(F.col("year"), F.col("month"), F.col("day"), F.col("hour"),
                                     zone, lag_days=feed.partition_lag_days) == hour
        folder_date = F.date_add(F.make_date(F.col("year"), F.col("month"), F.col("day")),
                                 feed.partition_lag_days)
        return folder_date == times.local_date(hour, zone)

    return F.coalesce(_feed_case(feeds, match), F.lit(False))


def label_hours(classified: DataFrame, covered: Sequence[datetime], opts: LoadOptions,
                feeds: Sequence = ACCESS_FEEDS) -> DataFrame:
    """Classified rows with the job_id of each covered hour whose hourly load keeps them.

    A good row that no covered hour keeps and a reject have a null job_id and
    appear once; in 'truncated' mode a row can belong to two hours.
    """
    zone = opts.zone
    lag_seconds = _feed_case(feeds, lambda f: F.lit(opts.lag(f.name) * 86400))
    shifted = F.timestamp_micros(F.unix_micros("event_time") + lag_seconds.cast("long") * 1_000_000)
    first = times.floor_hour(shifted, zone)
    covered = sorted(covered)
    contiguous = all(b - a == HOUR for a, b in zip(covered, covered[1:]))

    def kept(h: Column) -> Column:
        if not covered:
            in_range = F.lit(False)
        elif contiguous:
            in_range = (h >= times.instant_lit(covered[0])) & (h < times.instant_lit(covered[-1] + HOUR))
        else:
            in_range = h.isin([times.instant_lit(c) for c in covered])
        return F.when(F.col("reason").isNull() & in_range & _folder_matches(h, feeds, zone), times.hour_job_id(h, zone))

    staged = classified.withColumn("_hour", first)
    hour = F.col("_hour")
    if opts.boundary != windows.TRUNCATED:
        return staged.withColumn("job_id", kept(hour)).drop("_hour")
    # A row in the last minute before an hour is also kept by that hour's load.
    following = hour + F.expr("INTERVAL 1 HOUR")
    late = shifted > following - F.expr("INTERVAL 1 MINUTE")
    hours = F.array_compact(F.array(kept(hour), F.when(late, kept(following))))
    return staged.select(*classified.columns, F.explode_outer(hours).alias("job_id"))


def assign_hours(classified: DataFrame, covered: Sequence[datetime], opts: LoadOptions,
                 feeds: Sequence = ACCESS_FEEDS) -> DataFrame:
    """Good rows, each once per covered hour whose hourly load keeps it, with that hour's job_id."""
    return label_hours(classified, covered, opts, feeds).where(F.col("job_id").isNotNull())


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def hour_rows(spark: SparkSession, tables: FeedTables, t: str | datetime, opts: LoadOptions = LoadOptions(),
              feeds: Sequence = ACCESS_FEEDS) -> DataFrame:
    """Rows the hourly load of T keeps, labelled job_id = T (no write)."""
    t = times.floor_to_hour(times.as_instant(t))
    windows.check_boundary(opts.boundary)
    classified = classified_input(spark, tables, [t], feeds, opts.zone)
    et = F.col("event_time")
    keep = _feed_case(feeds, lambda f: windows.hour_filter(et, t - timedelta(days=opts.lag(f.name)),
                                                            opts.boundary))
    return (N.good_rows(classified).where(keep)
            .withColumn("job_id", F.lit(times.hour_label(t, opts.zone)))
            .select(*schemas.ACCESS_LOG_COLUMNS))


def _check_inputs(spark, tables, hours, feeds, opts) -> None:
    if opts.allow_missing:
        return
    missing = missing_inputs(spark, tables, hours, feeds, opts.zone)
    if missing:
        detail = "; ".join(f"{label}: {', '.join(names)}" for label, names in sorted(missing.items()))
        raise MissingInputError(f"no input for {detail}; pass allow_missing=True to load without them")


def _read_counts(feeds: Sequence) -> list[Column]:
    """Per feed, the records and bad messages read and those of them rejected."""
    own = {f.name: F.col("feed") == f.name for f in feeds}
    return [count for name, is_own in own.items() for count in (
        F.count_if(is_own).alias(f"{name}_read"), F.count_if(is_own & F.col("reason").isNotNull()).alias(f"{name}_rejected"))]


def _loaded_counts(feeds: Sequence) -> list[Column]:
    return [F.count_if((F.col("feed") == f.name) & F.col("job_id").isNotNull()).alias(f"{f.name}_loaded") for f in feeds]


def load_hours(spark: SparkSession, tables: FeedTables, lake: Lake, hours: Sequence[datetime],
               opts: LoadOptions = LoadOptions(), feeds: Sequence = ACCESS_FEEDS,
               job: str = HOURLY_JOB) -> dict[str, int]:
    """Replace the access-log partitions of `hours`, quarantine rejects, record the ledger.

    Returns rows written per job_id.  Every covered partition is replaced, an
    empty result included; other partitions are untouched.  Ledger rows are
    appended only after the partition write has committed.  What each feed gave
    is counted in the same pass and stored beside the ledger (`Lake.read_load_counts`).
    """
    windows.check_boundary(opts.boundary)
    hours = sorted({times.floor_to_hour(h) for h in hours})
    if not hours:
        return {}
    _check_inputs(spark, tables, hours, feeds, opts)
    classified = classified_input(spark, tables, hours, feeds, opts.zone)
    if opts.on_error == "fail":
        classified = N.fail_on_reject(classified, job)
    # Only what the load keeps or rejects is held for the two writes, not the rest of each folder.
    read = Observation(f"read_{job}")
    loaded = Observation(f"loaded_{job}")
    # The counters also keep the filter from being pushed below the decoding, which would then run twice.
    labelled = (label_hours(classified.observe(read, *_read_counts(feeds)), hours, opts, feeds)
                .observe(loaded, *_loaded_counts(feeds)))
    held = (labelled.where(F.col("job_id").isNotNull() | F.col("reason").isNotNull())
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        rows = held.where(F.col("job_id").isNotNull())
        labels = [times.hour_label(h, opts.zone) for h in hours]
        counts = lake.replace_partitions(rows, "access_logs", schemas.ACCESS_LOG, labels,
                                         rebalance=len(hours) > 1)
        sources = sorted({Lake.source_id(f.name, feed_folder(f, h, opts.zone)) for f in feeds for h in hours})
        lake.write_quarantine(held.where(F.col("reason").isNotNull()), sources)
    finally:
        held.unpersist()
    run_id = new_run_id()
    lake.append_load_counts([(run_id, job, f.name, hours[0], len(hours), read.get[f"{f.name}_read"],
                              loaded.get[f"{f.name}_loaded"], read.get[f"{f.name}_rejected"]) for f in feeds])
    lake.append_ledger([(job, h, times.hour_label(h, opts.zone), counts[times.hour_label(h, opts.zone)], run_id)
                        for h in hours])
    return counts


def access_logs_hourly(spark: SparkSession, tables: FeedTables, lake: Lake, t: str | datetime,
                       opts: LoadOptions = LoadOptions()) -> DataFrame:
    """Load one hour of all six feeds into partition job_id = T of the access-log table."""
    t = times.floor_to_hour(times.as_instant(t))
    load_hours(spark, tables, lake, [t], opts)
    return read_partitions(lake, [times.hour_label(t, opts.zone)])


def load_hour_into_table(spark: SparkSession, tables: FeedTables, lake: Lake, t: str | datetime, table: str,
                         opts: LoadOptions = LoadOptions()) -> DataFrame:
    """Load one hour into the catalog table `table` and return it from there.

    The partition is written wherever the table is stored.  A table that does not
    exist is created over the lake's access-log folder, after the check for
    missing input.  Quarantine and ledger stay in the lake.
    """
    named = Lake(spark, lake.root, {**lake.catalog, "access_logs": table})
    return access_logs_hourly(spark, tables, named, t, opts)


def backfill_range(spark: SparkSession, tables: FeedTables, lake: Lake, start: str | datetime,
                   end: str | datetime, opts: LoadOptions = LoadOptions()) -> DataFrame:
    """Reload every hour h with floor(start) <= h < end in one job."""
    hours = times.hour_range(times.as_instant(start), times.as_instant(end))
    load_hours(spark, tables, lake, hours, opts)
    return read_partitions(lake, [times.hour_label(h, opts.zone) for h in hours])


def read_partitions(lake: Lake, job_ids: Sequence[str]) -> DataFrame:
    return lake.read_orc("access_logs", schemas.ACCESS_LOG).where(F.col("job_id").isin(list(job_ids)))


def range_rows(spark: SparkSession, tables: FeedTables, hours: Sequence[datetime],
               opts: LoadOptions = LoadOptions(), feeds: Sequence = ACCESS_FEEDS) -> DataFrame:
    """Rows the hourly loads of `hours` would keep, each with its hour's job_id (no write)."""
    classified = classified_input(spark, tables, hours, feeds, opts.zone)
    return assign_hours(classified, hours, opts, feeds).select(*schemas.ACCESS_LOG_COLUMNS)


# ---------------------------------------------------------------------------
# Whole-table views
# ---------------------------------------------------------------------------


def classified_all(spark: SparkSession, tables: FeedTables, feeds: Sequence = ACCESS_FEEDS,
                   zone: str = times.LOG_ZONE, dedupe: bool = False) -> DataFrame:
    """Every message and server row of the access feeds, classified (no folder rule)."""
    json_feeds, server_feeds = _split(feeds)
    parts = []
    for feed in json_feeds:
        msgs = tables.read(spark, feed.table)
        if dedupe:
            msgs = msgs.dropDuplicates(["msg_offset"])
        parts.append(N.classify_json_feed(msgs, feed, zone))
    if server_feeds:
        logs = tables.read(spark, "server_logs")
        if dedupe:
            logs = logs.dropDuplicates()
        parts.append(N.classify_server_logs(logs, server_feeds, zone))
    return union_all(parts)


def rebucket_by_event_hour(spark: SparkSession, tables: FeedTables, zone: str = times.LOG_ZONE,
                           dedupe: bool = False) -> DataFrame:
    """All good access rows of all six feeds, each labelled with its own event hour.

    This is the row set the traffic analyses build on.  It is a union of
    row-local maps over full scans: no shuffle unless `dedupe` removes repeated
    deliveries first.
    """
    return N.to_access_log(N.with_hour_job_id(N.good_rows(classified_all(spark, tables, zone=zone,
                                                                         dedupe=dedupe)), zone))


def quarantine_rejects(spark: SparkSession, tables: FeedTables, zone: str = times.LOG_ZONE) -> DataFrame:
    """Every rejected unit of the four message and log tables, with payload and reason."""
    from loghaul.plans import wordpress

    access = N.reject_rows(classified_all(spark, tables, zone=zone))
    sites = N.reject_rows(wordpress.classified_snapshots(tables.read(spark, "site_snapshots"), zone))
    return access.unionByName(sites)


def write_quarantine_scan(lake: Lake, rejects: DataFrame) -> str:
    """Store the rejects of a whole-table scan, replacing the previous scan's; returns the folder."""
    path = lake.path("quarantine_scan")
    rejects.select(*schemas.QUARANTINE_COLUMNS).write.mode("overwrite").partitionBy("feed").parquet(path)
    return path


EVENT_HOUR_TABLE = "access_logs_by_event_hour"


def store_rows_by_event_hour(spark: SparkSession, tables: FeedTables, lake: Lake,
                             start: str | datetime | None = None, end: str | datetime | None = None,
                             zone: str = times.LOG_ZONE) -> dict[str, int]:
    """Materialize R as an ORC table partitioned by event hour, decoding the feeds once.

    With `start` and `end`, only the event hours in [floor(start), end) are
    replaced (empty ones included) and other hours are untouched; without them
    every hour present in the feeds is written.  Reports then read the table
    (`read_rows_by_event_hour`) instead of decoding raw messages again.
    """
    rows = rebucket_by_event_hour(spark, tables, zone)
    if start is None or end is None:
        labels = None
    else:
        labels = [times.hour_label(h, zone) for h in times.hour_range(times.as_instant(start),
                                                                        times.as_instant(end))]
    return lake.replace_partitions(rows, EVENT_HOUR_TABLE, schemas.ACCESS_LOG, labels, rebalance=True)


def read_rows_by_event_hour(lake: Lake) -> DataFrame:
    return lake.read_orc(EVENT_HOUR_TABLE, schemas.ACCESS_LOG)
