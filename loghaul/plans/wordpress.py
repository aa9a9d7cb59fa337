"""WordPress site snapshots: decoding, the daily site load, backfill and inventory.

Snapshots arrive one JSON object per message in day folders that run one day
behind the event date.  The daily load for day T reads the previous day's
folder (the whole date moves back, so 1 June reads 31 May), keeps snapshots of
the 24 hours from T and writes one row per plugin entry into partition
yyyyMMdd of the site table.

The inventory keeps one row per site: its latest snapshot by event time, ties
broken by the larger message offset.  That rule is commutative, so merging
snapshots in any order or batch split gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loghaul import schemas
from loghaul.functions import casts, times
from loghaul.functions import json as J
from loghaul.operators import normalize as N
from loghaul.operators import plugins as P
from loghaul.operators import windows
from loghaul.sources.feeds import WORDPRESS, FeedTables, day_folder, folder_label, folder_predicate
from loghaul.sources.lake import Lake, new_run_id

DAILY_JOB = "wordpress_daily"
DAY = timedelta(days=1)


def decoded_snapshots(messages: DataFrame, zone: str = times.LOG_ZONE) -> DataFrame:
    """Every message with its parsed fields; `valid` is false when json is not an object."""
    keys = WORDPRESS.keys

    def text(col: str) -> Column:
        return J.field_text(F.col("_v"), keys[col])

    plugins = J.field(F.col("_v"), keys["plugins"])
    own = ["msg_offset", "json", "year", "month", "day"]
    staged = (messages.select(*own, J.framed(F.col("json")).alias("_frame"))
              .select(*own, J.message(F.col("_frame")).alias("_v")))
    shape = P.plugins_shape(F.col("_plugins"))
    return staged.select(
        "msg_offset", "json", "year", "month", "day",
        J.is_object(F.col("_v")).alias("valid"),
        text("product").alias("product"),
        text("hostname").alias("hostname"),
        times.parse_iso_instant(text("event_time"), zone).alias("event_time"),
        text("database_host").alias("database_host"),
        text("database_name").alias("database_name"),
        text("database_port").alias("database_port"),
        text("database_socket").alias("database_socket"),
        text("database_version").alias("database_version"),
        times.parse_iso_instant(text("last_post"), zone).alias("last_post"),
        casts.text_to_int(text("number_comments")).alias("number_comments"),
        casts.text_to_int(text("number_posts")).alias("number_posts"),
        casts.text_to_int(text("number_users")).alias("number_users"),
        text("options_table").alias("options_table"),
        text("theme").alias("theme"),
        text("url").alias("url"),
        text("version").alias("version"),
        plugins.alias("_plugins"),
    ).withColumn("plugins_shape", F.when(F.col("valid"), shape)).withColumn(
        "plugin_count", F.when(F.col("valid"), P.plugin_count(F.col("_plugins"), F.col("plugins_shape"))))


def decode_site_snapshots(spark: SparkSession, tables: FeedTables, zone: str = times.LOG_ZONE) -> DataFrame:
    """One typed row per valid snapshot message, with the shape of its plugins value."""
    d = decoded_snapshots(tables.read(spark, WORDPRESS.table), zone)
    return d.where("valid").select(*[f.name for f in schemas.SITE_SNAPSHOT.fields])


def classified_snapshots(messages: DataFrame, zone: str = times.LOG_ZONE) -> DataFrame:
    """Decoded snapshots with a reject `reason` and the quarantine trace columns."""
    d = decoded_snapshots(messages, zone)
    reason = (F.when(~F.col("valid"), F.lit(N.BAD_JSON))
              .when(F.col("event_time").isNull(), F.lit(N.BAD_EVENT_TIME)))
    return d.select(
        *[c for c in d.columns if c != "json"],
        F.lit(WORDPRESS.name).alias("feed"),
        F.lit(None).cast("string").alias("record_uniq"),
        # Only rejects need the message text; good snapshots would carry it through every cache.
        F.when(reason.isNotNull(), F.col("json")).alias("payload"),
        reason.alias("reason"),
        folder_label(F.col("year"), F.col("month"), F.col("day")).alias("folder"),
    )


def site_rows(good: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Site-by-plugin rows of good snapshots (site table columns minus job_id, plus `extra`)."""
    entries = P.plugin_entry_maps(F.col("_plugins"), F.col("plugins_shape"))
    return good.select("*", F.explode(entries).alias("_entries")).select(
        *[c for c in schemas.WORDPRESS_COLUMNS if c not in ("plugins_map", "job_id")],
        P.typed_plugins_map(F.col("_entries")).alias("plugins_map"),
        *extra,
    ).select(*[c for c in schemas.WORDPRESS_COLUMNS if c != "job_id"], *extra)


def _label_days(classified: DataFrame, covered: Sequence[datetime], boundary: str, zone: str,
                event_lag_days: int = 0) -> DataFrame:
    """Classified snapshots with the job_id of each covered day whose daily load keeps them, else null.

    With a lag, the load of a day keeps the snapshots of so many days before.
    """
    shifted = F.timestamp_micros(F.unix_micros("event_time") + event_lag_days * 86_400_000_000)
    if len(covered) == 1:  # a single day may start at any time
        kept = F.col("reason").isNull() & windows.day_filter(shifted, covered[0], boundary)
        return classified.withColumn("job_id", F.when(kept, times.day_label(covered[0], zone)))
    starts = [times.instant_lit(c) for c in covered]

    def kept_by(day: Column) -> Column:
        folder_ok = F.date_add(F.make_date("year", "month", "day"), WORDPRESS.partition_lag_days) == \
            times.local_date(day, zone)
        return F.when(F.col("reason").isNull() & day.isin(starts) & folder_ok, times.day_job_id(day, zone))

    staged = classified.withColumn("_day", times.floor_day(shifted, zone))
    day = F.col("_day")
    if boundary != windows.TRUNCATED:
        return staged.withColumn("job_id", kept_by(day)).drop("_day")
    following = day + F.expr("INTERVAL 1 DAY")
    late = shifted > following - F.expr("INTERVAL 1 HOUR")
    days = F.array_compact(F.array(kept_by(day), F.when(late, kept_by(following))))
    return staged.select(*classified.columns, F.explode_outer(days).alias("job_id"))


def _folders_for_days(days: Sequence[datetime], zone: str) -> Column:
    from loghaul.plans.loads import _days_predicate

    return _days_predicate({tuple(day_folder(d, zone, WORDPRESS.partition_lag_days).values()) for d in days})


def day_rows(spark: SparkSession, tables: FeedTables, t: str | datetime, boundary: str = windows.EXACT,
             zone: str = times.LOG_ZONE) -> DataFrame:
    """Site rows the daily load of T keeps (no write)."""
    t = times.as_instant(t)
    msgs = tables.read(spark, WORDPRESS.table).where(
        folder_predicate(day_folder(t, zone, WORDPRESS.partition_lag_days)))
    good = N.good_rows(classified_snapshots(msgs, zone)).where(windows.day_filter(F.col("event_time"), t, boundary))
    return site_rows(good).withColumn("job_id", F.lit(times.day_label(t, zone)))


def load_days(spark: SparkSession, tables: FeedTables, lake: Lake, days: Sequence[datetime],
              boundary: str = windows.EXACT, zone: str = times.LOG_ZONE,
              on_error: str = "quarantine", allow_missing: bool = False, event_lag_days: int = 0) -> dict[str, int]:
    """Replace the site-table partitions of `days`; quarantine; append ledger rows.

    A day whose input folder holds no rows fails the load before it writes,
    unless `allow_missing` is set.
    """
    windows.check_boundary(boundary)
    days = sorted(set(days))
    if not days:
        return {}
    msgs = tables.read(spark, WORDPRESS.table).where(_folders_for_days(days, zone))
    if not allow_missing:
        from loghaul.plans.loads import MissingInputError

        # One row per folder that a covered day reads.
        present = {tuple(r) for r in msgs.select("year", "month", "day").distinct().collect()}
        missing = [times.day_label(d, zone) for d in days
                   if tuple(day_folder(d, zone, WORDPRESS.partition_lag_days).values()) not in present]
        if missing:
            raise MissingInputError(f"no input for {', '.join(missing)}; pass allow_missing=True to load without it")
    classified = classified_snapshots(msgs, zone)
    if on_error == "fail":
        classified = N.fail_on_reject(classified, DAILY_JOB)
    labelled = _label_days(classified, days, boundary, zone, event_lag_days)
    held = (labelled.where(F.col("job_id").isNotNull() | F.col("reason").isNotNull())
            .persist(StorageLevel.MEMORY_AND_DISK))
    labels = [times.day_label(d, zone) for d in days]
    try:
        rows = site_rows(held.where(F.col("job_id").isNotNull()), extra=["job_id"])
        counts = lake.replace_partitions(rows, "wordpress_sites", schemas.WORDPRESS_SITES, labels,
                                         rebalance=len(days) > 1)
        sources = sorted({Lake.source_id(WORDPRESS.name, day_folder(d, zone, WORDPRESS.partition_lag_days))
                          for d in days})
        rejects = held.where(F.col("reason").isNotNull()).withColumn("hour", F.lit(None).cast("int"))
        lake.write_quarantine(rejects, sources)
    finally:
        held.unpersist()
    run_id = new_run_id()
    lake.append_ledger([(DAILY_JOB, d, times.day_label(d, zone), counts[times.day_label(d, zone)], run_id)
                        for d in days])
    return counts


def wordpress_daily(spark: SparkSession, tables: FeedTables, lake: Lake, t: str | datetime,
                    boundary: str = windows.EXACT, zone: str = times.LOG_ZONE, allow_missing: bool = False,
                    event_lag_days: int = 0) -> DataFrame:
    """Load one day of site snapshots into partition yyyyMMdd of the site table."""
    t = times.as_instant(t)
    load_days(spark, tables, lake, [t], boundary, zone, allow_missing=allow_missing, event_lag_days=event_lag_days)
    return read_site_partitions(lake, [times.day_label(t, zone)])


def wordpress_backfill_range(spark: SparkSession, tables: FeedTables, lake: Lake, start: str | datetime,
                             end: str | datetime, boundary: str = windows.EXACT,
                             zone: str = times.LOG_ZONE, allow_missing: bool = False) -> DataFrame:
    """Reload every day d (a local midnight) with floor_to_day(start) <= d < end in one job."""
    days = times.day_range(times.as_instant(start), times.as_instant(end), zone)
    load_days(spark, tables, lake, days, boundary, zone, allow_missing=allow_missing)
    return read_site_partitions(lake, [times.day_label(d, zone) for d in days])


def read_site_partitions(lake: Lake, job_ids: Sequence[str]) -> DataFrame:
    return lake.read_orc("wordpress_sites", schemas.WORDPRESS_SITES).where(F.col("job_id").isin(list(job_ids)))


def flatten_plugins(spark: SparkSession, tables: FeedTables, zone: str = times.LOG_ZONE) -> DataFrame:
    """Every plugin entry of every valid snapshot as its own row."""
    d = decoded_snapshots(tables.read(spark, WORDPRESS.table), zone).where("valid")
    entries = P.plugin_entry_maps(F.col("_plugins"), F.col("plugins_shape"))
    return (d.where(F.col("plugins_shape").isin(P.ARRAY, P.OBJECT))
            .select("msg_offset", "url", "event_time", F.explode(entries).alias("_m"))
            .select("msg_offset", "url", "event_time", F.explode("_m").alias("pnum", "pname")))


# ---------------------------------------------------------------------------
# Inventory
# ---------------------------------------------------------------------------


def latest_per_key(snapshots: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """For each key, the columns of the snapshot with the greatest (event_time, msg_offset).

    A `max_by` aggregate: partial aggregation runs before the shuffle, so a site
    with many snapshots costs one partial row per task, not one task.
    """
    order = F.struct("event_time", "msg_offset")
    payload = F.struct(*[c for c in columns if c not in keys])
    return (snapshots.groupBy(*keys).agg(F.max_by(payload, order).alias("_latest"))
            .select(*keys, "_latest.*"))


def inventory_from(snapshots: DataFrame) -> DataFrame:
    valid = snapshots.where(F.col("url").isNotNull() & F.col("event_time").isNotNull())
    return latest_per_key(valid, ["url"], schemas.INVENTORY_COLUMNS).select(*schemas.INVENTORY_COLUMNS)


def merge_inventory(current: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merge new snapshots into an inventory: a site's row changes only for a later snapshot."""
    new = inventory_from(snapshots)
    return inventory_from(current.select(*schemas.INVENTORY_COLUMNS).unionByName(new))


def site_inventory(spark: SparkSession, tables: FeedTables, zone: str = times.LOG_ZONE) -> DataFrame:
    return inventory_from(decode_site_snapshots(spark, tables, zone))


def _inventory_schema():
    from pyspark.sql import types as T

    fields = {f.name: f for f in schemas.SITE_SNAPSHOT.fields}
    return T.StructType([fields[c] for c in schemas.INVENTORY_COLUMNS] +
                        [T.StructField("inventory_version", T.LongType())])


def read_inventory(lake: Lake) -> DataFrame:
    """The current inventory: the newest complete version of the inventory table."""
    latest = lake.committed_version("site_inventory", "inventory_version")
    if latest is None:
        return lake.spark.createDataFrame([], _inventory_schema()).select(*schemas.INVENTORY_COLUMNS)
    return (lake.read_parquet("site_inventory", _inventory_schema())
            .where(F.col("inventory_version") == F.lit(latest)).select(*schemas.INVENTORY_COLUMNS))


def site_inventory_upsert(spark: SparkSession, tables: FeedTables, lake: Lake,
                          zone: str = times.LOG_ZONE) -> DataFrame:
    """Merge all snapshots into the inventory table of `lake`; return the new inventory.

    Each merge writes a new version folder; the previous version stays intact
    until the new one is complete, so a failed merge changes nothing.
    """
    latest = lake.committed_version("site_inventory", "inventory_version")
    current = read_inventory(lake)
    merged = merge_inventory(current, decode_site_snapshots(spark, tables, zone))
    version = (latest or 0) + 1
    merged.write.mode("overwrite").parquet(f"{lake.path('site_inventory')}/inventory_version={version}")
    return read_inventory(lake)


def latest_per_day(spark: SparkSession, tables: FeedTables, zone: str = times.LOG_ZONE) -> DataFrame:
    """Each url's latest snapshot per local day, with a `day` column."""
    snaps = decode_site_snapshots(spark, tables, zone).where(
        F.col("url").isNotNull() & F.col("event_time").isNotNull())
    snaps = snaps.withColumn("day", times.local_date(F.col("event_time"), zone))
    cols = [f.name for f in schemas.SITE_SNAPSHOT.fields] + ["day"]
    return latest_per_key(snaps, ["url", "day"], cols)


def wordpress_load_audit(spark: SparkSession, tables: FeedTables, start: str | datetime, end: str | datetime,
                         zone: str = times.LOG_ZONE) -> DataFrame:
    """Per covered day: snapshots the daily load reads, keeps, rejects and leaves out, and rows it writes.

    Counted over the folder each daily load reads (exact boundary), so
    loaded + rejected + out_of_window = snapshots_read.
    """
    days = times.day_range(times.as_instant(start), times.as_instant(end), zone)
    grid = spark.createDataFrame([(times.day_label(d, zone),) for d in days], "job_id string")
    if not days:
        return grid.select("job_id", *[F.lit(0).cast("bigint").alias(c) for c in
                                       ("snapshots_read", "loaded", "rejected", "out_of_window", "site_rows")],
                           F.lit(True).alias("input_missing"), F.lit("missing").alias("status"))
    msgs = tables.read(spark, WORDPRESS.table).where(_folders_for_days(days, zone))
    folder_day = F.date_add(F.make_date("year", "month", "day"), WORDPRESS.partition_lag_days)
    # A kept snapshot's day is that of its folder, so one aggregation over one decode counts everything.
    labelled = _label_days(classified_snapshots(msgs, zone), days, windows.EXACT, zone)
    kept = F.col("job_id").isNotNull()
    entries = F.size(P.plugin_entry_maps(F.col("_plugins"), F.col("plugins_shape")))
    counts = (labelled.groupBy(F.date_format(folder_day, "yyyyMMdd").alias("_folder_day"))
              .agg(F.count(F.lit(1)).alias("snapshots_read"), F.count_if(kept).alias("loaded"),
                   F.count_if(F.col("reason").isNotNull()).alias("rejected"), F.sum(F.when(kept, entries)).alias("site_rows")))
    out = grid.join(counts, grid["job_id"] == counts["_folder_day"], "left").select(
        "job_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                    for c in ("snapshots_read", "loaded", "rejected", "site_rows")])
    missing = F.col("snapshots_read") == 0
    return out.select(
        "job_id", "snapshots_read", "loaded", "rejected",
        (F.col("snapshots_read") - F.col("loaded") - F.col("rejected")).alias("out_of_window"), "site_rows",
        missing.alias("input_missing"),
        F.when(missing, "missing").when(F.col("rejected") > 0, "rejects").otherwise("ok").alias("status"))
