"""Data-quality reports on the raw feeds: misfiled rows, redeliveries, schema drift,
values that fail their casts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loghaul.functions import casts, times
from loghaul.functions import json as J
from loghaul.operators.decode import explode_records
from loghaul.sources.feeds import (
    ACCESS_JSON,
    CACHE_JSON,
    SERVER_FEEDS,
    WORDPRESS,
)

ZONE = times.LOG_ZONE


def _lagged_folder_hour(zone: str) -> Column:
    """Folder hour of a server row, moved later by its feed's folder lag."""
    expr = None
    for f in SERVER_FEEDS:
        v = times.folder_hour(F.col("year"), F.col("month"), F.col("day"), F.col("hour"), zone,
                              lag_days=f.partition_lag_days)
        expr = F.when(F.col("feed") == f.name, v) if expr is None else expr.when(F.col("feed") == f.name, v)
    # Feeds without a spec are read as filed on their event date.
    return expr.otherwise(times.folder_hour(F.col("year"), F.col("month"), F.col("day"), F.col("hour"), zone))


def filing_offsets(server_logs: DataFrame, zone: str = ZONE) -> DataFrame:
    """Server rows with a valid request time, with folder and event hours and their offset."""
    et = times.parse_server_time(F.col("request_time"), zone)
    folder = _lagged_folder_hour(zone)
    event_hour = times.floor_hour(et, zone)
    return (server_logs.select("feed", "record_uniq", folder.alias("_folder"), event_hour.alias("_event"))
            .where(F.col("_event").isNotNull())
            .select("feed", "record_uniq",
                    times.hour_job_id(F.col("_folder"), zone).alias("folder_job_id"),
                    times.hour_job_id(F.col("_event"), zone).alias("event_job_id"),
                    ((F.unix_seconds(F.col("_folder")) - F.unix_seconds(F.col("_event"))) / 3600)
                    .cast("int").alias("offset_hours")))


def misfiled_rows(server_logs: DataFrame, zone: str = ZONE) -> DataFrame:
    return filing_offsets(server_logs, zone).where(F.col("offset_hours") != 0)


def filing_lag_histogram(server_logs: DataFrame, zone: str = ZONE) -> DataFrame:
    return (filing_offsets(server_logs, zone).groupBy("feed", "offset_hours")
            .agg(F.count(F.lit(1)).alias("rows")))


def duplicate_deliveries(messages: dict[str, DataFrame]) -> DataFrame:
    """Message offsets delivered more than once, per table."""
    parts = [df.groupBy("msg_offset").agg(F.count(F.lit(1)).alias("copies"))
             .where(F.col("copies") > 1).select(F.lit(name).alias("table_name"), "msg_offset", "copies")
             for name, df in messages.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _records(messages: DataFrame, batched: bool) -> DataFrame:
    keep = [c for c in ("msg_offset", "year", "month", "day") if c in messages.columns]
    return explode_records(messages, batched, keep=keep).where(~F.col("bad_json"))


def unknown_json_keys(access: DataFrame, cache: DataFrame, sites: DataFrame) -> DataFrame:
    """Top-level keys of decoded records that the feed's mapping does not read."""
    specs = [("access_batches", access, ACCESS_JSON.batched, sorted(set(ACCESS_JSON.keys.values()))),
             ("cache_messages", cache, CACHE_JSON.batched, sorted(set(CACHE_JSON.keys.values()))),
             ("site_snapshots", sites, WORDPRESS.batched, sorted(set(WORDPRESS.keys.values())))]
    parts = []
    for name, df, batched, known in specs:
        keys = F.array_except(F.coalesce(J.object_keys(F.col("rec")), F.array().cast("array<string>")),
                              F.array(*[F.lit(k) for k in known]))
        parts.append(_records(df, batched).select(F.lit(name).alias("table_name"),
                                                  F.explode(keys).alias("json_key")))
    return (reduce(lambda a, b: a.unionByName(b), parts)
            .groupBy("table_name", "json_key").agg(F.count(F.lit(1)).alias("records")))


def _cast_checks(text: dict[str, Column], typed: dict[str, Column]) -> Column:
    return F.array(*[F.struct(F.lit(k).alias("field"), text[k].isNotNull().alias("present"),
                              casts.is_invalid_cast(text[k], typed[k]).alias("invalid")) for k in text])


def invalid_value_report(access: DataFrame, cache: DataFrame, server_logs: DataFrame, sites: DataFrame,
                         zone: str = ZONE) -> DataFrame:
    """Per feed and field, present values whose cast gives null or a reject."""
    rec = F.col("rec")
    parts = []
    for feed, df in ((ACCESS_JSON, access), (CACHE_JSON, cache)):
        text = {k: J.field_text(rec, k) for k in ("res_code", "res_size", "duration", "event_time_iso8601")}
        typed = {"res_code": casts.text_to_int(text["res_code"]),
                 "res_size": casts.text_to_long(text["res_size"]),
                 "duration": casts.text_to_long(text["duration"]),
                 "event_time_iso8601": times.parse_iso_instant(text["event_time_iso8601"], zone)}
        parts.append(_records(df, feed.batched).select(F.lit(feed.name).alias("feed"),
                                                       F.explode(_cast_checks(text, typed)).alias("c")))
    rt = F.col("request_time")
    parts.append(server_logs.select(F.col("feed"), F.explode(_cast_checks(
        {"request_time": rt}, {"request_time": times.parse_server_time(rt, zone)})).alias("c")))
    wp = {k: J.field_text(rec, k) for k in ("event_time_iso8601", "last_post", "num_comments", "num_posts",
                                             "num_users")}
    wp_typed = {"event_time_iso8601": times.parse_iso_instant(wp["event_time_iso8601"], zone),
                "last_post": times.parse_iso_instant(wp["last_post"], zone),
                **{k: casts.text_to_int(wp[k]) for k in ("num_comments", "num_posts", "num_users")}}
    parts.append(_records(sites, WORDPRESS.batched).select(F.lit(WORDPRESS.name).alias("feed"),
                                                           F.explode(_cast_checks(wp, wp_typed)).alias("c")))
    return (reduce(lambda a, b: a.unionByName(b), parts)
            .groupBy("feed", F.col("c.field").alias("field"))
            .agg(F.count_if("c.invalid").alias("invalid"), F.count_if("c.present").alias("present"))
            .where(F.col("invalid") > 0))


def json_arrival_lag(access: DataFrame, cache: DataFrame, sites: DataFrame, zone: str = ZONE) -> DataFrame:
    """Per JSON feed, records by how many days their folder date is after their event date.

    Folder dates of site snapshots are moved one day forward first (their
    folders run a day behind), so 0 means filed as expected for every feed.  Records
    with an invalid event time are not counted.
    """
    parts = []
    for feed, df in ((ACCESS_JSON, access), (CACHE_JSON, cache), (WORDPRESS, sites)):
        recs = _records(df.select("msg_offset", "json", "year", "month", "day"), feed.batched)
        et = times.parse_iso_instant(J.field_text(F.col("rec"), feed.keys["event_time"]), zone)
        folder = F.date_add(F.make_date("year", "month", "day"), feed.partition_lag_days)
        parts.append(recs.select(F.lit(feed.name).alias("feed"),
                                 F.datediff(folder, times.local_date(et, zone)).alias("lag_days"))
                     .where(F.col("lag_days").isNotNull()))
    return (reduce(lambda a, b: a.unionByName(b), parts)
            .groupBy("feed", "lag_days").agg(F.count(F.lit(1)).alias("records")))


def feed_hour_gaps(classified: DataFrame, zone: str = ZONE) -> DataFrame:
    """Per feed, event hours between its first and last hour that hold no good row.

    The feed's hours are put in order, and the hours between two neighbours are
    the gap, so the rows are read once.  The order is over hours, not rows.
    """
    present = (classified.where(F.col("reason").isNull())
               .select("feed", times.floor_hour(F.col("event_time"), zone).alias("_hour")).distinct())
    following = F.lead("_hour").over(Window.partitionBy("feed").orderBy("_hour"))
    hour = F.expr("INTERVAL 1 HOUR")
    return (present.withColumn("_next", following).where(F.col("_next") > F.col("_hour") + hour)
            .select("feed", F.explode(F.sequence(F.col("_hour") + hour, F.col("_next") - hour, hour)).alias("hour"))
            .withColumn("job_id", times.hour_job_id(F.col("hour"), zone)))
