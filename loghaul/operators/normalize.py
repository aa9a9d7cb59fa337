"""Map each feed's records onto the common access-log schema.

The normalizers return a *classified* frame: every decoded record or server
row once, mapped to the target columns, with a `reason` that is null for a
good row and 'bad_json' or 'bad_event_time' for a reject.  Loads keep the
good rows and send the rest to the quarantine, so both come from one
definition.  Mapping is row-local: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loghaul import schemas
from loghaul.functions import casts, times
from loghaul.functions import json as J
from loghaul.operators.decode import explode_records
from loghaul.sources.feeds import SERVER_FEEDS, JsonFeed, ServerFeed, folder_label

DATA_COLUMNS = [c for c in schemas.ACCESS_LOG_COLUMNS if c != "job_id"]
TRACE_COLUMNS = ["feed", "msg_offset", "record_uniq", "payload", "reason", "folder",
                 "year", "month", "day", "hour"]
CLASSIFIED_COLUMNS = DATA_COLUMNS + TRACE_COLUMNS

BAD_JSON = "bad_json"
BAD_EVENT_TIME = "bad_event_time"


def classify_json_feed(messages: DataFrame, feed: JsonFeed, zone: str = times.LOG_ZONE) -> DataFrame:
    """Decode a JSON access feed and map its records (classified frame)."""
    recs = explode_records(messages, feed.batched, keep=["msg_offset", "json", "year", "month", "day"])
    rec = F.col("rec")

    def text(col: str) -> Column:
        return J.field_text(rec, feed.keys[col])

    event_time = times.parse_iso_instant(text("event_time"), zone)
    reason = F.when(F.col("bad_json"), F.lit(BAD_JSON)).when(event_time.isNull(), F.lit(BAD_EVENT_TIME))
    return recs.select(
        text("product").alias("product"),
        text("account_id").alias("account_id"),
        text("hostname").alias("hostname"),
        text("client_ip").alias("client_ip"),
        event_time.alias("event_time"),
        text("method").alias("method"),
        text("uri_request").alias("uri_request"),
        text("http_version").alias("http_version"),
        casts.text_to_int(text("response_code")).alias("response_code"),
        casts.text_to_long(text("response_size")).alias("response_size"),
        text("referrer").alias("referrer"),
        text("user_agent").alias("user_agent"),
        casts.text_to_long(text("request_duration")).alias("request_duration"),
        text("additional").alias("additional"),
        F.lit(feed.name).alias("feed"),
        F.col("msg_offset"),
        F.lit(None).cast("string").alias("record_uniq"),
        # Only rejects need the message text; good rows would carry it through every cache.
        F.when(reason.isNotNull(), F.col("json")).alias("payload"),
        reason.alias("reason"),
        folder_label(F.col("year"), F.col("month"), F.col("day")).alias("folder"),
        "year", "month", "day",
        F.lit(None).cast("int").alias("hour"),
    )


def _by_feed(feeds: Sequence[ServerFeed], value) -> Column:
    expr = None
    for f in feeds:
        branch = value(f)
        expr = F.when(F.col("feed") == f.name, branch) if expr is None else expr.when(F.col("feed") == f.name, branch)
    return expr


def classify_server_logs(logs: DataFrame, feeds: Sequence[ServerFeed] = SERVER_FEEDS,
                         zone: str = times.LOG_ZONE) -> DataFrame:
    """Map server-log rows of the given feeds in one pass (classified frame).

    Rows of other feeds are dropped.  Product and URI follow each feed's spec.
    """
    names = [f.name for f in feeds]
    event_time = times.parse_server_time(F.col("request_time"), zone)
    return logs.where(F.col("feed").isin(names)).select(
        _by_feed(feeds, lambda f: F.lit(f.product)).alias("product"),
        F.col("customer_id").alias("account_id"),
        F.col("server_name").alias("hostname"),
        "client_ip",
        event_time.alias("event_time"),
        "method",
        _by_feed(feeds, lambda f: f.uri()).alias("uri_request"),
        "http_version",
        F.col("status").alias("response_code"),
        F.col("bytes_sent").alias("response_size"),
        "referrer",
        "user_agent",
        F.lit(None).cast("bigint").alias("request_duration"),
        F.lit(None).cast("string").alias("additional"),
        "feed",
        F.lit(None).cast("bigint").alias("msg_offset"),
        "record_uniq",
        F.col("request_time").alias("payload"),
        F.when(event_time.isNull(), F.lit(BAD_EVENT_TIME)).alias("reason"),
        folder_label(F.col("year"), F.col("month"), F.col("day"), F.col("hour")).alias("folder"),
        "year", "month", "day", "hour",
    )


def good_rows(classified: DataFrame) -> DataFrame:
    """Rows that load: no reject reason."""
    return classified.where(F.col("reason").isNull())


def reject_rows(classified: DataFrame) -> DataFrame:
    """Rejected units with their raw payload, in quarantine layout."""
    return classified.where(F.col("reason").isNotNull()).select(*schemas.QUARANTINE_COLUMNS)


def fail_on_reject(classified: DataFrame, feed_label: str = "load") -> DataFrame:
    """Make the job stop at the first rejected unit (on_error='fail')."""
    return classified.withColumn(
        "reason",
        F.when(F.col("reason").isNotNull(),
               F.raise_error(F.concat(F.lit(f"{feed_label}: rejected "), F.col("feed"), F.lit(" row in "),
                                      F.col("folder"), F.lit(": "), F.col("reason"))).cast("string"))
        .otherwise(F.col("reason")),
    )


def with_hour_job_id(rows: DataFrame, zone: str = times.LOG_ZONE) -> DataFrame:
    """Label each good row with its own event hour (rebucketing)."""
    return rows.withColumn("job_id", times.hour_job_id(F.col("event_time"), zone))


def to_access_log(rows: DataFrame) -> DataFrame:
    return rows.select(*schemas.ACCESS_LOG_COLUMNS)
