"""Feed definitions and readers.

A feed is data, not code: a `JsonFeed` or `ServerFeed` names its table, how
its messages are shaped, which keys map to which target column, its product
tag, URI rule and how many days its folders run behind.  One normalizer per
kind of feed handles all six access feeds.

Readers take paths and always apply an explicit schema.  The folder columns
(`year`, `month`, `day`, `hour`) are either Hive-style directories, which the
folder predicates prune, or plain columns, which the predicates push into the
Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loghaul import schemas
from loghaul.functions import times

# Name of Spark's built-in Avro file format class; the short name "avro" is only
# registered when the spark-avro module is on the classpath by name.
AVRO_FORMAT_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

# Target column -> JSON key, for the JSON access feeds.
ACCESS_JSON_KEYS = {
    "product": "prnm", "account_id": "cid", "hostname": "fqdn", "client_ip": "uip",
    "event_time": "event_time_iso8601", "method": "http_method", "uri_request": "dl",
    "http_version": "http_ver", "response_code": "res_code", "response_size": "res_size",
    "referrer": "dr", "user_agent": "us", "request_duration": "duration", "additional": "residual",
}
# The managed-WordPress cache feed names the account 'xid' and the agent 'ua'.
CACHE_JSON_KEYS = {**ACCESS_JSON_KEYS, "account_id": "xid", "user_agent": "ua"}

# Target column -> JSON key, for WordPress site snapshots.
SITE_JSON_KEYS = {
    "product": "prnm", "hostname": "fqdn", "event_time": "event_time_iso8601",
    "database_host": "db_host", "database_name": "db_name", "database_port": "db_port",
    "database_socket": "db_socket", "database_version": "db_version", "last_post": "last_post",
    "number_comments": "num_comments", "number_posts": "num_posts", "number_users": "num_users",
    "options_table": "options_table", "plugins": "plugins", "theme": "theme", "url": "url",
    "version": "version",
}


@dataclass(frozen=True)
class JsonFeed:
    """A feed of archived JSON messages filed in day folders."""

    name: str
    table: str
    keys: dict[str, str]
    batched: bool  # True: a message is an array of records (a bare object counts as one)
    partition_lag_days: int = 0


@dataclass(frozen=True)
class ServerFeed:
    """A server-log feed filed in hour folders."""

    name: str
    product: str
    uri_parts: tuple[str, ...]  # literal text or a LogEntry field name, concatenated
    partition_lag_days: int = 0
    table: str = "server_logs"

    def uri(self) -> Column:
        from loghaul.functions.text import concat_uri

        return concat_uri(*[F.col(p) if p in schemas.LOG_ENTRY_FIELDS.fieldNames() else F.lit(p)
                            for p in self.uri_parts])


ACCESS_JSON = JsonFeed("access_json", "access_batches", ACCESS_JSON_KEYS, batched=True)
CACHE_JSON = JsonFeed("cache_json", "cache_messages", CACHE_JSON_KEYS, batched=False)
APACHE_2G = ServerFeed("apache_2g", "2gh-linux", ("http://", "uri_stem", "uri_query"))
APACHE_4G = ServerFeed("apache_4g", "4gh-linux", ("http://", "uri_stem", "uri_query"))
IIS6 = ServerFeed("iis6", "2gh-windows", ("uri_stem", "uri_query"), partition_lag_days=1)
IIS7 = ServerFeed("iis7", "4gh-windows", ("http://", "site_name", "uri_stem", "uri_query"))
WORDPRESS = JsonFeed("wordpress", "site_snapshots", SITE_JSON_KEYS, batched=False, partition_lag_days=1)

JSON_FEEDS = (ACCESS_JSON, CACHE_JSON)
SERVER_FEEDS = (APACHE_2G, APACHE_4G, IIS6, IIS7)
ACCESS_FEEDS = JSON_FEEDS + SERVER_FEEDS
FEEDS_BY_NAME = {f.name: f for f in ACCESS_FEEDS + (WORDPRESS,)}


@dataclass(frozen=True)
class FeedTables:
    """Where the feed tables live and in which file format.

    `paths` maps a table name to a file or directory; by default a table named
    `t` is `<root>/t.parquet`.  Server logs may be Avro; the JSON feeds are
    Parquet with a `json` column.

    Where each server feed has a folder tree of its own, `server_roots` maps the
    feeds' names to them.  Their records need no `feed` column: it is the name.
    """

    root: str
    paths: dict[str, str] = field(default_factory=dict)
    server_format: str = "parquet"
    server_roots: dict[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return self.paths.get(table, os.path.join(self.root, f"{table}.parquet"))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        schema = {
            "server_logs": schemas.SERVER_LOGS,
            "access_batches": schemas.MESSAGES,
            "cache_messages": schemas.MESSAGES,
            "site_snapshots": schemas.MESSAGES,
            "load_ledger": schemas.LEDGER,
            "hour_cursors": schemas.CURSORS,
        }.get(table)
        if table == "server_logs" and self.server_roots:
            return self._server_feeds(spark)
        if table == "server_logs" and self.server_format == "avro":
            return read_avro(spark, self.path(table), schema)
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table))

    def _server_feeds(self, spark: SparkSession) -> DataFrame:
        own = schemas.T.StructType([f for f in schemas.SERVER_LOGS if f.name != "feed"])
        feeds = []
        for name, root in self.server_roots.items():
            logs = (read_avro(spark, root, own) if self.server_format == "avro"
                    else spark.read.schema(own).parquet(root))
            feeds.append(logs.withColumn("feed", F.lit(name)).select(*schemas.SERVER_LOGS.fieldNames()))
        return reduce(DataFrame.unionByName, feeds)


def read_avro(spark: SparkSession, path: str, schema=schemas.SERVER_LOGS) -> DataFrame:
    """Scan Avro server logs with a reader schema; fields missing from a file read as null."""
    try:
        return spark.read.format("avro").schema(schema).load(path)
    except Exception:
        return spark.read.format(AVRO_FORMAT_CLASS).schema(schema).load(path)


# ---------------------------------------------------------------------------
# Folder selection
# ---------------------------------------------------------------------------


def day_folder(t: datetime, zone: str = times.LOG_ZONE, lag_days: int = 0) -> dict[str, int]:
    parts = times.calendar_parts(t, zone, lag_days)
    return {k: parts[k] for k in ("year", "month", "day")}


def hour_folder(t: datetime, zone: str = times.LOG_ZONE, lag_days: int = 0) -> dict[str, int]:
    return times.calendar_parts(t, zone, lag_days)


def folder_predicate(folder: dict[str, int]) -> Column:
    """Equality on folder columns; prunes Hive-style directories or pushes into the scan."""
    cond = F.lit(True)
    for k, v in folder.items():
        cond = cond & (F.col(k) == F.lit(v))
    return cond


def feed_folder(feed: JsonFeed | ServerFeed, t: datetime, zone: str = times.LOG_ZONE) -> dict[str, int]:
    """The folder an hourly (server) or daily (JSON) load of `t` reads for `feed`."""
    if isinstance(feed, ServerFeed):
        return hour_folder(t, zone, feed.partition_lag_days)
    return day_folder(t, zone, feed.partition_lag_days)


def folder_label(year: Column, month: Column, day: Column, hour: Column | None = None) -> Column:
    """'year=Y/month=M/day=D[/hour=H]' text of a row's folder."""
    parts = [F.lit("year="), year.cast("string"), F.lit("/month="), month.cast("string"),
             F.lit("/day="), day.cast("string")]
    if hour is not None:
        parts += [F.lit("/hour="), hour.cast("string")]
    return F.concat(*parts)
