"""Schemas of the feeds read and the tables written.

Every read passes an explicit schema, so folder columns never get inferred
types and a missing field reads as null instead of failing the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, TS, DT, B = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType(), T.DateType(), T.BooleanType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, *rest in fields
                         for nullable in [rest[0] if rest else True]])


# The 24 fields of a server log entry, in record order.
LOG_ENTRY_FIELDS = _struct(
    ("client_ip", S), ("client_id", S), ("remote_user", S), ("request_time", S),
    ("method", S), ("uri_stem", S), ("uri_query", S), ("http_version", S),
    ("status", I), ("bytes_sent", L, False), ("bytes_received", L, False),
    ("referrer", S), ("user_agent", S), ("keepalive_reqs", I), ("handler", S),
    ("file_name", S), ("proc_time_us", L), ("customer_id", S), ("site_name", S),
    ("server_name", S), ("server_port", I), ("log_source", S), ("log_type", S),
    ("record_uniq", S),
)

HOUR_FOLDER = _struct(("year", I), ("month", I), ("day", I), ("hour", I))
DAY_FOLDER = _struct(("year", I), ("month", I), ("day", I))

# Server logs of all four feeds in one table: entry fields, the feed, its folder.
SERVER_LOGS = T.StructType(LOG_ENTRY_FIELDS.fields + [T.StructField("feed", S)] + HOUR_FOLDER.fields)

# Archived collector messages (access batches, cache messages, site snapshots).
MESSAGES = _struct(("msg_offset", L), ("json", S), ("year", I), ("month", I), ("day", I))

ACCESS_LOG = _struct(
    ("product", S), ("account_id", S), ("hostname", S), ("client_ip", S),
    ("event_time", TS), ("method", S), ("uri_request", S), ("http_version", S),
    ("response_code", I), ("response_size", L), ("referrer", S), ("user_agent", S),
    ("request_duration", L), ("additional", S), ("job_id", S),
)
ACCESS_LOG_COLUMNS = [f.name for f in ACCESS_LOG.fields]

# Comments of the access-log table and its columns.
ACCESS_LOG_COMMENTS = {
    "product": "Hosting product that served the request",
    "account_id": "Hosting account that owns the site",
    "hostname": "Web server that answered",
    "client_ip": "Client address, IPv4 or IPv6, such as 192.0.2.7",
    "method": "HTTP method as sent",
    "uri_request": "Requested site and path with query, such as www.shop.example/cart?id=1",
    "http_version": "Protocol version as sent",
    "response_code": "HTTP status of the response",
    "response_size": "Bytes of the response",
    "referrer": "Page that links to the request, as sent by the client",
    "user_agent": "Client software, as sent by the client",
    "request_duration": "Whole seconds the request took",
    "additional": "What the feed sends beyond the other columns",
}

PLUGINS_MAP = T.MapType(S, _struct(("pnum", S), ("pname", S)))

WORDPRESS_SITES = _struct(
    ("product", S), ("hostname", S), ("event_time", TS), ("database_host", S),
    ("database_name", S), ("database_port", S), ("database_socket", S),
    ("database_version", S), ("last_post", TS), ("number_comments", I),
    ("number_posts", I), ("number_users", I), ("options_table", S),
    ("plugins_map", PLUGINS_MAP), ("theme", S), ("url", S), ("version", S), ("job_id", S),
)
WORDPRESS_COLUMNS = [f.name for f in WORDPRESS_SITES.fields]

LEDGER = _struct(("job", S), ("hour", TS), ("job_id", S), ("n_rows", L), ("run_id", S))
# Of one run and feed; the run loaded `hours` hours from `first_hour` on.
LOAD_COUNTS = _struct(("run_id", S), ("job", S), ("feed", S), ("first_hour", TS), ("hours", I), ("rows_read", L),
                      ("loaded", L), ("rejected", L))
# Partitions an erasure rewrote, the same with the run and table it belongs to, and finished runs.
ERASED = _struct(("job_id", S), ("rows_erased", L), ("rows_kept", L))
ERASURE_PLAN = T.StructType(_struct(("run_id", S), ("log_table", S)).fields + ERASED.fields)
ERASURE_RUN = _struct(("run_id", S))
CURSORS = _struct(("cursor_name", S), ("cursor_text", S))

QUARANTINE = _struct(
    ("feed", S), ("msg_offset", L), ("record_uniq", S), ("payload", S), ("reason", S), ("folder", S),
)
QUARANTINE_COLUMNS = [f.name for f in QUARANTINE.fields]

SITE_SNAPSHOT = _struct(
    ("msg_offset", L), ("year", I), ("month", I), ("day", I), ("product", S), ("hostname", S),
    ("event_time", TS), ("database_host", S), ("database_name", S), ("database_port", S),
    ("database_socket", S), ("database_version", S), ("last_post", TS), ("number_comments", I),
    ("number_posts", I), ("number_users", I), ("options_table", S), ("theme", S), ("url", S),
    ("version", S), ("plugins_shape", S), ("plugin_count", I),
)

INVENTORY_COLUMNS = [
    "url", "hostname", "event_time", "version", "theme", "database_host", "database_name",
    "database_version", "number_posts", "number_comments", "number_users", "last_post",
    "plugin_count", "msg_offset",
]


def ddl(schema: T.StructType, comments: dict[str, str] | None = None, skip: tuple[str, ...] = ()) -> str:
    """Column list for CREATE TABLE, with optional column comments."""
    comments = comments or {}
    parts = []
    for f in schema.fields:
        if f.name in skip:
            continue
        col = f"`{f.name}` {f.dataType.simpleString()}"
        if f.name in comments:
            col += " COMMENT '" + comments[f.name].replace("'", "\\'") + "'"
        parts.append(col)
    return ", ".join(parts)
