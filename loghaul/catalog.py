"""Ready-to-run loads and reports over a folder of feed tables.

Each function takes a session and the folder holding the feed tables
(`server_logs`, `access_batches`, `cache_messages`, `site_snapshots`,
`load_ledger`, `hour_cursors`, one `<name>.parquet` each) and returns a
DataFrame.  Loads that write (hourly, daily, backfills, streams) write into a
fresh `Lake` below the session's `spark.checkpoint.dir` and return what they
wrote, read back.

Time parameters default to the saved cursors: the hourly load takes the hour
of cursor `access_hourly`, the daily load the day of cursor
`wordpress_daily`, and range jobs run from cursor `access_reprocess` up to
cursor `access_hourly`.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loghaul.functions import times
from loghaul.plans import graphs, loads, models, ops, quality, site_care, sites, sketches, traffic, wordpress
from loghaul.sources.feeds import FeedTables
from loghaul.sources.lake import Lake
from loghaul.streaming import changelog
from loghaul.streaming import jobs as streams

HOURLY_CURSOR = "access_hourly"
REPROCESS_CURSOR = "access_reprocess"
DAILY_CURSOR = "wordpress_daily"


def _tables(tables_dir: str) -> FeedTables:
    return FeedTables(tables_dir)


def saved_cursor(spark: SparkSession, tables_dir: str, name: str) -> datetime:
    """The instant a saved cursor names (the cursor table has one row per name)."""
    rows = (_tables(tables_dir).read(spark, "hour_cursors").where(F.col("cursor_name") == name)
            .select("cursor_text").collect())
    if not rows:
        raise ValueError(f"no saved cursor named {name!r}")
    return times.parse_process_time(rows[0]["cursor_text"])


def _range(spark: SparkSession, tables_dir: str) -> tuple[datetime, datetime]:
    return (saved_cursor(spark, tables_dir, REPROCESS_CURSOR), saved_cursor(spark, tables_dir, HOURLY_CURSOR))


def _hour(spark: SparkSession, tables_dir: str) -> datetime:
    return times.floor_to_hour(saved_cursor(spark, tables_dir, HOURLY_CURSOR))


def rows_by_event_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R: every good access row of all six feeds, labelled with its own event hour."""
    return loads.rebucket_by_event_hour(spark, _tables(tables_dir))


# -- normalizers and loads ---------------------------------------------------


def _single_feed(spark: SparkSession, tables_dir: str, feed_name: str, **opts) -> DataFrame:
    from loghaul.sources.feeds import FEEDS_BY_NAME

    return loads.hour_rows(spark, _tables(tables_dir), _hour(spark, tables_dir), loads.LoadOptions(**opts),
                           feeds=[FEEDS_BY_NAME[feed_name]])


def normalize_access_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the shared-hosting JSON access feed that the load of the cursor hour keeps (no write)."""
    return _single_feed(spark, tables_dir, "access_json")


def normalize_cache_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the managed-WordPress cache feed that the load of the cursor hour keeps (no write)."""
    return _single_feed(spark, tables_dir, "cache_json")


def normalize_apache_2g(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the 2g Apache logs for the cursor hour, tagged 2gh-linux (no write)."""
    return _single_feed(spark, tables_dir, "apache_2g")


def normalize_apache_4g(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the 4g Apache logs for the cursor hour, tagged 4gh-linux (no write)."""
    return _single_feed(spark, tables_dir, "apache_4g")


def normalize_iis6(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the IIS 6 logs for the cursor hour, read from the previous day's folder, tagged 2gh-windows."""
    return _single_feed(spark, tables_dir, "iis6")


def normalize_iis7(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the IIS 7 logs for the cursor hour, tagged 4gh-windows, with the site in the URI."""
    return _single_feed(spark, tables_dir, "iis7")


def access_logs_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the cursor hour; fails before writing when a feed folder is empty."""
    lake = Lake.under_checkpoint_dir(spark)
    return loads.access_logs_hourly(spark, _tables(tables_dir), lake, _hour(spark, tables_dir))


def access_logs_hourly_allow_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the cursor hour without the feeds whose folder is empty."""
    lake = Lake.under_checkpoint_dir(spark)
    return loads.access_logs_hourly(spark, _tables(tables_dir), lake, _hour(spark, tables_dir),
                                    loads.LoadOptions(allow_missing=True))


def backfill_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the hours from the reprocess cursor up to the hourly cursor in one job; returns what was written."""
    start, end = _range(spark, tables_dir)
    lake = Lake.under_checkpoint_dir(spark)
    return loads.backfill_range(spark, _tables(tables_dir), lake, start, end,
                                loads.LoadOptions(allow_missing=True))


def rebucket_by_event_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every good access row of the six feeds, labelled with its own event hour."""
    return rows_by_event_hour(spark, tables_dir)


def dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event-hour rows after dropping repeated message deliveries and repeated server rows."""
    return ops.dedupe_redeliveries(spark, _tables(tables_dir))


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected message or row of the four feed tables with payload, reason and folder."""
    lake = Lake.under_checkpoint_dir(spark)
    path = loads.write_quarantine_scan(lake, loads.quarantine_rejects(spark, _tables(tables_dir)))
    from loghaul import schemas

    return spark.read.schema(schemas.QUARANTINE).parquet(path).select(*schemas.QUARANTINE_COLUMNS)


def decode_access_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every batched access message, each known key as text."""
    from loghaul.plans import decoding

    return decoding.decode_access_batches(_tables(tables_dir).read(spark, "access_batches"))


def pending_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ended hours from the reprocess cursor to the hourly cursor that the ledger shows as not loaded."""
    start, end = _range(spark, tables_dir)
    ledger = _tables(tables_dir).read(spark, "load_ledger")
    return ops.pending_hours(spark, ledger, start, end, now=datetime.now(timezone.utc))


def parse_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved cursor, whether it parses, and the hour it would load next."""
    return ops.parse_cursors(_tables(tables_dir).read(spark, "hour_cursors"))


def load_next_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the hourly cursor's hour into a lake seeded with the ledger and cursors, then advance the cursor."""
    tables = _tables(tables_dir)
    lake = Lake.under_checkpoint_dir(spark).seed(tables.read(spark, "load_ledger"),
                                                 tables.read(spark, "hour_cursors"))
    return ops.load_next_hour(spark, tables, lake, HOURLY_CURSOR, now=datetime.now(timezone.utc))


def load_next_site_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the daily cursor's day of site snapshots into a lake seeded with the ledger and cursors, then advance it."""
    tables = _tables(tables_dir)
    lake = Lake.under_checkpoint_dir(spark).seed(tables.read(spark, "load_ledger"),
                                                 tables.read(spark, "hour_cursors"))
    return ops.load_next_site_day(spark, tables, lake, DAILY_CURSOR, now=datetime.now(timezone.utc))


def quarantine_table(spark: SparkSession, tables_dir: str, start: str = "2025-05-04 00:00 -0700",
                     end: str = "2025-05-11 00:00 -0700") -> DataFrame:
    """The quarantine after loading all hours and days of a range: each reject once, by the folder it came from."""
    tables, lake = _tables(tables_dir), Lake.under_checkpoint_dir(spark)
    loads.backfill_range(spark, tables, lake, start, end, loads.LoadOptions(allow_missing=True))
    wordpress.wordpress_backfill_range(spark, tables, lake, start, end, allow_missing=True)
    return lake.rejects_by_slice()


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and hour of the range: rows read, loaded, rejected, out of window, and missing input."""
    start, end = _range(spark, tables_dir)
    return ops.load_audit(spark, _tables(tables_dir), start, end)


def ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each committed hourly load in the ledger next to the rows a reload of its hour gives now."""
    tables = _tables(tables_dir)
    return ops.ledger_reconciliation(spark, tables, tables.read(spark, "load_ledger"))


def hourly_load_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of the range: rows the folder-based load keeps against rows of that event hour."""
    start, end = _range(spark, tables_dir)
    return ops.hourly_load_loss(spark, _tables(tables_dir), start, end)


# -- WordPress ------------------------------------------------------------------


def wordpress_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the daily cursor's day of site snapshots, one row per plugin entry, into its partition."""
    lake = Lake.under_checkpoint_dir(spark)
    return wordpress.wordpress_daily(spark, _tables(tables_dir), lake, saved_cursor(spark, tables_dir, DAILY_CURSOR),
                                     allow_missing=True)


def wordpress_backfill_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the days from the first committed daily load up to the daily cursor."""
    start, end = _daily_range(spark, tables_dir)
    lake = Lake.under_checkpoint_dir(spark)
    return wordpress.wordpress_backfill_range(spark, _tables(tables_dir), lake, start, end, allow_missing=True)


def _daily_range(spark: SparkSession, tables_dir: str) -> tuple[datetime, datetime]:
    """From the first committed daily load up to the daily cursor."""
    first = (_tables(tables_dir).read(spark, "load_ledger").where(F.col("job") == wordpress.DAILY_JOB)
             .agg(F.min(F.unix_seconds("hour"))).collect()[0][0])
    end = saved_cursor(spark, tables_dir, DAILY_CURSOR)
    return (datetime.fromtimestamp(first, timezone.utc) if first is not None else end), end


def wordpress_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day from the first committed daily load to the daily cursor: snapshots read, kept, rejected."""
    start, end = _daily_range(spark, tables_dir)
    return wordpress.wordpress_load_audit(spark, _tables(tables_dir), start, end)


def decode_site_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per valid site snapshot, with the shape and entry count of its plugins."""
    return wordpress.decode_site_snapshots(spark, _tables(tables_dir))


def flatten_plugins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every plugin entry of every valid site snapshot as its own row."""
    return wordpress.flatten_plugins(spark, _tables(tables_dir))


def site_inventory_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all snapshots into an inventory table: one row per site holding its latest snapshot."""
    lake = Lake.under_checkpoint_dir(spark)
    return wordpress.site_inventory_upsert(spark, _tables(tables_dir), lake)


def _inventory(spark, tables_dir):
    return wordpress.site_inventory(spark, _tables(tables_dir))


def site_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each site's WordPress version, theme and database version."""
    return sites.site_history_scd2(wordpress.decode_site_snapshots(spark, _tables(tables_dir)))


def plugin_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and plugin: the sites carrying it and their share of the day's sites."""
    msgs = _tables(tables_dir).read(spark, "site_snapshots")
    return sites.plugin_popularity(wordpress.decoded_snapshots(msgs).where("valid"))


def wordpress_version_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and WordPress version: the sites whose last snapshot of the day runs it."""
    return sites.wordpress_version_census(wordpress.latest_per_day(spark, _tables(tables_dir)))


def stale_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sites whose last post is over a year before their latest snapshot, or unknown."""
    return sites.stale_sites(_inventory(spark, tables_dir))


def plugin_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plugins added to or removed from each site between consecutive snapshot days."""
    t = _tables(tables_dir)
    return sites.plugin_changes(wordpress.latest_per_day(spark, t), wordpress.flatten_plugins(spark, t))


def database_host_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per database host and day: sites served and their posts and comments."""
    return sites.database_host_load(wordpress.latest_per_day(spark, _tables(tables_dir)))


def theme_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sites per theme, names compared trimmed and lower-cased."""
    return sites.theme_distribution(_inventory(spark, tables_dir))


def sites_per_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web server: current sites and their users and posts."""
    return sites.sites_per_server(_inventory(spark, tables_dir))


def shared_database_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database host and name pairs claimed by more than one site."""
    return sites.shared_database_names(wordpress.decode_site_snapshots(spark, _tables(tables_dir)))


def site_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and day: posts, comments and users and their change since the previous snapshot day."""
    return sites.site_growth(wordpress.latest_per_day(spark, _tables(tables_dir)))


def plugin_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of plugins installed together on current sites, with the number of such sites."""
    t = _tables(tables_dir)
    return sites.plugin_cooccurrence(wordpress.site_inventory(spark, t), wordpress.flatten_plugins(spark, t))


def traffic_per_wordpress_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily requests and bytes per known site, matching request hosts to site hosts."""
    return traffic.traffic_per_wordpress_site(rows_by_event_hour(spark, tables_dir), _inventory(spark, tables_dir))


def dormant_sites_with_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stale sites that still receive requests, with their total requests and bytes."""
    inventory = _inventory(spark, tables_dir)
    return sites.dormant_sites_with_traffic(
        sites.stale_sites(inventory),
        traffic.traffic_per_wordpress_site(rows_by_event_hour(spark, tables_dir), inventory))


def outdated_site_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sites below the highest WordPress version in use, with the account to notify."""
    return site_care.outdated_site_notices(rows_by_event_hour(spark, tables_dir), _inventory(spark, tables_dir))


# -- traffic reports over R ---------------------------------------------------------


def _over_r(report):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return report(rows_by_event_hour(spark, tables_dir))

    run.__name__ = report.__name__
    run.__doc__ = report.__doc__
    return run


hourly_traffic_rollup = _over_r(traffic.hourly_traffic_rollup)
account_daily_bandwidth = _over_r(traffic.account_daily_bandwidth)
status_code_distribution = _over_r(traffic.status_code_distribution)
top_uris_per_account = _over_r(traffic.top_uris_per_account)
error_rate_by_server = _over_r(traffic.error_rate_by_server)
distinct_clients_per_account = _over_r(traffic.distinct_clients_per_account)
top_referrer_hosts = _over_r(traffic.top_referrer_hosts)
top_user_agents = _over_r(traffic.top_user_agents)
peak_hour_per_account = _over_r(traffic.peak_hour_per_account)
method_mix_by_product = _over_r(traffic.method_mix_by_product)
client_ip_top_talkers = _over_r(traffic.client_ip_top_talkers)
running_bandwidth_per_account = _over_r(traffic.running_bandwidth_per_account)
new_client_ips_per_day = _over_r(traffic.new_client_ips_per_day)
hourly_active_accounts = _over_r(traffic.hourly_active_accounts)
response_size_stats_by_product = _over_r(traffic.response_size_stats_by_product)
status_class_pivot_by_server = _over_r(traffic.status_class_pivot_by_server)
sessionize_clients = _over_r(traffic.sessionize_clients)
bot_request_share = _over_r(traffic.bot_request_share)
top_accounts_by_requests = _over_r(traffic.top_accounts_by_requests)
response_size_histogram = _over_r(traffic.response_size_histogram)
approx_distinct_clients_per_account = _over_r(sketches.approx_distinct_clients_per_account)
approx_response_size_quantiles = _over_r(sketches.approx_response_size_quantiles)
approx_duration_quantiles = _over_r(sketches.approx_duration_quantiles)
login_attack_sources = _over_r(site_care.login_attack_sources)
broken_link_report = _over_r(site_care.broken_link_report)
approx_top_uris = _over_r(sketches.approx_top_uris)
sampled_access_logs = _over_r(sketches.sampled_access_logs)
referrer_graph_pagerank = _over_r(graphs.referrer_graph_pagerank)
account_ip_components = _over_r(graphs.account_ip_components)
client_traffic_clusters = _over_r(models.client_traffic_clusters)
traffic_anomaly_detection = _over_r(models.traffic_anomaly_detection)
hourly_traffic_forecast = _over_r(models.hourly_traffic_forecast)


# -- data quality ----------------------------------------------------------------------


def misfiled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server-log rows filed under a folder hour other than their event hour."""
    return quality.misfiled_rows(_tables(tables_dir).read(spark, "server_logs"))


def filing_lag_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server-log feed: rows by hours between their event hour and their folder hour."""
    return quality.filing_lag_histogram(_tables(tables_dir).read(spark, "server_logs"))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message offsets delivered more than once, per JSON feed table."""
    t = _tables(tables_dir)
    return quality.duplicate_deliveries({n: t.read(spark, n) for n in
                                         ("access_batches", "cache_messages", "site_snapshots")})


def json_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per JSON feed: records by days between their folder date and their event date."""
    t = _tables(tables_dir)
    return quality.json_arrival_lag(t.read(spark, "access_batches"), t.read(spark, "cache_messages"),
                                    t.read(spark, "site_snapshots"))


def feed_hour_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per access feed, event hours between its first and last hour with no good row."""
    return quality.feed_hour_gaps(loads.classified_all(spark, _tables(tables_dir)))


def unknown_json_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys of decoded records that no mapping reads, per table."""
    t = _tables(tables_dir)
    return quality.unknown_json_keys(t.read(spark, "access_batches"), t.read(spark, "cache_messages"),
                                     t.read(spark, "site_snapshots"))


def invalid_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and field: present values that fail their cast, against all present values."""
    t = _tables(tables_dir)
    return quality.invalid_value_report(t.read(spark, "access_batches"), t.read(spark, "cache_messages"),
                                        t.read(spark, "server_logs"), t.read(spark, "site_snapshots"))


# -- streaming ------------------------------------------------------------------------


def _stream_lake(spark: SparkSession) -> Lake:
    return Lake.under_checkpoint_dir(spark)


def stream_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the feeds as a stream (to completion) into event-hour partitions; returns the rows."""
    from loghaul import schemas

    lake = _stream_lake(spark)
    out = lake.path("stream_access_logs")
    streams.run_to_completion(streams.stream_access_logs(spark, _tables(tables_dir), out, lake.path("stream_rejects"),
                                                         lake.path("_checkpoints/stream_access_logs")))
    return changelog.read_rows(spark, out, schemas.ACCESS_LOG)


def stream_site_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest site snapshots as a stream into event-day partitions; returns the rows."""
    from loghaul import schemas

    lake = _stream_lake(spark)
    out = lake.path("stream_site_snapshots")
    streams.run_to_completion(streams.stream_site_snapshots(spark, _tables(tables_dir), out,
                                                            lake.path("stream_site_rejects"),
                                                            lake.path("_checkpoints/stream_site_snapshots")))
    return changelog.read_rows(spark, out, schemas.WORDPRESS_SITES)


def stream_dedupe_server_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest server logs as a stream, one row per record id; returns the rows."""
    from pyspark.sql import types as T

    from loghaul import schemas

    lake = _stream_lake(spark)
    out = lake.path("stream_dedupe_server_logs")
    streams.run_to_completion(streams.stream_dedupe_server_logs(spark, _tables(tables_dir), out,
                                                                lake.path("stream_server_rejects"),
                                                                lake.path("_checkpoints/stream_dedupe")))
    fields = {f.name: f for f in schemas.ACCESS_LOG.fields}
    fields["record_uniq"] = T.StructField("record_uniq", T.StringType())
    return spark.read.schema(T.StructType([fields[c] for c in streams.DEDUPED_COLUMNS])).orc(out)


def stream_requests_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-minute request and byte counts per product, read as the final upserted table."""
    lake = _stream_lake(spark)
    table = lake.path("requests_per_minute")
    streams.run_to_completion(streams.stream_requests_per_minute(spark, _tables(tables_dir), table,
                                                                 lake.path("_checkpoints/per_minute")))
    return streams.read_requests_per_minute(spark, table)


def stream_error_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming five-minute server-error windows per web server; returns the spikes."""
    lake = _stream_lake(spark)
    table = lake.path("error_windows")
    streams.run_to_completion(streams.stream_error_windows(spark, _tables(tables_dir), table,
                                                           lake.path("_checkpoints/error_windows")))
    return streams.read_error_spikes(spark, table)


def stream_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming hourly per-account rollup, read as the final upserted table."""
    lake = _stream_lake(spark)
    table = lake.path("hourly_rollup")
    streams.run_to_completion(streams.stream_hourly_rollup(spark, _tables(tables_dir), table,
                                                           lake.path("_checkpoints/hourly_rollup")))
    return streams.read_hourly_rollup(spark, table)


def stream_site_inventory_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming merge of snapshots into the site inventory; returns the final inventory."""
    lake = _stream_lake(spark)
    table = lake.path("site_inventory_log")
    streams.run_to_completion(streams.stream_site_inventory(spark, _tables(tables_dir), table,
                                                            lake.path("_checkpoints/site_inventory")))
    return streams.read_site_inventory(spark, table)
