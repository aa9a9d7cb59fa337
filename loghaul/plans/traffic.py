"""Traffic analyses over the rebucketed access rows (R).

Every function takes R, the access-log rows each labelled with its own event
hour, and returns one report.  Reports are aggregations: Spark combines
partial aggregates before the shuffle, so a hot account costs one partial row
per task.  Distinct counts run as a two-level aggregation keyed by the
distinct value as well, and rankings within groups use the salted two-stage
top-n.  Windows are only applied after aggregation, where a group holds at
most one row per hour or per distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loghaul.functions import times
from loghaul.functions.text import is_bot_agent, referrer_host, url_host
from loghaul.operators.ranking import global_top_n, top_n_per_group

ZONE = times.LOG_ZONE


def _day(zone: str = ZONE) -> Column:
    return times.local_date(F.col("event_time"), zone).alias("day")


def _bytes() -> Column:
    return F.coalesce(F.sum("response_size"), F.lit(0)).cast("bigint")


def _count() -> Column:
    return F.count(F.lit(1))


def _with_constant_total(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row (an equi-join on a constant key; the
    one-row side is broadcast, its size is fixed)."""
    return (rows.withColumn("_k", F.lit(1))
            .join(F.broadcast(totals.withColumn("_k", F.lit(1))), "_k").drop("_k"))


def hourly_traffic_rollup(r: DataFrame) -> DataFrame:
    """Requests, bytes, client and server errors and distinct clients per hour, product and account."""
    code = F.col("response_code")
    return r.groupBy("job_id", "product", "account_id").agg(
        _count().alias("requests"),
        _bytes().alias("bytes"),
        F.count_if((code >= 400) & (code <= 499)).alias("client_errors"),
        F.count_if(code >= 500).alias("server_errors"),
        F.count_distinct("client_ip").alias("distinct_clients"),
    )


def account_daily_bandwidth(r: DataFrame, zone: str = ZONE) -> DataFrame:
    """Requests, bytes and largest response per account and day, the basis for billing."""
    return (r.where(F.col("account_id").isNotNull())
            .groupBy("account_id", _day(zone))
            .agg(_count().alias("requests"), _bytes().alias("bytes"),
                 F.max("response_size").alias("max_response")))


def status_code_distribution(r: DataFrame) -> DataFrame:
    """Requests per hour, product and response code with the code's share of the hour."""
    counts = r.groupBy("job_id", "product", "response_code").agg(_count().alias("requests"))
    # A (job_id, product) group holds one row per distinct response code.
    total = F.sum("requests").over(Window.partitionBy("job_id", "product"))
    return counts.withColumn("share", F.col("requests") / total)


def top_uris_per_account(r: DataFrame, n: int = 10) -> DataFrame:
    """The n most requested URIs of each account."""
    counts = (r.where(F.col("account_id").isNotNull() & F.col("uri_request").isNotNull())
              .groupBy("account_id", "uri_request").agg(_count().alias("requests")))
    ranked = top_n_per_group(counts, ["account_id"], ["uri_request"],
                             [F.col("requests").desc(), F.col("uri_request").asc()], n)
    return ranked.select("account_id", F.col("rank").cast("int"), "uri_request", "requests")


def error_rate_by_server(r: DataFrame) -> DataFrame:
    """Requests, server errors and error rate per web server and hour."""
    return (r.where(F.col("hostname").isNotNull())
            .groupBy("hostname", "job_id")
            .agg(_count().alias("requests"), F.count_if(F.col("response_code") >= 500).alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("requests")))


def distinct_clients_per_account(r: DataFrame, zone: str = ZONE) -> DataFrame:
    """Exact distinct client addresses and requests per account and day."""
    return (r.where(F.col("account_id").isNotNull())
            .groupBy("account_id", _day(zone))
            .agg(F.count_distinct("client_ip").alias("clients"), _count().alias("requests")))


def top_referrer_hosts(r: DataFrame, n: int = 20) -> DataFrame:
    """The n referring hosts that send the most requests."""
    counts = (r.select(referrer_host(F.col("referrer")).alias("referrer_host"))
              .where(F.col("referrer_host").isNotNull())
              .groupBy("referrer_host").agg(_count().alias("requests")))
    top = global_top_n(counts, [F.col("requests").desc(), F.col("referrer_host").asc()], n)
    return top.select(F.col("rank").cast("int"), "referrer_host", "requests")


def top_user_agents(r: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent user agents with their share of requests that carry an agent."""
    counts = r.where(F.col("user_agent").isNotNull()).groupBy("user_agent").agg(_count().alias("requests"))
    top = global_top_n(counts, [F.col("requests").desc(), F.col("user_agent").asc()], n)
    # The total comes from the same aggregation, whose shuffle output is reused.
    total = counts.agg(F.sum("requests").alias("_total"))
    return (_with_constant_total(top, total)
            .select(F.col("rank").cast("int"), "user_agent", "requests",
                    (F.col("requests") / F.col("_total")).alias("share")))


def peak_hour_per_account(r: DataFrame, zone: str = ZONE) -> DataFrame:
    """Each account's busiest event hour per day (ties: earliest) and its requests."""
    hourly = (r.where(F.col("account_id").isNotNull())
              .groupBy("account_id", _day(zone), "job_id").agg(_count().alias("requests")))
    # Most rows first, then the earliest hour: the smallest (-requests, job_id).
    best = F.min_by(F.struct("job_id", "requests"), F.struct(-F.col("requests"), F.col("job_id")))
    return (hourly.groupBy("account_id", "day")
            .agg(best.alias("_peak"), F.sum("requests").alias("day_requests"))
            .select("account_id", "day", "_peak.job_id", "_peak.requests",
                    F.col("day_requests").cast("bigint")))


def method_mix_by_product(r: DataFrame) -> DataFrame:
    """Requests per product and HTTP method with the method's share of the product."""
    counts = r.groupBy("product", "method").agg(_count().alias("requests"))
    return counts.withColumn("share", F.col("requests") / F.sum("requests").over(Window.partitionBy("product")))


def client_ip_top_talkers(r: DataFrame, n: int = 10) -> DataFrame:
    """The n busiest client addresses of each hour with their distinct accounts."""
    counts = (r.where(F.col("client_ip").isNotNull())
              .groupBy("job_id", "client_ip")
              .agg(_count().alias("requests"), F.count_distinct("account_id").alias("accounts")))
    ranked = top_n_per_group(counts, ["job_id"], ["client_ip"],
                             [F.col("requests").desc(), F.col("client_ip").asc()], n)
    return ranked.select("job_id", F.col("rank").cast("int"), "client_ip", "requests", "accounts")


def running_bandwidth_per_account(r: DataFrame) -> DataFrame:
    """Bytes per account and hour with the running total over the account's hours."""
    hourly = (r.where(F.col("account_id").isNotNull())
              .groupBy("account_id", "job_id").agg(_bytes().alias("bytes")))
    # One row per account and hour: the running sum is over hours, not requests.
    w = Window.partitionBy("account_id").orderBy("job_id").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("cumulative_bytes", F.sum("bytes").over(w).cast("bigint"))


def new_client_ips_per_day(r: DataFrame, zone: str = ZONE) -> DataFrame:
    """Distinct client addresses per account and day, and how many are seen for the first time."""
    pairs = (r.where(F.col("account_id").isNotNull() & F.col("client_ip").isNotNull())
             .select("account_id", "client_ip", _day(zone)).distinct())
    first = F.min("day").over(Window.partitionBy("account_id", "client_ip"))
    return (pairs.withColumn("_first", first)
            .groupBy("account_id", "day")
            .agg(_count().alias("clients"), F.count_if(F.col("day") == F.col("_first")).alias("new_clients")))


def hourly_active_accounts(r: DataFrame) -> DataFrame:
    """Distinct accounts and requests per hour and product."""
    return r.groupBy("job_id", "product").agg(F.count_distinct("account_id").alias("accounts"),
                                              _count().alias("requests"))


def response_size_stats_by_product(r: DataFrame) -> DataFrame:
    """Count, min, max, mean, sample deviation and total of response sizes per product."""
    size = F.col("response_size")
    return r.groupBy("product").agg(
        _count().alias("requests"),
        F.count(size).alias("sized"),
        F.min(size).alias("min_size"),
        F.max(size).alias("max_size"),
        F.avg(size).alias("mean_size"),
        F.stddev_samp(size).alias("stddev_size"),
        F.sum(size).cast("bigint").alias("total_bytes"),
    )


def status_class_pivot_by_server(r: DataFrame) -> DataFrame:
    """Requests per web server split into 2xx, 3xx, 4xx, 5xx and other."""
    code = F.col("response_code")

    def between(lo: int, hi: int) -> Column:
        return F.count_if((code >= lo) & (code <= hi))

    return (r.where(F.col("hostname").isNotNull()).groupBy("hostname").agg(
        between(200, 299).alias("s2xx"), between(300, 399).alias("s3xx"),
        between(400, 499).alias("s4xx"), between(500, 599).alias("s5xx"),
        F.count_if(code.isNull() | (code < 200) | (code > 599)).alias("other"),
        _count().alias("total")))


def sessionize_clients(r: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per account and client address, split by `gap_minutes` of inactivity.

    Requests are first combined by time bucket.  A bucket is as long as the gap,
    so no visit ends inside one, and a busy address shrinks to a row per bucket
    before the shuffle.  Buckets of a pair are then stitched: neighbours belong to one
    visit when the gap between one's last and the next one's first request is
    within the limit, as on the full ordered timeline.
    """
    gap = gap_minutes * 60 * 1_000_000
    bucket = F.floor(F.unix_micros(F.col("event_time")) / F.lit(max(gap, 1)))
    local = (r.where(F.col("account_id").isNotNull() & F.col("client_ip").isNotNull())
             .groupBy("account_id", "client_ip", bucket.alias("_bucket"))
             .agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"),
                  _count().alias("n"), F.sum("response_size").alias("b")))
    w2 = Window.partitionBy("account_id", "client_ip").orderBy("_first")
    joined = F.unix_micros(F.col("_first")) - F.unix_micros(F.lag("_last").over(w2))
    new = F.when(joined.isNull() | (joined > gap), 1).otherwise(0)
    stitched = local.withColumn("_new", new).withColumn(
        "_session", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return (stitched.groupBy("account_id", "client_ip", "_session")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                 F.sum("n").cast("bigint").alias("requests"),
                 F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bytes"))
            .drop("_session"))


def bot_request_share(r: DataFrame) -> DataFrame:
    """Share of each account's requests from agents naming themselves bots, spiders or crawlers."""
    return (r.where(F.col("account_id").isNotNull()).groupBy("account_id")
            .agg(_count().alias("requests"), F.count_if(is_bot_agent(F.col("user_agent"))).alias("bot_requests"))
            .withColumn("bot_share", F.col("bot_requests") / F.col("requests")))


def top_accounts_by_requests(r: DataFrame, n: int = 10) -> DataFrame:
    """The n accounts with the most requests, their share of all requests and their bytes."""
    counts = (r.groupBy("account_id")
              .agg(_count().alias("requests"), F.sum("response_size").cast("bigint").alias("bytes")))
    top = global_top_n(counts.where(F.col("account_id").isNotNull()),
                       [F.col("requests").desc(), F.col("account_id").asc()], n)
    # All rows, null accounts included, from the same aggregation.
    total = counts.agg(F.sum("requests").alias("_total"))
    return (_with_constant_total(top, total)
            .select(F.col("rank").cast("int"), "account_id", "requests",
                    (F.col("requests") / F.col("_total")).alias("share"), "bytes"))


def response_size_histogram(r: DataFrame) -> DataFrame:
    """Responses and bytes per product in power-of-two size buckets."""
    size = F.col("response_size")
    # floor(log2(size)) exactly: the bit length of the integer minus one.
    bucket = F.when(size <= 0, F.lit(-1)).otherwise(F.length(F.bin(size)) - 1).cast("int")
    return (r.where(size.isNotNull()).groupBy("product", bucket.alias("bucket"))
            .agg(_count().alias("responses"), F.sum(size).cast("bigint").alias("bytes")))


def traffic_per_wordpress_site(r: DataFrame, inventory: DataFrame, zone: str = ZONE) -> DataFrame:
    """Daily requests and bytes per known site, matching request hosts to site hosts.

    Access rows are aggregated per (host, day) before the join, so the join
    sees one row per host and day however hot a site is.
    """
    per_host = (r.select(url_host(F.col("uri_request")).alias("host"), _day(zone), "response_size")
                .where(F.col("host").isNotNull())
                .groupBy("host", "day").agg(_count().alias("requests"), F.sum("response_size").alias("bytes")))
    sites = inventory.select("url", url_host(F.col("url")).alias("host")).where(F.col("url").isNotNull())
    return (sites.join(per_host, "host")
            .select("url", "day", "requests", F.col("bytes").cast("bigint")))
