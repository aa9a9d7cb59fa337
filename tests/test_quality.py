"""Feed checks on small tables built here; every value is made up for the tests,
and several are deliberately malformed."""

import json

from loghaul import catalog
from tests.conftest import message_row, server_row, write_tables


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def build(spark, workdir):
    access = [
        message_row(1, json.dumps([{"event_time_iso8601": "2014-11-20T10:00:00Z", "res_code": 3000000000,
                                    "duration": "-", "tls": "1.3", "ua": "x"},
                                   {"event_time_iso8601": "junk", "res_code": "200", "duration": 1.5}]),
                    2014, 11, 20),
        message_row(1, json.dumps([{"event_time_iso8601": "2014-11-19T10:00:00Z"}]), 2014, 11, 20),
        message_row(2, "[{bad", 2014, 11, 20),
    ]
    cache = [message_row(5, json.dumps({"event_time_iso8601": "2014-11-20T10:00:00Z", "res_size": "12x"}),
                         2014, 11, 20)]
    sites = [message_row(7, json.dumps({"event_time_iso8601": "2014-11-20T10:00:00Z", "url": "http://a.example",
                                        "last_post": "0000-00-00 00:00:00", "num_comments": "12",
                                        "num_posts": "many", "extra": 1}), 2014, 11, 19),
             message_row(7, json.dumps({"event_time_iso8601": "2014-11-20T10:00:00Z"}), 2014, 11, 19)]
    server = [
        server_row(feed="apache_2g", request_time="2014-11-20 13:05:00", year=2014, month=11, day=20, hour=13),
        server_row(feed="apache_2g", request_time="2014-11-20 11:59:59", year=2014, month=11, day=20, hour=13),
        server_row(feed="iis6", request_time="2014-11-20 13:05:00", year=2014, month=11, day=19, hour=13),
        server_row(feed="iis6", request_time="2014-11-20 13:05:00", year=2014, month=11, day=20, hour=13),
        server_row(feed="iis7", request_time="junk", year=2014, month=11, day=20, hour=13),
    ]
    write_tables(spark, workdir, server=server, access=access, cache=cache, sites=sites)
    return workdir


def test_unknown_keys_and_invalid_values(spark, workdir):
    d = build(spark, workdir)
    keys = {k: r["records"] for k, r in rows_by(catalog.unknown_json_keys(spark, d), "table_name", "json_key").items()}
    assert keys == {("access_batches", "tls"): 1, ("access_batches", "ua"): 1, ("site_snapshots", "extra"): 1}
    bad = {k: (r["invalid"], r["present"])
           for k, r in rows_by(catalog.invalid_value_report(spark, d), "feed", "field").items()}
    assert bad == {
        ("access_json", "res_code"): (1, 2),
        ("access_json", "duration"): (1, 2),
        ("access_json", "event_time_iso8601"): (1, 3),
        ("cache_json", "res_size"): (1, 1),
        ("iis7", "request_time"): (1, 1),
        ("wordpress", "last_post"): (1, 1),
        ("wordpress", "num_posts"): (1, 1),
    }


def test_filing_offsets_and_redeliveries(spark, workdir):
    d = build(spark, workdir)
    misfiled = sorted((r["feed"], r["folder_job_id"], r["event_job_id"], r["offset_hours"])
                      for r in catalog.misfiled_rows(spark, d).collect())
    # iis6 folders are read one day later: day 19 is on time, day 20 is a day late.
    assert misfiled == [("apache_2g", "2014112013", "2014112011", 2), ("iis6", "2014112113", "2014112013", 24)]
    hist = {k: r["rows"] for k, r in rows_by(catalog.filing_lag_histogram(spark, d), "feed", "offset_hours").items()}
    assert hist == {("apache_2g", 0): 1, ("apache_2g", 2): 1, ("iis6", 0): 1, ("iis6", 24): 1}
    dups = {k: r["copies"] for k, r in rows_by(catalog.duplicate_deliveries(spark, d), "table_name", "msg_offset")
            .items()}
    assert dups == {("access_batches", 1): 2, ("site_snapshots", 7): 2}
    lag = {k: r["records"] for k, r in rows_by(catalog.json_arrival_lag(spark, d), "feed", "lag_days").items()}
    assert lag == {("access_json", 0): 1, ("access_json", 1): 1, ("cache_json", 0): 1, ("wordpress", 0): 2}


def test_feed_hour_gaps(spark, workdir):
    server = [server_row(feed="iis7", request_time=f"2014-11-20 {h}:05:00", year=2014, month=11, day=20, hour=h)
              for h in (10, 11, 13, 16)]
    write_tables(spark, workdir, server=server)
    gaps = sorted((r["feed"], r["job_id"]) for r in catalog.feed_hour_gaps(spark, workdir).collect())
    assert gaps == [("iis7", "2014112012"), ("iis7", "2014112014"), ("iis7", "2014112015")]
