"""Hourly and daily loads on small tables built here.

All hosts, accounts, addresses and payloads below are made up for the tests;
some payloads are deliberately broken JSON.
"""

import json
from collections import Counter

import pytest

from loghaul import schemas
from loghaul.functions import times
from loghaul.plans import loads, wordpress
from loghaul.sources.lake import Lake
from tests.conftest import message_row, server_row, write_tables

T = "2014-11-20 13:00 -0700"  # hour folder 2014/11/20/13, job id 2014112013


def rec(et, **kw):
    r = {"prnm": "shared", "cid": "acct-1", "fqdn": "web0.example.com", "uip": "192.0.2.9",
         "event_time_iso8601": et, "http_method": "GET", "dl": "http://site.example/x", "http_ver": "HTTP/1.1",
         "res_code": 200, "res_size": 655, "dr": "-", "us": "Agent/1", "duration": 0.5, "residual": "e=1"}
    r.update(kw)
    return r


def access_tables(spark, workdir, **extra):
    access = [
        # Two records; one batch of one bare object; an empty batch; broken JSON; null.
        message_row(1, json.dumps([rec("2014-11-20T12:59:30-07:00"), rec("2014-11-20T13:00:00-07:00")]), 2014, 11, 20),
        message_row(2, json.dumps(rec("2014-11-20T13:59:59.999-07:00", us=None, ua="Other/1")), 2014, 11, 20),
        message_row(3, "[]", 2014, 11, 20),
        message_row(4, '[{"prnm":"shared","cid"', 2014, 11, 20),
        message_row(5, None, 2014, 11, 20),
        message_row(6, json.dumps([rec("junk"), rec("2014-11-20T14:00:00-07:00")]), 2014, 11, 20),
        message_row(1, json.dumps([rec("2014-11-20T12:59:30-07:00"), rec("2014-11-20T13:00:00-07:00")]), 2014, 11, 20),
    ]
    cache = [
        message_row(10, json.dumps({**rec("2014-11-20T13:10:00-07:00", prnm="mwp-cache"), "xid": "acct-2", "ua": "UA/2",
                                    "dl": "http:\\/\\/c.example\\/y"}).replace("\\\\/", "\\/"), 2014, 11, 20),
        message_row(11, "{}", 2014, 11, 20),
        message_row(12, "{bad", 2014, 11, 20),
        message_row(13, json.dumps([rec("2014-11-20T13:10:00-07:00")]), 2014, 11, 20),
    ]
    server = [
        server_row(feed="apache_2g", request_time="2014-11-20 13:05:00", year=2014, month=11, day=20, hour=13),
        server_row(feed="apache_2g", request_time="2014-11-20 13:05:00", year=2014, month=11, day=20, hour=13),
        server_row(feed="apache_2g", request_time="2014-11-20 12:30:00", year=2014, month=11, day=20, hour=13),
        server_row(feed="apache_2g", request_time="junk", year=2014, month=11, day=20, hour=13),
        server_row(feed="apache_4g", request_time="2014-11-20 13:06:00", uri_query=None, year=2014, month=11,
                   day=20, hour=13),
        server_row(feed="iis6", request_time="2014-11-20 13:07:00", uri_stem="/a", uri_query="", year=2014,
                   month=11, day=19, hour=13),
        server_row(feed="iis6", request_time="2014-11-19 13:07:00", uri_stem="/a", uri_query="x=1", year=2014,
                   month=11, day=19, hour=13),
        server_row(feed="iis7", request_time="2014-11-20 13:08:00", uri_stem="/p", site_name="s7.example",
                   year=2014, month=11, day=20, hour=13),
    ]
    kw = dict(server=server, access=access, cache=cache)
    kw.update(extra)
    return write_tables(spark, workdir, **kw)


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_hour_rows_exact_mapping(spark, workdir):
    tables = access_tables(spark, workdir)
    got = rows(loads.hour_rows(spark, tables, T))
    by_product = Counter(r["product"] for r in got)
    # access: 13:00:00 (twice: repeated delivery) and 13:59:59.999; cache: one object; 2g: two copies;
    # 4g: one; iis6: the row dated the 20th; iis7: one.
    assert by_product == {"shared": 3, "mwp-cache": 1, "2gh-linux": 2, "4gh-linux": 1, "2gh-windows": 1,
                          "4gh-windows": 1}
    assert {r["job_id"] for r in got} == {"2014112013"}
    cache = [r for r in got if r["product"] == "mwp-cache"][0]
    assert cache["account_id"] == "acct-2" and cache["user_agent"] == "UA/2"
    assert cache["uri_request"] == "http://c.example/y"
    ua_only = [r for r in got if r["product"] == "shared" and r["user_agent"] is None]
    assert len(ua_only) == 1  # a record with 'ua' but no 'us' has no agent
    assert {r["uri_request"] for r in got if r["product"] == "2gh-windows"} == {"/a"}
    assert [r["uri_request"] for r in got if r["product"] == "4gh-linux"] == [None]
    assert [r["uri_request"] for r in got if r["product"] == "4gh-windows"] == ["http://s7.example/p?q=1"]
    assert {r["request_duration"] for r in got if r["product"] == "shared"} == {0}


def test_truncated_boundary_keeps_last_minute_before(spark, workdir):
    tables = access_tables(spark, workdir)
    exact = loads.hour_rows(spark, tables, T).count()
    truncated = loads.hour_rows(spark, tables, T, loads.LoadOptions(boundary="truncated")).count()
    assert truncated - exact == 2  # 12:59:30 in the repeated access message


def test_event_lag_option_for_iis6(spark, workdir):
    tables = access_tables(spark, workdir)
    opts = loads.LoadOptions(event_lag_days={"iis6": 1})
    got = rows(loads.hour_rows(spark, tables, T, opts, feeds=[loads.ACCESS_FEEDS[4]]))
    assert [r["uri_request"] for r in got] == ["/ax=1"]


def test_hourly_load_writes_partition_quarantine_and_ledger(spark, workdir):
    tables = access_tables(spark, workdir)
    lake = Lake(spark, workdir + "/lake")
    first = sorted(map(tuple, loads.access_logs_hourly(spark, tables, lake, T).collect()), key=str)
    again = sorted(map(tuple, loads.access_logs_hourly(spark, tables, lake, T).collect()), key=str)
    assert first == again and len(first) == 9
    ledger = rows(lake.read_ledger())
    assert [(r["job_id"], r["n_rows"]) for r in ledger] == [("2014112013", 9)] * 2
    reasons = Counter((r["feed"], r["reason"]) for r in rows(lake.read_quarantine()))
    assert reasons == {("access_json", "bad_json"): 2, ("access_json", "bad_event_time"): 1,
                       ("cache_json", "bad_json"): 2, ("cache_json", "bad_event_time"): 1,
                       ("apache_2g", "bad_event_time"): 1}


def test_rerun_with_no_rows_empties_only_its_partition(spark, workdir):
    tables = access_tables(spark, workdir)
    lake = Lake(spark, workdir + "/lake")
    loads.access_logs_hourly(spark, tables, lake, T)
    other = "2014-11-20 14:00 -0700"
    loads.access_logs_hourly(spark, tables, lake, other, loads.LoadOptions(allow_missing=True))
    before_other = lake.read_orc("access_logs", schemas.ACCESS_LOG).where("job_id = '2014112014'").count()
    assert before_other == 1
    empty = access_tables(spark, workdir + "/empty", server=[], access=[], cache=[])
    out = loads.access_logs_hourly(spark, empty, lake, T, loads.LoadOptions(allow_missing=True))
    assert out.count() == 0
    assert lake.read_orc("access_logs", schemas.ACCESS_LOG).where("job_id = '2014112014'").count() == before_other


def test_missing_folder_fails_before_writing(spark, workdir):
    tables = access_tables(spark, workdir)
    lake = Lake(spark, workdir + "/lake")
    with pytest.raises(loads.MissingInputError):
        loads.access_logs_hourly(spark, tables, lake, "2014-11-20 15:00 -0700")
    assert lake.read_ledger().count() == 0
    assert lake.read_orc("access_logs", schemas.ACCESS_LOG).count() == 0


def test_fail_mode_stops_and_keeps_ledger_unchanged(spark, workdir):
    tables = access_tables(spark, workdir)
    lake = Lake(spark, workdir + "/lake")
    with pytest.raises(Exception):
        loads.access_logs_hourly(spark, tables, lake, T, loads.LoadOptions(on_error="fail"))
    assert lake.read_ledger().count() == 0


@pytest.mark.parametrize("boundary", ["exact", "truncated"])
def test_backfill_equals_union_of_hourly_loads(spark, workdir, boundary):
    tables = access_tables(spark, workdir)
    opts = loads.LoadOptions(boundary=boundary, allow_missing=True)
    start, end = times.parse_process_time("2014-11-20 12:20 -0700"), times.parse_process_time("2014-11-20 14:30 -0700")
    union = Counter()
    for h in times.hour_range(start, end):
        union.update(map(tuple, loads.hour_rows(spark, tables, h, opts).collect()))
    lake = Lake(spark, workdir + "/lake")
    got = Counter(map(tuple, loads.backfill_range(spark, tables, lake, start, end, opts).collect()))
    assert got == union
    assert sorted(r["job_id"] for r in rows(lake.read_ledger())) == ["2014112012", "2014112013", "2014112014"]


def test_misfiled_row_is_lost_by_hourly_but_kept_by_rebucket(spark, workdir):
    tables = access_tables(spark, workdir)
    r = loads.rebucket_by_event_hour(spark, tables)
    assert r.where("product = '2gh-linux' and job_id = '2014112012'").count() == 1


def test_hourly_plan_has_no_shuffle_and_no_python(spark, workdir):
    tables = access_tables(spark, workdir)
    plan = loads.hour_rows(spark, tables, T)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


SITE = {"prnm": "wordpress", "fqdn": "web0.example.com", "db_host": "db0", "db_name": "wp_8", "db_port": "3306",
        "db_socket": None, "db_version": "5.5.40", "last_post": "2014-11-01T00:00:00Z", "num_comments": "3",
        "num_posts": 8, "num_users": 1, "options_table": "wp_options", "theme": " Aurora ",
        "url": "http://site8.example.org", "version": "4.0"}


def snapshot(offset, et, plugins="__absent__", day=19, **kw):
    body = {**SITE, "event_time_iso8601": et, **kw}
    if plugins != "__absent__":
        body["plugins"] = plugins
    return message_row(offset, json.dumps(body), 2014, 11, day)


def test_wordpress_plugin_shapes_and_previous_day_folder(spark, workdir):
    sites = [
        snapshot(1, "2014-11-20T10:00:00-07:00", [{"0": "a"}, {"1": "b"}]),
        snapshot(2, "2014-11-20T11:00:00-07:00", {"0": "c", "1": "d"}),
        snapshot(3, "2014-11-20T12:00:00-07:00", []),
        snapshot(4, "2014-11-20T13:00:00-07:00"),
        snapshot(5, "2014-11-20T14:00:00-07:00", ["a"]),
        snapshot(6, "2014-11-20T15:00:00-07:00", last_post="0000-00-00 00:00:00"),
        snapshot(7, "2014-11-20T16:00:00-07:00", day=20),  # filed under its own day: not read
        snapshot(8, "junk"),
        message_row(9, "{bad", 2014, 11, 19),
    ]
    tables = write_tables(spark, workdir, sites=sites)
    lake = Lake(spark, workdir + "/lake")
    out = rows(wordpress.wordpress_daily(spark, tables, lake, "2014-11-20 00:00 -0700"))
    assert {r["job_id"] for r in out} == {"20141120"}
    maps = sorted(tuple(sorted(r["plugins_map"].items())) if r["plugins_map"] is not None else () for r in out)
    assert len(out) == 6  # 2 + 1 + 0 + 1 + 1 + 1
    assert (("0", ("0", "a")),) in [tuple((k, tuple(v)) for k, v in m) for m in maps]
    assert sum(r["plugins_map"] is None for r in out) == 3
    assert [r["last_post"] for r in out if r["plugins_map"] is None and r["number_comments"] == 3].count(None) >= 1
    assert {r["number_comments"] for r in out} == {3}
    decoded = {r["msg_offset"]: r for r in rows(wordpress.decode_site_snapshots(spark, tables))}
    assert {k: decoded[k]["plugins_shape"] for k in (1, 2, 3, 4, 5)} == \
        {1: "array", 2: "object", 3: "empty", 4: "absent", 5: "other"}
    assert {k: decoded[k]["plugin_count"] for k in (1, 2, 3, 4, 5)} == {1: 2, 2: 2, 3: 0, 4: 0, 5: 0}
    assert 9 not in decoded
    assert Counter(r["reason"] for r in rows(lake.read_quarantine())) == {"bad_event_time": 1, "bad_json": 1}


def test_materialized_event_hours_equal_rebucketing(spark, workdir):
    tables = access_tables(spark, workdir)
    lake = Lake(spark, workdir + "/lake")
    counts = loads.store_rows_by_event_hour(spark, tables, lake)
    stored = loads.read_rows_by_event_hour(lake)
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, loads.rebucket_by_event_hour(spark, tables)
                                                                 .collect()))
    assert sum(counts.values()) == stored.count()
    # Replacing one hour range leaves the other hours as they were.
    empty = write_tables(spark, workdir + "/empty")
    loads.store_rows_by_event_hour(spark, empty, lake, "2014-11-20 13:00 -0700", "2014-11-20 14:00 -0700")
    after = loads.read_rows_by_event_hour(lake)
    assert after.where("job_id = '2014112013'").count() == 0
    assert after.where("job_id = '2014112012'").count() == stored.where("job_id = '2014112012'").count()


def test_quarantine_keeps_one_copy_per_input_folder(spark, workdir):
    tables = access_tables(spark, workdir)
    lake = Lake(spark, workdir + "/lake")
    opts = loads.LoadOptions(allow_missing=True)
    loads.access_logs_hourly(spark, tables, lake, T, opts)
    loads.access_logs_hourly(spark, tables, lake, "2014-11-20 14:00 -0700", opts)
    reasons = Counter((r["feed"], r["reason"]) for r in rows(lake.read_quarantine()))
    # Both hours read the same JSON day folder; its rejects are kept once.
    assert reasons[("access_json", "bad_json")] == 2 and reasons[("cache_json", "bad_json")] == 2
    fixed = access_tables(spark, workdir + "/fixed", server=[], access=[], cache=[])
    loads.access_logs_hourly(spark, fixed, lake, T, opts)
    left = Counter(r["feed"] for r in rows(lake.read_quarantine()))
    assert left == {}  # every folder T reads was reread and had no rejects
