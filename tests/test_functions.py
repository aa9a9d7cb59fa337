from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from loghaul.functions import casts, text, times


def one(spark, col):
    return spark.range(1).select(col.alias("x")).collect()[0]["x"]


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


def micros(t):
    return None if t is None else int(round(t.timestamp() * 1_000_000))


def one_instant(spark, col):
    """Epoch microseconds of a timestamp column (independent of the Python process zone)."""
    return one(spark, F.unix_micros(col))


@pytest.mark.parametrize("raw, expected", [
    ("2025-05-04T07:03:09Z", utc(2025, 5, 4, 7, 3, 9)),
    ("2025-05-04T07:03:09.123Z", utc(2025, 5, 4, 7, 3, 9, 123000)),
    ("2025-05-04T07:03:09.1239Z", utc(2025, 5, 4, 7, 3, 9, 123000)),  # truncated to the millisecond
    ("2025-05-04T07:03:09-07:00", utc(2025, 5, 4, 14, 3, 9)),
    ("2025-05-04T07:03:09", utc(2025, 5, 4, 14, 3, 9)),  # no zone: read in UTC-07:00
    ("2025-05-04 07:03:09", None),
    ("2014", None),
    ("T13:00:01", None),
    ("junk", None),
    ("yesterday", None),
    ("", None),
    ("0000-00-00 00:00:00", None),
    ("2025-02-30T00:00:00Z", None),
])
def test_parse_iso_instant(spark, raw, expected):
    assert one_instant(spark, times.parse_iso_instant(F.lit(raw))) == micros(expected)


@pytest.mark.parametrize("raw, expected", [
    ("2014-11-20 13:00:01", utc(2014, 11, 20, 20, 0, 1)),
    ("2025-5-4 7:03:09", utc(2025, 5, 4, 14, 3, 9)),
    ("2025-05-04 07:03:09.5", None),
    ("2025-05-04T07:03:09", None),
    ("-", None),
    ("", None),
    ("junk", None),
])
def test_parse_server_time(spark, raw, expected):
    assert one_instant(spark, times.parse_server_time(F.lit(raw))) == micros(expected)


def test_job_ids_and_folders_do_not_depend_on_session_zone(spark):
    t = times.parse_process_time("2014-11-20 13:00 -0700")
    assert times.hour_label(t) == "2014112013"
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert one(spark, times.hour_job_id(times.instant_lit(t))) == "2014112013"
            assert one(spark, times.day_job_id(times.instant_lit(t))) == "20141120"
            assert str(one(spark, times.local_date(times.instant_lit(t)))) == "2014-11-20"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_calendar_parts_unpadded_and_lagged_across_months():
    assert times.calendar_parts(times.parse_process_time("2014-11-20 05:00 -0700")) == \
        {"year": 2014, "month": 11, "day": 20, "hour": 5}
    # The whole date moves back: 1 December reads 30 November, 1 January reads 31 December.
    assert times.calendar_parts(times.parse_process_time("2014-12-01 00:00 -0700"), lag_days=1) == \
        {"year": 2014, "month": 11, "day": 30, "hour": 0}
    assert times.calendar_parts(times.parse_process_time("2015-01-01 00:00 -0700"), lag_days=1) == \
        {"year": 2014, "month": 12, "day": 31, "hour": 0}


def test_parse_process_time_rejects_bad_text():
    for bad in ("", "2014-11-20", "2014-11-20 13:00", "junk"):
        with pytest.raises(ValueError):
            times.parse_process_time(bad)


def test_hour_range_rules():
    def labels(start, end):
        p = times.parse_process_time
        return [times.hour_label(h) for h in times.hour_range(p(start), p(end))]

    assert labels("2014-11-20 09:20 -0700", "2014-11-20 11:00 -0700") == ["2014112009", "2014112010"]
    assert labels("2014-11-20 09:20 -0700", "2014-11-20 11:30 -0700") == ["2014112009", "2014112010", "2014112011"]
    assert labels("2014-11-20 09:20 -0700", "2014-11-20 09:00 -0700") == []


@pytest.mark.parametrize("raw, as_long", [
    ("0.00075078", 0), ("1.9", 1), ("-1.9", -1), ("12", 12), ("-", None), (None, None), ("3000000000", 3000000000),
])
def test_text_to_long_truncates(spark, raw, as_long):
    assert one(spark, casts.text_to_long(F.lit(raw).cast("string"))) == as_long


@pytest.mark.parametrize("raw, as_int", [("200", 200), ("3000000000", None), ("abc", None), ("404.0", 404)])
def test_text_to_int(spark, raw, as_int):
    assert one(spark, casts.text_to_int(F.lit(raw))) == as_int


def test_concat_uri_keeps_nulls_and_inserts_nothing(spark):
    stem = F.lit("/a")
    assert one(spark, text.concat_uri(stem, F.lit(None).cast("string"))) is None
    assert one(spark, text.concat_uri(stem, F.lit(""))) == "/a"
    assert one(spark, text.concat_uri(stem, F.lit("x=1"))) == "/ax=1"
    assert one(spark, text.concat_uri("http://", stem, F.lit("?q"))) == "http:///a?q"


@pytest.mark.parametrize("ref, host", [
    ("https://Ref.Example.net/path", "ref.example.net"),
    ("http://a.example:8080/x", "a.example"),
    ("http://b.example?x=1", "b.example"),
    ("http://c.example#frag", "c.example"),
    ("-", None), (None, None), ("no-scheme.example/x", None),
])
def test_referrer_host(spark, ref, host):
    assert one(spark, text.referrer_host(F.lit(ref).cast("string"))) == host


@pytest.mark.parametrize("url, host", [
    ("http://Site1.Example/wp", "site1.example"), ("site1.example/a?b", "site1.example"),
    ("https://s.example:443", "s.example"), ("www.x.example/r?u=http://y.example", "www.x.example"),
])
def test_url_host(spark, url, host):
    assert one(spark, text.url_host(F.lit(url))) == host


def test_bot_agents(spark):
    assert one(spark, text.is_bot_agent(F.lit("Googlebot/2.1"))) is True
    assert one(spark, text.is_bot_agent(F.lit("FetchSpider/0.9"))) is True
    assert one(spark, text.is_bot_agent(F.lit("WebCrawler"))) is True
    assert one(spark, text.is_bot_agent(F.lit("Mozilla/5.0"))) is False
    assert one(spark, text.is_bot_agent(F.lit(None).cast("string"))) is False


def test_minutes_between_truncates_toward_zero(spark):
    t = times.instant_lit(utc(2014, 11, 20, 20))
    assert one(spark, times.minutes_between(times.instant_lit(utc(2014, 11, 20, 19, 59, 30)), t)) == 0
    assert one(spark, times.minutes_between(times.instant_lit(utc(2014, 11, 20, 19, 59, 0)), t)) == -1
    assert one(spark, times.hours_between(times.instant_lit(utc(2014, 11, 21, 19, 59)), t)) == 23
