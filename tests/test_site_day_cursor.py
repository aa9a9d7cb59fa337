"""The cursor-driven daily site load and the quarantine loads leave behind; all rows are made up."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from loghaul.functions import times
from loghaul.plans import loads
from loghaul.sources.lake import Lake
from tests.test_loads import access_tables

DAY = "2014-11-20 00:00 -0700"
NOW = times.as_instant(DAY) + timedelta(days=30)


def site_lake(spark, workdir, text="2014-11-20 07:30 -0700"):
    cursors = spark.createDataFrame([("wordpress_daily", text)], "cursor_name string, cursor_text string")
    return Lake(spark, workdir + "/lake").seed(cursors=cursors)


def cursor(lake):
    return lake.read_cursors().first()["cursor_text"]


def test_each_reject_is_quarantined_once_by_its_folder(spark, workdir):
    tables = access_tables(spark, workdir)
    lake, end = Lake(spark, workdir + "/lake"), "2014-11-20 15:00 -0700"
    opts = loads.LoadOptions(allow_missing=True)
    for t in ("2014-11-20 14:00 -0700", "2014-11-20 13:00 -0700", "2014-11-20 14:00 -0700"):
        loads.access_logs_hourly(spark, tables, lake, t, opts)
    found = sorted(map(str, lake.rejects_by_slice().collect()))
    whole = Lake(spark, workdir + "/whole")
    loads.backfill_range(spark, tables, whole, "2014-11-20 13:00 -0700", end, opts)
    assert found == sorted(map(str, whole.rejects_by_slice().collect())) and found
    slices = {(r["feed"], r["slice"]) for r in whole.rejects_by_slice().collect()}
    assert all(len(s) == (8 if feed.endswith("json") else 10) for feed, s in slices)
