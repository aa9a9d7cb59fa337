"""Loads and streams that must not lose rows; all rows and texts are made up, some JSON is broken on purpose."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from loghaul.functions import json as J
from loghaul.functions import times
from loghaul.plans import loads, wordpress
from loghaul.sources.feeds import AVRO_FORMAT_CLASS, FeedTables
from loghaul.sources.lake import Lake
from tests.conftest import write_tables
from tests.test_loads import access_tables, snapshot

T = "2014-11-20 13:00 -0700"


def test_text_after_a_json_value_is_invalid(spark):
    texts = {'{"a":1}': True, ' [1, {"b":"]"}] \n': True, '{"a":1} junk': False, '{"a":1}{"a":2}': False, '{"a":1},{"a":2}': False,
             '{"a":1': False, "": False, '{"a":1}]': False, '[]': True, '{"a":1}] [': False}
    rows = spark.createDataFrame(list(texts.items()), "text string, good boolean")
    wrong = rows.where(J.parse(F.col("text")).isNotNull() != F.col("good"))
    assert [r["text"] for r in wrong.collect()] == []
    assert rows.where("text like '{%'").select(J.field_text(J.parse(F.col("text")), "a").alias("a")).where("a = 1").count() == 1


def test_a_time_within_the_hour_loads_that_hour(spark, workdir):
    tables, lake = access_tables(spark, workdir), Lake(spark, workdir + "/lake")
    whole = loads.access_logs_hourly(spark, tables, lake, T).count()
    assert whole > 0
    assert loads.access_logs_hourly(spark, tables, lake, "2014-11-20 13:20 -0700").count() == whole
    assert loads.hour_rows(spark, tables, "2014-11-20 13:59 -0700").count() == whole


def test_a_day_without_input_keeps_what_is_there(spark, workdir):
    lake, day = Lake(spark, workdir + "/lake"), "2014-11-20 00:00 -0700"
    full = write_tables(spark, workdir + "/full", sites=[snapshot(1, "2014-11-20T12:00:00Z", day=19)])
    kept = wordpress.wordpress_daily(spark, full, lake, day).count()
    assert kept == 1
    with pytest.raises(loads.MissingInputError):
        wordpress.wordpress_daily(spark, write_tables(spark, workdir + "/none"), lake, day)
    assert wordpress.read_site_partitions(lake, ["20141120"]).count() == kept


def test_a_failed_inventory_merge_changes_nothing(spark, workdir):
    tables = write_tables(spark, workdir, sites=[snapshot(1, "2014-11-20T12:00:00Z")])
    lake = Lake(spark, workdir + "/lake")
    before = wordpress.site_inventory_upsert(spark, tables, lake).count()
    os.makedirs(lake.path("site_inventory") + "/inventory_version=2/_temporary")
    assert wordpress.read_inventory(lake).count() == before == 1
    assert wordpress.site_inventory_upsert(spark, tables, lake).count() == before


def test_an_hour_from_avro_roots_is_in_the_named_table_at_once(spark, workdir):
    flat = access_tables(spark, workdir)
    logs, roots = flat.read(spark, "server_logs"), {}
    for name in ("apache_2g", "apache_4g", "iis6", "iis7"):
        roots[name] = f"{workdir}/{name}"
        rows = logs.where(F.col("feed") == name).drop("feed")
        rows.write.partitionBy("year", "month", "day", "hour").format(AVRO_FORMAT_CLASS).save(roots[name])
    trees = FeedTables(flat.root, flat.paths, "avro", roots)
    lake, opts = Lake(spark, workdir + "/lake"), loads.LoadOptions(allow_missing=True)
    found = loads.load_hour_into_table(spark, trees, lake, T, "hour_from_roots", opts)
    expected = loads.hour_rows(spark, flat, T)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) and expected.count() > 0
    loads.load_hour_into_table(spark, trees, lake, "2014-11-20 14:00 -0700", "hour_from_roots", opts)
    assert spark.table("hour_from_roots").where("job_id = '2014112013'").count() == expected.count()
    spark.sql("DROP TABLE hour_from_roots")
