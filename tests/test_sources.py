"""Feed layouts and formats: Hive-style folders, Avro server logs, the catalog table."""

import os
from collections import Counter

from pyspark.sql import functions as F

from loghaul import schemas
from loghaul.plans import loads
from loghaul.sources.feeds import AVRO_FORMAT_CLASS, FeedTables
from loghaul.sources.catalog_table import CatalogTable
from loghaul.sources.lake import Lake

T = "2025-05-06 05:00 -0700"


def test_hive_folders_are_pruned_and_give_the_same_rows(spark, data_dir, workdir):
    base = os.path.join(data_dir, "sf0.01")
    flat = FeedTables(base)
    paths = {}
    for t, parts in (("server_logs", ["feed", "year", "month", "day", "hour"]),
                     ("access_batches", ["year", "month", "day"]), ("cache_messages", ["year", "month", "day"])):
        out = os.path.join(workdir, t)
        spark.read.parquet(os.path.join(base, f"{t}.parquet")).write.partitionBy(*parts).parquet(out)
        paths[t] = out
    foldered = FeedTables(base, paths=paths)
    got = loads.hour_rows(spark, foldered, T, loads.LoadOptions(allow_missing=True))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, loads.hour_rows(spark, flat, T).collect()))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan or "PartitionFilters: [" in plan
    server_scan = [line for line in plan.splitlines() if "server_logs" in line][0]
    assert "hour" in server_scan.split("PartitionFilters:")[1].split("]")[0]


def test_avro_server_logs_read_with_reader_schema(spark, data_dir, workdir):
    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(workdir, "server_avro")
    logs = spark.read.parquet(os.path.join(base, "server_logs.parquet"))
    logs.drop("keepalive_reqs").write.format(AVRO_FORMAT_CLASS).save(out)
    tables = FeedTables(base, paths={"server_logs": out}, server_format="avro")
    read = tables.read(spark, "server_logs")
    assert [(f.name, f.dataType) for f in read.schema] == [(f.name, f.dataType) for f in schemas.SERVER_LOGS]
    assert read.where(F.col("keepalive_reqs").isNotNull()).count() == 0  # missing field reads as null
    r_avro = loads.rebucket_by_event_hour(spark, tables)
    r_flat = loads.rebucket_by_event_hour(spark, FeedTables(base))
    assert Counter(map(tuple, r_avro.collect())) == Counter(map(tuple, r_flat.collect()))


def test_catalog_table_over_lake_partitions(spark, data_dir, workdir):
    base = os.path.join(data_dir, "sf0.01")
    lake = Lake(spark, os.path.join(workdir, "lake"))
    loaded = loads.access_logs_hourly(spark, FeedTables(base), lake, T).count()
    table = CatalogTable(spark, "access_logs_test")
    table.create(schemas.ACCESS_LOG, lake.access_logs, column_comments=schemas.ACCESS_LOG_COMMENTS, recover=True)
    assert spark.table("access_logs_test").where("job_id = '2025050605'").count() == loaded
    desc = {r["col_name"]: r["comment"] for r in spark.sql("DESCRIBE TABLE access_logs_test").collect()}
    assert desc["product"] == schemas.ACCESS_LOG_COMMENTS["product"]
    spark.sql("DROP TABLE access_logs_test")
