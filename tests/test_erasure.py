"""Erasing an account from stored access logs; all rows are made up."""

import pytest
from pyspark.sql import functions as F

from loghaul import schemas
from loghaul.plans import erasure
from loghaul.sources.lake import Lake, new_run_id

# (hour, account, rows)
STORED = [("2014112001", "a", 3), ("2014112001", "b", 2), ("2014112001", None, 1), ("2014112002", "a", 4),
          ("2014112003", "b", 5), ("2014112003", "A", 1)]


@pytest.fixture(params=["folder", "catalog table"])
def lake(request, spark, workdir):
    name = "erase_" + new_run_id().replace("-", "_")
    lake = Lake(spark, workdir, {} if request.param == "folder" else {"access_logs": name})
    rows = spark.createDataFrame(STORED, "job_id string, account_id string, n int").select(
        *[F.col(c) if c in ("job_id", "account_id") else F.lit(None).cast(schemas.ACCESS_LOG[c].dataType).alias(c)
          for c in schemas.ACCESS_LOG_COLUMNS], F.explode(F.sequence(F.lit(1), "n")))
    lake.replace_partitions(rows, "access_logs", schemas.ACCESS_LOG, None)
    yield lake
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def stored(lake):
    rows = lake.read_orc("access_logs", schemas.ACCESS_LOG).groupBy("job_id", "account_id").count()
    return {tuple(r) for r in rows.collect()}


def files_of(lake, job_id):
    if lake.catalog:
        rows = lake.catalog_table("access_logs").read()
    else:
        rows = lake.spark.read.orc(lake.path("access_logs"))
    return {r[0] for r in rows.where(F.col("job_id") == job_id).select("_metadata.file_path").collect()}


def test_only_partitions_with_the_account_are_rewritten(lake):
    files = files_of(lake, "2014112003")
    found = {tuple(r) for r in erasure.erase_account(lake, "a").collect()}
    assert found == {("2014112001", 3, 3), ("2014112002", 4, 0)}
    assert stored(lake) == {row for row in STORED if row[1] != "a"}
    assert files_of(lake, "2014112003") == files
    assert erasure.erase_account(lake, "a").count() == 0
    # The copies hold nobody's rows.
    assert lake.spark.read.schema(schemas.ACCESS_LOG).option("recursiveFileLookup", True).orc(lake.path("erasure_copies")).count() == 0


def test_a_task_copies_its_partitions_without_sorting_them(lake, monkeypatch):
    files = []

    def count_files(lake, table, run_id, job_ids):
        copy = lake.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(erasure._copy(lake, run_id))
        files.append(copy.where("path LIKE '%.orc'").count())

    monkeypatch.setattr(erasure, "_replace", count_files)
    lake.spark.conf.set("spark.sql.files.minPartitionNum", "1")  # one task reads everything
    try:
        erasure.erase_account(lake, "b")
    finally:
        lake.spark.conf.unset("spark.sql.files.minPartitionNum")
    # Rows of two hours went into one file as they came.
    assert files == [1]


def test_a_run_stopped_midway_loses_no_row_of_others(lake, monkeypatch):
    def stopped(lake, table, run_id, job_ids):
        # The worst moment: a partition is gone and its replacement not yet there.
        empty = lake.spark.createDataFrame([], schemas.ACCESS_LOG)
        lake.replace_partitions(empty, table, schemas.ACCESS_LOG, ["2014112001"])
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(erasure, "_replace", stopped)
        with pytest.raises(RuntimeError):
            erasure.erase_account(lake, "a")
    assert ("2014112001", "b", 2) not in stored(lake)
    assert [tuple(r) for r in erasure.erase_account(lake, "a").collect()] == [("2014112002", 4, 0)]
    assert stored(lake) == {row for row in STORED if row[1] != "a"}
