"""Loads into catalog tables by name; all rows are made up."""

import pytest
from pyspark.sql import functions as F

from loghaul import schemas
from loghaul.plans import loads
from loghaul.sources.catalog_table import CatalogTable
from loghaul.sources.lake import Lake, new_run_id
from tests.test_loads import access_tables

T = "2014-11-20 13:00 -0700"


@pytest.fixture()
def name(spark):
    table = "logs_" + new_run_id().replace("-", "_")
    yield table
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def rows_of(df):
    return sorted(map(str, df.select(*schemas.ACCESS_LOG_COLUMNS).collect()))


def test_an_hour_goes_where_an_existing_table_is_stored(spark, workdir, name):
    # Another column order, a column of its own, and a partition that must stay.
    columns = schemas.ddl(schemas.ACCESS_LOG, skip=("product", "job_id"))
    spark.sql(f"CREATE TABLE {name} (note string, {columns}, product string, job_id string) USING ORC "
              f"PARTITIONED BY (job_id) LOCATION '{workdir}/elsewhere'")
    spark.sql(f"INSERT INTO {name} (note, product, job_id) VALUES ('kept', 'x', '2014112012'), ('old', 'y', '2014112013')")
    tables, lake = access_tables(spark, workdir), Lake(spark, workdir + "/lake")
    expected = rows_of(loads.hour_rows(spark, tables, T))
    for _ in range(2):
        found = loads.load_hour_into_table(spark, tables, lake, T, name)
        assert rows_of(found) == expected and expected
    assert rows_of(spark.table(name).where("job_id = '2014112013'")) == expected
    assert [r["note"] for r in spark.table(name).where("job_id = '2014112012'").collect()] == ["kept"]
    assert not lake.exists("access_logs") and lake.read_ledger().count() == 2


def test_a_range_replaces_and_empties_partitions_by_name(spark, workdir, name):
    tables = access_tables(spark, workdir)
    lake = Lake(spark, workdir + "/lake", {"access_logs": name})
    opts = loads.LoadOptions(allow_missing=True)
    first = rows_of(loads.backfill_range(spark, tables, lake, T, "2014-11-20 15:00 -0700", opts))
    assert first == rows_of(loads.range_rows(spark, tables, loads.times.hour_range(*map(
        loads.times.as_instant, (T, "2014-11-20 15:00 -0700"))), opts))
    spark.sql(f"INSERT INTO {name} (product, job_id) VALUES ('stale', '2014112018'), ('kept', '2014112101')")
    again = loads.backfill_range(spark, tables, lake, T, "2014-11-20 19:00 -0700", opts)
    assert again.where("product = 'stale'").count() == 0
    assert spark.table(name).where("product = 'kept'").count() == 1


def test_missing_input_creates_no_table_and_a_wrong_table_is_refused(spark, workdir, name):
    tables, lake = access_tables(spark, workdir), Lake(spark, workdir + "/lake")
    with pytest.raises(loads.MissingInputError):
        loads.load_hour_into_table(spark, tables, lake, "2014-11-25 13:00 -0700", name)
    assert not CatalogTable(spark, name).exists()
    spark.sql(f"CREATE TABLE {name} (product string, job_id string) USING ORC")
    with pytest.raises(ValueError, match="partitioned by"):
        loads.load_hour_into_table(spark, tables, lake, T, name)
    assert lake.read_ledger().count() == 0


def test_a_stopped_append_is_completed_not_repeated(spark, workdir, name):
    table = CatalogTable(spark, name)
    table.create(schemas.ACCESS_LOG, workdir + "/table")
    rows = spark.range(40).select(*[(F.col("id") % 3 + 10 if c == "job_id" else F.col("id") % 5 if c == "account_id" else
                                     F.lit(None)).cast(schemas.ACCESS_LOG[c].dataType).alias(c)
                                    for c in schemas.ACCESS_LOG_COLUMNS])
    expected = rows_of(rows)
    table.append_once(rows.where("account_id < 2"), "stream-7", retried=False)  # as far as a first attempt came
    for _ in range(2):
        table.append_once(rows, "stream-7", retried=True)
        assert rows_of(table.read()) == expected
    table.append_once(rows.limit(3), "stream-71", retried=True)
    assert table.read().count() == 43
