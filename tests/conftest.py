import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from loghaul import schemas
from loghaul.sources.feeds import FeedTables


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        # Set only where the session names none (a core setting, so on the context).
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def server_row(**kw):
    """A server-log row with every LogEntry field; unspecified fields are null.

    Addresses, hosts and accounts here are made up for the tests.
    """
    row = {f.name: None for f in schemas.SERVER_LOGS.fields}
    row.update(bytes_sent=100, bytes_received=10, status=200, method="GET", client_ip="192.0.2.1",
               customer_id="c1", server_name="web1", site_name="site1.example", uri_stem="site1.example/a",
               uri_query="?q=1", http_version="HTTP/1.1", record_uniq="r1")
    row.update(kw)
    return row


def message_row(offset, json_text, year, month, day):
    return {"msg_offset": offset, "json": json_text, "year": year, "month": month, "day": day}


def write_tables(spark, root, server=(), access=(), cache=(), sites=(), ledger=(), cursors=()):
    """Write small feed tables as <root>/<name>.parquet and return a FeedTables."""
    specs = {"server_logs": (server, schemas.SERVER_LOGS), "access_batches": (access, schemas.MESSAGES),
             "cache_messages": (cache, schemas.MESSAGES), "site_snapshots": (sites, schemas.MESSAGES),
             "load_ledger": (ledger, schemas.LEDGER), "hour_cursors": (cursors, schemas.CURSORS)}
    for name, (rows, schema) in specs.items():
        data = [tuple(r[f.name] for f in schema.fields) if isinstance(r, dict) else r for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet"))
    return FeedTables(root)
