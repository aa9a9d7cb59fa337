"""The stored history of each site's WordPress version, theme and database version.

Snapshots may arrive days late, and a late one can split an interval that later
snapshots have confirmed.  So the table keeps, beside the intervals, the
snapshots merged so far.  A merge adds its snapshots and works out again only the
sites they touch; every order and split of merges ends in the same history.

Each merge writes a version of its own, and readers see the newest complete one.
A merge that failed is finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loghaul import schemas
from loghaul.plans.sites import history_from_points
from loghaul.plans.wordpress import latest_per_key
from loghaul.sources.lake import Lake

INTERVALS, SNAPSHOTS, VERSION = "site_history", "site_history_snapshots", "history_version"
ATTRIBUTES = ["version", "theme", "database_version"]
POINT = ["url", "event_time", "msg_offset", *ATTRIBUTES]
HISTORY = ("url string, valid_from timestamp, valid_to timestamp, version string, theme string, "
           "database_version string, is_current boolean")


def read_history(lake: Lake) -> DataFrame:
    """The current intervals; none before the first merge."""
    version = lake.committed_version(INTERVALS, VERSION)
    if version is None:
        return lake.spark.createDataFrame([], HISTORY)
    return lake.spark.read.schema(HISTORY).parquet(f"{lake.path(INTERVALS)}/{VERSION}={version}")


def merge_snapshots(lake: Lake, snapshots: DataFrame) -> DataFrame:
    """Merge decoded site snapshots into the stored history and return it with what changed.

    `change` is `added` for an interval whose site and start are new, `changed` if
    its other values differ from before, else `unchanged`.  Of a site's snapshots
    at one time the one with the greatest offset counts; those without url or time
    are left out.  Merging the same snapshots again changes nothing.
    """
    before = read_history(lake)
    taken = [int(v) for table in (INTERVALS, SNAPSHOTS) for v in lake.partition_values(table, VERSION)]
    version = max(taken, default=0) + 1
    (snapshots.where(F.col("url").isNotNull() & F.col("event_time").isNotNull()).select(*POINT)
     .write.parquet(f"{lake.path(SNAPSHOTS)}/{VERSION}={version}"))

    fields = {f.name: f for f in schemas.SITE_SNAPSHOT.fields}
    seen = lake.read_parquet(SNAPSHOTS, T.StructType([*[fields[c] for c in POINT], T.StructField(VERSION, T.LongType())]))
    touched = seen.where(F.col(VERSION) == version).select("url").distinct()
    points = latest_per_key(seen.join(touched, "url", "left_semi"), ["url", "event_time"], POINT)
    merged = before.join(touched, "url", "left_anti").unionByName(history_from_points(points))
    merged.write.parquet(f"{lake.path(INTERVALS)}/{VERSION}={version}")
    return with_changes(before, read_history(lake))


def with_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The intervals of `after`, each with how it differs from `before`."""
    values = F.struct("valid_to", *ATTRIBUTES, "is_current")
    old = before.select("url", "valid_from", values.alias("_old"))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_old").eqNullSafe(values), "unchanged")
              .otherwise("changed"))
    return after.join(old, ["url", "valid_from"], "left").select(*after.columns, change.alias("change"))
