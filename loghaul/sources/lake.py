"""Output tables and load state under one root folder.

A `Lake` holds the partitioned ORC tables the loads write (`access_logs`,
`wordpress_sites`), the quarantine of rejected input, the ledger of committed
loads and the saved cursors.  The root must be shared storage on a cluster;
`Lake.under_checkpoint_dir` places it below the session's
`spark.checkpoint.dir`, which a cluster points at shared storage.

Partition replacement uses Spark's dynamic partition overwrite, which writes to
a staging folder and swaps the partition in at commit, so a failed job leaves
the old partition in place.  A result with no rows does not touch any partition
under dynamic overwrite, so an empty result is written explicitly as an empty
partition: a rerun always replaces what an earlier run wrote.

A table can also live in the session's catalog (`Lake(..., catalog={"access_logs":
"logs.access"})`).  It is then written and read by that name, wherever it is
stored, and created over the lake's folder if the catalog has none.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from loghaul import schemas
from loghaul.sources.catalog_table import CatalogTable


TABLE_COMMENTS = {"access_logs": "Web access logs of all hosting feeds, one partition per loaded hour"}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state: `spark.checkpoint.dir` as the session sets it.

    Only when the session sets none, a `_checkpoints` folder under the
    session's warehouse directory (`spark.sql.warehouse.dir`) is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if not warehouse:
        raise ValueError("set spark.checkpoint.dir to a shared folder for job state and outputs")
    return warehouse.rstrip("/") + "/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make reliable `checkpoint()` use the session's `spark.checkpoint.dir`.

    The setting is only picked up by the SparkContext when present at start;
    a session that set it later gets it applied here.  No folder is invented.
    """
    root = checkpoint_root(spark)
    try:
        sc = spark.sparkContext
    except Exception:
        return root  # a session without a local context manages checkpoints itself
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_run_id() -> str:
    return "run-" + uuid.uuid4().hex[:12]


class Lake:
    def __init__(self, spark: SparkSession, root: str, catalog: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = catalog or {}

    @classmethod
    def under_checkpoint_dir(cls, spark: SparkSession, name: str | None = None) -> Lake:
        """A lake below spark.checkpoint.dir; a fresh one per call unless `name` is given."""
        return cls(spark, os.path.join(checkpoint_root(spark), "loghaul", name or new_run_id()))

    # -- locations ---------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    @property
    def access_logs(self) -> str:
        return self.path("access_logs")

    @property
    def wordpress_sites(self) -> str:
        return self.path("wordpress_sites")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def ledger(self) -> str:
        return self.path("load_ledger")

    @property
    def cursors(self) -> str:
        return self.path("hour_cursors")

    def catalog_table(self, table: str, partition_col: str = "job_id") -> CatalogTable | None:
        """The catalog's table that stands for `table`, if the lake was given one."""
        name = self.catalog.get(table)
        return CatalogTable(self.spark, name, partition_col) if name else None

    # -- generic reads -----------------------------------------------------
    def _path_exists(self, path: str) -> bool:
        """Whether a folder exists, asked of the Hadoop file system that holds it."""
        try:
            jvm = self.spark._jvm
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            return bool(hpath.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(hpath))
        except Exception:
            try:
                self.spark.read.format("binaryFile").load(path).limit(0).collect()
                return True
            except AnalysisException:
                return False

    def exists(self, table: str) -> bool:
        return self._path_exists(self.path(table))

    def partition_values(self, table: str, column: str) -> list[str]:
        """Values of a partition column, read from the folder names (no data is scanned)."""
        if not self.exists(table):
            return []
        prefix = f"{column}="
        try:
            jvm = self.spark._jvm
            hpath = jvm.org.apache.hadoop.fs.Path(self.path(table))
            fs = hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
            return [st.getPath().getName()[len(prefix):] for st in fs.listStatus(hpath)
                    if st.isDirectory() and st.getPath().getName().startswith(prefix)]
        except Exception:
            # Without a JVM handle: the values as partition discovery reads them.
            files = self.spark.read.format("binaryFile").load(self.path(table)).select(column).distinct()
            return [str(r[0]) for r in files.collect() if r[0] is not None]

    def committed_version(self, table: str, column: str) -> int | None:
        """The newest version folder whose write committed; a failed write leaves none of the commit's marker."""
        versions = sorted((int(v) for v in self.partition_values(table, column)), reverse=True)
        return next((v for v in versions if self.exists(f"{table}/{column}={v}/_SUCCESS")), None)

    def read_orc(self, table: str, schema: T.StructType) -> DataFrame:
        """Read a partitioned ORC table; an absent table reads as empty."""
        named = self.catalog_table(table)
        if named and named.exists():
            return named.read().select(*schema.fieldNames())
        if named or not self.exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).orc(self.path(table))

    def read_parquet(self, table: str, schema: T.StructType) -> DataFrame:
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    # -- partition writes --------------------------------------------------
    def replace_partitions(self, rows: DataFrame, table: str, schema: T.StructType,
                           covered: Iterable[str] | None, partition_col: str = "job_id",
                           rebalance: bool = False, count_rows: bool = True) -> dict[str, int | None]:
        """Replace every partition in `covered` with the rows carrying its value.

        Returns the rows written per covered partition (0 for emptied ones).
        Rows whose partition value is outside `covered` are an error of the
        caller and are not written.  With `covered=None` the partitions are
        whatever values the rows hold.  Row counts come from an observation of
        the same write pass, so the input is read once; with several partitions
        they are read back from what was committed, unless `count_rows` is
        false (then written partitions map to None).
        """
        cols = [f.name for f in schema.fields]
        if covered is None:
            data = rows.select(*cols)
        else:
            covered = list(dict.fromkeys(covered))
            data = rows.where(F.col(partition_col).isin(covered)).select(*cols)
        if rebalance:
            data = data.hint("rebalance", partition_col)
        # The set of partition values written (one per hour or day of the
        # output, never per row) is small enough to gather in the observation.
        obs = Observation(f"write_{table}")
        observed = data.observe(obs, F.count(F.lit(1)).alias("rows"),
                                F.collect_set(partition_col).alias("present"))
        named = self.catalog_table(table, partition_col)
        if named:
            comments = schemas.ACCESS_LOG_COMMENTS if schema == schemas.ACCESS_LOG else None
            named.create(schema, self.path(table), TABLE_COMMENTS.get(table, ""), comments, self.exists(table))
            named.replace(observed, covered)
        else:
            (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(partition_col).orc(self.path(table)))
        metrics = obs.get
        present = sorted(metrics["present"] or [])
        if len(present) == 1:
            written = {present[0]: metrics["rows"]}
        elif present and count_rows:
            written = self._partition_counts(table, schema, present, partition_col)
        else:
            written = {value: None for value in present}
        if covered is None:
            return written
        # An absent partition already reads as empty; only an existing one that
        # got no rows this time is rewritten empty (one listing finds them).
        result = {value: written.get(value, 0) for value in covered}
        emptied = [value for value, n in result.items() if n == 0]
        if named:
            if len(covered) > 1:  # a single partition was replaced by name already
                for value in named.existing(emptied):
                    named.replace(data.limit(0), [value])
            return result
        empty_schema = T.StructType([f for f in schema.fields if f.name != partition_col])
        existing = set(self.partition_values(table, partition_col)) if emptied else ()
        for value in emptied:
            if value in existing:
                self._write_empty_partition(table, empty_schema, partition_col, value)
        return result

    def _partition_counts(self, table: str, schema: T.StructType, covered: list[str],
                          partition_col: str) -> dict[str, int]:
        """Rows per partition as committed, for partitions this write produced."""
        rows = (self.read_orc(table, schema).where(F.col(partition_col).isin(covered))
                .groupBy(partition_col).count().collect())
        return {r[partition_col]: r["count"] for r in rows}

    def _write_empty_partition(self, table: str, data_schema: T.StructType, partition_col: str,
                               value: str) -> None:
        (self.spark.createDataFrame([], data_schema).write.mode("overwrite")
         .orc(f"{self.path(table)}/{partition_col}={value}"))

    # -- quarantine ----------------------------------------------------------
    QUARANTINE_TABLE = T.StructType(schemas.QUARANTINE.fields + [T.StructField("source", T.StringType())])

    @staticmethod
    def source_id(feed: str, folder: dict[str, int]) -> str:
        """Quarantine slice of one input folder: feed plus the folder as yyyyMMdd[HH]."""
        label = f"{folder['year']:04d}{folder['month']:02d}{folder['day']:02d}"
        if folder.get("hour") is not None:
            label += f"{folder['hour']:02d}"
        return f"{feed}_{label}"

    @staticmethod
    def source_col() -> Column:
        def pad(c: str) -> Column:
            return F.lpad(F.col(c).cast("string"), 2, "0")

        return F.concat(F.col("feed"), F.lit("_"), F.lpad(F.col("year").cast("string"), 4, "0"), pad("month"),
                        pad("day"), F.coalesce(pad("hour"), F.lit("")))

    def write_quarantine(self, rejects: DataFrame, sources: Iterable[str]) -> dict[str, int]:
        """Replace the quarantine slices of the given input folders with their rejects.

        Rejects belong to the folder they were read from, so a folder read by
        several loads (a JSON day folder serves 24 hourly loads) keeps one copy
        of each rejected unit, and rereading a folder replaces its slice.
        `rejects` carries the quarantine columns and the folder columns.
        """
        data = rejects.withColumn("source", self.source_col())
        return self.replace_partitions(data, "quarantine", self.QUARANTINE_TABLE, list(sources), "source",
                                       count_rows=False)

    def read_quarantine(self) -> DataFrame:
        return self.read_orc("quarantine", self.QUARANTINE_TABLE)

    def rejects_by_slice(self) -> DataFrame:
        """The quarantined rejects with the `slice` (yyyyMMdd[HH]) of their feed that they were read from."""
        rows = self.read_quarantine().withColumn("slice", F.substring_index("source", "_", -1))
        return rows.select("feed", "slice", *[c for c in schemas.QUARANTINE_COLUMNS if c != "feed"])

    # -- ledger and cursors ----------------------------------------------------
    def read_ledger(self) -> DataFrame:
        return self.read_parquet("load_ledger", schemas.LEDGER)

    def append_ledger(self, entries: list[tuple]) -> DataFrame:
        """Append committed loads: tuples of (job, hour, job_id, n_rows, run_id)."""
        df = self.spark.createDataFrame(entries, schemas.LEDGER)
        df.write.mode("append").parquet(self.ledger)
        return df

    def append_load_counts(self, rows: list[tuple]) -> None:
        """What a run of a load read, kept and rejected of each feed, as `schemas.LOAD_COUNTS`."""
        self.spark.createDataFrame(rows, schemas.LOAD_COUNTS).coalesce(1).write.mode("append").parquet(self.path("load_counts"))

    def read_load_counts(self) -> DataFrame:
        """Counts of all runs; `out_of_window` records were in a folder read but not of a loaded hour."""
        rows = self.read_parquet("load_counts", schemas.LOAD_COUNTS)
        return rows.withColumn("out_of_window", F.col("rows_read") - F.col("loaded") - F.col("rejected"))

    def seed(self, ledger: DataFrame | None = None, cursors: DataFrame | None = None) -> Lake:
        """Start the ledger and cursors from existing tables, if not present yet."""
        if ledger is not None and not self.exists("load_ledger"):
            ledger.select(*[f.name for f in schemas.LEDGER.fields]).write.mode("append").parquet(self.ledger)
        if cursors is not None and not self.exists("hour_cursors"):
            self._write_cursor_version(cursors.select("cursor_name", "cursor_text"), 0)
        return self

    def _cursor_versions(self) -> DataFrame:
        schema = T.StructType(schemas.CURSORS.fields + [T.StructField("version", T.LongType())])
        return self.read_parquet("hour_cursors", schema)

    def _write_cursor_version(self, cursors: DataFrame, version: int) -> None:
        cursors.withColumn("version", F.lit(version).cast("long")).write.mode("append").parquet(self.cursors)

    def read_cursors(self) -> DataFrame:
        """Current cursors: for each name, the text of its latest saved version."""
        v = self._cursor_versions()
        return (v.groupBy("cursor_name")
                .agg(F.max_by("cursor_text", "version").alias("cursor_text")))

    def save_cursor(self, name: str, text: str) -> None:
        """Record a new cursor value (an appended version; earlier values stay readable)."""
        latest = self._cursor_versions().agg(F.max("version")).collect()[0][0]
        row = self.spark.createDataFrame([(name, text)], schemas.CURSORS)
        self._write_cursor_version(row, (latest or 0) + 1)
