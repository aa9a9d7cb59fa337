"""Partitioned tables of the session's catalog, written by name.

A table is written wherever its definition puts it, and its new partitions are
known to the catalog as soon as the write has committed, so that the next query
by name sees them.  A partition is replaced in Spark's own overwrite, which
stages the new files first.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loghaul import schemas


def _literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


@dataclass(frozen=True)
class CatalogTable:
    """A table called `name`, partitioned by the text column `partition_col` alone."""

    spark: SparkSession
    name: str
    partition_col: str = "job_id"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self, schema: T.StructType, location: str | None = None, comment: str = "",
               column_comments: dict[str, str] | None = None, recover: bool = False) -> None:
        """Create the table as ORC if it does not exist; `recover` takes over the partitions `location` holds."""
        if self.exists():
            return
        place = f"LOCATION {_literal(location)}" if location else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({schemas.ddl(schema, column_comments or {})}) USING ORC "
                       f"PARTITIONED BY ({self.partition_col}) COMMENT {_literal(comment)} {place}")
        if recover:
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _in_table_order(self, rows: DataFrame, with_partition: bool = True) -> DataFrame:
        """`rows` with the table's columns in its order; a column that only the table has is null."""
        partitions = [c.name for c in self.spark.catalog.listColumns(self.name) if c.isPartition]
        if partitions != [self.partition_col]:
            raise ValueError(f"table {self.name} is partitioned by {partitions}, not by {self.partition_col}")
        fields = self.spark.table(self.name).schema
        unknown = sorted(set(rows.columns) - set(fields.fieldNames()))
        if unknown:
            raise ValueError(f"table {self.name} has no column {', '.join(unknown)}")
        return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in fields if with_partition or f.name != self.partition_col])

    def replace(self, rows: DataFrame, values: Sequence[str] | None) -> None:
        """Replace the partitions that `rows` holds; a single one of `values` is replaced even by no rows."""
        if values is not None and len(values) == 1:
            rows.sparkSession.sql(
                f"INSERT OVERWRITE TABLE {self.name} PARTITION ({self.partition_col} = {_literal(values[0])}) "
                "SELECT * FROM {rows}", rows=self._in_table_order(rows, with_partition=False))
        else:
            rows.sparkSession.sql(
                f"INSERT OVERWRITE TABLE {self.name} WITH ('partitionOverwriteMode' = 'dynamic') "
                "SELECT * FROM {rows}", rows=self._in_table_order(rows))
        self.spark.catalog.refreshTable(self.name)

    def existing(self, values: Iterable[str]) -> set[str]:
        """Those of `values` that the catalog lists as partitions."""
        return {v for v in values if self.spark.sql(
            f"SHOW PARTITIONS {self.name} PARTITION ({self.partition_col} = {_literal(v)})").take(1)}

    def append_once(self, rows: DataFrame, write_id: str, retried: bool) -> None:
        """Append `rows` exactly once, however often a write of this id was stopped.

        The written files carry the id.  A retry looks up what an earlier attempt
        left in the partitions of `rows` and adds only the rows that are missing, so
        nothing has to be taken back.
        """
        if retried:
            # One value per partition of the batch, not per row.
            values = [r[0] for r in rows.select(self.partition_col).distinct().collect()]
            for value in values:  # a stopped attempt may not have told the catalog
                self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS "
                               f"PARTITION ({self.partition_col} = {_literal(value)})")
            left = (self.read().where(F.col(self.partition_col).isin(values)
                                      & F.startswith("_metadata.file_name", F.lit(f"{write_id}-"))))
            if not left.isEmpty():
                rows = rows.exceptAll(left.select(*rows.columns))
        # A stream's rows belong to a session of their own.
        rows.sparkSession.sql(f"INSERT INTO {self.name} WITH ('mapreduce.output.basename' = {_literal(write_id)}) "
                              "SELECT * FROM {rows}", rows=self._in_table_order(rows))
        self.spark.catalog.refreshTable(self.name)
