"""Erase one hosting account from a partitioned log table.

Only the partitions that hold the account are rewritten.  What they keep is
first copied beside the table and the plan recorded, then the partitions are
replaced from the copy.  If a run stops while it replaces them, the next one
restores what is missing from the copy before it goes on, so no other account
loses a row.  No other job may write these partitions meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaul import schemas
from loghaul.sources.lake import Lake, new_run_id

PLAN = "erasure_plan"
FINISHED = "erasures_finished"


def _copy(lake: Lake, run_id: str) -> str:
    return lake.path(f"erasure_copies/{run_id}")


def _replace(lake: Lake, table: str, run_id: str, job_ids: list[str]) -> None:
    kept = lake.spark.read.schema(schemas.ACCESS_LOG).orc(_copy(lake, run_id))
    lake.replace_partitions(kept, table, schemas.ACCESS_LOG, job_ids, rebalance=True, count_rows=False)


def _finish(lake: Lake, run_id: str) -> None:
    """Empty the copy, which holds other accounts' rows, and record that nothing is left to do."""
    lake.spark.createDataFrame([], schemas.ACCESS_LOG).write.mode("overwrite").orc(_copy(lake, run_id))
    lake.spark.createDataFrame([(run_id,)], "run_id string").write.mode("append").parquet(lake.path(FINISHED))


def resume_stopped(lake: Lake) -> None:
    """Restore partitions that a stopped run had taken away but not yet replaced."""
    finished = lake.read_parquet(FINISHED, schemas.ERASURE_RUN)
    # One row per partition that a stopped run was rewriting.
    stopped: dict[tuple[str, str], dict[str, int]] = {}
    for r in lake.read_parquet(PLAN, schemas.ERASURE_PLAN).join(finished, "run_id", "left_anti").collect():
        stopped.setdefault((r["run_id"], r["log_table"]), {})[r["job_id"]] = r["rows_kept"]
    for (run_id, table), kept in stopped.items():
        now = {r["job_id"]: r["count"] for r in lake.read_orc(table, schemas.ACCESS_LOG)
               .where(F.col("job_id").isin(list(kept))).groupBy("job_id").count().collect()}
        lost = [job_id for job_id, n in kept.items() if now.get(job_id, 0) < n]
        if lost:
            _replace(lake, table, run_id, lost)
        _finish(lake, run_id)


def erase_account(lake: Lake, account_id: str, table: str = "access_logs") -> DataFrame:
    """Remove every row of `account_id` (exact text) from `table`, a table of the lake or its catalog.

    Returns `job_id`, `rows_erased` and `rows_kept` of each partition rewritten.
    """
    resume_stopped(lake)
    rows = lake.read_orc(table, schemas.ACCESS_LOG)
    own = F.col("account_id") == account_id
    # One row per partition; the filter reaches the scan, which skips stripes without the account.
    erased = {r["job_id"]: r["count"] for r in rows.where(own).groupBy("job_id").count().collect()}
    if not erased:
        return lake.spark.createDataFrame([], schemas.ERASED)
    run_id = new_run_id()
    # The copy has no folder per hour: a task would have to sort all it reads to write one.
    rows.where(F.col("job_id").isin(list(erased)) & ~F.coalesce(own, F.lit(False))).write.orc(_copy(lake, run_id))
    kept = {r["job_id"]: r["count"] for r in lake.spark.read.schema(schemas.ACCESS_LOG).orc(_copy(lake, run_id))
            .groupBy("job_id").count().collect()}
    done = [(job_id, n, kept.get(job_id, 0)) for job_id, n in sorted(erased.items())]
    (lake.spark.createDataFrame([(run_id, table, *row) for row in done], schemas.ERASURE_PLAN).coalesce(1)
     .write.mode("append").parquet(lake.path(PLAN)))
    _replace(lake, table, run_id, list(erased))
    _finish(lake, run_id)
    return lake.spark.createDataFrame(done, schemas.ERASED)
