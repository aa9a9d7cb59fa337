"""Decode archived JSON messages into records.

A batched message (access feed) is a JSON array of records; a bare object
counts as a batch of one and `[]` gives no record.  An object feed (cache,
site snapshots) must hold one object per message.  Anything else, including
null, truncated or otherwise invalid JSON, is a bad message: it yields exactly
one row with `bad_json` set and no record, so it can be quarantined with its
payload while the rest of the feed flows on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loghaul.functions import json as J


def message_records(frame: Column, batched: bool) -> Column:
    """array<variant> of the records in a framed message, or null for a bad message."""
    single = F.when(J.message(frame, "map<string,variant>").isNotNull(), F.array(J.message(frame)))
    if batched:
        return F.coalesce(J.message(frame, "array<variant>"), single)
    return single


def explode_records(messages: DataFrame, batched: bool, keep: list[str] | None = None) -> DataFrame:
    """One row per record (`record_index`, `rec`), plus one row per bad message.

    Bad messages carry `bad_json = true`, a null `rec` and a null `record_index`.
    Columns in `keep` (default: every input column) are carried along.
    """
    keep = keep if keep is not None else messages.columns
    staged = (messages.select(*keep, J.framed(F.col("json")).alias("_frame"))
              .select(*keep, message_records(F.col("_frame"), batched).alias("_records")))
    bad = F.col("_records").isNull()
    items = F.when(bad, F.array(F.lit(None).cast("variant"))).otherwise(F.col("_records"))
    return staged.select(
        *keep,
        bad.alias("bad_json"),
        F.posexplode(items).alias("_pos", "rec"),
    ).select(
        *keep,
        "bad_json",
        F.when(~F.col("bad_json"), F.col("_pos")).cast("int").alias("record_index"),
        "rec",
    )
