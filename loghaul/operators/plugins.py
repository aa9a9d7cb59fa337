"""The `plugins` value of a WordPress snapshot.

Snapshots carry plugins in several shapes: an array of one-entry objects
(`[{"0": "slug"}, ...]`), one object of several entries, `[]`, no key at all,
or something else (an array of bare names, a string).  Each entry `k: v`
becomes `k -> (pnum = k, pname = v)`.

Site rows per snapshot follow the flattening rule of the daily load: an array
of objects gives one row per element, one object gives one row, `[]` gives no
row (the site drops out), and an absent key or any other shape gives one row
with a null map.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loghaul.functions import json as J

ARRAY, OBJECT, EMPTY, ABSENT, OTHER = "array", "object", "empty", "absent", "other"


def plugins_shape(plugins: Column) -> Column:
    """'array', 'object', 'empty', 'absent' or 'other' for a plugins VARIANT."""
    arr = J.as_array(plugins)
    return (F.when(plugins.isNull() | J.is_json_null(plugins), F.lit(ABSENT))
            .when(arr.isNotNull() & (F.size(arr) == 0), F.lit(EMPTY))
            .when(arr.isNotNull() & F.forall(arr, lambda x: J.is_object(x)), F.lit(ARRAY))
            .when(J.is_object(plugins), F.lit(OBJECT))
            .otherwise(F.lit(OTHER)))


def plugin_entry_maps(plugins: Column, shape: Column) -> Column:
    """array<map<string,string>>: one map per site row the snapshot yields.

    An array gives its elements, an object itself, `[]` no element, and an
    absent key or other shape a single null map.
    """
    return (F.when(shape == ARRAY, F.transform(J.as_array(plugins), lambda x: J.as_text_map(x)))
            .when(shape == OBJECT, F.array(J.as_text_map(plugins)))
            .when(shape == EMPTY, F.array().cast("array<map<string,string>>"))
            .otherwise(F.array(F.lit(None).cast("map<string,string>"))))


def plugin_count(plugins: Column, shape: Column) -> Column:
    """Number of plugin entries the snapshot carries (0 for empty, absent or other)."""
    maps = plugin_entry_maps(plugins, shape)
    total = F.aggregate(maps, F.lit(0), lambda acc, m: acc + F.coalesce(F.size(m), F.lit(0)))
    return F.when(shape.isin(ARRAY, OBJECT), total).otherwise(F.lit(0)).cast("int")


def typed_plugins_map(entries: Column) -> Column:
    """map<string,string> -> map<string, struct<pnum, pname>>: k -> (pnum = k, pname = v)."""
    return F.transform_values(entries, lambda k, v: F.struct(k.alias("pnum"), v.alias("pname")))
