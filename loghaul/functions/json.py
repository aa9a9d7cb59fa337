"""JSON message decoding on Spark's VARIANT type.

Messages are parsed once with `try_parse_json`; invalid text (truncated,
`{bad`, duplicate keys) gives null, which is how bad messages are detected.
Fields are then read by exact, case-sensitive key.  Reading a field as text
keeps numbers as their JSON text (0.00075078 stays 0.00075078), strings
decoded with escapes resolved, and JSON null or a missing key as SQL null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_END = "end of message"


def framed(text: Column) -> Column:
    """VARIANT array of a JSON text and an end mark; null for null or invalid JSON.

    The parser stops after the first value, so the text is parsed as the first
    of two array elements: text after its value breaks the array or moves the
    end mark.  Select this column before reading it with `message`, so that each
    text is parsed once however many values are read.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def message(frame: Column, as_type: str = "variant") -> Column:
    """The message in a `framed` column; null if it is invalid, has text after its value or is no `as_type`."""
    whole = F.try_variant_get(frame, "$[1]", "string") == _END
    return F.when(whole, F.try_variant_get(frame, "$[0]", as_type))


def parse(text: Column) -> Column:
    """VARIANT of a JSON text; null for null or invalid JSON."""
    return message(framed(text))


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field(v: Column, key: str) -> Column:
    """Value under `key` of an object as a VARIANT (null when missing)."""
    return F.try_variant_get(v, _path(key), "variant")


def field_text(v: Column, key: str) -> Column:
    """Value under `key` of an object as text (map lookup; missing key or JSON null -> null)."""
    return F.try_variant_get(v, _path(key), "string")


def as_array(v: Column) -> Column:
    """Elements of a JSON array (array<variant>), or null when `v` is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_object(v: Column) -> Column:
    """A JSON object as map<string, variant>, or null when `v` is not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_object(v: Column) -> Column:
    return as_object(v).isNotNull()


def is_array(v: Column) -> Column:
    return as_array(v).isNotNull()


def object_keys(v: Column) -> Column:
    """Top-level keys of an object; null when `v` is not an object."""
    return F.map_keys(as_object(v))


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def as_text_map(v: Column) -> Column:
    """A JSON object as map<string, string> (values as text), or null."""
    return F.try_variant_get(v, "$", "map<string,string>")
