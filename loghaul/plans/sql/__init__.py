"""DuckDB statements that state what several reports return, used to test them.

Each `<report>.sql` file is standalone or a query over `r`, the access rows of
`access_rows.sql`, `fr`, the same rows with feed and folder (`feed_rows.sql`),
and/or `snaps`, the decoded site snapshots of `site_snapshots.sql`;
`statement` returns the runnable text with those defined.  Tables are expected as views under their own names.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.dirname(os.path.abspath(__file__))


def _read(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql")) as f:
        return "\n".join(line for line in f.read().splitlines() if not line.lstrip().startswith("--")).strip()


_ROW_SETS = {"r": "access_rows", "fr": "feed_rows", "snaps": "site_snapshots"}


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR)
                  if f.endswith(".sql") and f[:-4] not in _ROW_SETS.values())


def statement(name: str) -> str:
    body = _read(name)
    used = [f"{alias} AS (\n{_read(source)}\n)" for alias, source in _ROW_SETS.items()
            if re.search(rf"\b(FROM|JOIN)\s+{alias}\b|,\s*{alias}\b", body)]
    if not used:
        return body
    if body.upper().startswith("WITH RECURSIVE "):
        return "WITH RECURSIVE " + ",\n".join(used) + ",\n" + body[len("WITH RECURSIVE "):]
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(used) + ",\n" + body[5:]
    return "WITH " + ",\n".join(used) + "\n" + body


def statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
