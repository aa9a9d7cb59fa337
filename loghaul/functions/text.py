"""String columns: request URIs, host names and user-agent classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_uri(*parts: Column | str) -> Column:
    """Plain concatenation of URI parts; a null part makes the whole URI null.

    Nothing is inserted between parts (no '?' before a query) and an empty
    part simply adds nothing.  `concat_ws` would skip nulls, which is not the
    rule here.
    """
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.concat(*cols)


def referrer_host(referrer: Column) -> Column:
    """Host of a referrer URL: text after the first '://' up to '/', '?', '#' or ':',
    lower-cased.  Null, '-' or text without '://' has no host (null)."""
    pos = F.instr(referrer, "://")
    tail = F.when(pos > 0, F.substr(referrer, pos + F.lit(3)))
    host = F.regexp_extract(tail, r"^([^/?#:]*)", 1)
    return F.when(pos > 0, F.lower(host))


def url_host(url: Column) -> Column:
    """Host of a site URL or request URI: without a leading 'scheme://', up to the
    first '/', '?' or ':', lower-cased.  Text with no '://' starts with the host."""
    tail = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    return F.lower(F.regexp_extract(tail, r"^([^/?:]*)", 1))


def is_bot_agent(user_agent: Column) -> Column:
    """User agents that name themselves a bot, spider or crawler (case ignored).

    Null agents are not bots.
    """
    ua = F.lower(user_agent)
    return F.coalesce(ua.contains("bot") | ua.contains("spider") | ua.contains("crawl"), F.lit(False))
