"""Site snapshot reports checked against a plain-Python decoding of the same messages."""

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from loghaul import catalog

ZONE = dt.timezone(dt.timedelta(hours=-7))
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")


def iso(s):
    m = ISO.match(s) if isinstance(s, str) else None
    if not m:
        return None
    y, mo, d, h, mi, se, fr, z = m.groups()
    if z is None:
        tz = ZONE
    elif z == "Z":
        tz = dt.timezone.utc
    else:
        tz = dt.timezone((-1 if z[0] == "-" else 1) * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6])))
    try:
        ms = int((fr[1:] + "000")[:3]) if fr else 0
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se), ms * 1000, tzinfo=tz)
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def text(v):
    if v is None or isinstance(v, str):
        return v
    return str(v) if isinstance(v, Decimal) else json.dumps(v)


def as_int(v):
    try:
        i = int(Decimal(text(v)))
    except (InvalidOperation, TypeError, ValueError):
        return None
    return i if -2 ** 31 <= i < 2 ** 31 else None


def shape(d):
    if "plugins" not in d or d["plugins"] is None:
        return "absent"
    p = d["plugins"]
    if isinstance(p, list):
        return "empty" if not p else ("array" if all(isinstance(x, dict) for x in p) else "other")
    return "object" if isinstance(p, dict) else "other"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {path}")
    return path


@pytest.fixture(scope="module")
def snapshots(tables_dir):
    out = []
    for m in pq.read_table(os.path.join(tables_dir, "site_snapshots.parquet")).to_pylist():
        try:
            d = json.loads(m["json"], parse_float=Decimal, parse_int=Decimal) if m["json"] is not None else None
        except ValueError:
            continue
        if not isinstance(d, dict):
            continue
        sh = shape(d)
        maps = ([{k: text(v) for k, v in x.items()} for x in d["plugins"]] if sh == "array" else
                [{k: text(v) for k, v in d["plugins"].items()}] if sh == "object" else [])
        out.append({"msg_offset": m["msg_offset"], "url": text(d.get("url")), "shape": sh, "maps": maps,
                    "event_time": iso(text(d.get("event_time_iso8601"))), "version": text(d.get("version")),
                    "theme": text(d.get("theme")), "posts": as_int(d.get("num_posts")),
                    "last_post": iso(text(d.get("last_post")))})
    return out


@pytest.fixture(autouse=True)
def utc_session(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    yield
    spark.conf.set("spark.sql.session.timeZone", old)


def latest(snaps, key):
    best = {}
    for s in snaps:
        if s["url"] is None or s["event_time"] is None:
            continue
        k = key(s)
        if k not in best or (s["event_time"], s["msg_offset"]) > (best[k]["event_time"], best[k]["msg_offset"]):
            best[k] = s
    return best


def test_decode_and_flatten(spark, tables_dir, snapshots):
    got = Counter((r.msg_offset, r.url, r.plugins_shape, r.plugin_count)
                  for r in catalog.decode_site_snapshots(spark, tables_dir).collect())
    exp = Counter((s["msg_offset"], s["url"], s["shape"], sum(len(m) for m in s["maps"])) for s in snapshots)
    assert got == exp
    got = Counter((r.msg_offset, r.pnum, r.pname) for r in catalog.flatten_plugins(spark, tables_dir).collect())
    exp = Counter((s["msg_offset"], k, v) for s in snapshots for m in s["maps"] for k, v in m.items())
    assert got == exp


def test_inventory_census_and_stale(spark, tables_dir, snapshots):
    best = latest(snapshots, lambda s: s["url"])
    got = {r.url: (r.msg_offset, r.version) for r in catalog.site_inventory_upsert(spark, tables_dir).collect()}
    assert got == {u: (s["msg_offset"], s["version"]) for u, s in best.items()}
    daily = latest(snapshots, lambda s: (s["url"], s["event_time"].replace(tzinfo=dt.timezone.utc)
                                         .astimezone(ZONE).date()))
    census = Counter((d, s["version"]) for (_, d), s in daily.items())
    assert {(r.day, r.version): r.sites for r in catalog.wordpress_version_census(spark, tables_dir).collect()} \
        == dict(census)
    stale = {u: None if s["last_post"] is None else (s["event_time"] - s["last_post"]).days
             for u, s in best.items()
             if s["last_post"] is None or s["last_post"] < s["event_time"] - dt.timedelta(days=365)}
    assert {r.url: r.days_since_post for r in catalog.stale_sites(spark, tables_dir).collect()} == stale
    themes = Counter((s["theme"] or "").strip().lower() or None for s in best.values())
    assert {r.theme: r.sites for r in catalog.theme_distribution(spark, tables_dir).collect()} == dict(themes)


def test_plugin_pairs_on_current_sites(spark, tables_dir, snapshots):
    best = latest(snapshots, lambda s: s["url"])
    sets = defaultdict(set)
    for s in snapshots:
        for m in s["maps"]:
            sets[s["msg_offset"]].update(v for v in m.values() if v is not None)
    exp = Counter()
    for s in best.values():
        names = sorted(sets[s["msg_offset"]])
        exp.update((a, b) for i, a in enumerate(names) for b in names[i + 1:])
    got = {(r.plugin_a, r.plugin_b): r.sites for r in catalog.plugin_cooccurrence(spark, tables_dir).collect()}
    assert got == dict(exp)
