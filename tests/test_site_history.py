"""Merges into the stored site history; all snapshots are made up for the tests."""

import datetime as dt
import random

from loghaul.plans import site_history
from loghaul.sources.lake import Lake

SCHEMA = "url string, event_time timestamp, msg_offset bigint, version string, theme string, database_version string"


def day(n):
    return dt.datetime(2025, 5, n, 12)


def intervals(snapshots):
    """The history of all snapshots at once, in plain Python."""
    latest = {}
    for s in sorted((s for s in snapshots if s[0] is not None and s[1] is not None), key=lambda s: s[2]):
        latest[s[0], s[1]] = s[3:]
    runs = {}
    for (url, time), values in sorted(latest.items()):
        own = runs.setdefault(url, [])
        if not own or own[-1][1] != values:
            own.append((time, values))
    return sorted(((url, start, own[k + 1][0] if k + 1 < len(own) else None, *values, k + 1 == len(own))
                   for url, own in runs.items() for k, (start, values) in enumerate(own)), key=lambda r: r[:2])


def stored(lake):
    return sorted((tuple(r) for r in site_history.read_history(lake).collect()), key=lambda r: r[:2])


def test_a_late_snapshot_splits_and_moves_intervals(spark, workdir):
    lake = Lake(spark, workdir)

    def merge(*snapshots):
        merged = site_history.merge_snapshots(lake, spark.createDataFrame(snapshots, SCHEMA))
        return {(r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["version"], r["is_current"]): r["change"]
                for r in merged.where("url = 's'").collect()}

    a, b = ("A", None, "8"), ("B", None, "8")
    assert merge(("s", day(1), 1, *a), ("s", day(5), 5, *b), ("t", day(1), 9, *a)) == {
        (1, 5, "A", False): "added", (5, None, "B", True): "added"}
    assert merge(("s", day(3), 3, *b)) == {(1, 3, "A", False): "changed", (3, None, "B", True): "added"}
    assert merge(("s", day(4), 4, *a)) == {
        (1, 3, "A", False): "unchanged", (3, 4, "B", False): "changed", (4, 5, "A", False): "added",
        (5, None, "B", True): "added"}
    # A second message of one time counts only with the greater offset.
    assert set(merge(("s", day(5), 2, *a)).values()) == {"unchanged"}
    assert merge(("s", day(5), 6, *a))[4, None, "A", True] == "changed"


def test_every_order_and_split_of_merges_gives_one_history(spark, workdir):
    rng = random.Random(3)
    snapshots = [(rng.choice(["s", "t", "u", None]), rng.choice([None, *map(day, range(1, 12))]), n, rng.choice("AB"),
                  rng.choice(["x", None]), "8") for n in range(90)]
    for trial in range(2):
        lake = Lake(spark, f"{workdir}/{trial}")
        rng.shuffle(snapshots)
        cut = rng.randrange(20, 70)
        for part in (snapshots[:cut], snapshots[cut:], snapshots[10:30], []):
            merged = site_history.merge_snapshots(lake, spark.createDataFrame(part, SCHEMA))
        assert stored(lake) == intervals(snapshots)
        assert {r["change"] for r in merged.collect()} == {"unchanged"}
