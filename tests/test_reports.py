"""Reports over R checked against plain-Python computations on the same rows.

R comes from the smallest table set and from the copy with nulls, repeated
rows and repeated keys.
"""

import math
import os
from collections import Counter, defaultdict
from datetime import timedelta, timezone

import pytest

from loghaul import catalog
from loghaul.plans import graphs, traffic

ZONE = timezone(timedelta(hours=-7))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {path}")
    return path


@pytest.fixture(scope="module")
def r_df(spark, tables_dir):
    return catalog.rows_by_event_hour(spark, tables_dir).cache()


@pytest.fixture(scope="module")
def r_rows(r_df):
    out = []
    for row in r_df.collect():
        d = row.asDict()
        et = d["event_time"]
        d["_epoch"] = et.replace(tzinfo=timezone.utc).timestamp() if et.tzinfo is None else et.timestamp()
        d["_day"] = (d["event_time"].replace(tzinfo=timezone.utc) if et.tzinfo is None else et) \
            .astimezone(ZONE).date()
        out.append(d)
    return out


@pytest.fixture(autouse=True)
def utc_session(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    yield
    spark.conf.set("spark.sql.session.timeZone", old)


def as_dict(df, keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_hourly_traffic_rollup(r_df, r_rows):
    exp = defaultdict(lambda: [0, 0, 0, 0, set()])
    for r in r_rows:
        e = exp[(r["job_id"], r["product"], r["account_id"])]
        e[0] += 1
        e[1] += r["response_size"] or 0
        code = r["response_code"]
        e[2] += code is not None and 400 <= code <= 499
        e[3] += code is not None and code >= 500
        if r["client_ip"] is not None:
            e[4].add(r["client_ip"])
    got = as_dict(traffic.hourly_traffic_rollup(r_df), ["job_id", "product", "account_id"])
    assert set(got) == set(exp)
    for k, (n, b, ce, se, ips) in exp.items():
        g = got[k]
        assert (g["requests"], g["bytes"], g["client_errors"], g["server_errors"], g["distinct_clients"]) == \
            (n, b, ce, se, len(ips))


def ranked(counter, n):
    return sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:n]


def test_top_n_reports(r_df, r_rows):
    per_account = defaultdict(Counter)
    for r in r_rows:
        if r["account_id"] is not None and r["uri_request"] is not None:
            per_account[r["account_id"]][r["uri_request"]] += 1
    got = defaultdict(list)
    for row in traffic.top_uris_per_account(r_df).collect():
        got[row["account_id"]].append((row["rank"], row["uri_request"], row["requests"]))
    for acct, c in per_account.items():
        assert sorted(got[acct]) == [(i + 1, u, n) for i, (u, n) in enumerate(ranked(c, 10))]

    per_hour = defaultdict(Counter)
    for r in r_rows:
        if r["client_ip"] is not None:
            per_hour[r["job_id"]][r["client_ip"]] += 1
    talkers = defaultdict(list)
    for row in traffic.client_ip_top_talkers(r_df).collect():
        talkers[row["job_id"]].append((row["rank"], row["client_ip"], row["requests"]))
    for h, c in per_hour.items():
        assert sorted(talkers[h]) == [(i + 1, ip, n) for i, (ip, n) in enumerate(ranked(c, 10))]

    agents = Counter(r["user_agent"] for r in r_rows if r["user_agent"] is not None)
    top = [(x["rank"], x["user_agent"], x["requests"]) for x in traffic.top_user_agents(r_df).orderBy("rank").collect()]
    assert top == [(i + 1, a, n) for i, (a, n) in enumerate(ranked(agents, 20))]

    accounts = Counter(r["account_id"] for r in r_rows if r["account_id"] is not None)
    top = traffic.top_accounts_by_requests(r_df).orderBy("rank").collect()
    assert [(x["account_id"], x["requests"]) for x in top] == ranked(accounts, 10)
    assert math.isclose(top[0]["share"], top[0]["requests"] / len(r_rows))


def test_shares_and_pivots(r_df, r_rows):
    mix = Counter((r["product"], r["method"]) for r in r_rows)
    per_product = Counter(r["product"] for r in r_rows)
    got = as_dict(traffic.method_mix_by_product(r_df), ["product", "method"])
    assert {k: v["requests"] for k, v in got.items()} == dict(mix)
    for k, v in got.items():
        assert math.isclose(v["share"], mix[k] / per_product[k[0]])

    pivot = as_dict(traffic.status_class_pivot_by_server(r_df), ["hostname"])
    for (host,), v in pivot.items():
        rows = [r for r in r_rows if r["hostname"] == host]
        assert v["total"] == len(rows) == v["s2xx"] + v["s3xx"] + v["s4xx"] + v["s5xx"] + v["other"]

    hist = as_dict(traffic.response_size_histogram(r_df), ["product", "bucket"])
    exp = Counter()
    for r in r_rows:
        s = r["response_size"]
        if s is not None:
            exp[(r["product"], -1 if s <= 0 else s.bit_length() - 1)] += 1
    assert {k: v["responses"] for k, v in hist.items()} == dict(exp)


def test_running_bandwidth_and_new_clients(r_df, r_rows):
    hourly = defaultdict(int)
    for r in r_rows:
        if r["account_id"] is not None:
            hourly[(r["account_id"], r["job_id"])] += r["response_size"] or 0
    got = as_dict(traffic.running_bandwidth_per_account(r_df), ["account_id", "job_id"])
    running = defaultdict(int)
    for acct, job in sorted(hourly):
        running[acct] += hourly[(acct, job)]
        assert got[(acct, job)]["cumulative_bytes"] == running[acct]

    first = {}
    days = defaultdict(set)
    for r in sorted(r_rows, key=lambda x: x["_day"]):
        if r["account_id"] is None or r["client_ip"] is None:
            continue
        first.setdefault((r["account_id"], r["client_ip"]), r["_day"])
        days[(r["account_id"], r["_day"])].add(r["client_ip"])
    got = as_dict(traffic.new_client_ips_per_day(r_df), ["account_id", "day"])
    for (acct, day), ips in days.items():
        new = sum(1 for ip in ips if first[(acct, ip)] == day)
        assert (got[(acct, day)]["clients"], got[(acct, day)]["new_clients"]) == (len(ips), new)


def test_sessions(r_df, r_rows):
    groups = defaultdict(list)
    for r in r_rows:
        if r["account_id"] is not None and r["client_ip"] is not None:
            groups[(r["account_id"], r["client_ip"])].append(r)
    exp = {}
    for key, rows in groups.items():
        rows.sort(key=lambda x: x["_epoch"])
        start = prev = None
        n = b = 0
        for x in rows:
            if prev is not None and x["_epoch"] - prev > 1800:
                exp[key + (start,)] = (n, b)
                start, n, b = None, 0, 0
            if start is None:
                start = x["_epoch"]
            n += 1
            b += x["response_size"] or 0
            prev = x["_epoch"]
        exp[key + (start,)] = (n, b)
    got = {(r["account_id"], r["client_ip"], r["session_start"].replace(tzinfo=timezone.utc).timestamp()):
           (r["requests"], r["bytes"]) for r in traffic.sessionize_clients(r_df).collect()}
    assert got == exp


def test_pagerank_matches_power_iteration(r_df, r_rows):
    from loghaul.functions.text import referrer_host, url_host

    hosts = r_df.select(referrer_host(r_df.referrer).alias("s"), url_host(r_df.uri_request).alias("d")).collect()
    weights = Counter((h["s"], h["d"]) for h in hosts if h["s"] is not None and h["d"] is not None
                      and h["s"] != h["d"])
    assert weights == {(r["src"], r["dst"]): r["w"] for r in graphs.referral_edges(r_df).collect()}
    nodes = sorted({u for u, _ in weights} | {v for _, v in weights})
    n = len(nodes)
    out = defaultdict(float)
    for (u, _), w in weights.items():
        out[u] += w
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(300):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for (u, v), w in weights.items():
            new[v] += 0.85 * rank[u] * w / out[u]
        rank = new
    got = {r["host"]: r["rank"] for r in graphs.referrer_graph_pagerank(r_df).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for v in nodes:
        assert math.isclose(got[v], rank[v], rel_tol=1e-6, abs_tol=1e-12)


def test_components_match_union_find(r_df, r_rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in r_rows:
        if r["account_id"] is not None and r["client_ip"] is not None:
            a, b = find(("a", r["account_id"])), find(("i", r["client_ip"]))
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        if node[0] == "a":
            members[find(node)].append(node[1])
    exp = {}
    for accts in members.values():
        for a in accts:
            exp[a] = (min(accts), len(accts))
    got = {r["account_id"]: (r["component_id"], r["component_size"])
           for r in graphs.account_ip_components(r_df).collect()}
    assert got == exp
