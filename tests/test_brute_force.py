"""Queries without an exact SQL statement, checked against brute-force Python or error bounds."""

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from shoppulse import schemas
from shoppulse.operators.actions import device_sessions
from shoppulse.operators.graph import connected_components
from shoppulse.plans import find_query
from tests.conftest import tables_dir


def table(scale, name):
    return pq.read_table(os.path.join(tables_dir(scale), f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, scale):
    rows = table(scale, "app_starts") + table(scale, "app_actions")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        find(("m", r["mid"]))
        if r["uid"] is not None:
            a, b = find(("m", r["mid"])), find(("u", r["uid"]))
            if a != b:
                parent[a] = b
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    want = {}
    for nodes in members.values():
        mids = sorted(n[1].encode() for n in nodes if n[0] == "m")
        accounts = sum(1 for n in nodes if n[0] == "u")
        for n in nodes:
            if n[0] == "m":
                want[n[1]] = (mids[0].decode(), len(mids), accounts)
    got = {r.mid: (r.cluster_id, r.cluster_devices, r.cluster_accounts) for r in find_query("account_device_clusters")(spark, tables_dir(scale)).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(200)] + [("x1", "x2")], "src string, dst string")
    comp = {r.node: r.component for r in connected_components(edges).collect()}
    assert set(comp[f"n{i:03d}"] for i in range(201)) == {"n000"}
    assert comp["x2"] == "x1"


def brute_sessions(rows, gap):
    by = {}
    for r in rows:
        by.setdefault(r["mid"], []).append(r)
    out = set()
    for mid, rs in by.items():
        rs.sort(key=lambda r: r["ts"])
        cur = [rs[0]]
        for prev, r in zip(rs, rs[1:]):
            if r["ts"] - prev["ts"] > gap:
                out.add(summ(mid, cur))
                cur = []
            cur.append(r)
        out.add(summ(mid, cur))
    return out


def summ(mid, rs):
    return (mid, rs[0]["ts"], rs[-1]["ts"], len(rs), len({r["uid"] for r in rs if r["uid"] is not None}))


@pytest.mark.parametrize("bucket_ms", [600_000, 45_000, 7_200_000])
def test_sessions_match_brute_force(spark, bucket_ms):
    rows = table("sf0.01", "app_actions")
    df = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "app_actions.parquet"))
    got = {tuple(r) for r in device_sessions(df, 1_800_000, bucket_ms).select("mid", "session_start", "session_end", "actions", "accounts").collect()}
    assert got == brute_sessions(rows, 1_800_000)


def test_sessions_gap_of_exactly_thirty_minutes_continues(spark):
    rows = [("m", "u", 0), ("m", "u", 1_800_000), ("m", "v", 3_600_001), ("m", None, 3_600_001)]
    full = [(m, u, None, None, None, None, None, "coupon", None, None, None, t) for m, u, t in rows]
    df = spark.createDataFrame(full, schemas.APP_ACTIONS)
    got = sorted(tuple(r) for r in device_sessions(df, 1_800_000, 60_000).collect())
    assert got == [("m", 0, 1_800_000, 2, 1), ("m", 3_600_001, 3_600_001, 2, 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_dau_within_bounds(spark, scale):
    rows = table(scale, "app_starts")
    import datetime as dt

    exact = {}
    for r in rows:
        d = dt.datetime.fromtimestamp(r["ts"] / 1000, dt.timezone.utc).strftime("%Y-%m-%d")
        area = r["area"].strip().lower() if r["area"] is not None else None
        exact.setdefault((d, area), set()).add(r["mid"])
    got = {(r.log_date, r.area): r.devices_estimate for r in find_query("approx_dau")(spark, tables_dir(scale)).collect()}
    assert set(got) == set(exact)
    for k, mids in exact.items():
        n = len(mids)
        bound = 0.05 * n if n >= 100 else 10
        assert abs(got[k] - n) <= bound, (k, got[k], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stamped_values_match_python_json(spark, scale):
    want = {}
    for r in table(scale, "log_lines"):
        body = r["body"].strip()
        try:
            obj = json.loads(body)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        recv = r["recv_ts"]
        obj["ts"] = int(recv.timestamp() * 1_000_000) // 1000
        want[r["line_id"]] = obj
    got = {r.line_id: json.loads(r.value) for r in find_query("stamp_ingest_time")(spark, tables_dir(scale)).collect()}
    assert got == want


def test_day_filter_reaches_the_scan(spark):
    plan = find_query("realtime_hour_dau")(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan
    assert "ReadSchema: struct<mid:string,ts:bigint>" in plan
