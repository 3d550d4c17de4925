"""The bulk refresh against a plain-Python, load-by-load simulation on stored tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from idlecore.operators.gpu import RETRY_HORIZON_S
from idlecore.operators.refresh import enrich_over_loads, load_clocks, merge_with_origin
from idlecore.functions.hostlist import expand_hostlist
from idlecore.schema import JOB_COLUMNS
from idlecore.sources.tables import read_table

SUFFIX = ".hpc.invalid"
ORDER = ["batch_seq", "loaded_s", "end_s", "elapsed_s"]
WIDE = ["node_list", "time_limit", "comment", "submit_line"]
REST = [c for c in JOB_COLUMNS if c not in ("job_id", "step_id", *ORDER, *WIDE)] + WIDE


def sort_key(row):
    """Version order: the version columns, then the remaining columns; NULL lowest, NaN highest."""
    def k(v):
        if v is None:
            return (0, 0)
        if isinstance(v, float) and math.isnan(v):
            return (2, 0)
        return (1, v)

    return tuple(k(row[c]) for c in ORDER + REST)


def simulate(records, hosts_of, inventory_counts, samples):
    state = {}
    loads = {}
    for r in records:
        loads.setdefault(r["batch_seq"], []).append(r)
    for b in sorted(loads):
        rows = loads[b]
        t = max(r["loaded_s"] for r in rows)
        for r in rows:
            key = (r["job_id"], r["step_id"])
            if key not in state or sort_key(r) > sort_key(state[key]):
                state[key] = dict(r)
        for key, r in state.items():
            if key[1] is not None:
                continue
            known = r["state"] not in (None, "RUNNING") and r["start_s"] not in (None, 0) and r["end_s"] not in (None, 0)
            retry = r["req_gpus"] is not None and (r["ngpus"] or 0) > 0 and r["gpu_util"] is None and r["end_s"] is not None and r["end_s"] > t - RETRY_HORIZON_S
            if not (known and (r["req_gpus"] is None or retry)):
                continue
            hosts = hosts_of.get(r["node_list"], []) if r["node_list"] is not None else []
            cap = sum(inventory_counts.get(h, 0) for h in hosts)
            seen = {}
            for h in hosts:
                if h not in inventory_counts:
                    continue
                for (inst, gpu, ts, util), landed in samples.get(h, {}).items():
                    if r["start_s"] <= ts <= r["end_s"] and landed <= t:
                        seen[(inst, gpu, ts, util)] = util
            vals = [v for v in seen.values()]
            r["ngpus"], r["req_gpus"] = cap, cap
            r["gpu_util"] = (sum(vals) / len(vals)) if vals else None
    return state


def test_bulk_refresh_equals_load_by_load(spark, small):
    check_bulk_refresh(spark, small)


def check_bulk_refresh(spark, folder):
    records_df = read_table(spark, folder, "job_records")
    inv = read_table(spark, folder, "gpu_inventory")
    smp = read_table(spark, folder, "gpu_samples")
    lists = records_df.select("node_list").where(F.col("node_list").isNotNull()).distinct()
    hosts_of = {
        r["node_list"]: [h + SUFFIX for h in r["hosts"]]
        for r in lists.select("node_list", expand_hostlist("node_list").alias("hosts")).collect()
    }
    inventory_counts = {r["instance"]: r["n"] for r in inv.groupBy("instance").agg(F.count_distinct("gpu").alias("n")).collect()}
    samples = {}
    for r in smp.collect():
        key = (r["instance"], r["gpu"], r["ts_s"], "NaN" if math.isnan(r["util"]) else r["util"])
        per_host = samples.setdefault(r["instance"], {})
        per_host[key] = min(per_host.get(key, r["landed_s"]), r["landed_s"])
    samples = {h: {(i, g, ts, float("nan") if u == "NaN" else u): landed for (i, g, ts, u), landed in d.items()} for h, d in samples.items()}
    expected = simulate([r.asDict() for r in records_df.collect()], hosts_of, inventory_counts, samples)

    bulk = enrich_over_loads(merge_with_origin(None, records_df), load_clocks(records_df), inv, smp)
    got = {(r["job_id"], r["step_id"]): r for r in bulk.collect()}
    assert set(got) == set(expected)
    mismatches = []
    for key, row in expected.items():
        g = got[key]
        for c in ("ngpus", "req_gpus", "gpu_util", "state", "end_s"):
            a, b = g[c], row[c]
            same = (a is None and b is None) or (
                a is not None and b is not None and (a == b or (isinstance(a, float) and (math.isnan(a) and math.isnan(b) or abs(a - b) < 1e-9)))
            )
            if not same:
                mismatches.append((key, c, a, b))
    assert not mismatches, mismatches[:5]
