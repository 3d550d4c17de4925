"""GPU capacity, the interval join and the enrichment, against brute force."""

from __future__ import annotations

import math

import pytest

from builders import DAY, job, records, step
from conftest import rows_of
from idlecore.operators import gpu, records as rec
from idlecore.schema import GPU_INVENTORY, GPU_SAMPLES
from idlecore.sources.tables import read_table

SUFFIX = ".hpc.invalid"


def inventory(spark, hosts: dict[str, int]):
    rows = [(f"{h}{SUFFIX}", str(i), "A100", f"GPU-{h}-{i}", 0) for h, n in hosts.items() for i in range(n)]
    return spark.createDataFrame(rows, GPU_INVENTORY)


def samples(spark, rows):
    return spark.createDataFrame([(f"{h}{SUFFIX}", g, ts, u, landed) for h, g, ts, u, landed in rows], GPU_SAMPLES)


def brute_pairs(jobs_pdf, nodes_pdf, inv_pdf, samples_pdf):
    inv_hosts = set(inv_pdf["instance"])
    s = samples_pdf.drop(columns=["landed_s"]).drop_duplicates()
    out = []
    by_host = {h: g for h, g in s.groupby("instance")}
    timed = jobs_pdf.dropna(subset=["start_s", "end_s"]).set_index("job_id")
    for _, (job_id, node) in nodes_pdf[["job_id", "node"]].iterrows():
        if node not in inv_hosts or job_id not in timed.index or node not in by_host:
            continue
        lo, hi = timed.loc[job_id, "start_s"], timed.loc[job_id, "end_s"]
        hit = by_host[node]
        hit = hit[(hit["ts_s"] >= lo) & (hit["ts_s"] <= hi)]
        for _, r in hit.iterrows():
            out.append((job_id, r["instance"], r["gpu"], int(r["ts_s"]), r["util"]))
    return out


def norm(rows):
    return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_interval_join_equals_range_join(spark, folder):
    from conftest import data_dir

    tables = f"{data_dir()}/{folder}"
    jobs = rec.allocations(rec.upsert_job_records(read_table(spark, tables, "job_records")))
    inv = read_table(spark, tables, "gpu_inventory")
    smp = read_table(spark, tables, "gpu_samples")
    got = norm(tuple(r) for r in gpu.job_gpu_samples(jobs, inv, smp).collect())
    want = norm(
        brute_pairs(
            jobs.select("job_id", "start_s", "end_s").toPandas(),
            gpu.job_nodes(jobs).toPandas(),
            inv.toPandas(),
            smp.toPandas(),
        )
    )
    assert got == want and len(got) > 0


def test_interval_join_edges(spark):
    jobs = records(
        spark,
        [
            job("in", node_list="g[1-2]", start_s=1000, end_s=2000),
            job("rev", node_list="g1", start_s=2000, end_s=1000),
            job("away", node_list="c1", start_s=1000, end_s=2000),
            job("long", node_list="g1", start_s=1000, end_s=1000 + 3 * DAY),
        ],
    )
    inv = inventory(spark, {"g1": 2, "g2": 1})
    smp = samples(
        spark,
        [
            ("g1", "0", 1000, 0.5, 1001),
            ("g1", "0", 1000, 0.5, 1500),
            ("g1", "1", 2000, float("nan"), 2001),
            ("g1", "1", 2000, float("nan"), 2002),
            ("g2", "0", 999, 0.1, 1000),
            ("g2", "0", 2001, 0.1, 2002),
            ("c1", "0", 1500, 0.3, 1501),
            ("g1", "0", 1000 + 2 * DAY, 0.9, 1001 + 2 * DAY),
        ],
    )
    got = norm(tuple(r) for r in gpu.job_gpu_samples(jobs, inv, smp).collect())
    assert got == norm(
        [
            ("in", f"g1{SUFFIX}", "0", 1000, 0.5),
            ("in", f"g1{SUFFIX}", "1", 2000, float("nan")),
            ("long", f"g1{SUFFIX}", "0", 1000, 0.5),
            ("long", f"g1{SUFFIX}", "1", 2000, float("nan")),
            ("long", f"g1{SUFFIX}", "0", 1000 + 2 * DAY, 0.9),
        ]
    )
    late = norm(tuple(r) for r in gpu.job_gpu_samples(jobs, inv, smp, as_of=1001).collect())
    assert late == norm([("in", f"g1{SUFFIX}", "0", 1000, 0.5), ("long", f"g1{SUFFIX}", "0", 1000, 0.5)])


def test_capacity(spark):
    jobs = records(
        spark,
        [job("a", node_list="g[1-2],g1"), job("b", node_list="c1"), job("c", node_list="None assigned"), job("d", node_list=None)],
    )
    got = {r["job_id"]: r["gpu_capacity"] for r in gpu.job_gpu_capacity(jobs, inventory(spark, {"g1": 4, "g2": 2})).collect()}
    assert got == {"a": 6, "b": 0, "c": 0}


def test_pooled_mean_and_missing_telemetry(spark):
    jobs = records(
        spark,
        [
            job("pooled", node_list="g1", start_s=100, end_s=200, req_gpus=None),
            job("quiet", node_list="g2", start_s=100, end_s=200, req_gpus=None),
            job("cpu", node_list="c1", start_s=100, end_s=200, req_gpus=None),
            job("nan", node_list="g3", start_s=100, end_s=200, req_gpus=None),
        ],
    )
    inv = inventory(spark, {"g1": 2, "g2": 4, "g3": 1})
    smp = samples(
        spark,
        [("g1", "0", 110, 1.0, 0), ("g1", "0", 120, 1.0, 0), ("g1", "0", 130, 1.0, 0), ("g1", "1", 110, 0.0, 0),
         ("g3", "0", 150, float("nan"), 0), ("g3", "0", 160, 0.5, 0)],
    )
    backlog = gpu.gpu_backlog(jobs, as_of=10**9)
    got = {r["job_id"]: tuple(r)[1:] for r in gpu.enrich_gpu_usage(backlog, inv, smp, 10**9).collect()}
    assert got["pooled"] == (2, 2, 0.75)
    assert got["quiet"] == (4, 4, None)
    assert got["cpu"] == (0, 0, None)
    assert math.isnan(got["nan"][2])


def test_backlog_retry_horizon(spark):
    as_of = 100 * DAY
    jobs = records(
        spark,
        [
            job("edge", start_s=10, end_s=as_of - 14 * DAY, ngpus=2, req_gpus=2, gpu_util=None),
            job("inside", start_s=10, end_s=as_of - 14 * DAY + 1, ngpus=2, req_gpus=2, gpu_util=None),
            job("nan", start_s=10, end_s=as_of - DAY, ngpus=2, req_gpus=2, gpu_util=float("nan")),
            job("never", start_s=10, end_s=20, req_gpus=None),
            job("running", start_s=10, end_s=20, req_gpus=None, state="RUNNING"),
            job("zero", start_s=0, end_s=20, req_gpus=None),
        ],
    )
    got = sorted(r["job_id"] for r in gpu.gpu_backlog(jobs, as_of).collect())
    assert got == ["inside", "never"]


def test_updates_replace_nulls_and_are_idempotent(spark):
    cur = records(spark, [job("1", ngpus=4, req_gpus=4, gpu_util=0.5), step("1", "batch", ngpus=1), job("2", ngpus=1, gpu_util=0.2)])
    upd = spark.createDataFrame([("1", 8, 8, None)], "job_id string, ngpus bigint, req_gpus bigint, gpu_util double")
    once = gpu.apply_gpu_updates(cur, upd)
    got = {(r["job_id"], r["step_id"]): (r["ngpus"], r["req_gpus"], r["gpu_util"]) for r in once.collect()}
    assert got == {("1", None): (8, 8, None), ("1", "batch"): (1, None, None), ("2", None): (1, 0, 0.2)}
    assert rows_of(gpu.apply_gpu_updates(once, upd)) == rows_of(once)


def test_samples_during_runs(spark):
    """Only the hosts and days of the jobs are left, and the pairs are those of all samples."""
    jobs = records(spark, [job("1", node_list="g1", start_s=DAY + 50, end_s=2 * DAY + 50), job("2", node_list="g2", start_s=5 * DAY, end_s=5 * DAY + 50)])
    smp = samples(spark, [(host, "0", day * DAY + 20, 0.5, 0) for host in ("g1", "g2", "g3") for day in range(8)])
    near = gpu.samples_during(smp)
    found = sorted((r["instance"], r["ts_s"] // DAY) for r in near(jobs).collect())
    assert found == [(f"g1{SUFFIX}", 1), (f"g1{SUFFIX}", 2), (f"g2{SUFFIX}", 5)]
    inv = inventory(spark, {"g1": 1, "g2": 1, "g3": 1})
    pairs = rows_of(gpu.job_gpu_samples(jobs, inv, near))
    assert len(pairs) == 2 and pairs == rows_of(gpu.job_gpu_samples(jobs, inv, smp))


def test_node_busy_hours_sum_to_runtime(spark):
    jobs = records(
        spark,
        [job("1", node_list="n[1-2]", start_s=DAY - 1800, end_s=2 * DAY + 3600), job("2", node_list="n1", start_s=DAY, end_s=DAY + 7200)],
    )
    rows = gpu.node_busy_hours(jobs).toPandas()
    per_node = rows.groupby("node")["busy_hours"].sum().to_dict()
    assert per_node[f"n1{SUFFIX}"] == pytest.approx((DAY + 5400) / 3600 + 2)
    assert per_node[f"n2{SUFFIX}"] == pytest.approx((DAY + 5400) / 3600)
    assert rows["busy_hours"].max() <= 26


def test_node_busy_hours_of_long_runs(spark):
    """Each day of overlapping runs of 1 to 400 days, and no row for each of a run's days before the sums."""
    spans = [(0, 400 * DAY), (DAY // 2, 3 * DAY + 60), (2 * DAY, 4 * DAY), (DAY - 1, DAY + 1), (390 * DAY, 401 * DAY + 5), (500 * DAY, 500 * DAY + 9)]
    jobs = records(spark, [job(str(i), node_list="n[1-2]" if i % 2 else "n1", start_s=a, end_s=b) for i, (a, b) in enumerate(spans)])
    got = gpu.node_busy_hours(jobs)
    want = {}
    for i, (a, b) in enumerate(spans):
        for node in ("n1", "n2") if i % 2 else ("n1",):
            for day in range(a // DAY, (b - 1) // DAY + 1):
                hours, count = want.get((node + SUFFIX, day), (0, 0))
                want[node + SUFFIX, day] = hours + min(b, (day + 1) * DAY) - max(a, day * DAY), count + 1
    found = got.selectExpr("node", "unix_date(day)", "busy_hours", "job_count").collect()
    assert len(found) == len(want)
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == {k: (s / 3600, n) for k, (s, n) in want.items()}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "explode(sequence" not in plan[plan.index("Aggregate") :]


def test_series_coverage_gaps(spark):
    smp = samples(
        spark,
        [("g1", "0", t, 0.5, t + (4000 if t == 100 else 1)) for t in [100, 160, 160, 220, 5 * DAY]]
        + [("g1", "0", 300, float("nan"), 301), ("g1", "0", 300, float("nan"), 302), ("g9", "0", 10, 1.5, 11)],
    )
    got = {r["instance"]: r.asDict() for r in gpu.gpu_series_coverage(smp, inventory(spark, {"g1": 1})).collect()}
    g1 = got[f"g1{SUFFIX}"]
    assert (g1["rows"], g1["samples"], g1["first_ts"], g1["last_ts"]) == (7, 5, 100, 5 * DAY)
    assert (g1["max_gap_s"], g1["nan_count"], g1["late_rows"], g1["in_inventory"]) == (5 * DAY - 300, 1, 1, True)
    g9 = got[f"g9{SUFFIX}"]
    assert (g9["max_gap_s"], g9["out_of_range"], g9["in_inventory"]) == (0, 1, False)


def test_sample_rollup(spark):
    smp = samples(spark, [("g1", "0", 10, 0.5, 0), ("g1", "0", 10, 0.5, 0), ("g1", "1", 20, float("nan"), 0), ("g1", "1", 30, 1.5, 0)])
    (row,) = gpu.node_gpu_utilization_daily(smp).collect()
    assert (row["gpu_series"], row["sample_count"], row["nan_count"], row["mean_util"], row["max_util"]) == (2, 3, 1, 1.0, 1.5)



def test_missing_telemetry_equals_brute_force(spark, small):
    jobs = rec.allocations(rec.upsert_job_records(read_table(spark, small, "job_records")))
    inv = read_table(spark, small, "gpu_inventory")
    smp = read_table(spark, small, "gpu_samples")
    got = {r["job_id"]: r["in_inventory_nodes"] for r in gpu.jobs_missing_telemetry(jobs, inv, smp).collect()}
    pdf = jobs.toPandas()
    cand = pdf[
        (pdf["ngpus"] > 0)
        & pdf["start_s"].notna()
        & pdf["end_s"].notna()
        & (pdf["end_s"] >= pdf["start_s"])
        & pdf["state"].notna()
        & ~pdf["state"].isin(["PENDING", "RUNNING"])
    ]
    nodes = gpu.job_nodes(jobs).toPandas()
    hosts = set(inv.toPandas()["instance"])
    with_samples = {p[0] for p in brute_pairs(cand[["job_id", "start_s", "end_s"]], nodes, inv.toPandas(), smp.toPandas())}
    want = {}
    for job_id in cand["job_id"]:
        if job_id not in with_samples:
            want[job_id] = len({n for n in nodes[nodes["job_id"] == job_id]["node"] if n in hosts})
    assert got == want and len(got) > 0


def test_enrichment_equals_brute_force(spark, small):
    jobs = rec.allocations(rec.upsert_job_records(read_table(spark, small, "job_records")))
    inv = read_table(spark, small, "gpu_inventory")
    smp = read_table(spark, small, "gpu_samples")
    as_of = 1707000000
    backlog = gpu.gpu_backlog(jobs, as_of)
    got = {r["job_id"]: (r["ngpus"], r["gpu_util"]) for r in gpu.enrich_gpu_usage(backlog, inv, smp, as_of).collect()}
    bpdf = backlog.toPandas()
    nodes = gpu.job_nodes(backlog).toPandas()
    counts = inv.toPandas().groupby("instance")["gpu"].nunique().to_dict()
    landed = smp.where(f"landed_s <= {as_of}").toPandas()
    pairs = brute_pairs(bpdf[["job_id", "start_s", "end_s"]], nodes, inv.toPandas(), landed)
    utils = {}
    for job_id, _, _, _, u in pairs:
        utils.setdefault(job_id, []).append(u)
    for job_id in bpdf["job_id"]:
        cap = sum(counts.get(n, 0) for n in nodes[nodes["job_id"] == job_id]["node"])
        mean = sum(utils[job_id]) / len(utils[job_id]) if job_id in utils else None
        g_cap, g_mean = got[job_id]
        assert g_cap == cap
        if mean is None:
            assert g_mean is None
        elif math.isnan(mean):
            assert math.isnan(g_mean)
        else:
            assert abs(g_mean - mean) < 1e-9
    assert len(got) == len(bpdf)



def test_a_series_without_a_gpu_label_is_covered(spark):
    rows = [("h", None, 10, 0.5, 20), ("h", None, 40, 0.5, 50), ("h", "0", 10, 0.5, 20)]
    found = gpu.gpu_series_coverage(spark.createDataFrame(rows, GPU_SAMPLES), spark.createDataFrame([], GPU_INVENTORY))
    assert {(r["gpu"], r["rows"], r["max_gap_s"]) for r in found.collect()} == {(None, 2, 30), ("0", 1, 0)}
