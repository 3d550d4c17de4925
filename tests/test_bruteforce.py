"""Reports without reference SQL against plain-Python versions on stored tables."""

from __future__ import annotations

import json
import math
import re

import pytest
from pyspark.sql import functions as F

from conftest import norm
from idlecore.operators import digests, gpu, records as rec, states, summaries
from idlecore.sources import telemetry
from idlecore.sources.tables import read_table

PRESETS = [0, 2, 5, 10, 20, 60, 120, 240, 480, 1440, 2880, 5760, 11520, 23040]


@pytest.fixture(scope="module")
def folders():
    from conftest import data_dir

    return [f"{data_dir()}/sf0.01", f"{data_dir()}/odd"]


def jobs_of(spark, folder):
    return rec.allocations(rec.upsert_job_records(read_table(spark, folder, "job_records")))


def label(m: float) -> str:
    m = math.floor(m)
    d, h, n = m // 1440, (m % 1440) // 60, m % 60
    if d > 0:
        return f"{d}d {h}h" if h > 0 else f"{d}d"
    if h > 0:
        return f"{h}h {n}m" if n > 0 else f"{h}h"
    return f"{n}m"


def reportable(pdf):
    return pdf[(pdf["partition_name"].notna()) & (pdf["partition_name"] != "jhub") & pdf["job_name"].notna() & (pdf["job_name"] != "interactive")]


def test_runtime_buckets(spark, folders):
    for folder in folders:
        pdf = jobs_of(spark, folder).toPandas()
        rows = reportable(pdf)
        runtime = ((rows["end_s"] - rows["start_s"]) / 60.0).dropna()
        runtime = runtime[runtime >= 0]
        top = runtime.max()
        edges = [0.0] + [p for p in PRESETS if 0 < p < top] + [top + 1e-9]
        want = []
        for i in range(len(edges) - 1):
            # The last bucket holds the longest job even where top + 1e-9 rounds to top.
            upper = (runtime <= top) if i == len(edges) - 2 else (runtime < edges[i + 1])
            n = int(((runtime >= edges[i]) & upper).sum())
            want.append((i, f"{label(edges[i])} - {label(edges[i + 1])}", n))
        got = [tuple(r) for r in states.runtime_histogram(jobs_of(spark, folder)).collect()]
        assert got == want

        fin = rows[rows["state"].notna() & ~rows["state"].isin(["PENDING", "RUNNING"])]
        fin = fin.dropna(subset=["end_s", "start_s", "cpu_time_s", "total_cpu_s"])
        r = (fin["end_s"] - fin["start_s"]) / 60.0
        lost = (0.5 * fin["cpu_time_s"] - fin["total_cpu_s"]) / 86400
        m = r.max()
        e = sorted(set([float(p) for p in PRESETS if p <= m] + [m]))
        if len(e) < 2:
            e = [0.0, 1.0]
        sums = {}
        for rv, lv in zip(r, lost):
            for i in range(len(e) - 1):
                if (e[i] < rv <= e[i + 1]) or (i == 0 and rv == e[0]):
                    sums[i] = sums.get(i, 0.0) + lv
                    break
        net = lost.sum()
        pos = sum(max(x, 0) for x in sums.values())
        want = sorted(
            (i, f"{label(e[i])} - {label(e[i + 1])}", round(0.0 if net <= 0 else max(x, 0) * net / pos, 1)) for i, x in sums.items()
        )
        got = [(b, lab, v) for b, lab, v in (tuple(x) for x in states.lost_cpu_by_runtime(jobs_of(spark, folder)).collect())]
        assert [(b, lab) for b, lab, _ in got] == [(b, lab) for b, lab, _ in want]
        assert all(abs(a[2] - b[2]) <= 0.1 + 1e-9 for a, b in zip(got, want))


def test_range_responses(spark, folders):
    for folder in folders:
        resp = read_table(spark, folder, "metric_responses")
        want = []
        for r in resp.where("query_kind = 'range'").collect():
            try:
                body = json.loads(r["body"])
            except ValueError:
                continue
            if not isinstance(body, dict) or body.get("status") != "success" or not isinstance(body.get("data"), dict):
                continue
            result = body["data"].get("result")
            if result is None:
                continue
            for series in result:
                labels = series.get("metric") or {}
                for ts, v in series.get("values") or []:
                    try:
                        util = float(v) if v.lower() != "nan" else float("nan")
                    except ValueError:
                        util = None
                    want.append((r["response_id"], labels.get("instance"), labels.get("gpu"), math.floor(float(ts)), util))
        got = [tuple(x) for x in telemetry.gpu_samples_from_responses(resp).collect()]
        assert sorted(map(lambda t: tuple(norm(v) for v in t), got), key=repr) == sorted(
            map(lambda t: tuple(norm(v) for v in t), want), key=repr
        )


def test_inventory_responses(spark, folders):
    for folder in folders:
        resp = read_table(spark, folder, "metric_responses")
        good = []
        for r in resp.where("query_kind = 'instant' AND http_status = 200").collect():
            try:
                body = json.loads(r["body"])
            except ValueError:
                continue
            if isinstance(body, dict) and body.get("status") == "success":
                data = body.get("data") if isinstance(body.get("data"), dict) else {}
                good.append((r["fetched_s"], r["response_id"], data.get("result") or []))
        good.sort()
        latest = good[-1][2]
        want = sorted((m["metric"].get("instance"), m["metric"].get("gpu"), m["metric"].get("name")) for m in latest if m["metric"].get("instance"))
        got = sorted(tuple(x) for x in telemetry.latest_gpu_inventory(resp).collect())
        assert got == want
        hosts = {m["metric"]["instance"] for _, _, res in good for m in res if m["metric"].get("instance")}
        history = {}
        for fetched, rid, res in good:
            for h in hosts:
                history[(rid, h)] = (fetched, len({m["metric"].get("gpu") for m in res if m["metric"].get("instance") == h and m["metric"].get("gpu") is not None}))
        got = {(r["response_id"], r["instance"]): (r["fetched_s"], r["gpu_count"]) for r in telemetry.gpu_inventory_history(resp).collect()}
        assert got == history


def test_series_coverage(spark, folders):
    for folder in folders:
        smp = read_table(spark, folder, "gpu_samples").toPandas()
        inv = set(read_table(spark, folder, "gpu_inventory").toPandas()["instance"])
        want = {}
        for (inst, g), grp in smp.groupby(["instance", "gpu"]):
            distinct = {(t, "NaN" if math.isnan(u) else u) for t, u in zip(grp["ts_s"], grp["util"])}
            stamps = sorted({t for t, _ in distinct})
            gaps = [b - a for a, b in zip(stamps, stamps[1:])]
            want[(inst, g)] = (
                len(grp), len(distinct), min(stamps), max(stamps), max(gaps) if gaps else 0,
                sum(1 for _, u in distinct if u == "NaN"), sum(1 for _, u in distinct if u != "NaN" and (u < 0 or u > 1)),
                int(((grp["landed_s"] - grp["ts_s"]) > 3600).sum()), inst in inv,
            )
        got = {(r[0], r[1]): tuple(r)[2:] for r in gpu.gpu_series_coverage(read_table(spark, folder, "gpu_samples"), read_table(spark, folder, "gpu_inventory")).collect()}
        assert got == want


def test_versions(spark, folders):
    for folder in folders:
        raw = read_table(spark, folder, "job_records")
        cur = {(r["job_id"], r["step_id"]): r for r in rec.upsert_job_records(raw).collect()}
        rows = raw.toPandas()
        content = [c for c in rows.columns if c not in ("loaded_s", "batch_seq")]
        got = {(r["job_id"], r["step_id"]): r for r in rec.job_versions(raw).collect()}
        for key, grp in rows.groupby(["job_id", "step_id"], dropna=False):
            key = (key[0], None if (isinstance(key[1], float) and math.isnan(key[1])) else key[1])
            g = got[key]
            distinct = {tuple(norm(None if v is None or (isinstance(v, float) and math.isnan(v) and c not in ("gpu_util", "cpu_eff", "cpu_time_s", "total_cpu_s", "disk_read_b", "disk_write_b")) else v) for c, v in zip(content, t)) for t in grp[content].itertuples(index=False)}
            first = grp.sort_values(["batch_seq", "loaded_s"]).iloc[0]
            tied = grp[(grp["batch_seq"] == first["batch_seq"]) & (grp["loaded_s"] == first["loaded_s"])]
            states_ = sorted(s for s in tied["state"] if isinstance(s, str))
            chosen = cur[key]
            assert g["loads"] == len(grp)
            assert g["versions"] <= len(distinct)
            assert (g["first_loaded_s"], g["last_loaded_s"]) == (grp["loaded_s"].min(), grp["loaded_s"].max())
            assert g["first_state"] == (states_[0] if states_ else None)
            assert g["last_state"] == chosen["state"]
            late = None if chosen["end_s"] is None else (grp["loaded_s"].max() - chosen["end_s"]) > 86400
            assert g["late"] == late


def test_runtime_quantile_ranks(spark, folders):
    for folder in folders:
        pdf = jobs_of(spark, folder).toPandas()
        fin = pdf[pdf["start_s"].notna() & pdf["end_s"].notna() & pdf["state"].notna() & ~pdf["state"].isin(["PENDING", "RUNNING"])]
        got = states.runtime_quantiles_by_partition(jobs_of(spark, folder)).collect()
        for r in got:
            grp = fin[fin["partition_name"].isna()] if r["partition_name"] is None else fin[fin["partition_name"] == r["partition_name"]]
            runtime = (grp["end_s"] - grp["start_s"]).astype("int64")
            n = len(runtime)
            assert r["job_count"] == n
            ordered = sorted(runtime)
            for q, v in ((0.5, r["p50_s"]), (0.9, r["p90_s"]), (0.99, r["p99_s"])):
                # Some rank holding v lies within the tolerance of ceil(q * n); with tied
                # runtimes the count of jobs up to v can exceed it for every value.
                ranks = [j + 1 for j, x in enumerate(ordered) if x == v]
                assert ranks and min(abs(j - math.ceil(q * n)) for j in ranks) <= max(1, 0.01 * n)


def parse_duration(text):
    if text is None or text.strip() == "":
        return 0

    def field(t):
        t = t.strip()
        return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else 0

    days = 0
    if "T " in text:
        days = field(text.split("T", 1)[0])
        text = text[text.index("T ") + 2:]
    parts = text.split(":")
    h = field(parts[0]) if len(parts) > 0 else 0
    m = field(parts[1]) if len(parts) > 1 else 0
    s = field(parts[2]) if len(parts) > 2 else 0
    return days * 86400 + h * 3600 + m * 60 + s


def test_durations(spark, folders):
    for folder in folders:
        raw = read_table(spark, folder, "job_records")
        for r in rec.with_time_limit_seconds(raw).collect():
            assert r["time_limit_s"] == parse_duration(r["time_limit"]), r["time_limit"]


def expand(node_list):
    if node_list is None or re.search(r"\s", node_list):
        return []
    names, depth, cur = [], 0, ""
    for ch in node_list:
        if ch == "," and depth == 0:
            names.append(cur)
            cur = ""
            continue
        depth += ch == "["
        depth -= ch == "]"
        cur += ch
    names.append(cur)
    out = []
    for name in names:
        if not name:
            continue
        combos = [""]
        for part in re.findall(r"\[[^\]]*\]|[^\[\]]+", name):
            if part.startswith("["):
                items = []
                for item in part[1:-1].split(","):
                    if "-" in item:
                        a, b = item.split("-", 1)
                        if a.isdigit() and b.isdigit() and int(b) >= int(a):
                            items += [str(v).zfill(len(a)) for v in range(int(a), int(b) + 1)]
                    else:
                        items.append(item)
                combos = [c + i for c in combos for i in items]
            else:
                combos = [c + part for c in combos]
        out += combos
    seen = []
    for h in out:
        if h and h not in seen:
            seen.append(h)
    return seen


def test_host_lists_on_stored_tables(spark, folders):
    for folder in folders:
        jobs = jobs_of(spark, folder)
        want = sorted({(r["job_id"], h + ".hpc.invalid") for r in jobs.select("job_id", "node_list").collect() for h in expand(r["node_list"])})
        got = sorted(tuple(r) for r in gpu.job_nodes(jobs).collect())
        assert got == want


def test_summary_long_text(spark, folders):
    for folder in folders:
        jobs = rec.job_table(rec.upsert_job_records(read_table(spark, folder, "job_records")))
        summary = summaries.user_efficiency_summary(jobs)
        rows = {r["user_name"]: r.asDict() for r in summary.collect()}
        for r in summaries.user_summary_long(summary).collect():
            v = rows[r["user_name"]][r["metric"]]
            if v is None:
                assert r["value"] is None
            elif isinstance(v, float):
                assert float(r["value"]) == v and "E" not in r["value"] and re.fullmatch(r"-?[0-9]+\.[0-9]*[0-9]", r["value"])
            else:
                assert r["value"] == str(v)


def test_grade_streaks(spark, folders):
    for folder in folders:
        jobs = rec.job_table(rec.upsert_job_records(read_table(spark, folder, "job_records")))
        monthly = digests.monthly_user_efficiency(jobs)
        got = {(r["month"], r["user_name"]): (r["grade"], r["bad_streak"]) for r in digests.user_grade_history(monthly).collect()}
        by_user = {}
        for r in monthly.collect():
            by_user.setdefault(r["user_name"], {})[r["month"]] = r["cpu_eff_pct"]
        for user, months in by_user.items():
            for month, pct in months.items():
                grade = None if pct is None else ("Bad" if pct < 25 else "Medium" if pct < 50 else "Good")
                streak, y, m = 0, int(month[:4]), int(month[5:])
                while True:
                    key = f"{y:04d}-{m:02d}"
                    p = months.get(key)
                    if key not in months or p is None or p >= 25:
                        break
                    streak += 1
                    y, m = (y, m - 1) if m > 1 else (y - 1, 12)
                assert got[(month, user)] == (grade, streak)


def test_month_usage_figures(spark, folders):
    for folder in folders:
        jobs = rec.job_table(rec.upsert_job_records(read_table(spark, folder, "job_records")))
        rows = summaries.user_account_usage(jobs).collect()
        assert all(r["lost_cpu_days"] is None or r["lost_cpu_days"] >= 0 for r in rows)
        assert sum(r["job_count"] for r in rows) == reportable(jobs.toPandas()).dropna(subset=["user_name", "account"]).shape[0]


def test_node_hours_law(spark, folders):
    for folder in folders:
        jobs = jobs_of(spark, folder)
        got = gpu.node_busy_hours(jobs).groupBy("node").agg(F.sum("busy_hours").alias("h")).toPandas().set_index("node")["h"].to_dict()
        pdf = jobs.toPandas()
        timed = pdf[pdf["start_s"].notna() & pdf["end_s"].notna() & (pdf["end_s"] > pdf["start_s"])]
        want = {}
        for _, r in timed.iterrows():
            for h in expand(r["node_list"]):
                want[h + ".hpc.invalid"] = want.get(h + ".hpc.invalid", 0.0) + (r["end_s"] - r["start_s"]) / 3600
        assert set(got) == set(want)
        assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_digests_agree_with_figures_and_states(spark, folders):
    for folder in folders:
        jobs = rec.job_table(rec.upsert_job_records(read_table(spark, folder, "job_records")))
        directory = read_table(spark, folder, "user_directory")
        owners = read_table(spark, folder, "partition_owners")
        figures = {(r["month"], r["user_name"]): r.asDict() for r in digests.monthly_user_efficiency(jobs).collect()}
        counts = {}
        for r in digests.monthly_user_states(jobs).collect():
            counts.setdefault((r["month"], r["user_name"]), {})[r["category"] or "UNKNOWN"] = r["job_count"]
        mails = {r["user_name"]: r["email"] for r in directory.collect()}
        got = digests.monthly_user_digests(jobs, directory).collect()
        assert len(got) == len(figures)
        for r in got:
            key = (r["month"], r["user_name"])
            for c in digests.DIGEST_COLUMNS:
                assert norm(r[c]) == norm(figures[key][c]), (key, c)
            assert r["state_counts"] == counts.get(key, {})
            assert r["email"] == mails.get(r["user_name"])
        part = {(r["month"], r["partition_name"]): r.asDict() for r in digests.monthly_partition_efficiency(jobs).collect()}
        owner_of = {r["partition_name"]: r["user_name"] for r in owners.collect()}
        got = digests.monthly_partition_digests(jobs, owners, directory).collect()
        assert len(got) == sum(1 for (m, p) in part if p in owner_of)
        for r in got:
            assert r["owner"] == owner_of[r["partition_name"]]
            for c in digests.DIGEST_COLUMNS:
                assert norm(r[c]) == norm(part[(r["month"], r["partition_name"])][c])


def test_gpu_hours_by_user_and_model(spark, folders):
    for folder in folders:
        jobs = jobs_of(spark, folder)
        inv = read_table(spark, folder, "gpu_inventory")
        models = {}
        for r in inv.collect():
            if r["gpu_model"] is not None:
                models.setdefault(r["instance"], set()).add(r["gpu_model"])
        want = {}
        for r in jobs.collect():
            u = r["gpu_util"]
            if not (r["ngpus"] and r["ngpus"] > 0 and r["elapsed_s"] and r["elapsed_s"] > 0 and u is not None and 0 <= u <= 1):
                continue
            if r["user_name"] is None:
                continue
            found = set()
            for h in expand(r["node_list"]):
                found |= models.get(h + ".hpc.invalid", set())
            model = next(iter(found)) if len(found) == 1 else "mixed_or_unknown"
            hours = r["ngpus"] * r["elapsed_s"] / 3600
            n, g, used = want.get((r["user_name"], model), (0, 0.0, 0.0))
            want[(r["user_name"], model)] = (n + 1, g + hours, used + hours * u)
        got = {(r["user_name"], r["gpu_model"]): (r["job_count"], r["gpu_hours"], r["used_gpu_hours"], r["util_pct"]) for r in gpu.gpu_util_by_user_model(jobs, inv).collect()}
        assert set(got) == set(want)
        for k, (n, g, used) in want.items():
            gn, gg, gu, pct = got[k]
            assert gn == n and abs(gg - g) < 1e-6 and abs(gu - used) < 1e-6 and abs(pct - 100 * used / g) < 1e-6


def test_pending_waits(spark, folders):
    for folder in folders:
        raw = read_table(spark, folder, "job_records")
        rows = raw.where("step_id IS NULL").toPandas()
        seen = rows[rows["state"] == "PENDING"].groupby("job_id")["loaded_s"].min()
        cur = {r["job_id"]: r for r in rec.allocations(rec.upsert_job_records(raw)).collect()}
        from idlecore.functions.timefmt import local_month_bounds
        import datetime as dt
        from zoneinfo import ZoneInfo

        groups = {}
        for job_id, first in seen.items():
            c = cur.get(job_id)
            if c is None or c["start_s"] is None or c["start_s"] <= 0:
                continue
            month = dt.datetime.fromtimestamp(c["start_s"], ZoneInfo("Europe/Berlin")).strftime("%Y-%m")
            groups.setdefault((month, c["partition_name"]), []).append(max(0, c["start_s"] - first))
        got = {(r["month"], r["partition_name"]): r for r in rec.pending_time_by_partition(raw).collect()}
        assert set(got) == set(groups)
        for key, waits in groups.items():
            r = got[key]
            assert r["job_count"] == len(waits)
            assert abs(r["mean_wait_s"] - sum(waits) / len(waits)) < 1e-6
            ordered = sorted(waits)
            assert r["median_wait_s"] in ordered and r["p90_wait_s"] in ordered
        assert local_month_bounds("2024-01")[0] < local_month_bounds("2024-02")[0]
