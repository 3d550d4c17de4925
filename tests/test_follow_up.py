"""Recurring jobs, missing records, telemetry to fetch and corrected digests against plain versions."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from builders import DAY, HI, LO, job, records
from conftest import rows_of
from idlecore.functions.timefmt import local_month_bounds
from idlecore.operators import digests, missing, recurring
from idlecore.operators.gpu import job_nodes
from idlecore.operators.records import job_table, upsert_job_records
from idlecore.plans import capacity, reports
from idlecore.sources import telemetry
from idlecore.sources.tables import read_table


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def jobs(spark, tables):
    return [r.asDict() for r in reports.current_jobs(spark, tables, "time_limit").collect()]


def groups(jobs, states):
    found = defaultdict(list)
    for j in jobs:
        state = (j["state"] or "").strip(" \t\n\r\x0b\f").upper()
        if state in states and None not in (j["user_name"], j["partition_name"], j["job_name"]) and j["partition_name"] != "jhub" and j["job_name"] != "interactive":
            found[j["user_name"], j["partition_name"], re.sub("[0-9]+", "#", j["job_name"])].append({**j, "state": state})
    return found


def enough(values):
    values = sorted(values)
    return values[math.ceil(len(values) * 95 / 100) - 1]


def test_request_advice(spark, tables, jobs):
    want = []
    for key, runs in groups(jobs, {"COMPLETED"}).items():
        runs = [r for r in runs if r["cpu_s_used"] is not None and not math.isnan(r["cpu_s_used"]) and r["elapsed_s"] > 0]
        if len(runs) >= 2:
            cores = enough(max(1, math.ceil(r["cpu_s_used"] / r["elapsed_s"])) for r in runs)
            spare = sum(r["elapsed_s"] * max(0, r["ncpus"] - cores) for r in runs) / 3600
            want.append((*key, len(runs), cores, enough(r["ncpus"] for r in runs), enough(r["elapsed_s"] for r in runs), round(spare, 6)))
    assert want and rows_of(capacity.job_request_advice(spark, tables, 2)) == sorted(want, key=repr)


def streaks(runs, least):
    found, at = [], []
    for r in [*sorted(runs, key=lambda r: (r["start_s"], r["job_id"])), None]:
        if r and r["state"] != "COMPLETED":
            at.append(r)
            continue
        if len(at) >= least:
            hours = sum(a["elapsed_s"] * a["ncpus"] for a in at) / 3600
            found.append((at[0]["job_id"], at[-1]["job_id"], len(at), round(hours, 6), r is not None))
        at = []
    return found


def test_repeated_failures(spark, tables, jobs):
    by_job = defaultdict(list)
    for (user, _, pattern), runs in groups([j for j in jobs if (j["start_s"] or 0) > 0], {"COMPLETED", *recurring.FAILURES}).items():
        by_job[user, pattern] += runs
    for least in (1, 2):
        want = [(a, b, *key, *rest) for key, runs in by_job.items() for a, b, *rest in streaks(runs, least)]
        assert want and rows_of(capacity.repeated_job_failures(spark, tables, least)) == sorted(want, key=repr)


def test_a_streak_over_several_days(spark):
    states = ["COMPLETED", "FAILED", "TIMEOUT", " failed", "CANCELLED", "OUT_OF_MEMORY", "COMPLETED", "FAILED"]
    rows = [job(str(i), job_name=f"fit_{i}", state=s, start_s=LO + i * DAY // 2) for i, s in enumerate(states)]
    found = recurring.repeated_job_failures(records(spark, rows))
    assert rows_of(found) == [("1", "5", "ua", "fit_#", 4, 4 * 24 * 8.0, True)]


def test_jobs_to_reload(spark, tables):
    all_rows, sent = reports.job_records(spark, tables), read_table(spark, tables, "job_submissions")
    last = all_rows.agg(F.max("loaded_s")).first()[0]
    for as_of in (last, last - 30 * DAY):
        rows = [r for r in all_rows.select("job_id", "step_id", "loaded_s").collect() if r["loaded_s"] <= as_of]
        seen, own = defaultdict(list), {r["job_id"] for r in rows if r["step_id"] is None}
        for r in [*rows, *(r for r in sent.collect() if r["loaded_s"] <= as_of)]:
            seen[r["job_id"]].append(r["loaded_s"])
        want = [(j, "no_job_row", min(t), max(t)) for j, t in seen.items() if j not in own and min(t) < as_of - 3600]
        current = upsert_job_records(all_rows.where(F.col("loaded_s") <= as_of)).where("step_id IS NULL AND upper(trim(state)) = 'RUNNING' AND start_s > 0")
        for r in current.select("job_id", "start_s", "time_limit").collect():
            days, _, clock = (r["time_limit"] or "").rpartition("T ")
            parts = [int(p) if re.fullmatch(r"\s*[+-]?\d+\s*", p) else 0 for p in [days or "0", *(clock.split(":") + ["", ""])[:3]]]
            limit = sum(p * s for p, s in zip(parts, (DAY, 3600, 60, 1), strict=True))
            if limit > 0 and r["start_s"] + limit < as_of - 3600:
                want.append((r["job_id"], "overdue", min(seen[r["job_id"]]), max(seen[r["job_id"]])))
        assert rows_of(capacity.jobs_to_reload(spark, tables, as_of)) == sorted(want, key=repr)


def test_telemetry_fetch_plan(spark, tables, jobs):
    responses = read_table(spark, tables, "metric_responses")
    useful = {r[0] for r in telemetry.gpu_samples_from_responses(responses).select("response_id").distinct().collect()}
    hosts = {r["instance"] for r in read_table(spark, tables, "gpu_inventory").collect()}
    ended = {j["job_id"]: (j["start_s"], j["end_s"]) for j in jobs if (j["start_s"] or 0) > 0 and (j["end_s"] or 0) > j["start_s"] and j["state"] not in (None, "RUNNING")}
    needs, have = defaultdict(set), defaultdict(set)
    for r in job_nodes(reports.report_allocations(spark, tables)).distinct().collect():
        if r["node"] in hosts and r["job_id"] in ended:
            needs[r["node"]].add((*ended[r["job_id"]], r["job_id"]))
    for r in responses.where("query_kind = 'range'").drop("body").collect():
        if r["response_id"] in useful and None not in (r["node"], r["range_lo_s"], r["range_hi_s"]):
            have[r["node"] + ".hpc.invalid"].add((r["range_lo_s"], r["range_hi_s"]))
    want = []
    for host, spans in needs.items():
        times = sorted({t for s in [*spans, *have[host]] for t in s[:2]})
        open_at = None
        for a, b in zip(times, [*times[1:], None], strict=True):
            is_open = any(s <= a < e for s, e, _ in spans) and not any(s <= a < e for s, e in have[host])
            if is_open and open_at is None:
                open_at = a
            if not is_open and open_at is not None:
                want.append((host, open_at, a, sum(s < a and e > open_at for s, e, _ in spans)))
                open_at = None
    got = capacity.telemetry_fetch_plan(spark, tables)
    assert want and rows_of(got) == sorted(want, key=repr)


def test_nothing_to_fetch_once_the_plan_has_landed(spark):
    rows = records(spark, [job("1", node_list="g1,g2"), job("2", node_list="g1", start_s=LO + DAY), job("3", node_list="c1")])
    inventory = spark.createDataFrame([("g1.hpc.invalid",), ("g2.hpc.invalid",)], "instance string")
    none = spark.createDataFrame([], "response_id long, node string, range_lo_s long, range_hi_s long")
    plan = missing.telemetry_fetch_plan(rows, inventory, none, none)
    assert [r[1:] for r in rows_of(plan)] == [(LO + 3600, LO + 3600 + DAY + DAY - 3600, 2), (LO + 3600, LO + 3600 + DAY, 1)]
    landed = plan.select(F.monotonically_increasing_id().alias("response_id"), F.split_part("instance", F.lit("."), F.lit(1)).alias("node"), F.col("lo_s").alias("range_lo_s"), F.col("hi_s").alias("range_hi_s"))
    assert missing.telemetry_fetch_plan(rows, inventory, landed, landed).isEmpty()


def test_digest_corrections(spark, tables):
    all_rows, directory = reports.job_records(spark, tables), read_table(spark, tables, "user_directory")
    got = digests.digest_corrections(all_rows, directory).collect()
    figures = digests.DIGEST_COLUMNS
    by_user = lambda rows, month: {r["user_name"]: [r[c] for c in figures] for r in digests.monthly_user_efficiency(job_table(upsert_job_records(rows))).where(F.col("month") == month).collect()}
    none = [0, *[None] * (len(figures) - 1)]
    for month in ("2023-12", "2024-01"):
        sent, now = (by_user(rows, month) for rows in (all_rows.where(F.col("loaded_s") <= local_month_bounds(month)[1]), all_rows))
        want = {u: (sent.get(u, none), now.get(u, none)) for u in {*sent, *now} if sent.get(u, none) != now.get(u, none)}
        assert {r["user_name"]: ([r[f"sent_{c}"] for c in figures], [r[c] for c in figures]) for r in got if r["month"] == month} == want


def test_a_digest_is_corrected_only_for_late_rows(spark):
    directory = spark.createDataFrame([("ub", "b@example.org")], "user_name string, email string")
    rows = [job("1", loaded_s=LO + DAY, total_cpu_s=1.0 * DAY), job("2", user_name="ub", state="RUNNING", end_s=None, loaded_s=LO + DAY)]
    assert digests.digest_corrections(records(spark, rows), directory).isEmpty()
    rows.append(job("2", user_name="ub", total_cpu_s=6.0 * DAY, loaded_s=HI + 1, batch_seq=2))
    assert rows_of(digests.digest_corrections(records(spark, rows), directory), ["month", "user_name", "sent_job_count", "job_count", "sent_grade", "grade", "email"]) == [
        ("2024-01", "ub", 0, 1, None, "Good", "b@example.org")
    ]
    assert digests.digest_corrections(records(spark, rows), directory, delay_s=1).isEmpty()
