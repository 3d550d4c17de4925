"""The anonymous job trace against a plain version."""

from __future__ import annotations

import glob
import math
from collections import defaultdict

import pytest

from conftest import rows_of
from idlecore.operators.records import with_time_limit_seconds
from idlecore.plans import publish, reports
from idlecore.sources.tables import read_table


@pytest.mark.parametrize("name", ["small", "odd"])
def test_trace(spark, scratch, request, name):
    tables = request.getfixturevalue(name)
    sent = defaultdict(list)
    for r in read_table(spark, tables, "job_submissions").where("submit_s IS NOT NULL").collect():
        sent[r["job_id"]].append(r["submit_s"])
    current = reports.current_records(spark, tables)
    limits = {r["job_id"]: r["time_limit_s"] for r in with_time_limit_seconds(current).where("step_id IS NULL").collect()}
    jobs = []
    for r in reports.current_jobs(spark, tables).collect():
        if (r["start_s"] or 0) > 0 and r["end_s"] is not None and r["end_s"] >= r["start_s"]:
            found = max((t for t in sent[r["job_id"]] if t <= r["start_s"]), default=None)
            jobs.append((found if found is not None else r["start_s"], r["job_id"], found, r))
    jobs.sort(key=lambda j: j[:2])
    ids, want = defaultdict(dict), []
    for n, (at, job_id, found, r) in enumerate(jobs, 1):
        state, used = r["state"] and r["state"].strip(" \t\n\r\x0b\f").upper(), r["cpu_s_used"]
        status = -1 if state is None else 1 if state == "COMPLETED" else 5 if state.startswith("CANCELLED") else 0
        known = used is not None and not math.isnan(used) and r["ncpus"] > 0
        named = [-1 if r[c] is None else ids[c].setdefault(r[c], len(ids[c]) + 1) for c in ("user_name", "account", "job_name", "partition_name")]
        wait = -1 if found is None else r["start_s"] - found
        limit = limits[job_id] if limits[job_id] > 0 else -1
        want.append((n, at - jobs[0][0], wait, r["end_s"] - r["start_s"], r["ncpus"], round(used / r["ncpus"], 6) if known else -1.0, limit, status, *named))
    assert want and rows_of(publish.publish_workload_trace(spark, tables, scratch)) == sorted(want, key=repr)
    lines = [line.split(" ") for part in sorted(glob.glob(f"{scratch}/trace_text/*/part-*")) for line in open(part)]
    assert [int(line[0]) for line in lines] == list(range(1, len(want) + 1)) and {len(line) for line in lines} == {18}
    assert [(int(line[1]), int(line[10])) for line in lines] == [(w[1], w[7]) for w in want]
