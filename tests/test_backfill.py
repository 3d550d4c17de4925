"""Measuring GPU usage again from landed responses, on made-up jobs and responses."""

from __future__ import annotations

import json
import math

from builders import job, records, step
from idlecore.plans.job_table import published_records
from idlecore.plans.refresh import backfill_gpu_usage
from idlecore.schema import METRIC_RESPONSES
from idlecore.sources import versions

HOST = ".hpc.invalid"


def response(number, kind, fetched, series, status="success"):
    body = json.dumps({"status": status, "data": {"result": series}})
    return (number, kind, None, 0, 0, None, fetched, 200, body)


def gpus(host, *labels):
    return [{"metric": {"instance": host + HOST} | ({"gpu": g} if g else {}), "value": [1, "1"]} for g in labels]


def used(host, gpu, *pairs):
    return {"metric": {"instance": host + HOST, "gpu": gpu}, "values": [list(p) for p in pairs]}


def stored_tables(spark, folder):
    run = {"start_s": 1000, "end_s": 2000, "elapsed_s": 1000}
    rows = [
        job("1", node_list="n[1-2]", gpu_util=0.9, ngpus=1, req_gpus=1, **run),
        step("1", "0", node_list="n1", gpu_util=0.9),
        job("2", node_list="old1", gpu_util=0.4, **run),
        job("3", node_list="n2", **run | {"start_s": 2001, "end_s": 3000}),
        job("4", node_list="cpu1", gpu_util=0.1, req_gpus=4, **run),
        job("5", node_list="n1", state="RUNNING", gpu_util=0.7, **run),
        job("6", node_list="n1", **run | {"start_s": 0}),
        job("7", node_list=None, **run),
    ]
    records(spark, rows).write.parquet(f"{folder}/job_records.parquet")
    landed = [
        response(1, "instant", 10, gpus("old1", "0", "1", "2") + gpus("n1", "0")),
        response(2, "instant", 20, gpus("n1", "0", "1", "1") + gpus("n2", "0")),
        response(3, "instant", 30, gpus("n1", "9"), status="error"),
        response(4, "range", 40, [used("n1", "0", (1000, "0.5"), (1500, "1.0"), (1600, "bad"), (2500, "0.0")), used("n2", "0", (2000, "0.0"))]),
        response(5, "range", 50, [used("n1", "0", (1500, "1.0")), used("n2", "0", (2500, "NaN"), (2600, "0.5"))]),
        (6, "range", None, 0, 0, None, 60, 200, '{"status": "succ'),
    ]
    spark.createDataFrame(landed, METRIC_RESPONSES).write.parquet(f"{folder}/metric_responses.parquet")


def test_every_finished_job_is_measured_again(spark, scratch):
    stored_tables(spark, scratch)
    out = f"{scratch}/out"
    found = {r["job_id"]: tuple(r)[1:] for r in backfill_gpu_usage(spark, scratch, out).collect()}
    assert math.isnan(found["3"][2]) and found.pop("3")[:2] == (1, 2)
    assert found == {"1": (3, 3, 0.5, 0.9), "2": (3, 0, 0.4, 0.4), "4": (0, 0, 0.1, 0.1), "7": (0, 0, None, None)}

    table = lambda: {(r["job_id"], r["step_id"]): str((r["ngpus"], r["req_gpus"], r["gpu_util"])) for r in published_records(spark, out).collect()}
    first = table()
    assert len(first) == 8
    assert first["1", None] == "(3, 3, 0.5)" and first["4", None] == "(0, 0, 0.1)"
    assert first["1", "0"] == "(None, None, 0.9)" and first["5", None] == "(0, 0, 0.7)"
    quarantine = spark.read.parquet(versions.version_path(f"{out}_response_quarantine", "run=00000001"))
    assert sorted(r["response_id"] for r in quarantine.collect()) == [3, 6]

    again = {r["job_id"]: r["stored_gpu_util"] for r in backfill_gpu_usage(spark, scratch, out).collect()}
    assert again["1"] == 0.5 and table() == first
