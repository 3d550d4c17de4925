"""Flattening landed metric responses."""

from __future__ import annotations

import math
import os

import pytest

from conftest import rows_of
from idlecore.schema import METRIC_RESPONSES
from idlecore.sources import telemetry
from idlecore.sources.tables import read_table

# Made-up responses for the test: good, truncated, error, empty and instant bodies.
RANGE_OK = (
    '{"status":"success","data":{"resultType":"matrix","result":['
    '{"metric":{"instance":"g1","gpu":"0"},"values":[[100,"0.5"],[160.7,"NaN"],[1.7040672005E9,"bad"]]},'
    '{"metric":{"instance":"g1"},"values":[]}]}}'
)
TRUNCATED = '{"status":"success","data":{"resultType":"matrix","result":[{"metric":{"instance":"g1","gpu":"0"},"values":[[10'
ERROR = '{"status": "error", "errorType": "timeout", "error": "query timed out"}'
EMPTY = '{"status": "success", "data": {"resultType": "matrix", "result": []}}'


def instant(ts, series):
    items = ",".join(
        '{"metric":{' + ",".join(f'"{k}":"{v}"' for k, v in m.items()) + f'}},"value":[{ts},"1"]}}' for m in series
    )
    return '{"status":"success","data":{"resultType":"vector","result":[' + items + "]}}"


def responses(spark):
    rows = [
        (1, "range", "g1", 0, 200, 60, 300, 200, RANGE_OK),
        (2, "range", "g1", 0, 200, 60, 301, 200, TRUNCATED),
        (3, "range", "g1", 0, 200, 60, 302, 503, ERROR),
        (4, "range", "g2", 0, 200, 60, 303, 200, EMPTY),
        (5, "instant", None, 10, 10, None, 10, 200, instant(10, [{"instance": "g1", "gpu": "0", "name": "A100"}, {"instance": "g1", "gpu": "1"}])),
        (6, "instant", None, 20, 20, None, 20, 200, instant(20, [{"instance": "g2", "gpu": "0", "name": "V100"}, {"gpu": "9"}])),
        (7, "instant", None, 30, 30, None, 30, 500, instant(30, [{"instance": "g3", "gpu": "0"}])),
        (8, "instant", None, 25, 25, None, 20, 200, instant(20, [{"instance": "g1", "gpu": "0"}])),
    ]
    return spark.createDataFrame(rows, METRIC_RESPONSES)


def responses_with_empty_latest(spark):
    rows = [
        (5, "instant", None, 10, 10, None, 10, 200, instant(10, [{"instance": "g1", "gpu": "0", "name": "A100"}])),
        (9, "instant", None, 40, 40, None, 40, 200, '{"status": "success", "data": {"resultType": "vector"}}'),
    ]
    return spark.createDataFrame(rows, METRIC_RESPONSES)


def test_samples(spark):
    got = [tuple(r) for r in telemetry.gpu_samples_from_responses(responses(spark)).collect()]
    assert len(got) == 3
    assert got[0] == (1, "g1", "0", 100, 0.5)
    assert got[1][3] == 160 and math.isnan(got[1][4])
    assert got[2][3] == 1704067200 and got[2][4] is None


def test_quarantine(spark):
    got = {r["response_id"]: r["reason"] for r in telemetry.quarantined_responses(responses(spark), "range").collect()}
    assert got == {2: "invalid_json", 3: "error_status"}


def test_latest_inventory(spark):
    got = sorted(tuple(r) for r in telemetry.latest_gpu_inventory(responses(spark)).collect())
    assert got == [("g1", "0", None)]


def test_inventory_history(spark):
    got = {(r["response_id"], r["instance"]): r["gpu_count"] for r in telemetry.gpu_inventory_history(responses(spark)).collect()}
    assert got == {(5, "g1"): 2, (5, "g2"): 0, (6, "g1"): 0, (6, "g2"): 1, (8, "g1"): 1, (8, "g2"): 0}


def test_latest_inventory_without_result_lists_nothing(spark):
    resp = responses_with_empty_latest(spark)
    assert telemetry.latest_gpu_inventory(resp).count() == 0
    got = {(r["response_id"], r["instance"]): r["gpu_count"] for r in telemetry.gpu_inventory_history(resp).collect()}
    assert got == {(5, "g1"): 1, (9, "g1"): 0}


@pytest.mark.parametrize("name", ["small", "odd"])
def test_one_write_holds_samples_and_quarantine(spark, scratch, request, name):
    found = read_table(spark, request.getfixturevalue(name), "metric_responses")
    for i in range(2):
        telemetry.write_responses(found.where(f"response_id % 2 = {i}"), f"{scratch}/out/batch={i}")
    written = lambda outcome, parts=None: rows_of(telemetry.written_responses(spark, f"{scratch}/out", outcome, parts))
    assert written("samples") == rows_of(telemetry.gpu_samples_from_responses(found))
    assert written("quarantine") == rows_of(telemetry.quarantined_responses(found))
    assert written("samples", ["batch=1"]) == rows_of(telemetry.gpu_samples_from_responses(found.where("response_id % 2 = 1")))
    assert written("samples", []) == []


def test_samples_are_written_without_sorting_them(spark, scratch):
    """A folder for each value of a column would make every task sort its samples by it."""
    telemetry.write_responses(responses(spark), f"{scratch}/new")
    assert not [f for f in os.listdir(f"{scratch}/new") if "=" in f]


def test_tables_with_a_folder_for_each_outcome_stay_readable(spark, scratch):
    found = responses(spark)
    telemetry.write_responses(found.where("response_id <= 2"), f"{scratch}/written")
    outcome = "CASE WHEN reason IS NULL THEN 'samples' ELSE 'quarantine' END AS outcome"
    old = spark.read.parquet(f"{scratch}/written").selectExpr("*", outcome)
    old.write.partitionBy("outcome").parquet(f"{scratch}/out/batch=0")
    telemetry.write_responses(found.where("response_id > 2"), f"{scratch}/out/batch=1")
    written = lambda outcome: rows_of(telemetry.written_responses(spark, f"{scratch}/out", outcome))
    assert written("samples") == rows_of(telemetry.gpu_samples_from_responses(found))
    assert written("quarantine") == rows_of(telemetry.quarantined_responses(found))
