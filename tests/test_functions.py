"""Column functions on hand-worked values, including odd inputs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from idlecore.functions.expressions import clean_gpu_eff, round_half_even, round_half_up, state_category, usage_grade
from idlecore.functions.hostlist import expand_hostlist
from idlecore.functions.timefmt import (
    containing_months,
    duration_seconds,
    duration_text,
    local_month_bounds,
    local_text,
    minutes_label,
    previous_month,
)


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_host_lists(spark):
    got = one_col(
        spark,
        ["n[08-10,12],login1", "r[1-2]n[1-2]", "n[99-100]", "None assigned", None, "g0102", "c[5-3]", "a,,b", ""],
        "string",
        expand_hostlist,
    )
    assert got[0] == ["n08", "n09", "n10", "n12", "login1"]
    assert got[1] == ["r1n1", "r1n2", "r2n1", "r2n2"]
    assert got[2] == ["n99", "n100"]
    assert got[3] == [] and got[4] == []
    assert got[5] == ["g0102"]
    assert got[6] == []
    assert got[7] == ["a", "b"]
    assert got[8] == []


def test_repeated_host_counts_once(spark):
    assert one_col(spark, ["n[01-02],n01"], "string", expand_hostlist) == [["n01", "n02"]]


def test_local_times_follow_daylight_saving(spark):
    got = one_col(spark, [1711846799, 1711846800, 1729989000, 1729992600, None], "bigint", local_text)
    assert got == ["2024-03-31 01:59:59", "2024-03-31 03:00:00", "2024-10-27 02:30:00", "2024-10-27 02:30:00", None]


def test_local_times_do_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert one_col(spark, [1711846800], "bigint", local_text) == ["2024-03-31 03:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_duration_text(spark):
    assert one_col(spark, [93784, 0, -1, None], "bigint", duration_text) == ["1T 2:3:4", "0T 0:0:0", None, None]


def test_duration_parsing(spark):
    got = one_col(spark, ["1T 2:3:4", "5:30", "xT 1:y:2", "", None, "UNLIMITED", "1:2:3:4", "  "], "string", duration_seconds)
    assert got == [93784, 19800, 3602, 0, 0, 0, 3723, 0]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**8), min_size=1, max_size=20))
def test_duration_round_trip(spark, seconds):
    got = one_col(spark, seconds, "bigint", lambda c: duration_seconds(duration_text(c)))
    assert got == seconds


def test_minute_labels(spark):
    assert one_col(spark, [0.0, 90.0, 1470.0, 1500.0, 2.9], "double", minutes_label) == ["0m", "1h 30m", "1d", "1d 1h", "2m"]


def test_grades(spark):
    assert one_col(spark, [24.9, 25.0, 49.9, 50.0, None], "double", usage_grade) == ["Bad", "Medium", "Medium", "Good", None]


def test_gpu_efficiency_cleaning(spark):
    got = one_col(spark, [None, float("nan"), -0.1, 0.0, 1.0, 1.5], "double", clean_gpu_eff)
    assert got == [0.0, 0.0, 0.0, 0.0, 1.0, 0.0]


def test_rounding_rules(spark):
    assert one_col(spark, [12.5, -12.5, 0.125, 2.675], "double", lambda c: round_half_up(c, 0)) == [13.0, -13.0, 0.0, 3.0]
    assert one_col(spark, [2.5, 3.5, -2.5], "double", lambda c: round_half_even(c, 0)) == [2.0, 4.0, -2.0]
    assert one_col(spark, [-0.01], "double", lambda c: round_half_up(c, 1)) == [0.0]


def test_state_categories(spark):
    states = ["CANCELLED by 42", "cancelled", "CANCELLED", "COMPLETED", None]
    assert one_col(spark, states, "string", state_category) == ["CANCELLED", "CANCELLED", "CANCELLED", "COMPLETED", None]
    assert one_col(spark, states, "string", lambda c: state_category(c, digest=True)) == [
        "CANCELLED",
        "cancelled",
        "CANCELLED",
        "COMPLETED",
        None,
    ]


def test_containing_months(spark):
    lo, hi = local_month_bounds("2024-01")
    assert (lo, hi) == (1704063600, 1706741999)
    df = spark.createDataFrame(
        [(lo, hi), (lo - 1, lo + 10), (lo, hi + 1), (hi, lo), (None, hi), (1706741999, 1701385200)], "a bigint, b bigint"
    )
    got = [r[0] for r in df.select(containing_months("a", "b")).collect()]
    assert got == [["2024-01"], [], [], ["2024-01"], [], ["2023-12", "2024-01"]]


def test_previous_month_keeps_its_year():
    assert previous_month(1704844800) == "2023-12"
    assert local_month_bounds("2023-12") == (1701385200, 1704063599)
