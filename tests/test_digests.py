"""Monthly digests, recipients and grade streaks."""

from __future__ import annotations

from builders import DAY, job, records
from idlecore.functions.timefmt import local_month_bounds
from idlecore.operators import digests, records as rec
from idlecore.schema import PARTITION_OWNERS, USER_DIRECTORY

DEC = local_month_bounds("2023-12")[0] + 3600
JAN = local_month_bounds("2024-01")[0] + 3600
FEB = local_month_bounds("2024-02")[0] + 3600


def month_jobs(spark):
    rows = [
        job("1", user_name="ua", start_s=DEC, state="CANCELLED by 7", total_cpu_s=0.0),
        job("2", user_name="ua", start_s=DEC, state=None, total_cpu_s=0.0),
        job("3", user_name="ua", start_s=JAN, total_cpu_s=0.0),
        job("4", user_name="ua", start_s=FEB, total_cpu_s=0.0),
        job("5", user_name="ub", start_s=DEC, partition_name="lab", ncpus=2, total_cpu_s=2.0 * DAY),
        job("6", user_name="ub", start_s=JAN - 7200, elapsed_s=3 * 3600, total_cpu_s=0.0),
        job("7", user_name="ub", start_s=JAN, state="PENDING", total_cpu_s=0.0),
        job("8", user_name="ua", start_s=FEB, state="cancelled", total_cpu_s=0.0),
    ]
    return rec.job_table(records(spark, rows))


def test_states_and_digests(spark):
    jobs = month_jobs(spark)
    states = {(r["month"], r["user_name"], r["category"]): r["job_count"] for r in digests.monthly_user_states(jobs).collect()}
    assert states[("2023-12", "ua", "CANCELLED")] == 1
    assert states[("2023-12", "ua", None)] == 1
    assert states[("2024-02", "ua", "cancelled")] == 1
    assert ("2024-01", "ub", "PENDING") not in states
    # Made-up addresses for the test.
    directory = spark.createDataFrame([("ua", "UA@Example.invalid"), ("ub", None)], USER_DIRECTORY)
    owners = spark.createDataFrame([("lab", "ub")], PARTITION_OWNERS)
    users = {(r["month"], r["user_name"]): r for r in digests.monthly_user_digests(jobs, directory).collect()}
    dec = users[("2023-12", "ua")]
    assert dec["state_counts"] == {"CANCELLED": 1, "UNKNOWN": 1}
    assert dec["subject"] == "Efficiency Report for December 2023" and dec["grade"] == "Bad"
    assert dec["email"] == "UA@Example.invalid"
    assert users[("2023-12", "ub")]["grade"] == "Good"
    assert ("2024-01", "ub") in users and users[("2024-01", "ub")]["job_count"] == 1
    parts = digests.monthly_partition_digests(jobs, owners, directory).collect()
    assert [(r["month"], r["partition_name"], r["owner"], r["subject"]) for r in parts] == [
        ("2023-12", "lab", "ub", "Partition Report for lab (December 2023)")
    ]
    recipients = digests.digest_recipients(digests.monthly_user_digests(jobs, directory), digests.monthly_partition_digests(jobs, owners, directory))
    flags = {(r["kind"], r["month"], r["subject_name"]): r["deliverable"] for r in recipients.collect()}
    assert flags[("user", "2023-12", "ua")] is True and flags[("partition", "2023-12", "lab")] is False


def test_job_crossing_months_belongs_to_none(spark):
    jobs = rec.job_table(records(spark, [job("1", start_s=JAN - 3600 - 60, elapsed_s=600, total_cpu_s=0.0)]))
    assert digests.monthly_user_efficiency(jobs).count() == 0


def test_bad_streaks(spark):
    monthly = spark.createDataFrame(
        [("2023-10", "u", 10.0), ("2023-11", "u", 20.0), ("2023-12", "u", 60.0), ("2024-01", "u", 5.0),
         ("2024-03", "u", 5.0), ("2024-04", "u", None), ("2024-05", "u", 1.0)],
        "month string, user_name string, cpu_eff_pct double",
    )
    got = [(r["month"], r["grade"], r["bad_streak"]) for r in digests.user_grade_history(monthly).orderBy("month").collect()]
    assert [s for _, _, s in got] == [1, 2, 0, 1, 1, 0, 1]
