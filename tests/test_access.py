"""Roles, row-level scoping and the visibility audit."""

from __future__ import annotations

from builders import job, records
from idlecore.operators import access, records as rec
from idlecore.schema import ROLE_MEMBERS, ROLE_SCOPES, USER_DIRECTORY


def setup(spark):
    # Made-up users, roles and addresses for the test.
    jobs = rec.allocations(
        records(
            spark,
            [
                job("1", user_name="ann", partition_name="lab", account="a1"),
                job("2", user_name="bob", partition_name="accel", account="a2"),
                job("3", user_name="bob", partition_name="accel", account="a9"),
                job("4", user_name="cy", partition_name="main", account="a1"),
                job("5", user_name=None, partition_name="lab", account="a1"),
                job("6", user_name="dee", partition_name=None, account=None),
            ],
        )
    )
    members = spark.createDataFrame(
        [("root", "admin", 0), ("ann", "tenant_lab", 1), ("ann", "user", 5), ("ann", "user", 5), ("bob", "tenant_accel", 2),
         ("bob", "user", 5), ("cy", "user", 5), ("Cy", "user", 5)],
        ROLE_MEMBERS,
    )
    scopes = spark.createDataFrame(
        [("admin", None, None, False), ("tenant_lab", ["lab", "guest"], None, False),
         ("tenant_accel", ["accel"], ["a2"], False), ("user", None, None, True)],
        ROLE_SCOPES,
    )
    directory = spark.createDataFrame([("eve", "eve@example.invalid")], USER_DIRECTORY)
    roles = access.resolve_roles(members, jobs, directory)
    return jobs, roles, scopes


def test_roles(spark):
    _, roles, _ = setup(spark)
    got = {r["user_name"]: (r["role"], r["priority"]) for r in roles.collect()}
    assert got == {
        "root": ("admin", 0), "ann": ("tenant_lab", 1), "bob": ("tenant_accel", 2), "cy": ("user", 5),
        "Cy": ("user", 5), "dee": (None, None), "eve": (None, None),
    }


def ids(df):
    return sorted(r["job_id"] for r in df.collect())


def test_views(spark):
    jobs, roles, scopes = setup(spark)
    assert ids(access.visible_jobs(jobs, roles, scopes, "root")) == ["1", "2", "3", "4", "5", "6"]
    assert ids(access.visible_jobs(jobs, roles, scopes, "root", "tenant_accel")) == ["2"]
    assert ids(access.visible_jobs(jobs, roles, scopes, "ann")) == ["1", "5"]
    assert ids(access.visible_jobs(jobs, roles, scopes, "ann", search_user="ann")) == ["1"]
    assert ids(access.visible_jobs(jobs, roles, scopes, "ann", "user")) == ["1"]
    assert ids(access.visible_jobs(jobs, roles, scopes, "ann", "tenant_accel")) == []
    assert ids(access.visible_jobs(jobs, roles, scopes, "cy", "admin")) == []
    assert ids(access.visible_jobs(jobs, roles, scopes, "cy", search_user="bob")) == ["4"]
    assert ids(access.visible_jobs(jobs, roles, scopes, "dee")) == []


def test_visibility_counts_match_per_viewer_views(spark):
    jobs, roles, scopes = setup(spark)
    got = {r["user_name"]: tuple(r)[1:] for r in access.role_visibility_counts(jobs, roles, scopes).collect()}
    for viewer, (role, n, users, foreign) in got.items():
        seen = access.visible_jobs(jobs, roles, scopes, viewer).collect()
        assert n == len(seen)
        assert users == len({r["user_name"] for r in seen if r["user_name"] is not None})
        assert foreign == sum(1 for r in seen if r["user_name"] != viewer)
    assert got["root"] == ("admin", 6, 4, 6)
    assert got["cy"] == ("user", 1, 1, 0)
    assert got["Cy"] == ("user", 0, 0, 0)
