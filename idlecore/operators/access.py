"""Access roles and row-level scoping.

A user's role is the member row with the best (smallest) priority. A role's
scope lists the queues and accounts it may see (NULL means any) and whether
it only sees the viewer's own jobs. Scoping is a filter for reports, not a
security boundary: anyone who can read the files can bypass it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADMIN_ROLE = "admin"
USER_ROLE = "user"
# Largest dimension table broadcast without question; bigger ones are joined
# by shuffle (or broadcast by adaptive execution once their size is known).
BROADCAST_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it is cheap for the
    small tables it is meant for and bounded for large ones.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def in_scope(partitions: str = "partitions", accounts: str = "accounts") -> Column:
    """Join condition: the job's queue and account are within the scope arrays."""
    p, a = F.col(partitions), F.col(accounts)
    return (p.isNull() | F.array_contains(p, F.col("partition_name"))) & (
        a.isNull() | F.array_contains(a, F.col("account"))
    )


def resolve_roles(role_members: DataFrame, *user_sources: DataFrame) -> DataFrame:
    """One row per known user with the role of best priority, NULL if none.

    Known users are the distinct non-NULL ``user_name`` values of the member
    table and every other source given. Ties on priority take the
    alphabetically first role.
    """
    users = role_members.select("user_name")
    for src in user_sources:
        users = users.unionByName(src.select("user_name"))
    users = users.where(F.col("user_name").isNotNull()).distinct()
    best = role_members.groupBy("user_name").agg(F.min(F.struct("priority", "role")).alias("_best"))
    return users.join(best, "user_name", "left").select(
        "user_name", F.col("_best.role").alias("role"), F.col("_best.priority").alias("priority")
    )


def best_roles(role_members: DataFrame) -> DataFrame:
    """Users holding a role, each with the role of best priority (alphabetical on ties)."""
    best = role_members.groupBy("user_name").agg(F.min(F.struct("priority", "role")).alias("_best"))
    return best.select("user_name", F.col("_best.role").alias("role"), F.col("_best.priority").alias("priority"))


def viewer_role(roles: DataFrame, viewer: str) -> str | None:
    """The viewer's best role from resolved roles or raw member rows (one small lookup)."""
    row = roles.where(F.col("user_name") == F.lit(viewer)).orderBy("priority", "role").select("role").first()
    return None if row is None else row["role"]


def default_viewer(roles: DataFrame) -> str | None:
    """The first user (by name) holding the role of best priority."""
    row = roles.where(F.col("role").isNotNull()).orderBy("priority", "user_name").select("user_name").first()
    return None if row is None else row["user_name"]


def visible_jobs(
    jobs: DataFrame,
    roles: DataFrame,
    role_scopes: DataFrame,
    viewer: str,
    view: str | None = None,
    search_user: str | None = None,
) -> DataFrame:
    """The jobs ``viewer`` may see in ``view``.

    The view must be the viewer's own role, or ``user`` for any role holder,
    or anything for an admin; otherwise, or without a role, nothing is
    visible. The viewer's role and the view's scope are single rows looked up
    once; the scope then becomes literal predicates, which reach the Parquet
    scan when the jobs come from the published per-job table.
    """
    role = viewer_role(roles, viewer)
    view = view or role
    allowed = role is not None and (view == role or view == USER_ROLE or role == ADMIN_ROLE)
    scope = role_scopes.where(F.col("role") == F.lit(view)).first() if allowed and view else None
    if scope is None:
        return jobs.limit(0)
    cond = F.lit(True)
    if scope["partitions"] is not None:
        cond = cond & F.col("partition_name").isin(list(scope["partitions"]))
    if scope["accounts"] is not None:
        cond = cond & F.col("account").isin(list(scope["accounts"]))
    if scope["own_jobs_only"]:
        cond = cond & (F.col("user_name") == F.lit(viewer))
    elif search_user:
        cond = cond & (F.col("user_name") == F.lit(search_user))
    return jobs.where(cond)


def role_visibility_counts(jobs: DataFrame, roles: DataFrame, role_scopes: DataFrame) -> DataFrame:
    """For every user with a role: jobs, users and foreign jobs their default view shows.

    ``roles`` may be the raw member rows or already resolved roles.

    Visibility of a shared scope does not depend on the viewer, so jobs are
    counted once per (scope, job owner) and each viewer's figures are derived
    from those counts, instead of pairing every viewer with every job.
    """
    scopes = small_side(role_scopes.select("role", "partitions", "accounts", "own_jobs_only"))
    per_owner = (
        jobs.join(scopes.select("role", "partitions", "accounts"), in_scope(), "inner")
        .groupBy("role", "user_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_role = per_owner.groupBy("role").agg(
        F.sum("n").alias("_total"), F.count("user_name").alias("_users")
    )
    own = per_owner.where(F.col("user_name").isNotNull()).select(
        F.col("role").alias("_own_role"), F.col("user_name").alias("_owner"), F.col("n").alias("_own")
    )
    viewers = best_roles(roles).where(F.col("role").isNotNull()).select("user_name", "role")
    joined = (
        viewers.join(scopes.select("role", "own_jobs_only"), "role", "left")
        .join(per_role, "role", "left")
        .join(own, (F.col("role") == F.col("_own_role")) & (F.col("user_name") == F.col("_owner")), "left")
    )
    own_n = F.coalesce(F.col("_own"), F.lit(0)).cast("long")
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("long")
    users = F.coalesce(F.col("_users"), F.lit(0)).cast("long")
    own_only = F.coalesce(F.col("own_jobs_only"), F.lit(False))
    return joined.select(
        "user_name",
        "role",
        F.when(own_only, own_n).otherwise(total).alias("visible_jobs"),
        F.when(own_only, F.when(own_n > 0, F.lit(1)).otherwise(F.lit(0))).otherwise(users).cast("long").alias("visible_users"),
        F.when(own_only, F.lit(0)).otherwise(total - own_n).cast("long").alias("foreign_jobs"),
    )
