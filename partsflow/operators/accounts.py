"""Account lookups and the user directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.operators.ranking import with_position


def roles_by_name(users: DataFrame) -> DataFrame:
    """One row per username: ``username, user_id, role, email, is_active``.

    Usernames are unique in a healthy store; should a name repeat, the
    lowest id decides, so lookups stay deterministic.
    """
    return users.groupBy("username").agg(
        F.min_by(F.struct(F.col("id").alias("user_id"), "role", "email", "is_active"), "id").alias("u")
    ).select("username", "u.*")


def filter_users(users: DataFrame, q: str = "", role: str = "All", active: str = "All") -> DataFrame:
    """Directory rows matching text, role and state, by username."""
    rows = users
    if q:
        needle = F.lower(F.lit(q))
        rows = rows.filter(F.lower("username").contains(needle)
                           | F.coalesce(F.lower("email").contains(needle), F.lit(False)))
    if role and role != "All":
        rows = rows.filter(F.col("role") == role)
    if active == "Active":
        rows = rows.filter(F.col("is_active") == F.lit(True))
    elif active == "Disabled":
        rows = rows.filter(F.col("is_active") == F.lit(False))
    ranked = with_position(rows, [F.asc("username"), F.asc("id")])
    return ranked.select("rank", "id", "username", "role", "email", "is_active")
