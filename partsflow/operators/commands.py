"""Form-log commands.

Every write of the store arrives as a row of the form log: who posted
which form when.  A command job takes the tables as they are plus the
log, applies one kind of command in (posted_at, seq) order and returns the
rows it changed.  Shared here: picking a kind of command, the actor's role
and the form fields read as typed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsflow.functions.text import form_int, form_long, trim_ws
from partsflow.operators.accounts import roles_by_name


def field(name: str) -> Column:
    return F.col(f"form.{name}")


def request_ref(name: str = "request_id") -> Column:
    """A trimmed id field (ASCII digits) as BIGINT, else NULL."""
    t = trim_ws(field(name))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def number(name: str) -> Column:
    """A number field: optional sign and decimal digits of any script."""
    return form_int(field(name))


def long_number(name: str) -> Column:
    return form_long(field(name))


def trimmed_or_empty(name: str) -> Column:
    return F.coalesce(trim_ws(field(name)), F.lit(""))


def of_action(posts: DataFrame, *actions: str) -> DataFrame:
    return posts.filter(F.col("action").isin(*actions))


def with_role(cmds: DataFrame, users: DataFrame) -> DataFrame:
    """Adds ``actor_role`` and ``actor_id`` (NULL for unknown actors)."""
    roles = roles_by_name(users).select(
        F.col("username").alias("actor"), F.col("role").alias("actor_role"),
        F.col("user_id").alias("actor_id"), F.col("is_active").alias("actor_active"))
    return cmds.join(roles, "actor", "left")


def is_admin() -> Column:
    return F.coalesce(F.col("actor_role") == "admin", F.lit(False))


def is_viewer() -> Column:
    return F.coalesce(F.col("actor_role") == "viewer", F.lit(False))


def order_key() -> Column:
    """Command order: (posted_at, seq) as one comparable struct."""
    return F.struct(F.col("posted_at"), F.col("seq"))
