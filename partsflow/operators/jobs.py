"""Maintenance jobs: the filtered list, deadlines, open-job badges and
workload per assignee."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.functions.text import like_contains
from partsflow.operators.ranking import with_position


def _enabled(value: str | None) -> bool:
    return bool(value) and value != "All"


def filter_jobs(jobs: DataFrame, q: str = "", status: str = "All",
                assignee: str = "All") -> DataFrame:
    """Jobs whose title or description contains q (ignoring case, % and _
    wildcards), with the given status and assignee; newest first."""
    rows = jobs
    if _enabled(q):
        rows = rows.filter(like_contains("title", q)
                           | F.coalesce(like_contains("description", q), F.lit(False)))
    if _enabled(status):
        rows = rows.filter(F.col("status") == F.lit(status))
    if _enabled(assignee):
        rows = rows.filter(F.col("assigned_to") == F.lit(assignee))
    return with_position(rows, [F.desc("created_at"), F.desc("id")]).select("rank", "id")


def job_deadlines(jobs: DataFrame, as_of: dt.date) -> DataFrame:
    """Days left until each job's due date; negative when overdue."""
    return jobs.select("id", "assigned_to", "status", "due_date",
                       F.datediff("due_date", F.lit(as_of)).cast("int").alias("days_remaining"))


def open_job_counts(users: DataFrame, jobs: DataFrame) -> DataFrame:
    """Admins: all pending jobs.  Others: their own jobs not completed."""
    pending_all = jobs.agg(F.count_if(F.col("status") == "pending").alias("_all"))
    own_open = jobs.filter(F.col("status") != "completed").groupBy(
        F.col("assigned_to").alias("username")).agg(F.count(F.lit(1)).alias("_own"))
    out = users.select("username", "role").join(own_open, "username", "left").crossJoin(pending_all)
    return out.select(
        "username", "role",
        F.when(F.col("role") == "admin", F.col("_all"))
        .otherwise(F.coalesce("_own", F.lit(0))).cast("bigint").alias("open_jobs"))


def job_workload(jobs: DataFrame, as_of: dt.date) -> DataFrame:
    """Per assignee: jobs by status, overdue unfinished jobs, jobs without a due date."""
    s = F.col("status")
    return jobs.groupBy("assigned_to").agg(
        F.count_if(s == "pending").alias("pending"),
        F.count_if(s == "in-progress").alias("in_progress"),
        F.count_if(s == "completed").alias("completed"),
        F.count_if((s != "completed") & (F.col("due_date") < F.lit(as_of))).alias("overdue"),
        F.count_if(F.col("due_date").isNull()).alias("no_due_date"),
    )
