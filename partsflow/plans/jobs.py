"""Maintenance job listings and counts."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from partsflow.operators import checklist
from partsflow.operators import jobs as ops
from partsflow.sources import read_table

AS_OF = dt.date(2024, 12, 31)


def filter_jobs(spark: SparkSession, root: str, *, q: str = "overhaul", status: str = "All",
                assignee: str = "All") -> DataFrame:
    """Jobs filtered by text, status and assignee, newest first."""
    return ops.filter_jobs(read_table(spark, root, "job_assignment"), q, status, assignee)


def job_deadlines(spark: SparkSession, root: str, *, as_of: dt.date = AS_OF) -> DataFrame:
    """Days left until each job's due date."""
    return ops.job_deadlines(read_table(spark, root, "job_assignment"), as_of)


def open_job_counts(spark: SparkSession, root: str) -> DataFrame:
    """Open-job badge per user."""
    return ops.open_job_counts(read_table(spark, root, "users"),
                               read_table(spark, root, "job_assignment"))


def job_workload(spark: SparkSession, root: str, *, as_of: dt.date = AS_OF) -> DataFrame:
    """Jobs by status and overdue work per assignee."""
    return ops.job_workload(read_table(spark, root, "job_assignment"), as_of)


FILTER_JOBS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS BIGINT) AS rank, id
FROM job_assignment
WHERE lower(title) LIKE '%overhaul%' OR coalesce(lower(description) LIKE '%overhaul%', false)
"""

JOB_DEADLINES_SQL = """
SELECT id, assigned_to, status, due_date, CAST(due_date - DATE '2024-12-31' AS INTEGER) AS days_remaining
FROM job_assignment
"""

OPEN_JOB_COUNTS_SQL = """
WITH own AS (SELECT assigned_to, count(*) AS n FROM job_assignment WHERE status <> 'completed' GROUP BY 1),
allp AS (SELECT count(*) FILTER (WHERE status = 'pending') AS n FROM job_assignment)
SELECT u.username, u.role,
       CAST(CASE WHEN u.role = 'admin' THEN allp.n ELSE coalesce(own.n, 0) END AS BIGINT) AS open_jobs
FROM users u LEFT JOIN own ON own.assigned_to = u.username, allp
"""

JOB_WORKLOAD_SQL = """
SELECT assigned_to,
       CAST(count(*) FILTER (WHERE status = 'pending') AS BIGINT) AS pending,
       CAST(count(*) FILTER (WHERE status = 'in-progress') AS BIGINT) AS in_progress,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE status <> 'completed' AND due_date < DATE '2024-12-31') AS BIGINT) AS overdue,
       CAST(count(*) FILTER (WHERE due_date IS NULL) AS BIGINT) AS no_due_date
FROM job_assignment GROUP BY assigned_to
"""


def checklist_answers(spark: SparkSession, root: str, *, submissions: str | None = None) -> DataFrame:
    """Inspection checklists expanded to one row per section item.

    Submitted checklists are read from ``submissions`` (a Parquet table of
    job_id, submitted_by, data, submitted_at), by default
    ``<root>/job_submissions.parquet`` when present; without any, every job
    lists its items unanswered.
    """
    path = submissions or f"{root}/job_submissions.parquet"
    try:
        spark.read.parquet(path).schema
        subs = spark.read.schema(checklist.SUBMISSION_SCHEMA).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        subs = spark.createDataFrame([], checklist.SUBMISSION_SCHEMA)
    return checklist.checklist_answers(read_table(spark, root, "job_assignment"), subs)
