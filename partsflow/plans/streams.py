"""Stream jobs over a table folder: each runs its feed to completion over
the files present (``availableNow``), then returns the feed's result.

Without an explicit ``work`` folder the sink and checkpoint live under the
session's checkpoint folder (``spark.checkpoint.dir``), in a fresh
sub-folder per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from partsflow.operators.analytics import stock_level_series
from partsflow.plans import commands
from partsflow.plans import sqltext as s
from partsflow.session import scratch_path
from partsflow.sources import read_table, read_tables
from partsflow.streaming import feeds, queue


def _work(spark: SparkSession, work: str | None, name: str) -> str:
    return work or scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def stream_low_stock(spark: SparkSession, root: str, *, work: str | None = None) -> DataFrame:
    """Low-stock alerts from the ledger stream."""
    w = _work(spark, work, "low-stock")
    feeds.start_low_stock_alerts(spark, root, read_table(spark, root, "products"), f"{w}/sink", f"{w}/ckpt")
    return feeds.low_stock_alert_table(spark, f"{w}/sink")


def stream_stock_levels(spark: SparkSession, root: str, *, work: str | None = None) -> DataFrame:
    """Each product's stock at the end of the days on which it moved.  With a
    ``work`` folder of its own, a later run reads only new ledger files."""
    w = _work(spark, work, "stock-levels")
    feeds.start_daily_changes(spark, root, f"{w}/sink", f"{w}/ckpt")
    return stock_level_series(read_table(spark, root, "products"), feeds.daily_change_table(spark, f"{w}/sink"))


def stream_ping_counts(spark: SparkSession, root: str, *, work: str | None = None) -> DataFrame:
    """Accepted and rejected pings per user and hour from the ping stream."""
    w = _work(spark, work, "ping-counts")
    feeds.start_ping_counts(spark, root, f"{w}/sink", f"{w}/ckpt")
    return feeds.ping_count_table(spark, f"{w}/sink")


def stream_attendance(spark: SparkSession, root: str, *, work: str | None = None) -> DataFrame:
    """Attendance rows from the login stream."""
    w = _work(spark, work, "attendance")
    feeds.start_attendance(spark, root, read_table(spark, root, "users"), f"{w}/sink", f"{w}/ckpt")
    return feeds.attendance_table(spark, f"{w}/sink")


def stream_pending_queue(spark: SparkSession, root: str, *, work: str | None = None) -> DataFrame:
    """The pending queue after the form-log stream: submissions have entered
    and decisions left."""
    tables = read_tables(spark, root, ["products", "users", "request_history"])
    w = _work(spark, work, "pending-queue")
    queue.start_pending_queue(spark, root, *tables.values(), f"{w}/state", f"{w}/ckpt")
    return queue.pending_queue_table(tables["request_history"], f"{w}/state")


def stream_activity_sessions(spark: SparkSession, root: str, *, work: str | None = None) -> DataFrame:
    """Sessions of pings and form posts that are over at the end of the stream."""
    w = _work(spark, work, "activity-sessions")
    feeds.start_activity_sessions(spark, root, f"{w}/sink", f"{w}/ckpt")
    return feeds.activity_session_table(spark, f"{w}/sink")


STREAM_LOW_STOCK_SQL = """
SELECT s.id, s.product_id, s.new_quantity, p.reorder_level
FROM stock_history s JOIN products p ON p.id = s.product_id
WHERE s.new_quantity IS NOT NULL AND s.new_quantity < p.reorder_level
"""

STREAM_ATTENDANCE_SQL = f"SELECT DISTINCT user_id, att_date FROM ({commands.RECORD_LOGINS_SQL})"

STREAM_PING_COUNTS_SQL = f"""
WITH j AS (
    SELECT username, logged_at,
           CASE WHEN json_valid(payload) THEN payload END AS pj FROM location_pings),
o AS (SELECT username, logged_at, CASE WHEN json_type(pj) = 'OBJECT' THEN pj END AS po FROM j),
p AS (
    SELECT username, CAST(date_trunc('hour', logged_at) AS TIMESTAMP) AS hour,
           {s.decimal_number("json_extract_string(po, '$.latitude')")} AS lat,
           {s.decimal_number("json_extract_string(po, '$.longitude')")} AS lon
    FROM o)
SELECT username, hour,
       CAST(count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS BIGINT) AS pings,
       CAST(count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS BIGINT) AS rejected
FROM p GROUP BY ALL HAVING count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) > 0
"""
