"""Analytics jobs: top demand, daily approvals and the stock-level series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from partsflow.operators import analytics as ops
from partsflow.plans import sqltext as s
from partsflow.sources import read_table

AS_OF = dt.date(2024, 12, 31)


def top_requested(spark: SparkSession, root: str, *, as_of: dt.date = AS_OF,
                  k: int = 10) -> DataFrame:
    """Top stored product names by approved quantity over the last 45 days."""
    return ops.top_requested(read_table(spark, root, "request_history"), as_of, k)


def daily_approved(spark: SparkSession, root: str, *, as_of: dt.date = AS_OF) -> DataFrame:
    """Approved quantity per report day over the last 45 days."""
    return ops.daily_approved(read_table(spark, root, "request_history"), as_of)


def latest_level(spark: SparkSession, root: str, *, as_of: dt.date = AS_OF) -> DataFrame:
    """The most recent report day with approvals, and its quantity."""
    return ops.latest_level(daily_approved(spark, root, as_of=as_of))


def usage_analytics(spark: SparkSession, root: str, *, as_of: dt.date = AS_OF) -> DataFrame:
    """Per product name and day: approvals, ledger change and stock levels."""
    return ops.usage_analytics(read_table(spark, root, "products"),
                               read_table(spark, root, "request_history"),
                               read_table(spark, root, "stock_history"), as_of)


def analytics_page(spark: SparkSession, root: str, *, as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    """Everything the usage page shows: the series, the top ten names and
    the headline figure."""
    return {
        "series": usage_analytics(spark, root, as_of=as_of),
        "top": top_requested(spark, root, as_of=as_of),
        "headline": latest_level(spark, root, as_of=as_of),
    }


def approx_approval_delay(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile decision delay per product."""
    return ops.approval_delay(read_table(spark, root, "request_history"))


def request_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily request flow by the lines' current status."""
    return ops.request_funnel_daily(read_table(spark, root, "request_history"))


_APPROVED_SINCE = f"""
    SELECT *, {s.ts('decision_at')} AS decision_ts FROM request_history
    WHERE status = 'approved' AND {s.ts('decision_at')} >= TIMESTAMP '2024-11-17 00:00:00'"""

TOP_REQUESTED_SQL = f"""
WITH t AS (
    SELECT product_name, CAST(sum(quantity) AS BIGINT) AS total_requested
    FROM ({_APPROVED_SINCE}) GROUP BY product_name),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_requested DESC, product_name) AS INTEGER) AS rank,
             product_name, total_requested FROM t)
SELECT * FROM r WHERE rank <= 10
"""

DAILY_APPROVED_SQL = f"""
SELECT {s.report_day('decision_ts')} AS day, CAST(sum(quantity) AS BIGINT) AS approved_qty
FROM ({_APPROVED_SINCE}) GROUP BY 1
"""

LATEST_LEVEL_SQL = f"""
SELECT max(day) AS day, CAST(coalesce(arg_max(approved_qty, day), 0) AS BIGINT) AS approved_qty
FROM ({DAILY_APPROVED_SQL})
"""

USAGE_ANALYTICS_SQL = f"""
WITH names AS (SELECT name, CAST(arg_min(quantity, id) AS BIGINT) AS anchor FROM products GROUP BY name),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-11-17', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
spine AS (SELECT name, anchor, day FROM names, days),
appr AS (SELECT product_name AS name, {s.report_day('decision_ts')} AS day, sum(quantity) AS q
         FROM ({_APPROVED_SINCE}) GROUP BY ALL),
led AS (SELECT product_name AS name, {s.report_day(s.ts('changed_at'))} AS day, sum(change_amount) AS c
        FROM stock_history WHERE {s.ts('changed_at')} >= TIMESTAMP '2024-11-17 00:00:00' GROUP BY ALL),
ser AS (
    SELECT sp.name, sp.day, sp.anchor,
           CAST(coalesce(a.q, 0) AS BIGINT) AS approved_qty,
           CAST(coalesce(l.c, 0) AS BIGINT) AS ledger_change
    FROM spine sp LEFT JOIN appr a ON a.name = sp.name AND a.day = sp.day
    LEFT JOIN led l ON l.name = sp.name AND l.day = sp.day)
SELECT name, day, approved_qty, ledger_change, ledger_change - approved_qty AS net_change,
       CAST(anchor - sum(ledger_change - approved_qty) OVER (PARTITION BY name)
            + sum(ledger_change - approved_qty) OVER (PARTITION BY name ORDER BY day) AS BIGINT) AS level,
       CAST(anchor - sum(ledger_change) OVER (PARTITION BY name)
            + sum(ledger_change) OVER (PARTITION BY name ORDER BY day) AS BIGINT) AS ledger_level
FROM ser
"""

REQUEST_FUNNEL_DAILY_SQL = f"""
WITH t AS (SELECT *, {s.ts('requested_at')} AS rts FROM request_history)
SELECT CAST(rts AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS submitted,
       CAST(count(*) FILTER (WHERE status = 'approved') AS BIGINT) AS approved,
       CAST(count(*) FILTER (WHERE status = 'rejected') AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE status = 'pending') AS BIGINT) AS pending,
       CAST(sum(quantity) AS BIGINT) AS units_requested,
       CAST(coalesce(sum(quantity) FILTER (WHERE status = 'approved'), 0) AS BIGINT) AS approved_units
FROM t WHERE rts IS NOT NULL GROUP BY 1
"""

# Exact quantiles, for checking the approximate job within its rank error.
APPROVAL_DELAY_EXACT_SQL = f"""
WITH t AS (SELECT product_id, {s.ts('requested_at')} AS r, {s.ts('decision_at')} AS d
           FROM request_history WHERE status IN ('approved', 'rejected')),
h AS (SELECT product_id, epoch_us(d - r) / 3.6e9 AS hours FROM t
      WHERE r IS NOT NULL AND d IS NOT NULL AND d >= r)
SELECT product_id, CAST(count(*) AS BIGINT) AS lines, list_sort(list(hours)) AS sorted_hours
FROM h GROUP BY product_id
"""
