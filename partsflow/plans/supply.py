"""Supply jobs: recall of purchase batches, the audit of issued parts, monthly
stock statements, purchase planning and part lifetimes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from partsflow.operators import supply as ops
from partsflow.plans import sqltext as s
from partsflow.plans.analytics import AS_OF
from partsflow.sources import read_table


def trace_purchase_batches(spark: SparkSession, root: str) -> DataFrame:
    """Which purchase batch every issued part came from, and the drone it
    went to."""
    return ops.trace_purchase_batches(read_table(spark, root, "stock_history"), read_table(spark, root, "request_history"))


def match_requests_to_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Requests against the stock movements that name them."""
    return ops.match_requests_to_ledger(read_table(spark, root, "request_history"), read_table(spark, root, "stock_history"))


def monthly_stock_statement(spark: SparkSession, root: str) -> DataFrame:
    """Opening level, movements and closing level per product and month."""
    return ops.monthly_stock_statement(read_table(spark, root, "products"), read_table(spark, root, "stock_history"))


def replenishment_plan(spark: SparkSession, root: str, *, as_of: dt.date = AS_OF) -> DataFrame:
    """Days of stock left, what to order and what it costs."""
    return ops.replenishment_plan(read_table(spark, root, "products"), read_table(spark, root, "request_history"), as_of)


def part_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """Days between fittings of the same product on the same drone."""
    return ops.part_lifetimes(read_table(spark, root, "request_history"))


TRACE_PURCHASE_BATCHES_SQL = """
WITH m AS (
    SELECT *, greatest(change_amount, 0) AS came, greatest(-change_amount, 0) AS gone,
           greatest(coalesce(first_value(old_quantity) OVER w, 0), 0) AS opening,
           sum(greatest(change_amount, 0)) OVER w AS came_upto, sum(greatest(-change_amount, 0)) OVER w AS gone_upto
    FROM stock_history WHERE product_id IS NOT NULL AND change_amount IS NOT NULL
    WINDOW w AS (PARTITION BY product_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
e AS (
    SELECT product_id, CASE WHEN purchase_id IS NULL THEN 'other' ELSE 'receipt' END AS source, id AS entry_id,
           purchase_id, quality, opening + came_upto - came AS lo, opening + came_upto AS hi
    FROM m WHERE came > 0
    UNION ALL SELECT DISTINCT product_id, 'opening', NULL, NULL, NULL, 0, opening FROM m
    UNION ALL SELECT product_id, 'missing', NULL, NULL, NULL, any_value(opening) + sum(came), 9e18 FROM m GROUP BY product_id),
i AS (
    SELECT id AS issue_id, product_id, gone_upto - gone AS lo, gone_upto AS hi,
           try_cast(regexp_extract(remark, '#([0-9]+)$', 1) AS BIGINT) AS request_id
    FROM m WHERE gone > 0 AND regexp_full_match(remark, 'Issued for request #[0-9]+'))
SELECT i.issue_id, e.source, e.entry_id, i.product_id, CAST(least(i.hi, e.hi) - greatest(i.lo, e.lo) AS BIGINT) AS units,
       e.purchase_id, e.quality, i.request_id, r.drone_number
FROM i JOIN e ON e.product_id = i.product_id AND e.lo < i.hi AND i.lo < e.hi AND e.lo < e.hi
LEFT JOIN request_history r ON r.id = i.request_id
"""

MATCH_REQUESTS_TO_LEDGER_SQL = """
WITH i AS (
    SELECT try_cast(regexp_extract(remark, '#([0-9]+)$', 1) AS BIGINT) AS id, count(*) AS n, -coalesce(sum(change_amount), 0) AS units
    FROM stock_history WHERE regexp_full_match(remark, 'Issued for request #[0-9]+') GROUP BY 1),
b AS (
    SELECT try_cast(regexp_extract(remark, '#([0-9]+)$', 1) AS BIGINT) AS id, coalesce(sum(change_amount), 0) AS units
    FROM stock_history WHERE regexp_full_match(remark, 'Returned [0-9]+ item\\(s\\) to stock for request id #[0-9]+') GROUP BY 1),
k AS (SELECT id FROM request_history UNION SELECT id FROM i UNION SELECT id FROM b),
x AS (
    SELECT k.id AS request_id, r.status, coalesce(i.n, 0) AS issue_rows, CAST(coalesce(i.units, 0) AS BIGINT) AS issued,
           CAST(coalesce(b.units, 0) AS BIGINT) AS returned,
           CAST(CASE WHEN r.status = 'approved' THEN r.used + r.remaining ELSE 0 END AS BIGINT) AS held,
           r.id IS NULL AS unknown, i.id IS NOT NULL OR b.id IS NOT NULL AS named, r.quantity
    FROM k LEFT JOIN request_history r ON r.id = k.id LEFT JOIN i ON i.id = k.id LEFT JOIN b ON b.id = k.id)
SELECT request_id, status, issue_rows, issued, returned, held,
       CASE WHEN unknown THEN 'unknown_request'
            WHEN named AND status <> 'approved' THEN 'not_approved'
            WHEN status = 'approved' AND issue_rows = 0 THEN 'no_issue'
            WHEN issue_rows > 1 THEN 'repeated_issue'
            WHEN status = 'approved' AND issued <> quantity THEN 'wrong_issue'
            WHEN status = 'approved' AND issued - returned <> held THEN 'wrong_balance' END AS finding
FROM x
"""

MONTHLY_STOCK_STATEMENT_SQL = f"""
WITH l AS (
    SELECT h.product_id, p.quantity, CAST(date_trunc('month', {s.ts('changed_at')}) AS DATE) AS month,
           coalesce(change_amount, 0) AS n,
           CASE WHEN purchase_id IS NOT NULL THEN 1 WHEN remark LIKE 'Issued for request #%' THEN 2
                WHEN remark LIKE 'Returned %' THEN 3 WHEN remark <> '' THEN 4 ELSE 5 END AS kind
    FROM stock_history h JOIN products p ON p.id = h.product_id)
SELECT product_id, month,
       CAST(any_value(quantity) - (SELECT sum(n) FROM l b WHERE b.product_id = a.product_id AND b.month >= a.month) AS BIGINT) AS opening,
       CAST(coalesce(sum(n) FILTER (WHERE kind = 1), 0) AS BIGINT) AS received,
       CAST(coalesce(sum(n) FILTER (WHERE kind = 2), 0) AS BIGINT) AS issued,
       CAST(coalesce(sum(n) FILTER (WHERE kind = 3), 0) AS BIGINT) AS returned,
       CAST(coalesce(sum(n) FILTER (WHERE kind = 4), 0) AS BIGINT) AS removed,
       CAST(coalesce(sum(n) FILTER (WHERE kind = 5), 0) AS BIGINT) AS edited,
       CAST(any_value(quantity) - coalesce((SELECT sum(n) FROM l b WHERE b.product_id = a.product_id AND b.month > a.month), 0)
            AS BIGINT) AS closing
FROM l a WHERE month IS NOT NULL GROUP BY product_id, month
"""

REPLENISHMENT_PLAN_SQL = f"""
WITH d AS (
    SELECT product_id, sum(quantity) AS n FROM request_history
    WHERE status = 'approved' AND CAST({s.ts('decision_at')} AS DATE) BETWEEN DATE '2024-11-17' AND DATE '2024-12-31'
    GROUP BY product_id),
x AS (SELECT p.*, CAST(coalesce(d.n, 0) AS BIGINT) AS demand FROM products p LEFT JOIN d ON d.product_id = p.id)
SELECT id, name, quantity, demand,
       CASE WHEN demand > 0 THEN CASE WHEN quantity < 0 THEN 0 ELSE CAST(quantity AS DOUBLE) * 45 / demand END END AS days_left,
       CAST(greatest(demand + reorder_level - quantity, 0) AS BIGINT) AS order_quantity,
       CAST(greatest(demand + reorder_level - quantity, 0) * {s.money('price')} AS DECIMAL(18,2)) AS cost
FROM x
"""

PART_LIFETIMES_SQL = f"""
WITH f AS (
    SELECT upper({s.trim('drone_number')}) AS drone, product_id, CAST({s.ts('decision_at')} AS DATE) AS day, sum(used) AS used
    FROM request_history WHERE status = 'approved' AND used > 0 AND {s.ts('decision_at')} IS NOT NULL GROUP BY ALL),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY drone, product_id ORDER BY day) AS gap FROM f)
SELECT drone, product_id, count(*) AS fittings, CAST(sum(used) AS BIGINT) AS units, min(day) AS first_day, max(day) AS last_day,
       CAST(max(day) - min(day) AS DOUBLE) / nullif(count(*) - 1, 0) AS mean_days, CAST(min(gap) AS INTEGER) AS shortest_days
FROM g GROUP BY drone, product_id
"""
