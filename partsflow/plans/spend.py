"""Spend jobs: the budget report, its totals, the daily trend, monthly
charge-back per requester and consumption per drone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from partsflow.operators import spend as ops
from partsflow.plans import sqltext as s
from partsflow.sources import read_table
from partsflow.sources.sinks import write_csv

AS_OF = dt.date(2024, 12, 31)
AS_OF_TS = dt.datetime(2024, 12, 31, 23, 59, 59)


def _lines(spark: SparkSession, root: str, conformed: str | None) -> DataFrame:
    """The raw request lines, or those that ``upkeep.write_conformed_tables``
    wrote to the folder ``conformed``, of which only some months are read."""
    return spark.read.parquet(f"{conformed}/decided_lines") if conformed else read_table(spark, root, "request_history")


def spend_budget_report(spark: SparkSession, root: str, *, as_of: dt.date = AS_OF,
                        days: int = 30, q: str = "", conformed: str | None = None) -> DataFrame:
    """Per current product name: units used and issued, and spend before and
    after tax, over the ``days + 1`` decision dates ending on ``as_of``."""
    return ops.spend_budget(read_table(spark, root, "products"), _lines(spark, root, conformed), as_of, days, q)


def spend_totals(spark: SparkSession, root: str, *, as_of: dt.date = AS_OF,
                 days: int = 30, q: str = "") -> DataFrame:
    """Grand totals of the spend report before and after tax."""
    return ops.spend_totals(spend_budget_report(spark, root, as_of=as_of, days=days, q=q))


def write_spend_budget(spark: SparkSession, root: str, out: str, **params) -> None:
    """Publish the report (CSV with header, by name) and its totals."""
    budget = spend_budget_report(spark, root, **params).persist()
    try:
        write_csv(budget.orderBy("name"), f"{out}/spend_budget")
        write_csv(ops.spend_totals(budget), f"{out}/spend_totals")
    finally:
        budget.unpersist()


def spend_trend(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF_TS,
                days: int = 30, product: str | None = None, conformed: str | None = None) -> DataFrame:
    """Daily units used and tax-inclusive spend per stored product name."""
    return ops.spend_trend(_lines(spark, root, conformed), as_of, days, product)


def requester_spend_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly consumption and spend per requester, for charge-back."""
    return ops.requester_spend_monthly(read_table(spark, root, "request_history"))


def drone_part_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Parts consumed per drone and product over all approved lines."""
    return ops.drone_part_consumption(read_table(spark, root, "request_history"),
                                      read_table(spark, root, "products"))


_APPROVED = f"""
    SELECT *, {s.ts('decision_at')} AS decision_ts,
           {s.money('gst_exclusive')} AS gst_money, {s.money('total_inclusive')} AS total_money
    FROM request_history WHERE status = 'approved'"""

SPEND_BUDGET_REPORT_SQL = f"""
WITH lines AS ({_APPROVED}),
win AS (
    SELECT product_id, sum(used) AS u, sum(quantity) AS n, sum(gst_money) AS g, sum(total_money) AS t
    FROM lines
    WHERE CAST(decision_ts AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
    GROUP BY product_id)
SELECT p.name,
       CAST(coalesce(sum(w.u), 0) AS BIGINT) AS total_used,
       CAST(coalesce(sum(w.n), 0) AS BIGINT) AS total_issued,
       CAST(coalesce(sum(w.g), 0) AS DECIMAL(18,2)) AS gst_spend,
       CAST(coalesce(sum(w.t), 0) AS DECIMAL(18,2)) AS total_spend
FROM products p LEFT JOIN win w ON w.product_id = p.id
WHERE lower(p.name) LIKE '%%'
GROUP BY p.name
"""

SPEND_TOTALS_SQL = f"""
SELECT CAST(coalesce(sum(gst_spend), 0) AS DECIMAL(18,2)) AS gst_total,
       CAST(coalesce(sum(total_spend), 0) AS DECIMAL(18,2)) AS grand_total
FROM ({SPEND_BUDGET_REPORT_SQL})
"""

SPEND_TREND_SQL = f"""
WITH lines AS ({_APPROVED})
SELECT product_name, CAST(decision_ts AS DATE) AS day,
       CAST(sum(used) AS BIGINT) AS units, CAST(sum(total_money) AS DECIMAL(18,2)) AS spend
FROM lines
WHERE decision_ts >= TIMESTAMP '2024-12-01 23:59:59'
GROUP BY ALL
"""

REQUESTER_SPEND_MONTHLY_SQL = f"""
WITH lines AS ({_APPROVED})
SELECT username, CAST(date_trunc('month', decision_ts) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units_issued,
       CAST(sum(used) AS BIGINT) AS units_used,
       CAST(sum(gst_money) AS DECIMAL(18,2)) AS gst_spend,
       CAST(sum(total_money) AS DECIMAL(18,2)) AS total_spend
FROM lines WHERE decision_ts IS NOT NULL
GROUP BY ALL
"""

DRONE_PART_CONSUMPTION_SQL = f"""
WITH lines AS ({_APPROVED}),
agg AS (
    SELECT upper({s.trim('drone_number')}) AS drone, product_id,
           CAST(count(*) AS BIGINT) AS lines, CAST(sum(used) AS BIGINT) AS units_used,
           CAST(sum(total_money) AS DECIMAL(18,2)) AS total_spend
    FROM lines GROUP BY ALL)
SELECT a.drone, a.product_id, p.name AS product_name, a.lines, a.units_used, a.total_spend
FROM agg a LEFT JOIN products p ON p.id = a.product_id
"""
