"""Spend reports: what was issued and what it cost.

Every report pre-aggregates the request lines on their own key before it
meets the catalog, so the fact table is shuffled once as partial sums and
the join only sees one row per product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.functions.money import MONEY, zero_money
from partsflow.functions.text import like_contains, trim_ws
from partsflow.functions.times import text_before, text_on_or_after, wall_clock
from partsflow.operators.conform import typed_requests


def _approved(requests: DataFrame, since: dt.date | None = None,
              until: dt.date | None = None) -> DataFrame:
    """Approved lines, typed; optional date bounds are first applied to the
    raw text as pushable supersets, then exactly on the parsed time.  Conformed
    lines are typed already, and the bounds select their month folders."""
    lines = requests.filter(F.col("status") == "approved")
    if "decision_month" in requests.columns:
        if since is not None:
            lines = lines.filter(F.col("decision_month") >= f"{since:%Y-%m}")
        if until is not None:
            lines = lines.filter(F.col("decision_month") <= f"{until:%Y-%m}")
        return lines.withColumnsRenamed({"decision_at": "decision_ts", "gst_exclusive": "gst_money", "total_inclusive": "total_money"})
    if since is not None:
        lines = lines.filter(text_on_or_after("decision_at", since))
    if until is not None:
        lines = lines.filter(text_before("decision_at", until + dt.timedelta(days=1)))
    return typed_requests(lines)


def spend_budget(products: DataFrame, requests: DataFrame, as_of: dt.date,
                 days: int = 30, q: str = "") -> DataFrame:
    """Per current product name: units used and issued, spend before and
    after tax, over approved lines decided in the ``days + 1`` dates ending
    on ``as_of``.  Names matching ``q`` without such lines show zeros."""
    start = as_of - dt.timedelta(days=days)
    per_product = (
        _approved(requests, start, as_of)
        .filter(F.to_date("decision_ts").between(F.lit(start), F.lit(as_of)))
        .groupBy("product_id")
        .agg(
            F.sum("used").alias("u"),
            F.sum("quantity").alias("n"),
            F.sum("gst_money").alias("g"),
            F.sum("total_money").alias("t"),
        )
    )
    catalog = products.filter(like_contains("name", q)).select("id", "name")
    joined = catalog.join(per_product, catalog["id"] == per_product["product_id"], "left")
    return joined.groupBy("name").agg(
        F.coalesce(F.sum("u"), F.lit(0)).cast("bigint").alias("total_used"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_issued"),
        F.coalesce(F.sum("g"), zero_money()).cast(MONEY).alias("gst_spend"),
        F.coalesce(F.sum("t"), zero_money()).cast(MONEY).alias("total_spend"),
    )


def spend_totals(budget: DataFrame) -> DataFrame:
    """One row of grand totals of a spend_budget result; 0.00 when empty."""
    return budget.agg(
        F.coalesce(F.sum("gst_spend"), zero_money()).cast(MONEY).alias("gst_total"),
        F.coalesce(F.sum("total_spend"), zero_money()).cast(MONEY).alias("grand_total"),
    )


def spend_trend(requests: DataFrame, as_of: dt.datetime, days: int = 30,
                product: str | None = None) -> DataFrame:
    """Per (stored product name, decision date): units used and spend after
    tax, since ``as_of - days x 24 h`` (all time when days <= 0)."""
    if days > 0:
        cutoff = as_of - dt.timedelta(days=days)
        lines = _approved(requests, cutoff.date())
        lines = lines.filter(F.col("decision_ts") >= wall_clock(cutoff))
    else:
        lines = _approved(requests).filter(F.col("decision_ts").isNotNull())
    if product is not None:
        lines = lines.filter(F.col("product_name") == F.lit(product))
    return lines.groupBy("product_name", F.to_date("decision_ts").alias("day")).agg(
        F.sum("used").cast("bigint").alias("units"),
        F.sum("total_money").cast(MONEY).alias("spend"),
    )


def requester_spend_monthly(requests: DataFrame) -> DataFrame:
    """Per (username as stored, month of decision): lines, units and spend."""
    lines = _approved(requests).filter(F.col("decision_ts").isNotNull())
    return lines.groupBy(
        "username", F.trunc(F.to_date("decision_ts"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units_issued"),
        F.sum("used").cast("bigint").alias("units_used"),
        F.sum("gst_money").cast(MONEY).alias("gst_spend"),
        F.sum("total_money").cast(MONEY).alias("total_spend"),
    )


def drone_part_consumption(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Per (drone, product): approved lines, units used and spend after tax.

    Drone codes are trimmed and upper-cased so one airframe is one key.
    """
    per_key = (
        _approved(requests)
        .withColumn("drone", F.upper(trim_ws("drone_number")))
        .groupBy("drone", "product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("used").cast("bigint").alias("units_used"),
            F.sum("total_money").cast(MONEY).alias("total_spend"),
        )
    )
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return per_key.join(names, "product_id", "left").select(
        "drone", "product_id", "product_name", "lines", "units_used", "total_spend"
    )
