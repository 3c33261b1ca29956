"""Usage analytics: top demand, daily approvals, stock-level series,
decision delays and the request funnel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partsflow.functions.times import report_day, text_on_or_after, wall_clock
from partsflow.operators.conform import typed_ledger, typed_requests
from partsflow.operators.ranking import first_positions

WINDOW_DAYS = 45


def _window_start(as_of: dt.date, days: int = WINDOW_DAYS) -> dt.datetime:
    d = as_of - dt.timedelta(days=days - 1)
    return dt.datetime(d.year, d.month, d.day)


def _approved_since(requests: DataFrame, start: dt.datetime) -> DataFrame:
    lines = requests.filter((F.col("status") == "approved") & text_on_or_after("decision_at", start.date()))
    return typed_requests(lines).filter(F.col("decision_ts") >= wall_clock(start))


def top_requested(requests: DataFrame, as_of: dt.date, k: int = 10) -> DataFrame:
    """The k stored product names with the largest approved quantity since
    ``as_of - 44 days``; ties by name in binary order."""
    totals = _approved_since(requests, _window_start(as_of)).groupBy("product_name").agg(
        F.sum("quantity").cast("bigint").alias("total_requested"))
    ranked = first_positions(totals, [F.desc("total_requested"), F.asc("product_name")], k,
                             name="rank", dtype="int")
    return ranked.select("rank", "product_name", "total_requested")


def daily_approved(requests: DataFrame, as_of: dt.date, fill: bool = False) -> DataFrame:
    """Approved quantity per report day (local time minus 5 h 30 min) since
    ``as_of - 44 days``; the window filter uses the unshifted time.

    ``fill=True`` gives the zero-filled form: exactly the 45 days of the
    window, 0 where nothing was approved (a line shifted to the day before
    the window is then left out).
    """
    lines = _approved_since(requests, _window_start(as_of))
    per_day = lines.groupBy(report_day("decision_ts").alias("day")).agg(
        F.sum("quantity").cast("bigint").alias("approved_qty"))
    if not fill:
        return per_day
    days = requests.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(_window_start(as_of).date()), F.lit(as_of))).alias("day"))
    return days.join(per_day, "day", "left").select(
        "day", F.coalesce("approved_qty", F.lit(0)).cast("bigint").alias("approved_qty"))


def latest_level(daily: DataFrame) -> DataFrame:
    """The latest day of a daily series and its value; (NULL, 0) when empty."""
    return daily.agg(
        F.max("day").alias("day"),
        F.coalesce(F.max_by("approved_qty", "day"), F.lit(0)).cast("bigint").alias("approved_qty"),
    )


def usage_analytics(products: DataFrame, requests: DataFrame, ledger: DataFrame,
                    as_of: dt.date) -> DataFrame:
    """Per product name and day of the 45-day window: approved quantity,
    ledger change, net change and two back-cast stock levels.

    ``level`` keeps the store's historic formula, which counts an issue both
    in the ledger and as an approval; ``ledger_level`` uses the ledger
    alone.  Both end on the anchor stock (the lowest-id product of the name).
    """
    start = _window_start(as_of)
    start_day = start.date()
    ts_start = wall_clock(start)
    names = products.groupBy("name").agg(F.min_by("quantity", "id").cast("bigint").alias("anchor"))
    spine = names.select(
        "name", "anchor",
        F.explode(F.sequence(F.lit(start_day), F.lit(as_of))).alias("day"))
    approved = (
        _approved_since(requests, start)
        .groupBy(F.col("product_name").alias("name"), report_day("decision_ts").alias("day"))
        .agg(F.sum("quantity").alias("approved_qty"))
    )
    moved = (
        typed_ledger(ledger.filter(text_on_or_after("changed_at", start_day)))
        .filter(F.col("changed_ts") >= ts_start)
        .groupBy(F.col("product_name").alias("name"), report_day("changed_ts").alias("day"))
        .agg(F.sum("change_amount").alias("ledger_change"))
    )
    series = (
        spine.join(approved, ["name", "day"], "left")
        .join(moved, ["name", "day"], "left")
        .withColumn("approved_qty", F.coalesce("approved_qty", F.lit(0)).cast("bigint"))
        .withColumn("ledger_change", F.coalesce("ledger_change", F.lit(0)).cast("bigint"))
        .withColumn("net_change", F.col("ledger_change") - F.col("approved_qty"))
    )
    whole = Window.partitionBy("name")
    running = Window.partitionBy("name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return series.select(
        "name", "day", "approved_qty", "ledger_change", "net_change",
        (F.col("anchor") - F.sum("net_change").over(whole)
         + F.sum("net_change").over(running)).cast("bigint").alias("level"),
        (F.col("anchor") - F.sum("ledger_change").over(whole)
         + F.sum("ledger_change").over(running)).cast("bigint").alias("ledger_level"),
    )


def daily_changes(ledger: DataFrame) -> DataFrame:
    """Sum and number of ledger changes per product name and day; rows whose
    time is not readable belong to no day and are left out."""
    return typed_ledger(ledger).where("changed_ts is not null").groupBy(
        F.col("product_name").alias("name"), report_day("changed_ts").alias("day")).agg(
        F.coalesce(F.sum("change_amount"), F.lit(0)).cast("bigint").alias("change"), F.count(F.lit(1)).alias("movements"))


def stock_level_series(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The stock at the end of each day on which a product moved, reckoned back
    from today's stock of the lowest-id product of the name.

    ``changes`` are the sums of ``daily_changes``, so each name's window holds
    one row a day, however many movements there were.
    """
    names = products.groupBy("name").agg(F.min_by("quantity", "id").cast("bigint").alias("anchor"))
    later = Window.partitionBy("name").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    return changes.join(names, "name").select(
        "name", "day", "change", "movements",
        (F.col("anchor") - F.coalesce(F.sum("change").over(later), F.lit(0))).cast("bigint").alias("level"))


def approval_delay(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of request-to-decision hours
    per product, over decided lines with both times and no negative delay.

    ``percentile_approx`` keeps a bounded sketch per product, so a hot
    product does not hold its delays in memory; ``accuracy`` 10000 bounds
    the rank error to 0.01% of the product's lines.
    """
    t = typed_requests(requests).filter(
        F.col("status").isin("approved", "rejected")
        & F.col("requested_ts").isNotNull() & F.col("decision_ts").isNotNull()
        & (F.col("decision_ts") >= F.col("requested_ts")))
    hours = F.expr("timestampdiff(MICROSECOND, requested_ts, decision_ts)") / F.lit(3.6e9)
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return t.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q")
    ).select("product_id", "lines",
             F.col("_q")[0].cast("double").alias("p50_hours"),
             F.col("_q")[1].cast("double").alias("p90_hours"))


def request_funnel_daily(requests: DataFrame) -> DataFrame:
    """Per request date: lines submitted and how many are now approved,
    rejected or pending, with requested and approved units."""
    t = typed_requests(requests).filter(F.col("requested_ts").isNotNull())
    status = F.col("status")
    return t.groupBy(F.to_date("requested_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("submitted"),
        F.count_if(status == "approved").alias("approved"),
        F.count_if(status == "rejected").alias("rejected"),
        F.count_if(status == "pending").alias("pending"),
        F.sum("quantity").cast("bigint").alias("units_requested"),
        F.coalesce(F.sum(F.when(status == "approved", F.col("quantity"))), F.lit(0))
        .cast("bigint").alias("approved_units"),
    )
