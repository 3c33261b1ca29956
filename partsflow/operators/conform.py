"""Typed views of the text-timed tables.

Request lines and ledger rows keep their times as text and their money as
4-byte reals.  These projections add typed columns next to the raw ones:
no shuffle, and column pruning drops whatever a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.functions.money import money
from partsflow.functions.times import parse_local_time


def typed_requests(requests: DataFrame) -> DataFrame:
    """Adds ``requested_ts``, ``decision_ts`` (TIMESTAMP_NTZ, local wall
    clock), ``gst_money`` and ``total_money`` (DECIMAL(18,2))."""
    return requests.withColumns({
        "requested_ts": parse_local_time("requested_at"),
        "decision_ts": parse_local_time("decision_at"),
        "gst_money": money("gst_exclusive"),
        "total_money": money("total_inclusive"),
    })


def typed_ledger(ledger: DataFrame) -> DataFrame:
    """Adds ``changed_ts`` (TIMESTAMP_NTZ, local wall clock)."""
    return ledger.withColumn("changed_ts", parse_local_time("changed_at"))


def conformed_requests(requests: DataFrame) -> DataFrame:
    """Request lines with typed times and money, raw columns as stored."""
    t = typed_requests(requests)
    return t.select(
        "id", "username", "product_id", "product_name", "quantity", "status",
        F.col("requested_ts").alias("requested_at"),
        F.col("decision_ts").alias("decision_at"),
        "used", "remaining",
        F.col("gst_money").alias("gst_exclusive"),
        F.col("total_money").alias("total_inclusive"),
        F.col("requested_ts").isNotNull().alias("time_ok"),
    )


def conformed_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger rows with ``changed_at`` as TIMESTAMP_NTZ."""
    return typed_ledger(ledger).withColumn("changed_at", F.col("changed_ts")).drop("changed_ts")


def time_quarantine(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per time text that does not parse, with the raw text.

    A NULL decision time of an undecided line is not an error; any other
    present text that fails to parse is.
    """
    req = typed_requests(requests)
    bad_req = req.filter(
        F.col("requested_ts").isNull()
        | (F.col("decision_at").isNotNull() & F.col("decision_ts").isNull())
    ).select(
        F.lit("request_history").alias("table_name"),
        F.col("id").alias("row_id"),
        F.inline(F.filter(F.array(
            F.struct(F.lit("requested_at").alias("column_name"), F.col("requested_at").alias("raw_text"),
                     F.col("requested_ts").isNull().alias("bad")),
            F.struct(F.lit("decision_at").alias("column_name"), F.col("decision_at").alias("raw_text"),
                     (F.col("decision_at").isNotNull() & F.col("decision_ts").isNull()).alias("bad")),
        ), lambda text: text["bad"])),
    ).drop("bad")
    led = typed_ledger(ledger)
    bad_led = led.filter(F.col("changed_at").isNotNull() & F.col("changed_ts").isNull()).select(
        F.lit("stock_history").alias("table_name"),
        F.col("id").alias("row_id"),
        F.lit("changed_at").alias("column_name"),
        F.col("changed_at").alias("raw_text"),
    )
    return bad_req.unionByName(bad_led)
