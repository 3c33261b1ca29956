"""The merged movement ledger.

Five kinds of accepted movement change stock: edits (which set an absolute
level), issues on approval, returns, receipts and removals.  Merged in time
order per product, each row gets chained levels: ``old_quantity`` is the
level before it and ``new_quantity = old_quantity + change_amount``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.operators.ordered import with_running_sum

LEDGER_ROW = ["product_id", "kind", "ref", "posted_at", "seq", "amount", "set_level", "remark"]


def movement_rows(edits: DataFrame, issues: DataFrame, returns: DataFrame, receipts: DataFrame,
                  removals: DataFrame) -> DataFrame:
    """The five kinds of movement as one table of deltas and absolute sets."""
    parts = [
        edits.select("product_id", F.lit("edit").alias("kind"), F.col("seq").alias("ref"), "posted_at", "seq",
                     F.lit(None).cast("int").alias("amount"), F.col("new_quantity").alias("set_level"),
                     F.lit(None).cast("string").alias("remark")),
        issues.select("product_id", F.lit("issue").alias("kind"), F.col("id").alias("ref"), "posted_at", "seq",
                      (-F.col("quantity")).cast("int").alias("amount"), F.lit(None).cast("int").alias("set_level"),
                      F.format_string("Issued for request #%d", F.col("id")).alias("remark")),
        returns.select("product_id", F.lit("return").alias("kind"), F.col("id").alias("ref"), "posted_at", "seq",
                       F.col("returned_qty").cast("int").alias("amount"),
                       F.lit(None).cast("int").alias("set_level"), F.col("return_comment").alias("remark")),
        receipts.select("product_id", F.lit("receipt").alias("kind"), F.col("purchase_id").alias("ref"),
                        "posted_at", "seq", F.col("quantity").cast("int").alias("amount"),
                        F.lit(None).cast("int").alias("set_level"),
                        F.col("invoice_filename").alias("remark")),
        removals.select("product_id", F.lit("removal").alias("kind"), F.col("seq").alias("ref"), "posted_at", "seq",
                        F.col("change_amount").cast("int").alias("amount"),
                        F.lit(None).cast("int").alias("set_level"), "remark"),
    ]
    return reduce(DataFrame.unionByName, parts)


def chain_levels(moves: DataFrame, products: DataFrame) -> DataFrame:
    """Chained old and new levels per product, starting from current stock.

    Each edit opens a segment whose base is the level it sets (the opening
    stock for the segment before the first edit); a row's new level is its
    segment's base plus the deltas so far in the segment.  The running
    counts and sums are balanced range-partitioned scans, and segment bases
    and ends are plain aggregates, so a hot product is never one task.
    Further columns of ``moves`` stay.
    """
    start = products.select(F.col("id").alias("product_id"), F.col("quantity").alias("_open"))
    order = ["posted_at", "seq", "kind", "ref"]
    rows = moves.join(start, "product_id").withColumns({
        "_is_edit": F.col("set_level").isNotNull().cast("long"),
        "_delta": F.when(F.col("set_level").isNull(), F.coalesce("amount", F.lit(0))).otherwise(F.lit(0))
        .cast("long"),
    })
    rows = with_running_sum(rows, ["product_id"], order, "_is_edit", "_segment")
    rows = with_running_sum(rows, ["product_id", "_segment"], order, "_delta", "_within")
    segments = rows.groupBy("product_id", "_segment").agg(
        F.first("_open").alias("_open"), F.max("set_level").alias("_set"), F.sum("_delta").alias("_total"))
    segments = segments.withColumn(
        "_base", F.when(F.col("_segment") == 0, F.col("_open")).otherwise(F.col("_set")))
    bases = segments.select("product_id", "_segment", "_base")
    ends = segments.select("product_id", (F.col("_segment") + 1).alias("_segment"),
                           (F.col("_base") + F.col("_total")).alias("_end_before"))
    chained = rows.join(bases, ["product_id", "_segment"]).join(ends, ["product_id", "_segment"], "left") \
        .withColumn("new_quantity", (F.col("_base") + F.col("_within")).cast("int"))
    old = F.when(F.col("_is_edit") == 1, F.coalesce("_end_before", "_open")) \
        .otherwise(F.col("new_quantity") - F.col("_delta"))
    return chained.withColumn("old_quantity", old.cast("int")).select(
        "product_id", "kind", "ref", "posted_at", "seq", "old_quantity", "new_quantity",
        (F.col("new_quantity") - F.col("old_quantity")).cast("int").alias("change_amount"), "remark",
        *[name for name in moves.columns if name not in LEDGER_ROW])
