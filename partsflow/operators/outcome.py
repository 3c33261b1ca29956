"""Products and request lines as a log of commands leaves them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.functions.money import MONEY, money, times_rate
from partsflow.functions.times import seconds_text
from partsflow.operators import decisions
from partsflow.operators.timeline import Timeline
from partsflow.operators.writeback import in_layout_of, updated


def products_after(products: DataFrame, levels: DataFrame, edits: DataFrame) -> DataFrame:
    """Products with their last level, and the name and type that they were last given."""
    latest = F.struct("posted_at", "seq")
    stock = levels.groupBy(F.col("product_id").alias("id")).agg(F.max_by("new_quantity", latest).alias("quantity"))
    named = edits.groupBy(F.col("product_id").alias("id")).agg(F.max_by(F.struct("name", "type"), latest).alias("_e")).select("id", "_e.*")
    return updated(updated(products, stock), named)


def lines_after(log: Timeline, products: DataFrame, moves: DataFrame, courses: DataFrame) -> DataFrame:
    """Request lines with their decision, use and bill after the log."""
    actor = log.posts.select("seq", "actor")
    approved = moves.where("kind = 'issue'").select(F.col("ref").alias("id"), F.col("batch").alias("approval"), "posted_at", "seq").join(actor, "seq").select(
        "id", "approval", F.struct(F.lit("approved").alias("status"), "posted_at", "actor", F.lit(None).cast("string").alias("comment")).alias("_d"))
    rejected = decisions.first_rejections(log.posts, log.users, log.requests).withColumnRenamed("request_id", "id").join(approved, "id", "left_anti").select(
        "id", F.lit(None).cast("bigint").alias("approval"), F.struct(F.lit("rejected").alias("status"), "posted_at", "actor", "comment").alias("_d"))
    last = courses.where("step = 'last'").select(F.col("request_id").alias("id"), F.coalesce("approval", F.lit(-1)).alias("approval"), F.struct(
        "used", "remaining", "usage_remark", "usage_location", "last_returned", "billed").alias("_l"))
    prices = products.select(F.col("id").alias("product_id"), money("price").alias("_price"))
    rows = log.requests.join(approved.unionByName(rejected), "id", "left").withColumn("approval", F.coalesce("approval", F.lit(-1))).join(
        last, ["id", "approval"], "left").join(prices, "product_id", "left")
    issued, returned = F.col("_d.status") == "approved", F.col("_l.billed").isNotNull()
    before_tax = (F.col("_price") * F.when(returned, F.col("_l.billed")).otherwise(F.col("quantity"))).cast(MONEY)
    bill = lambda name, at_return, at_issue: F.when(returned, at_return).when(issued, at_issue).otherwise(money(name)).cast("float")
    decided = lambda name, value: F.when(F.col("_d").isNotNull(), value).otherwise(F.col(name))
    new = {
        "status": decided("status", F.col("_d.status")), "decision_at": decided("decision_at", seconds_text("_d.posted_at")),
        "decided_by": decided("decided_by", F.col("_d.actor")), "comment": F.coalesce("_d.comment", "comment"),
        "used": F.coalesce("_l.used", "used"), "remaining": F.coalesce("_l.remaining", "remaining"),
        "gst_exclusive": bill("gst_exclusive", before_tax, before_tax),
        "total_inclusive": bill("total_inclusive", times_rate(before_tax, decisions.RETURN_TAX), times_rate(before_tax, decisions.ISSUE_TAX)),
        "usage_remark": F.coalesce("_l.usage_remark", "usage_remark"), "usage_location": F.coalesce("_l.usage_location", "usage_location"),
        "return_comment": F.when(returned, F.format_string("Returned %d item(s) to stock for request id #%d", "_l.last_returned", "id")).otherwise(F.col("return_comment")),
    }
    return in_layout_of(log.requests, rows.withColumns(new))
