"""Where parts come from and go to: purchase batches behind issued parts, the
audit of requests against the ledger, monthly statements, purchase planning
and the lifetimes of fitted parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsflow.functions.money import MONEY, money
from partsflow.functions.text import trim_ws
from partsflow.functions.times import parse_local_time, text_before, text_on_or_after, wall_clock
from partsflow.operators.ordered import with_latest, with_running_sums

# Ledger remarks that name a request.
ISSUE_REMARK = r"^Issued for request #([0-9]+)\z"
RETURN_REMARK = r"^Returned [0-9]+ item\(s\) to stock for request id #([0-9]+)\z"

# Days of demand that a purchase covers.
DEMAND_DAYS = 45


def _named(pattern: str) -> Column:
    """The request id that a remark names, NULL for other remarks."""
    return F.regexp_extract("remark", pattern, 1).try_cast("bigint")


def trace_purchase_batches(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Issued units by the ledger entry they came from, first in, first out.

    Every entry and every withdrawal covers a stretch of its product's
    numbered units.  The starts of all stretches cut the units into pieces
    with one entry and one withdrawal each, so a product costs as many rows
    as it has movements, not as many as it has pairs of them.
    """
    moves = ledger.where("product_id is not null and change_amount is not null").select(
        "product_id", "id", "old_quantity", "purchase_id", "quality", "remark",
        F.greatest(F.col("change_amount").cast("bigint"), F.lit(0)).alias("came"),
        F.greatest(-F.col("change_amount").cast("bigint"), F.lit(0)).alias("left"))
    products = moves.groupBy("product_id").agg(
        F.min(F.struct("id", "old_quantity"))["old_quantity"].cast("bigint").alias("first_level"),
        F.sum("came").alias("all_came")).select(
        "product_id", "all_came", F.greatest(F.coalesce("first_level", F.lit(0)), F.lit(0)).alias("opening"))
    numbered = with_running_sums(moves, ["product_id"], ["id"], [
        (["product_id"], "came", "came_upto"), (["product_id"], "left", "left_upto")])

    def entry(source: Column, end: Column, **columns: Column) -> Column:
        fields = {name: columns.get(name, F.lit(None)).cast(kind)
                  for name, kind in {"entry_id": "bigint", "purchase_id": "bigint", "quality": "string"}.items()}
        return F.struct(source.alias("source"), end.cast("bigint").alias("end"),
                        *[column.alias(name) for name, column in fields.items()])

    booked = numbered.where("came > 0").join(products, "product_id").select(
        "product_id", (F.col("opening") + F.col("came_upto") - F.col("came")).alias("start"),
        entry(F.when(F.col("purchase_id").isNotNull(), "receipt").otherwise("other"),
              F.col("opening") + F.col("came_upto"), entry_id=F.col("id"),
              purchase_id=F.col("purchase_id"), quality=F.col("quality")).alias("entry"))
    opening = products.where("opening > 0").select(
        "product_id", F.lit(0).cast("bigint").alias("start"), entry(F.lit("opening"), F.col("opening")).alias("entry"))
    missing = products.select(
        "product_id", (F.col("opening") + F.col("all_came")).alias("start"),
        entry(F.lit("missing"), F.lit(2 ** 63 - 1)).alias("entry"))
    withdrawn = numbered.where("left > 0").select(
        "product_id", (F.col("left_upto") - F.col("left")).alias("start"),
        F.struct(F.col("left_upto").alias("end"), F.col("id").alias("issue_id"),
                 F.regexp_like("remark", F.lit(ISSUE_REMARK)).alias("issued"),
                 _named(ISSUE_REMARK).alias("request_id")).alias("issue"))

    starts = booked.unionByName(opening).unionByName(missing).unionByName(withdrawn, allowMissingColumns=True)
    cuts = starts.groupBy("product_id", "start").agg(F.max("entry").alias("entry"), F.max("issue").alias("issue"))
    pieces = with_latest(cuts, ["product_id"], ["start"], ["entry", "issue"]).withColumn(
        "units", F.least("entry.end", "issue.end") - F.col("start"))
    drones = requests.select(F.col("id").alias("request_id"), "drone_number")
    return pieces.where("issue.issued and units > 0").select(
        "issue.issue_id", "entry.source", "entry.entry_id", "product_id", "units", "entry.purchase_id",
        "entry.quality", "issue.request_id").join(drones, "request_id", "left").select(
        "issue_id", "source", "entry_id", "product_id", "units", "purchase_id", "quality", "request_id", "drone_number")


def match_requests_to_ledger(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every request with the movements that name it and the first thing that
    does not add up."""
    amount = F.coalesce(F.col("change_amount").cast("bigint"), F.lit(0))
    named = ledger.select(_named(ISSUE_REMARK).alias("issue"), _named(RETURN_REMARK).alias("return"), amount.alias("amount")) \
        .withColumn("request_id", F.coalesce("issue", "return")).where("request_id is not null") \
        .groupBy("request_id").agg(
            F.count("issue").alias("issue_rows"),
            F.sum(F.when(F.col("issue").isNotNull(), -F.col("amount")).otherwise(0)).alias("issued"),
            F.sum(F.when(F.col("issue").isNull(), F.col("amount")).otherwise(0)).alias("returned"))
    approved = F.coalesce(F.col("status") == "approved", F.lit(False))
    lines = requests.select(
        F.col("id").alias("request_id"), "status", F.lit(True).alias("known"), F.col("quantity").cast("bigint").alias("quantity"),
        F.when(approved, F.col("used").cast("bigint") + F.col("remaining")).alias("held"))
    both = lines.join(named.withColumn("named", F.lit(True)), "request_id", "full").fillna(
        0, ["issue_rows", "issued", "returned", "held"])
    finding = (F.when(F.col("known").isNull(), "unknown_request")
               .when(~approved, F.when(F.col("named"), "not_approved"))
               .when(F.col("issue_rows") == 0, "no_issue")
               .when(F.col("issue_rows") > 1, "repeated_issue")
               .when(F.col("issued") != F.col("quantity"), "wrong_issue")
               .when(F.col("issued") - F.col("returned") != F.col("held"), "wrong_balance"))
    return both.select("request_id", "status", "issue_rows", "issued", "returned", "held", finding.alias("finding"))


def monthly_stock_statement(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Opening level, movements by kind and closing level of every product
    and month with movements, counted back from today's stock."""
    kind = (F.when(F.col("purchase_id").isNotNull(), "received")
            .when(F.col("remark").startswith("Issued for request #"), "issued")
            .when(F.col("remark").startswith("Returned "), "returned")
            .when(F.col("remark") != "", "removed").otherwise("edited"))
    kinds = ["received", "issued", "returned", "removed", "edited"]
    amount = F.coalesce(F.col("change_amount").cast("bigint"), F.lit(0))
    months = ledger.select(
        "product_id", F.trunc(parse_local_time("changed_at").cast("date"), "month").alias("month"),
        kind.alias("kind"), amount.alias("amount")).where("month is not null") \
        .groupBy("product_id", "month").agg(
            F.sum("amount").alias("change"),
            *[F.sum(F.when(F.col("kind") == k, F.col("amount")).otherwise(0)).alias(k) for k in kinds])
    later = Window.partitionBy("product_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    stock = products.select(F.col("id").alias("product_id"), F.col("quantity").cast("bigint").alias("quantity"))
    return months.join(stock, "product_id") \
        .withColumn("closing", F.col("quantity") - F.coalesce(F.sum("change").over(later), F.lit(0))) \
        .select("product_id", "month", (F.col("closing") - F.col("change")).alias("opening"), *kinds, "closing")


def replenishment_plan(products: DataFrame, requests: DataFrame, as_of: dt.date) -> DataFrame:
    """How long each product lasts at the demand of the last 45 days, and what
    to order for as long again."""
    first, end = as_of - dt.timedelta(days=DEMAND_DAYS - 1), as_of + dt.timedelta(days=1)
    decided = parse_local_time("decision_at")
    demand = requests.where(F.col("status") == "approved") \
        .where(text_on_or_after("decision_at", first) & text_before("decision_at", end)) \
        .where((decided >= wall_clock(first)) & (decided < wall_clock(end))) \
        .groupBy(F.col("product_id").alias("id")).agg(F.sum("quantity").alias("demand"))
    planned = products.join(demand, "id", "left").fillna(0, ["demand"]).withColumn(
        "order_quantity", F.greatest(F.col("demand") + F.col("reorder_level") - F.col("quantity"), F.lit(0)))
    days = F.when(F.col("demand") > 0, F.greatest(F.col("quantity"), F.lit(0)).cast("double") * DEMAND_DAYS / F.col("demand"))
    return planned.select("id", "name", "quantity", "demand", days.alias("days_left"), "order_quantity",
                          (F.col("order_quantity") * money("price")).cast(MONEY).alias("cost"))


def part_lifetimes(requests: DataFrame) -> DataFrame:
    """Days between successive fittings of a product on a drone."""
    fitted = requests.where("status = 'approved' and used > 0").select(
        F.upper(trim_ws("drone_number")).alias("drone"), "product_id", "used",
        parse_local_time("decision_at").cast("date").alias("day")).where("day is not null")
    days = fitted.groupBy("drone", "product_id", "day").agg(F.sum("used").alias("used"))
    before = F.lag("day").over(Window.partitionBy("drone", "product_id").orderBy("day"))
    return days.withColumn("gap", F.datediff("day", before)).groupBy("drone", "product_id").agg(
        F.count(F.lit(1)).alias("fittings"), F.sum("used").alias("units"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"), F.avg("gap").alias("mean_days"), F.min("gap").alias("shortest_days"))
