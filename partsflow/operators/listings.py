"""Request listings: the history page, search, paging, the admin queue
and its JSON feed, returnable lines and the requester notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.functions.money import money
from partsflow.functions.times import parse_local_time, seconds_text
from partsflow.operators.accounts import roles_by_name
from partsflow.operators.ranking import first_positions, with_position

def newest_first() -> list:
    """Listing order of request lines: request time text descending, then id."""
    return [F.desc("requested_at"), F.desc("id")]

# Fields shown in the request table, in display order; search runs over these.
DISPLAYED_FIELDS = ["id", "product_name", "quantity", "reason", "sub_reason", "drone_number",
                    "status", "requested_at", "decision_at", "decided_by", "username", "used",
                    "remaining"]


def short_remark(col, width: int = 15) -> F.Column:
    c = F.col(col)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit("…"))).otherwise(c)


def request_history_view(requests: DataFrame, users: DataFrame, username: str) -> DataFrame:
    """Request history as ``username`` sees it: admins every line with costs,
    others their own lines without costs; newest first."""
    who = roles_by_name(users).filter(F.col("username") == F.lit(username)).select(
        (F.col("role") == "admin").alias("_admin"))
    rows = requests.crossJoin(F.broadcast(who)).filter(
        F.col("_admin") | (F.col("username") == F.lit(username)))
    shown = rows.select(
        "id", "product_name", "quantity", "status", "requested_at", "decision_at", "used",
        "remaining",
        F.when(F.col("_admin"), money("gst_exclusive")).alias("gst_exclusive"),
        F.when(F.col("_admin"), money("total_inclusive")).alias("total_inclusive"),
        short_remark("usage_remark").alias("remark_short"),
    )
    ranked = with_position(shown, newest_first())
    return ranked.select("rank", "id", "product_name", "quantity", "status", "requested_at",
                         "decision_at", "used", "remaining", "gst_exclusive", "total_inclusive",
                         "remark_short")


def search_requests(requests: DataFrame, q: str) -> DataFrame:
    """Lines whose displayed fields contain q literally, ignoring case."""
    text = F.lower(F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                                      for c in DISPLAYED_FIELDS]))
    rows = requests if q == "" else requests.filter(text.contains(F.lower(F.lit(q))))
    return rows.select("id")


def paginate(df: DataFrame, order: list, page: int, size: int, name: str = "serial",
             top_k_limit: int = 100_000) -> DataFrame:
    """One page of a sorted listing with 1-based running serial numbers.

    Early pages are a bounded top-k (each task keeps at most ``page x size``
    rows); past ``top_k_limit`` rows the whole listing is ranked with the
    distributed listing order instead, so a deep page never gathers a huge
    prefix in one task.
    """
    if page < 1:
        return first_positions(df, order, 1, name=name).limit(0)
    lo, hi = (page - 1) * size, page * size
    if hi <= top_k_limit:
        ranked = first_positions(df, order, hi, name=name)
    else:
        ranked = with_position(df, order, name=name)
    return ranked.filter((F.col(name) > lo) & (F.col(name) <= hi))


def pending_requests(requests: DataFrame) -> DataFrame:
    """The admin queue: pending lines, newest first."""
    pending = requests.filter(F.col("status") == "pending")
    ranked = with_position(pending, newest_first())
    return ranked.select("rank", "id", "username", "product_id", "product_name", "quantity",
                         "reason", "sub_reason", "drone_number", "requested_at")


def pending_feed(requests: DataFrame) -> DataFrame:
    """Pending lines as JSON records for the polling dashboard."""
    pending = requests.filter(F.col("status") == "pending")
    record = F.to_json(F.struct(
        "id", "product_id", "product_name",
        F.col("quantity").alias("requested_quantity"), "reason", "sub_reason", "drone_number",
        F.col("username").alias("requested_by"),
        seconds_text(parse_local_time("requested_at")).alias("requested_at"),
    ), {"ignoreNullFields": "false"})
    return pending.select("id", record.alias("record"))


def returnable_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Approved lines still holding unused parts, with the current price."""
    lines = requests.filter((F.col("status") == "approved") & (F.col("remaining") > 0))
    prices = products.select(F.col("id").alias("product_id"), "name", money("price").alias("price"))
    return lines.join(prices, "product_id").select(
        "id", "username", "product_id", "name", "remaining", "price")


def user_notices(requests: DataFrame, jobs: DataFrame, users: DataFrame) -> DataFrame:
    """Outbox rows: one per decided request and per job, to the requester or
    assignee when their address is known, with subject and body."""
    decided = requests.filter(F.col("status").isin("approved", "rejected")).select(
        F.col("status").alias("kind"), F.col("id").alias("ref_id"), "username",
        F.concat(F.lit("Request #"), F.col("id").cast("string"), F.lit(" "), F.col("status"))
        .alias("subject"),
        F.format_string("Your request #%d for %d x %s was %s.", F.col("id"), F.col("quantity"),
                        F.col("product_name"), F.col("status")).alias("body"),
    )
    assigned = jobs.select(
        F.lit("job").alias("kind"), F.col("id").alias("ref_id"),
        F.col("assigned_to").alias("username"),
        F.concat(F.lit("New job: "), F.col("title")).alias("subject"),
        F.format_string("You have been assigned job #%d (%s, priority %s, due %s).", F.col("id"),
                        F.col("title"), F.col("priority"),
                        F.coalesce(F.col("due_date").cast("string"), F.lit("none"))).alias("body"),
    )
    addresses = roles_by_name(users).filter(
        F.col("email").isNotNull() & (F.col("email") != "")).select("username", "email")
    return decided.unionByName(assigned).join(addresses, "username").select(
        "kind", "ref_id", "username", "email", "subject", "body")
