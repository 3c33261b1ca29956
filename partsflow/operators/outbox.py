"""Mails to admins as outbox rows: one per cart submission and one per
applied stock-removal batch, listing their lines.

Recipients are every admin with a non-empty address; removal mail skips
disabled admins, as the store always did.  With no recipient there is no
row.  The recipient list is a single aggregated row (one entry per admin),
so pairing it with the messages is a one-row broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUBMISSION_LINE = "  - %s x %d (%s / %s, drone %s)\n"
REMOVAL_LINE = "  - product #%d: %d removed\n"


def admin_addresses(users: DataFrame, active_only: bool) -> DataFrame:
    admins = users.filter((F.col("role") == "admin") & F.col("email").isNotNull() & (F.col("email") != ""))
    if active_only:
        admins = admins.filter(F.coalesce(F.col("is_active"), F.lit(False)))
    return admins.agg(F.array_sort(F.collect_list("email")).alias("recipients")) \
        .filter(F.size("recipients") > 0)


def submission_digests(lines: DataFrame, users: DataFrame) -> DataFrame:
    """One mail per submission of cart lines (from cart_to_requests)."""
    per_submit = lines.groupBy("submit_seq", "username", "requested_at").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "product_name", "quantity", "reason", "sub_reason",
                                             "drone_number"))).alias("_l"))
    body = F.array_join(F.transform("_l", lambda x: F.format_string(
        SUBMISSION_LINE, x["product_name"], x["quantity"], x["reason"],
        F.coalesce(x["sub_reason"], F.lit("-")), x["drone_number"])), "")
    return per_submit.crossJoin(admin_addresses(users, active_only=False)).select(
        F.lit("submission").alias("kind"), F.col("submit_seq").cast("string").alias("ref"), "recipients",
        F.format_string("New request from %s", F.col("username")).alias("subject"),
        F.concat(F.format_string("%s submitted at %s:\n", F.col("username"), F.col("requested_at")), body)
        .alias("body"),
        F.size("_l").cast("int").alias("line_count"))


def removal_digests(moves: DataFrame, users: DataFrame) -> DataFrame:
    """One mail per applied removal batch (from removal_movements)."""
    per_batch = moves.groupBy("seq", "batch_key", "remark").agg(
        F.array_sort(F.collect_list(F.struct("product_id", (-F.col("change_amount")).alias("amount"))))
        .alias("_l"))
    body = F.array_join(F.transform("_l", lambda x: F.format_string(REMOVAL_LINE, x["product_id"], x["amount"])), "")
    return per_batch.crossJoin(admin_addresses(users, active_only=True)).select(
        F.lit("removal").alias("kind"), F.coalesce(F.col("batch_key"), F.col("seq").cast("string")).alias("ref"),
        "recipients", F.lit("Stock removed").alias("subject"),
        F.concat(F.lit("Remark: "), F.coalesce(F.col("remark"), F.lit("")), F.lit("\n"), body).alias("body"),
        F.size("_l").cast("int").alias("line_count"))
