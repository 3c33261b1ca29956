"""Replay of the whole form log into the store's tables.

Commands of all kinds take effect in the order in which they were posted: an
approval finds the stock that earlier edits, receipts, returns and removals left,
and a form may name accounts, requests and jobs that earlier ones made.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.functions.times import epoch_seconds, seconds_text
from partsflow.operators import commands as c
from partsflow.operators import forms, movements
from partsflow.operators.collaboration import thread_views, upsert_read_markers
from partsflow.operators.courses import request_courses
from partsflow.operators.ledger import chain_levels
from partsflow.operators.outcome import lines_after, products_after
from partsflow.operators.timeline import Timeline, accepted_movements, active_logins, after_creation, value_then
from partsflow.operators.workforce import ingest_locations
from partsflow.operators.writeback import appended, in_layout_of, updated, with_new_ids
from partsflow.session import stored
from partsflow.sources import read_tables
from partsflow.sources.sinks import write_parquet


def replay_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The final state of every table after the form log."""
    t = read_tables(spark, root)
    products, users, jobs = t["products"], t["users"], t["job_assignment"]
    log = Timeline(t["form_posts"], products, users, t["request_history"])
    posts = log.posts
    actor = posts.select("seq", F.col("actor").alias("changed_by"))

    courses = stored(request_courses(posts, products, log.users, log.requests), "request-courses")
    moves = stored(accepted_movements(posts, products, log.users, log.requests, t["stock_history"], courses), "accepted-movements")
    edits = movements.edit_products(posts, products, log.users).select("product_id", "posted_at", "seq", "name", "type")
    levels = stored(chain_levels(moves, products), "chained-levels")
    stored_names = products.select(F.col("id").alias("product_id"), F.col("name").alias("_name"))
    # An edit is logged under the name that it gives, so it counts from its own post on.
    named = value_then(levels, edits.select("product_id", "posted_at", "seq", "name"), "product_id", ["name"]).join(stored_names, "product_id").join(actor, "seq").withColumns({
        "product_name": F.coalesce("name", "_name"), "changed_at": seconds_text("posted_at"),
        "invoice_path": F.format_string("invoices/%d_%s", epoch_seconds("posted_at"), "invoice_filename")})

    new_jobs = forms.create_jobs(after_creation(posts, c.field("assigned_to"), log.names_made()), log.users)
    numbered = stored(with_new_ids(new_jobs.join(posts.select("seq", "posted_at"), "seq"), jobs, [F.asc("posted_at"), F.asc("seq")]), "new-jobs")
    all_jobs = jobs.unionByName(in_layout_of(jobs, numbered))
    made = numbered.select(F.col("id").alias("key"), F.col("posted_at").alias("at"), F.col("seq").alias("made_by"))
    done = forms.complete_jobs(after_creation(posts, c.request_ref("job_id"), made), all_jobs, log.users).select("id", "status")

    comments = forms.append_comments(posts, log.users, log.requests)
    files = forms.cart_attachments(log.lines, posts)
    logins = forms.record_logins(active_logins(posts, users, log.created), log.users.withColumn("is_active", F.lit(True))).join(
        posts.select("seq", "posted_at"), "seq")
    photos, places = t["user_login_snapshots"], ingest_locations(t["location_pings"])
    changes = log.changes.where("not created").select("username", "role", "email", "is_active")
    return {
        "products": products_after(products, levels, edits),
        "users": updated(users, changes, "username").unionByName(log.created.select(users.columns)),
        "request_history": lines_after(log, products, moves, courses),
        "stock_history": appended(t["stock_history"], named, [F.asc("posted_at"), F.asc("seq"), F.asc("product_id")]),
        "job_assignment": updated(all_jobs, done),
        "request_comments": appended(t["request_comments"], comments, [F.asc("commented_at"), F.asc("seq")]),
        "attachments": appended(t["attachments"], files, [F.asc("uploaded_at"), F.asc("request_id"), F.asc("_pos")]),
        "discussion_read": upsert_read_markers(t["discussion_read"], thread_views(posts, log.requests)),
        "user_attendance": forms.daily_attendance(t["user_attendance"], logins),
        "user_login_snapshots": photos.unionByName(in_layout_of(photos, logins.withColumnRenamed("posted_at", "captured_at"))),
        "user_locations": places.unionByName(in_layout_of(places, logins.withColumnRenamed("posted_at", "logged_at"))),
    }


def replay_form_posts(spark: SparkSession, root: str) -> DataFrame:
    """Final state of every table after the form log, one JSON row per
    table row: (table_name, row)."""
    parts = [df.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in replay_tables(spark, root).items()]
    return reduce(DataFrame.unionByName, parts)


def write_replay(spark: SparkSession, root: str, out: str) -> None:
    """Write every replayed table to ``out/<table>``."""
    for name, df in replay_tables(spark, root).items():
        write_parquet(df, f"{out}/{name}")
