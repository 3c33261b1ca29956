"""The admin's pending queue, kept current by the stream of posted forms.

Each micro-batch of forms is applied in time order, like a whole log, to what the
earlier ones left: submitted carts enter the queue, and approvals that the stock
covers and rejections leave it.  A batch reads only the request lines that its
forms name and writes only what it changed, under its own id, so a batch that is
replayed after a failure rewrites its own part.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.operators import commands as c
from partsflow.operators import movements
from partsflow.operators.courses import request_courses
from partsflow.operators.ledger import LEDGER_ROW, chain_levels
from partsflow.operators.outcome import lines_after, products_after
from partsflow.operators.timeline import Timeline, accepted_movements
from partsflow.operators.writeback import updated
from partsflow.session import stored
from partsflow.sources.tables import TABLE_SCHEMAS
from partsflow.streaming.feeds import run_feed, table_stream

ON_LINES = ["approve", "reject", "usage", "return"]


def _changes(spark: SparkSession, state: str, name: str, before: int | None = None) -> DataFrame:
    """Rows of table ``name`` that batches (those ``before`` one) wrote."""
    schema = f"{TABLE_SCHEMAS[name]}, batch_id BIGINT"
    try:
        rows = spark.read.schema(schema).parquet(os.path.join(state, name))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return rows if before is None else rows.where(F.col("batch_id") < before)


def _current(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The table with the latest change of each id."""
    latest = changes.groupBy("id").agg(F.max_by(F.struct(*table.columns), "batch_id").alias("_new")).select("_new.*")
    return table.join(latest.select("id"), "id", "left_anti").select(table.columns).unionByName(latest)


def _left_open(posts: DataFrame, lines: DataFrame, patience: str) -> DataFrame:
    """Forms that later ones may complete: what is in open carts, and forms on
    request lines that have not been submitted yet, for as long as ``patience``."""
    ended = posts.where(F.col("action").isin("cart_submit", "logout")).groupBy("actor").agg(F.max(F.struct("posted_at", "seq")).alias("_ended"))
    carts = posts.where(F.col("action").isin("cart_add", "cart_remove")).join(ended, "actor", "left").where(
        F.col("_ended").isNull() | (F.struct("posted_at", "seq") > F.col("_ended"))).select(posts.columns)
    newest = posts.agg(F.max("posted_at").alias("_newest"))
    early = posts.where(F.col("action").isin(ON_LINES)).withColumn("id", c.request_ref()).crossJoin(newest).crossJoin(
        lines.agg(F.max("id").alias("_top"))).where((F.col("id") > F.col("_top")) & (F.col("posted_at") > F.col("_newest") - F.expr(f"INTERVAL {patience}")))
    return carts.unionByName(early.select(posts.columns))


def start_pending_queue(spark: SparkSession, source: str, products: DataFrame, users: DataFrame, requests: DataFrame, state: str,
                        checkpoint: str, available_now: bool = True, files_per_trigger: int | None = None, patience: str = "1 DAY"):
    """Apply the forms in ``source`` as they arrive, keeping changes in ``state``.

    Forms of a later micro-batch apply after those of earlier ones.  A form on a
    request line that is not there yet waits for it for ``patience``, measured in
    posting times.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = lambda name: _changes(session, state, name, batch_id)
        waiting = earlier("form_posts").where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        posts = stored(batch.unionByName(waiting), "queue-posts")
        catalog, accounts, changed = _current(products, earlier("products")), _current(users, earlier("users")), earlier("request_history")
        # The largest id comes along, since new lines count on from it.
        top = requests.select("id").unionByName(changed.select("id")).agg(F.max("id").alias("id"))
        named = posts.where(F.col("action").isin(ON_LINES)).select(c.request_ref().alias("id")).unionByName(top).distinct()
        lines = stored(_current(requests.join(named, "id", "left_semi"), changed.join(named, "id", "left_semi")), "queue-lines")

        log = Timeline(posts, catalog, accounts, lines)
        courses = stored(request_courses(log.posts, catalog, log.users, log.requests), "request-courses")
        no_ledger = session.createDataFrame([], TABLE_SCHEMAS["stock_history"])
        moves = stored(accepted_movements(log.posts, catalog, log.users, log.requests, no_ledger, courses), "accepted-movements")
        levels = chain_levels(moves.select(LEDGER_ROW), catalog)
        moved = catalog.join(moves.select(F.col("product_id").alias("id")).distinct(), "id", "left_semi").select(catalog.columns)
        edits = movements.edit_products(log.posts, catalog, log.users)
        switched = log.changes.where("not created").select("username", "role", "email", "is_active")
        known = accounts.join(switched, "username", "left_semi").select(accounts.columns)
        results = {
            "products": products_after(moved, levels, edits), "request_history": lines_after(log, catalog, moves, courses),
            "users": updated(known, switched, "username").unionByName(log.created.select(accounts.columns)),
            "form_posts": _left_open(posts, log.requests, patience)}
        for name, rows in results.items():
            rows.write.mode("overwrite").parquet(os.path.join(state, name, f"batch_id={batch_id}"))

    return run_feed(table_stream(spark, source, "form_posts", files_per_trigger).writeStream.foreachBatch(apply), checkpoint, available_now)


def pending_queue_table(requests: DataFrame, state: str) -> DataFrame:
    """The lines that wait for a decision now."""
    changed = _changes(requests.sparkSession, state, "request_history")
    return _current(requests.where("status = 'pending'"), changed).where("status = 'pending'").select(
        "id", "username", "product_id", "product_name", "quantity", "requested_at")
