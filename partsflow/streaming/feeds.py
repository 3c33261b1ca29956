"""Live feeds as Structured Streaming queries.

Each feed reads a table folder as a file stream (new Parquet files are new
rows) and keeps its result in a sink folder, with its progress in a
checkpoint folder, so a stopped feed resumes where it left off.

Aggregating feeds do not hold state in the stream: every micro-batch
appends its partial result under its own batch id (rewritten whole if the
batch is replayed after a failure), and the final result is the merge of
those parts.  Late rows therefore always count, and no watermark has to
trade completeness for state size.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.functions.geo import with_coordinates
from partsflow.functions.times import wall_clock_instant
from partsflow.operators.analytics import daily_changes
from partsflow.operators.forms import record_logins
from partsflow.operators.stock import low_stock_alerts
from partsflow.operators.workforce import ingest_locations, ping_rejections
from partsflow.sources.tables import TABLE_SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of table ``name`` found in ``folder``: ``<name>.parquet``
    itself and any ``<name>*.parquet`` beside it, each a file or a folder of
    part files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    reader.parquet(folder)  # A missing folder is an error here; for a pattern, Spark would wait.
    return reader.parquet(os.path.join(folder, f"{name}*.parquet"))


def run_feed(query_builder, checkpoint: str, available_now: bool = True):
    """Start a feed; with ``available_now`` it ends once all present files are read."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _partial_writer(path: str, result_of: Callable[[DataFrame], DataFrame]):
    """foreachBatch sink writing each batch's partial result to its own
    folder; a replayed batch overwrites its own folder only.  The batch is
    reduced here, not in the stream, where sums and known rows would be kept
    and repeated from one batch to the next."""
    def write(batch: DataFrame, batch_id: int) -> None:
        result_of(batch).write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
    return write


def _read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The sink's rows; empty when the feed has not written anything yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*[c.strip().split(" ")[0] for c in schema.split(",")])
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


# -- low-stock alerts ---------------------------------------------------------

def start_low_stock_alerts(spark: SparkSession, source: str, products: DataFrame, sink: str,
                           checkpoint: str, available_now: bool = True):
    """Alert on every ledger movement leaving its product below the reorder
    level (stream-static join with the catalog), appended to ``sink``."""
    movements = table_stream(spark, source, "stock_history")
    alerts = low_stock_alerts(movements, products)
    return run_feed(alerts.writeStream.format("parquet").outputMode("append").option("path", sink),
                checkpoint, available_now)


def low_stock_alert_table(spark: SparkSession, sink: str) -> DataFrame:
    return _read_parts(spark, sink, "id BIGINT, product_id BIGINT, new_quantity INT, reorder_level INT")


# -- ledger changes per product and day ---------------------------------------

CHANGE_PARTS = "name STRING, day DATE, change BIGINT, movements BIGINT"


def start_daily_changes(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        available_now: bool = True, files_per_trigger: int | None = None):
    """Sum the changes of new ledger files per product name and day."""
    ledger = table_stream(spark, source, "stock_history", files_per_trigger)
    return run_feed(ledger.writeStream.foreachBatch(_partial_writer(sink, daily_changes)), checkpoint, available_now)


def daily_change_table(spark: SparkSession, sink: str) -> DataFrame:
    """One row per product name and day, summed over all files read so far."""
    return _read_parts(spark, sink, CHANGE_PARTS).groupBy("name", "day").agg(
        F.sum("change").cast("bigint").alias("change"), F.sum("movements").cast("bigint").alias("movements"))


# -- ping counts per user and hour -------------------------------------------

PING_PARTS = "username STRING, hour TIMESTAMP_NTZ, pings BIGINT, rejected BIGINT"


def start_ping_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      available_now: bool = True, files_per_trigger: int | None = None):
    """Count accepted and rejected pings per user and hour, per micro-batch."""
    pings = with_coordinates(table_stream(spark, source, "location_pings", files_per_trigger))

    def counts(batch: DataFrame) -> DataFrame:
        return batch.groupBy("username", F.date_trunc("hour", "logged_at").cast("timestamp_ntz").alias("hour")) \
            .agg(F.count_if("accepted").alias("pings"), F.count_if(~F.col("accepted")).alias("rejected"))
    return run_feed(pings.writeStream.foreachBatch(_partial_writer(sink, counts)),
                checkpoint, available_now)


def ping_count_table(spark: SparkSession, sink: str) -> DataFrame:
    """Merged counts: one row per (user, hour) with accepted pings."""
    parts = _read_parts(spark, sink, PING_PARTS)
    return parts.groupBy("username", "hour").agg(
        F.sum("pings").cast("bigint").alias("pings"), F.sum("rejected").cast("bigint").alias("rejected")
    ).filter(F.col("pings") > 0)


# -- attendance as logins arrive ---------------------------------------------

def start_attendance(spark: SparkSession, source: str, users: DataFrame, sink: str, checkpoint: str,
                     available_now: bool = True, files_per_trigger: int | None = None):
    """Accepted logins (stream-static join with the accounts) to distinct
    (user, day) rows per micro-batch."""
    posts = table_stream(spark, source, "form_posts", files_per_trigger)
    days = record_logins(posts, users).select("user_id", "att_date")
    return run_feed(days.writeStream.foreachBatch(_partial_writer(sink, DataFrame.distinct)),
                checkpoint, available_now)


def attendance_table(spark: SparkSession, sink: str) -> DataFrame:
    return _read_parts(spark, sink, "user_id BIGINT, att_date DATE").distinct()


# -- activity sessions --------------------------------------------------------

SESSION_OUT = "username STRING, start TIMESTAMP_NTZ, end TIMESTAMP_NTZ, events BIGINT"


def start_activity_sessions(spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True,
                            files_per_trigger: int | None = None, gap_minutes: int = 15, lateness: str = "1 hour"):
    """Append each user's session of pings and form posts once it is over.

    A session is over when no event that may still join it can arrive: events
    come up to ``lateness`` behind the newest one.  Those later than that are left
    out and counted by ``late_events``.
    """
    pings = table_stream(spark, source, "location_pings", files_per_trigger).select("username", F.col("logged_at").alias("ts"))
    posts = table_stream(spark, source, "form_posts", files_per_trigger).select(F.col("actor").alias("username"), F.col("posted_at").alias("ts"))
    events = pings.unionByName(posts).withColumn("instant", wall_clock_instant("ts"))
    # A gap of exactly that many minutes still belongs to the session.
    session = F.session_window("instant", f"{gap_minutes} minutes 1 microsecond")
    ended = events.withWatermark("instant", lateness).groupBy("username", session).agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count("*").alias("events")).select("username", "start", "end", "events")
    return run_feed(ended.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint, available_now)


def activity_session_table(spark: SparkSession, sink: str) -> DataFrame:
    return _read_parts(spark, sink, SESSION_OUT)


def late_events(query) -> int:
    """How many rows a feed's recent batches left out as too late.  Rows of one
    session that come late together count once."""
    return sum(state["numRowsDroppedByWatermark"] for batch in query.recentProgress for state in batch["stateOperators"])


# -- position ingest ----------------------------------------------------------

def start_location_ingest(spark: SparkSession, source: str, locations: str, quarantine: str,
                          checkpoint: str, available_now: bool = True, files_per_trigger: int | None = None):
    """Parse position posts as they arrive: accepted rows go to the location
    table, rejected posts (with a reason) to the quarantine table.  Each
    micro-batch writes both under its batch id, so a replayed batch rewrites
    only its own parts."""
    pings = table_stream(spark, source, "location_pings", files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ingest_locations(batch).write.mode("overwrite").parquet(
                os.path.join(locations, f"batch_id={batch_id}"))
            ping_rejections(batch).write.mode("overwrite").parquet(
                os.path.join(quarantine, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()
    return run_feed(pings.writeStream.foreachBatch(write), checkpoint, available_now)


def location_table(spark: SparkSession, locations: str) -> DataFrame:
    return _read_parts(spark, locations, "username STRING, latitude DOUBLE, longitude DOUBLE, logged_at TIMESTAMP_NTZ")
