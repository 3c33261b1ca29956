"""Feeds over several files, stopped and resumed, equal their batch twins."""

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from partsflow.operators.analytics import daily_changes, stock_level_series
from partsflow.operators.forms import record_logins
from partsflow.plans import streams
from partsflow.sources import TABLE_SCHEMAS, read_table
from partsflow.streaming import feeds
from tests.compare import spark_rows


def _split(df, folder, name, column, cuts):
    """Write ``df`` as one part file per range of ``column`` (in the given
    order), so the later files hold rows older than earlier ones."""
    for i, (lo, hi) in enumerate(cuts):
        part = df.filter((F.col(column) >= lo) & (F.col(column) < hi))
        tmp = tempfile.mkdtemp(prefix="split-") + "/part"
        part.coalesce(1).write.parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, src), os.path.join(folder, f"{name}-{uuid.uuid4().hex}.parquet"))


def test_attendance_stream_equals_batch(spark, root_small):
    posts = read_table(spark, root_small, "form_posts")
    users = read_table(spark, root_small, "users")
    src = tempfile.mkdtemp(prefix="posts-src-")
    work = tempfile.mkdtemp(prefix="posts-work-")
    _split(posts, src, "form_posts", "seq", [(1000, 10 ** 12), (0, 1000)])
    feeds.start_attendance(spark, src, users, f"{work}/sink", f"{work}/ckpt", files_per_trigger=1)
    got = feeds.attendance_table(spark, f"{work}/sink")
    want = record_logins(posts, users).select("user_id", "att_date").distinct()
    assert spark_rows(got) == spark_rows(want)


def test_stock_levels_from_new_files_equal_a_full_run(spark, root_small):
    ledger, products = read_table(spark, root_small, "stock_history"), read_table(spark, root_small, "products")
    src = tempfile.mkdtemp(prefix="levels-src-")
    work = tempfile.mkdtemp(prefix="levels-work-")
    # Each file has rows of all days, so the later ones hold late rows.
    for part in range(3):
        _split(ledger.filter(F.col("id") % 3 == part), src, "stock_history", "id", [(0, 10 ** 12)])
        feeds.start_daily_changes(spark, src, f"{work}/sink", f"{work}/ckpt")
    got = spark_rows(stock_level_series(products, feeds.daily_change_table(spark, f"{work}/sink")))
    assert got and got == spark_rows(stock_level_series(products, daily_changes(ledger)))


def test_session_stream_reads_tables_kept_as_folders(spark):
    src, work = tempfile.mkdtemp(prefix="folders-src-"), tempfile.mkdtemp(prefix="folders-work-")
    # Made-up events; the last one is so late that all other sessions are over.
    at = lambda day, minute: dt.datetime(2024, 3, day) + dt.timedelta(minutes=minute)
    pings = spark.createDataFrame([(name, "{}", at(1, 10 * i)) for name in ("ann", "bo") for i in range(6)], TABLE_SCHEMAS["location_pings"])
    posts = spark.createDataFrame([(1, at(1, 60), "ann", "login", None, None), (2, at(1, 90), "bo", "login", None, None), (3, at(9, 0), "cy", "login", None, None)],
                                  TABLE_SCHEMAS["form_posts"])
    pings.repartition(3).write.parquet(f"{src}/location_pings.parquet")
    posts.repartition(2).write.parquet(f"{src}/form_posts.parquet")
    got = streams.stream_activity_sessions(spark, src, work=work)
    assert sorted(map(tuple, got.collect())) == [("ann", at(1, 0), at(1, 60), 7), ("bo", at(1, 0), at(1, 50), 6), ("bo", at(1, 90), at(1, 90), 1)]
    # A later run reads only part files that are new in the folder.
    pings.limit(1).withColumn("logged_at", F.lit(at(20, 0))).write.mode("append").parquet(f"{src}/location_pings.parquet")
    again = streams.stream_activity_sessions(spark, src, work=work)
    assert sorted(map(tuple, again.exceptAll(got).collect())) == [("cy", at(9, 0), at(9, 0), 1)]


def test_low_stock_stream_reads_a_ledger_folder_and_may_have_no_alert(spark):
    src, work = tempfile.mkdtemp(prefix="ledger-src-"), tempfile.mkdtemp(prefix="ledger-work-")
    product = (7, "Propeller", "part", 9, 2.5, 5)
    spark.createDataFrame([product], TABLE_SCHEMAS["products"]).write.parquet(f"{src}/products.parquet")
    moves = lambda levels: spark.createDataFrame(
        [(i, 7, "Propeller", "ann", 9, level, level - 9, "2024-03-01 10:00:00", None, None, None, None, None) for i, level in levels], TABLE_SCHEMAS["stock_history"])
    moves([(1, 8), (2, 5)]).repartition(2).write.parquet(f"{src}/stock_history.parquet")
    none = streams.stream_low_stock(spark, src, work=work)
    assert none.columns == ["id", "product_id", "new_quantity", "reorder_level"] and none.collect() == []
    moves([(3, 4), (4, 6), (5, 0)]).repartition(2).write.mode("append").parquet(f"{src}/stock_history.parquet")
    assert sorted(map(tuple, streams.stream_low_stock(spark, src, work=work).collect())) == [(3, 7, 4, 5), (5, 7, 0, 5)]
