"""Bad input is refused line by line; all rows are made up for these tests."""

import datetime as dt
import os
from glob import glob
from shutil import copy

import pytest
from pyspark.sql import functions as F
from partsflow.operators.conform import time_quarantine
from partsflow.operators.upkeep import cascade_delete, reload_catalog
from partsflow.sources.tables import TABLE_SCHEMAS, read_table
from partsflow.streaming import feeds


def test_ping_counts_of_an_hour_in_several_files(spark, tmp_out):
    row = ("ann", '{"latitude":1,"longitude":2}', dt.datetime(2024, 5, 1, 9, 30))
    for _ in range(3):
        spark.createDataFrame([row], TABLE_SCHEMAS["location_pings"]).coalesce(1).write.mode("append").parquet(f"{tmp_out}/in")
    os.makedirs(f"{tmp_out}/feed")
    files = sorted(glob(f"{tmp_out}/in/part-*.parquet"))
    for i, file in enumerate(files):
        copy(file, f"{tmp_out}/feed/location_pings-{i}.parquet")
        if i != 1:
            feeds.start_ping_counts(spark, f"{tmp_out}/feed", f"{tmp_out}/sink", f"{tmp_out}/progress", files_per_trigger=1)
    counts = feeds.ping_count_table(spark, f"{tmp_out}/sink").agg(F.sum("pings").alias("n")).first()
    assert counts.n == 3


def test_unknown_request_ids_delete_nothing(spark, root_small):
    tables = {n: read_table(spark, root_small, n) for n in ("request_history", "request_comments", "attachments", "discussion_read")}
    orphan = tables["request_comments"].limit(1).withColumn("request_id", F.lit(-5).cast("long"))
    tables["request_comments"] = tables["request_comments"].unionByName(orphan)
    removed, _ = cascade_delete(tables, spark.createDataFrame([(-5,)], "id long"))
    assert removed.count() == 0


def test_both_bad_times_are_kept(spark, root_small):
    lines = read_table(spark, root_small, "request_history").limit(1).withColumns(
        {"requested_at": F.lit("soon"), "decision_at": F.lit("later")})
    ledger = read_table(spark, root_small, "stock_history").limit(0)
    found = {(r.column_name, r.raw_text) for r in time_quarantine(lines, ledger).collect()}
    assert found == {("requested_at", "soon"), ("decision_at", "later")}


def test_missing_price_is_zero(spark, root_small):
    products = read_table(spark, root_small, "products")
    none = read_table(spark, root_small, "request_history").limit(0), read_table(spark, root_small, "stock_history").limit(0)
    new = spark.createDataFrame([("Rotor", "frame", 3, None)], "name string, type string, quantity int, price float")
    assert reload_catalog(products, *none, new)[0].first().price == 0
