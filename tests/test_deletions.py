"""Deleted requests take all that depends on them along, at every level."""

import pytest
from pyspark.sql import functions as F

from partsflow.operators.upkeep import DEPENDENTS, cascade_delete
from partsflow.plans import commands, upkeep
from partsflow.sources import read_table

NAMES = ["request_history", "request_comments", "attachments", "discussion_read"]


@pytest.mark.parametrize("root", ["root_small", "root_odd"])
def test_no_row_is_left_without_its_parent(spark, request, tmp_out, root):
    root = request.getfixturevalue(root)
    commands.write_append_comments(spark, root, f"{tmp_out}/with_new")
    tables = {name: read_table(spark, root, name) for name in NAMES} | {
        name: spark.read.parquet(f"{tmp_out}/with_new/{name}") for name in ("request_comments", "comment_attachments")}
    files = tables["comment_attachments"].join(tables["request_comments"].select(F.col("id").alias("comment_id"), "request_id"), "comment_id")
    ids = files.select(F.col("request_id").alias("id")).distinct().orderBy("id").limit(5)
    chosen = {r.id for r in ids.collect()}
    removed, kept = cascade_delete(tables, spark.createDataFrame([(i,) for i in chosen], "id long"))
    before = {name: df.collect() for name, df in tables.items()}
    after = {name: df.collect() for name, df in kept.items()}
    assert not chosen & {r.id for r in after["request_history"]}
    for name, column, parent in DEPENDENTS:
        gone = {r.id for r in before[parent]} - {r.id for r in after[parent]}
        assert sorted(map(str, after[name])) == sorted(str(r) for r in before[name] if r[column] not in gone)
    paths = {r.stored_path for r in before["comment_attachments"]} - {r.stored_path for r in after["comment_attachments"]}
    assert {r.row_key for r in removed.where("table_name = 'comment_attachments'").collect()} == paths and (paths or not chosen)


def test_deletion_job_writes_the_comment_files(spark, root_small, tmp_out):
    commands.write_append_comments(spark, root_small, f"{tmp_out}/new")
    upkeep.write_cascade_delete(spark, root_small, f"{tmp_out}/left", comment_files=f"{tmp_out}/new/comment_attachments")
    assert spark.read.parquet(f"{tmp_out}/left/comment_attachments").columns == spark.read.parquet(f"{tmp_out}/new/comment_attachments").columns
