"""Typed reads of the store's raw tables.

Every table is one Parquet file ``<root>/<name>.parquet``.  Reading with an
explicit schema keeps the column types stable whatever the writer did, and
lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FORM_FIELDS = (
    "product_id", "quantity", "reason", "sub_reason", "drone_number",
    "request_id", "comment", "used", "remaining", "remark", "location",
    "batch_key", "quality", "name", "type", "title", "description",
    "assigned_to", "priority", "due_date", "job_id", "username", "role",
    "email", "text", "authenticated", "latitude", "longitude",
)

TABLE_SCHEMAS: dict[str, str] = {
    "products": "id BIGINT, name STRING, type STRING, quantity INT, price FLOAT, reorder_level INT",
    "users": "id BIGINT, username STRING, role STRING, email STRING, is_active BOOLEAN",
    "request_history": (
        "id BIGINT, username STRING, product_id BIGINT, product_name STRING, quantity INT, "
        "reason STRING, sub_reason STRING, drone_number STRING, status STRING, "
        "requested_at STRING, decision_at STRING, decided_by STRING, used INT, remaining INT, "
        "gst_exclusive FLOAT, total_inclusive FLOAT, comment STRING, usage_remark STRING, "
        "usage_location STRING, return_comment STRING, submission_id STRING, display_ref STRING"
    ),
    "stock_history": (
        "id BIGINT, product_id BIGINT, product_name STRING, changed_by STRING, "
        "old_quantity INT, new_quantity INT, change_amount INT, changed_at STRING, "
        "invoice_filename STRING, invoice_path STRING, remark STRING, purchase_id BIGINT, "
        "quality STRING"
    ),
    "request_comments": (
        "id BIGINT, request_id BIGINT, commenter STRING, comment_text STRING, "
        "commented_at TIMESTAMP_NTZ"
    ),
    "discussion_read": "request_id BIGINT, username STRING, last_read_at TIMESTAMP_NTZ",
    "attachments": (
        "id BIGINT, request_id BIGINT, filename STRING, stored_path STRING, "
        "uploaded_by STRING, uploaded_at TIMESTAMP_NTZ"
    ),
    "job_assignment": (
        "id BIGINT, title STRING, description STRING, assigned_to STRING, status STRING, "
        "priority STRING, due_date DATE, created_at TIMESTAMP, reason STRING, "
        "sub_reason STRING, drone_number STRING"
    ),
    "user_attendance": "user_id BIGINT, att_date DATE",
    "user_login_snapshots": "user_id BIGINT, snapshot_key STRING, captured_at TIMESTAMP_NTZ",
    "location_pings": "username STRING, payload STRING, logged_at TIMESTAMP_NTZ",
    "form_posts": (
        "seq BIGINT, posted_at TIMESTAMP_NTZ, actor STRING, action STRING, form STRUCT<"
        + ", ".join(f"{f}: STRING" for f in FORM_FIELDS)
        + ">, files ARRAY<STRING>"
    ),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Read several raw tables (all twelve by default)."""
    return {n: read_table(spark, root, n) for n in (names or TABLE_SCHEMAS)}
