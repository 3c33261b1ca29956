"""Upkeep jobs: conformed tables, rule checks, cascading deletes,
retention, upload checks, account loads and catalog reloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.operators import upkeep as ops
from partsflow.operators.accounts import filter_users as filter_users_op
from partsflow.operators.conform import conformed_ledger, conformed_requests, time_quarantine
from partsflow.plans import sqltext as s
from partsflow.sources import read_table, read_tables
from partsflow.sources.sinks import write_parquet, write_text_lines

AS_OF_TS = dt.datetime(2024, 12, 31, 23, 59, 59)


def conform_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Request lines with typed times and exact money."""
    return conformed_requests(read_table(spark, root, "request_history"))


def write_conformed_tables(spark: SparkSession, root: str, out: str) -> None:
    """Typed read of all twelve raw tables; write conformed request lines
    and ledger rows (partitioned by month of their time), the decided lines by
    month of decision, which spend reports read, and quarantine the rows whose
    time text does not parse."""
    tables = read_tables(spark, root)
    req = conformed_requests(tables["request_history"]).withColumn(
        "month", F.date_format("requested_at", "yyyy-MM"))
    led = conformed_ledger(tables["stock_history"]).withColumn(
        "month", F.date_format("changed_at", "yyyy-MM"))
    write_parquet(req, f"{out}/request_history", partition_by=["month"])
    write_parquet(led, f"{out}/stock_history", partition_by=["month"])
    decided = req.where("decision_at is not null").drop("month").withColumn("decision_month", F.date_format("decision_at", "yyyy-MM"))
    write_parquet(decided.repartition("decision_month", F.pmod("id", F.lit(16))), f"{out}/decided_lines", partition_by=["decision_month"])
    write_parquet(time_quarantine(tables["request_history"], tables["stock_history"]),
                  f"{out}/time_quarantine")


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of the store's declared rules."""
    return ops.check_constraints(read_tables(spark, root, [
        "products", "users", "request_history", "stock_history", "request_comments",
        "attachments", "job_assignment"]))


def cascade_delete(spark: SparkSession, root: str, *, ids: list[int] | None = None,
                   before: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Rows removed with the chosen requests (default: rejections decided
    before ``before``)."""
    removed, _ = _cascade(spark, root, ids, before)
    return removed


def _cascade(spark, root, ids, before, comment_files=None):
    tables = read_tables(spark, root, ["request_history", "request_comments", "attachments",
                                       "discussion_read"])
    if comment_files:
        tables["comment_attachments"] = spark.read.parquet(comment_files)
    if ids is None:
        chosen = ops.old_rejections(tables["request_history"], before)
    else:
        chosen = spark.createDataFrame([(int(i),) for i in ids], "id BIGINT")
    return ops.cascade_delete(tables, chosen)


def write_cascade_delete(spark: SparkSession, root: str, out: str, *, ids: list[int] | None = None,
                         before: dt.datetime = dt.datetime(2024, 1, 1), comment_files: str | None = None) -> None:
    """Write the tables without the removed rows, and the removal list.
    ``comment_files`` is the folder of the comments' files that appending
    comments wrote."""
    removed, kept = _cascade(spark, root, ids, before, comment_files)
    for name, df in kept.items():
        write_parquet(df, f"{out}/{name}")
    write_parquet(removed, f"{out}/removed")


def expire_snapshots(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF_TS,
                     days: int = 7) -> DataFrame:
    """Login photos older than ``days`` days, to purge."""
    expired, _ = ops.expire_snapshots(read_table(spark, root, "user_login_snapshots"), as_of, days)
    return expired


def write_expire_snapshots(spark: SparkSession, root: str, out: str, *,
                           as_of: dt.datetime = AS_OF_TS, days: int = 7) -> None:
    """Write the kept rows as the new table and the storage keys to delete."""
    expired, kept = ops.expire_snapshots(read_table(spark, root, "user_login_snapshots"), as_of, days)
    write_parquet(kept, f"{out}/user_login_snapshots")
    write_text_lines(expired.select("snapshot_key").distinct(), f"{out}/keys_to_delete")


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded file name checked against the allowed types."""
    return ops.file_manifest(read_table(spark, root, "form_posts"))


def insert_missing_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Users plus new accounts from the form log, existing names winning."""
    return ops.insert_missing_accounts(read_table(spark, root, "users"),
                                       read_table(spark, root, "form_posts"))


def filter_users(spark: SparkSession, root: str, *, q: str = "", role: str = "All",
                 active: str = "All") -> DataFrame:
    """User directory filtered by text, role and state."""
    return filter_users_op(read_table(spark, root, "users"), q, role, active)


def reload_catalog(spark: SparkSession, root: str, new_products: DataFrame | None = None) -> DataFrame:
    """The catalog after reloading a product list (by default the current
    list itself, in id order), or the old catalog when references refuse
    it; with a ``reloaded`` flag."""
    products = read_table(spark, root, "products")
    if new_products is None:
        new_products = products.select(F.col("id").alias("seq"), "name", "type", "quantity", "price")
    catalog, status = ops.reload_catalog(products, read_table(spark, root, "request_history"),
                                         read_table(spark, root, "stock_history"), new_products)
    return catalog.crossJoin(status.select((~F.col("refused")).alias("reloaded")))


CONFORM_RAW_TABLES_SQL = f"""
SELECT id, username, product_id, product_name, quantity, status,
       {s.ts('requested_at')} AS requested_at, {s.ts('decision_at')} AS decision_at, used, remaining,
       {s.money('gst_exclusive')} AS gst_exclusive, {s.money('total_inclusive')} AS total_inclusive,
       {s.ts('requested_at')} IS NOT NULL AS time_ok
FROM request_history
"""

_NN = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'not_null:{c}' AS rule, CAST(id AS VARCHAR) AS row_key FROM {t} WHERE {c} IS NULL"
    for t, cols in ops.NOT_NULL.items() for c in cols)
_DOM = " UNION ALL ".join(
    f"SELECT '{t}', 'domain:{c}', CAST(id AS VARCHAR) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ("
    + ", ".join(f"'{v}'" for v in allowed) + ")"
    for (t, c), allowed in ops.DOMAINS.items())

CHECK_CONSTRAINTS_SQL = f"""
SELECT DISTINCT * FROM (
{_NN}
UNION ALL {_DOM}
UNION ALL SELECT 'users', 'unique:username', CAST(id AS VARCHAR) FROM users
    WHERE username IN (SELECT username FROM users GROUP BY username HAVING count(*) > 1)
UNION ALL SELECT 'request_history', 'fk:product_id', CAST(id AS VARCHAR) FROM request_history
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
UNION ALL SELECT 'stock_history', 'fk:product_id', CAST(id AS VARCHAR) FROM stock_history
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
UNION ALL SELECT 'request_history', 'fk:username', CAST(id AS VARCHAR) FROM request_history r
    WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.username = r.username)
UNION ALL SELECT 'request_comments', 'fk:request_id', CAST(id AS VARCHAR) FROM request_comments c
    WHERE NOT EXISTS (SELECT 1 FROM request_history r WHERE r.id = c.request_id)
UNION ALL SELECT 'attachments', 'fk:request_id', CAST(id AS VARCHAR) FROM attachments a
    WHERE NOT EXISTS (SELECT 1 FROM request_history r WHERE r.id = a.request_id))
"""

CASCADE_DELETE_SQL = f"""
WITH ids AS (SELECT id FROM request_history
             WHERE status = 'rejected' AND {s.ts('decision_at')} < TIMESTAMP '2024-01-01 00:00:00')
SELECT DISTINCT * FROM (
    SELECT 'request_history' AS table_name, CAST(id AS VARCHAR) AS row_key FROM request_history WHERE id IN (SELECT id FROM ids)
    UNION ALL SELECT 'request_comments', CAST(id AS VARCHAR) FROM request_comments WHERE request_id IN (SELECT id FROM ids)
    UNION ALL SELECT 'attachments', CAST(id AS VARCHAR) FROM attachments WHERE request_id IN (SELECT id FROM ids)
    UNION ALL SELECT 'discussion_read', CAST(request_id AS VARCHAR) || '|' || username FROM discussion_read
        WHERE request_id IN (SELECT id FROM ids))
"""

EXPIRE_SNAPSHOTS_SQL = """
SELECT DISTINCT user_id, snapshot_key, captured_at FROM user_login_snapshots
WHERE captured_at < TIMESTAMP '2024-12-24 23:59:59'
"""

FILE_MANIFEST_SQL = f"""
WITH f AS (
    SELECT seq, CASE action WHEN 'cart_submit' THEN 'request' WHEN 'comment' THEN 'comment'
                            WHEN 'receive' THEN 'invoice' WHEN 'login' THEN 'photo' END AS kind,
           CAST(generate_subscripts(files, 1) - 1 AS INTEGER) AS position, unnest(files) AS filename
    FROM form_posts WHERE action IN ('cart_submit', 'comment', 'receive', 'login'))
SELECT seq, position, kind, filename, {s.extension('filename')} AS extension,
       coalesce(CASE kind WHEN 'invoice' THEN {s.extension('filename')} IN ('pdf')
                          WHEN 'photo' THEN {s.extension('filename')} IN ('png', 'jpg', 'jpeg')
                          ELSE {s.extension('filename')} IN ('png', 'jpg', 'jpeg', 'pdf', 'docx') END, false)
       AND coalesce(filename, '') <> '' AS accepted
FROM f
"""

INSERT_MISSING_ACCOUNTS_SQL = """
WITH c AS (SELECT seq, form.username AS username, form.role AS role, form.email AS email FROM form_posts
           WHERE action = 'user_create' AND form.username <> ''),
firsts AS (SELECT DISTINCT ON (username) * FROM c ORDER BY username, seq),
new AS (SELECT * FROM firsts WHERE username NOT IN (SELECT username FROM users WHERE username IS NOT NULL)),
top AS (SELECT coalesce(max(id), 0) AS top FROM users)
SELECT id, username, role, email, is_active FROM users
UNION ALL
SELECT top.top + row_number() OVER (ORDER BY seq, username), username, role, email, true FROM new, top
"""

FILTER_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY username, id) AS BIGINT) AS rank, id, username, role, email, is_active
FROM users
"""
