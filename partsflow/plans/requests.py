"""Request listing jobs: history page, search, paging, admin queue, feed,
returnable lines and requester notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.operators import listings as ops
from partsflow.operators.ranking import with_position
from partsflow.plans import sqltext as s
from partsflow.sources import read_table
from partsflow.sources.sinks import write_csv, write_jsonl, write_parquet


def request_history_view(spark: SparkSession, root: str, *,
                         username: str = "hangar.tablet") -> DataFrame:
    """Request history as ``username`` sees it, newest first."""
    return ops.request_history_view(read_table(spark, root, "request_history"),
                                    read_table(spark, root, "users"), username)


def search_requests(spark: SparkSession, root: str, *, q: str = "prop") -> DataFrame:
    """Ids of request lines whose displayed fields contain q."""
    return ops.search_requests(read_table(spark, root, "request_history"), q)


def paginate_requests(spark: SparkSession, root: str, *, page: int = 2, size: int = 75) -> DataFrame:
    """One page of the request listing with running serial numbers."""
    rows = read_table(spark, root, "request_history").select("id", "requested_at")
    return ops.paginate(rows, ops.newest_first(), page, size).select("serial", "id")


def pending_requests(spark: SparkSession, root: str) -> DataFrame:
    """The admin queue of pending lines, newest first."""
    return ops.pending_requests(read_table(spark, root, "request_history"))


def pending_feed(spark: SparkSession, root: str) -> DataFrame:
    """Pending lines as JSON records."""
    return ops.pending_feed(read_table(spark, root, "request_history"))


def write_pending_feed(spark: SparkSession, root: str, out: str) -> None:
    """The feed as a JSON-lines file."""
    write_jsonl(pending_feed(spark, root).select(F.col("record").alias("value")).selectExpr(
        "from_json(value, 'id BIGINT, product_id BIGINT, product_name STRING, "
        "requested_quantity INT, reason STRING, sub_reason STRING, drone_number STRING, "
        "requested_by STRING, requested_at STRING') AS r").select("r.*"), out)


def returnable_requests(spark: SparkSession, root: str) -> DataFrame:
    """Approved lines with unused parts and the current price."""
    return ops.returnable_requests(read_table(spark, root, "request_history"),
                                   read_table(spark, root, "products"))


def user_notices(spark: SparkSession, root: str) -> DataFrame:
    """Notices to requesters and assignees (kind, ref_id, username, email)."""
    return _notices(spark, root).select("kind", "ref_id", "username", "email")


def _notices(spark: SparkSession, root: str) -> DataFrame:
    return ops.user_notices(read_table(spark, root, "request_history"),
                            read_table(spark, root, "job_assignment"),
                            read_table(spark, root, "users"))


def write_user_notices(spark: SparkSession, root: str, outbox: str) -> None:
    """Append the notices with subject and body to the outbox."""
    write_parquet(_notices(spark, root), outbox, mode="append")


_NEWEST = "ORDER BY requested_at DESC, id DESC"

REQUEST_HISTORY_VIEW_SQL = f"""
WITH who AS (SELECT arg_min_null(role, id) = 'admin' AS admin FROM users WHERE username = 'hangar.tablet'
             HAVING count(*) > 0),
rows AS (SELECT r.*, who.admin FROM request_history r, who WHERE who.admin OR r.username = 'hangar.tablet')
SELECT CAST(row_number() OVER ({_NEWEST}) AS BIGINT) AS rank, id, product_name, quantity, status,
       requested_at, decision_at, used, remaining,
       CASE WHEN admin THEN CAST(gst_exclusive AS DECIMAL(18,2)) END AS gst_exclusive,
       CASE WHEN admin THEN CAST(total_inclusive AS DECIMAL(18,2)) END AS total_inclusive,
       CASE WHEN length(usage_remark) > 15 THEN substr(usage_remark, 1, 15) || '…'
            ELSE usage_remark END AS remark_short
FROM rows
"""

SEARCH_REQUESTS_SQL = """
SELECT id FROM request_history
WHERE strpos(lower(concat_ws(chr(9),
    coalesce(CAST(id AS VARCHAR), ''), coalesce(product_name, ''), coalesce(CAST(quantity AS VARCHAR), ''),
    coalesce(reason, ''), coalesce(sub_reason, ''), coalesce(drone_number, ''), coalesce(status, ''),
    coalesce(requested_at, ''), coalesce(decision_at, ''), coalesce(decided_by, ''),
    coalesce(username, ''), coalesce(CAST(used AS VARCHAR), ''), coalesce(CAST(remaining AS VARCHAR), ''))),
    'prop') > 0
"""

PAGINATE_REQUESTS_SQL = f"""
SELECT * FROM (SELECT CAST(row_number() OVER ({_NEWEST}) AS BIGINT) AS serial, id FROM request_history)
WHERE serial BETWEEN 76 AND 150
"""

PENDING_REQUESTS_SQL = f"""
SELECT CAST(row_number() OVER ({_NEWEST}) AS BIGINT) AS rank, id, username, product_id, product_name,
       quantity, reason, sub_reason, drone_number, requested_at
FROM request_history WHERE status = 'pending'
"""

RETURNABLE_REQUESTS_SQL = """
SELECT r.id, r.username, r.product_id, p.name, r.remaining, CAST(p.price AS DECIMAL(18,2)) AS price
FROM request_history r JOIN products p ON p.id = r.product_id
WHERE r.status = 'approved' AND r.remaining > 0
"""

USER_NOTICES_SQL = """
WITH u AS (SELECT username, arg_min_null(email, id) AS email FROM users GROUP BY username),
n AS (SELECT status AS kind, id AS ref_id, username FROM request_history WHERE status IN ('approved', 'rejected')
      UNION ALL SELECT 'job', id, assigned_to FROM job_assignment)
SELECT n.kind, n.ref_id, n.username, u.email FROM n JOIN u USING (username)
WHERE u.email IS NOT NULL AND u.email <> ''
"""


PENDING_FEED_SQL = f"""
SELECT id, CAST(json_object('id', id, 'product_id', product_id, 'product_name', product_name,
    'requested_quantity', quantity, 'reason', reason, 'sub_reason', sub_reason,
    'drone_number', drone_number, 'requested_by', username,
    'requested_at', strftime({s.ts('requested_at')}, '%Y-%m-%d %H:%M:%S')) AS VARCHAR) AS record
FROM request_history WHERE status = 'pending'
"""


# Column labels of the request export, in display order.
EXPORT_NAMES = {"product_name": "product", "quantity": "qty", "drone_number": "drone_no", "decided_by": "admin", "username": "requested_by"}
EXPORT_LABELS = [("id", "ID"), ("product_name", "Product"), ("quantity", "Qty"), ("reason", "Reason"),
                 ("sub_reason", "Sub Reason"), ("drone_number", "Drone No."), ("status", "Status"),
                 ("requested_at", "Requested At"), ("decision_at", "Decision At"), ("decided_by", "Admin"),
                 ("username", "Requested By"), ("used", "Used"), ("remaining", "Remaining")]


def export_requests(spark: SparkSession, root: str, *, q: str = "") -> DataFrame:
    """Every request line matching the search, newest first, without remarks
    and costs."""
    rows = read_table(spark, root, "request_history")
    ranked = with_position(rows.join(ops.search_requests(rows, q), "id", "left_semi"), ops.newest_first())
    return ranked.select("rank", *[F.col(c).alias(EXPORT_NAMES.get(c, c)) for c, _ in EXPORT_LABELS])


def write_request_export(spark: SparkSession, root: str, out: str, *, q: str = "") -> None:
    """The exported lines under their display labels, as CSV."""
    write_csv(export_requests(spark, root, q=q).orderBy("rank").select(
        *[F.col(EXPORT_NAMES.get(c, c)).alias(label) for c, label in EXPORT_LABELS]), out)


EXPORT_REQUESTS_SQL = f"""
SELECT row_number() OVER ({_NEWEST}) AS rank, id, product_name AS product, quantity AS qty, reason, sub_reason,
       drone_number AS drone_no, status, requested_at, decision_at, decided_by AS admin, username AS requested_by, used, remaining
FROM request_history
"""
