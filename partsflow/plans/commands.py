"""Form-log command jobs: each applies one kind of command in order to the
tables as given and returns the rows it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.operators import decisions, forms, movements, outbox, refusals
from partsflow.operators.collaboration import upsert_read_markers
from partsflow.operators.courses import request_courses
from partsflow.operators.ledger import LEDGER_ROW, chain_levels
from partsflow.operators.ranking import with_position
from partsflow.operators.timeline import Timeline, accepted_movements
from partsflow.operators.writeback import in_layout_of
from partsflow.plans import sqltext as s
from partsflow.session import stored
from partsflow.sources import read_table
from partsflow.sources.sinks import write_parquet


def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def approve_requests(spark: SparkSession, root: str) -> DataFrame:
    """Approvals that take effect, priced, with the stock after each."""
    posts, products, users, requests = _t(spark, root, "form_posts", "products", "users", "request_history")
    return decisions.approve_requests(posts, products, users, requests)


def reject_requests(spark: SparkSession, root: str) -> DataFrame:
    """First admin rejection of each pending request."""
    posts, users, requests = _t(spark, root, "form_posts", "users", "request_history")
    return decisions.reject_requests(posts, users, requests)


def record_usage(spark: SparkSession, root: str) -> DataFrame:
    """Owners' valid re-splits of approved lines, last one winning."""
    posts, requests = _t(spark, root, "form_posts", "request_history")
    return decisions.record_usage(posts, requests)


def return_remaining(spark: SparkSession, root: str) -> DataFrame:
    """Returns of unused parts, re-billed at the current price plus 18%."""
    posts, products, users, requests = _t(spark, root, "form_posts", "products", "users", "request_history")
    return decisions.return_remaining(posts, products, users, requests).drop("posted_at", "seq")


def receive_stock(spark: SparkSession, root: str) -> DataFrame:
    """Booked receipt lines with purchase numbers and running stock."""
    posts, products, users, ledger = _t(spark, root, "form_posts", "products", "users", "stock_history")
    return movements.receive_stock(posts, products, users, ledger).drop("posted_at")


def remove_stock(spark: SparkSession, root: str) -> DataFrame:
    """Removal batches, applied atomically in order, with the verdict."""
    posts, products, users = _t(spark, root, "form_posts", "products", "users")
    return movements.remove_stock(posts, products, users)


def edit_products(spark: SparkSession, root: str) -> DataFrame:
    """Applied product edits with the stock change each one logs."""
    posts, products, users = _t(spark, root, "form_posts", "products", "users")
    return movements.edit_products(posts, products, users).drop("posted_at")


def create_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Maintenance jobs created from the form log."""
    posts, users = _t(spark, root, "form_posts", "users")
    return forms.create_jobs(posts, users)


def complete_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Jobs completed by their assignee."""
    posts, jobs, users = _t(spark, root, "form_posts", "job_assignment", "users")
    return forms.complete_jobs(posts, jobs, users)


def apply_user_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accounts created or changed by admins' user forms."""
    posts, users = _t(spark, root, "form_posts", "users")
    return forms.apply_user_changes(posts, users)


def resolve_carts(spark: SparkSession, root: str) -> DataFrame:
    """Open cart lines after the whole log."""
    posts, users, products = _t(spark, root, "form_posts", "users", "products")
    return forms.resolve_carts(posts, users, products)


def cart_to_requests(spark: SparkSession, root: str) -> DataFrame:
    """Pending request lines made by cart submissions."""
    posts, users, products, requests = _t(spark, root, "form_posts", "users", "products", "request_history")
    return forms.cart_to_requests(posts, users, products, requests)


def record_logins(spark: SparkSession, root: str) -> DataFrame:
    """Accepted logins with attendance day, position and photo key."""
    posts, users = _t(spark, root, "form_posts", "users")
    return forms.record_logins(posts, users)


def daily_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Attendance after adding accepted logins, once per user and day."""
    return forms.daily_attendance(read_table(spark, root, "user_attendance"), record_logins(spark, root))


def append_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments from the form log, trimmed, with allowed file counts."""
    posts, users, requests = _t(spark, root, "form_posts", "users", "request_history")
    return forms.append_comments(posts, users, requests)


# ---- DuckDB statements ----------------------------------------------------

_ROLE = "(SELECT arg_min_null(role, id) FROM users u WHERE u.username = f.actor)"
_REQ_ID = (f"CASE WHEN regexp_matches({s.trim('f.form.request_id')}, '^[0-9]+$') "
           f"THEN try_cast({s.trim('f.form.request_id')} AS BIGINT) END")

_DECISIONS = f"""
SELECT f.seq, f.posted_at, f.actor, f.action, {_ROLE} AS role, {_REQ_ID} AS request_id,
       coalesce({s.trim('f.form.comment')}, '') AS comment
FROM form_posts f
"""

APPROVE_REQUESTS_SQL = f"""
WITH RECURSIVE cmds AS (
    SELECT d.seq, d.posted_at, d.actor, d.request_id, r.product_id, r.quantity, p.quantity AS start_stock,
           row_number() OVER (PARTITION BY r.product_id ORDER BY d.posted_at, d.seq) AS k
    FROM ({_DECISIONS}) d JOIN request_history r ON r.id = d.request_id AND r.status = 'pending'
    JOIN products p ON p.id = r.product_id
    WHERE d.action = 'approve' AND d.role = 'admin'),
fold AS (
    SELECT product_id, CAST(0 AS BIGINT) AS k, CAST(any_value(start_stock) AS BIGINT) AS stock,
           CAST([] AS BIGINT[]) AS done, false AS ok
    FROM cmds GROUP BY product_id
    UNION ALL
    SELECT f.product_id, c.k,
           CASE WHEN NOT list_contains(f.done, c.request_id) AND c.quantity <= f.stock
                THEN f.stock - c.quantity ELSE f.stock END,
           CASE WHEN NOT list_contains(f.done, c.request_id) AND c.quantity <= f.stock
                THEN list_append(f.done, c.request_id) ELSE f.done END,
           NOT list_contains(f.done, c.request_id) AND c.quantity <= f.stock
    FROM fold f JOIN cmds c ON c.product_id = f.product_id AND c.k = f.k + 1)
SELECT c.request_id AS id, c.product_id, c.quantity,
       strftime(c.posted_at, '%Y-%m-%d %H:%M:%S') AS decision_at, c.actor AS decided_by,
       c.quantity AS used, 0 AS remaining,
       CAST(CAST(p.price AS DECIMAL(18,2)) * c.quantity AS DECIMAL(18,2)) AS gst_exclusive,
       CAST(round(CAST(CAST(p.price AS DECIMAL(18,2)) * c.quantity AS DECIMAL(18,2)) * 1.05, 2) AS DECIMAL(18,2))
           AS total_inclusive,
       CAST(f.stock AS INTEGER) AS stock_after
FROM fold f JOIN cmds c USING (product_id, k) JOIN products p ON p.id = c.product_id
WHERE f.ok
"""

REJECT_REQUESTS_SQL = f"""
SELECT DISTINCT ON (d.request_id) d.request_id AS id, 'rejected' AS status,
       strftime(d.posted_at, '%Y-%m-%d %H:%M:%S') AS decision_at, d.actor AS decided_by, d.comment
FROM ({_DECISIONS}) d JOIN request_history r ON r.id = d.request_id AND r.status = 'pending'
WHERE d.action = 'reject' AND d.role = 'admin'
ORDER BY d.request_id, d.posted_at, d.seq
"""

RECORD_USAGE_SQL = f"""
WITH u AS (
    SELECT f.seq, f.posted_at, f.actor, {_REQ_ID} AS id, {s.form_int('f.form.used')} AS nu,
           {s.form_int('f.form.remaining')} AS nr,
           coalesce({s.trim('f.form.remark')}, '') AS rm, coalesce({s.trim('f.form.location')}, '') AS loc
    FROM form_posts f WHERE f.action = 'usage'),
v AS (SELECT u.* FROM u JOIN request_history r ON r.id = u.id
      WHERE r.status = 'approved' AND u.actor = r.username AND u.nu >= 0 AND u.nr >= 0
        AND r.used + r.remaining <> 0 AND u.nu + u.nr = r.used + r.remaining)
SELECT id, CAST(arg_max(nu, (posted_at, seq)) AS INTEGER) AS used,
       CAST(arg_max(nr, (posted_at, seq)) AS INTEGER) AS remaining,
       arg_max(rm, (posted_at, seq)) AS usage_remark, arg_max(loc, (posted_at, seq)) AS usage_location,
       CAST(count(*) AS BIGINT) AS updates
FROM v GROUP BY id
"""

RETURN_REMAINING_SQL = f"""
WITH firsts AS (
    SELECT DISTINCT ON (d.request_id) d.request_id AS id, d.posted_at, d.seq
    FROM ({_DECISIONS}) d JOIN request_history r ON r.id = d.request_id
    WHERE d.action = 'return' AND d.role = 'admin' AND r.status = 'approved' AND r.remaining > 0
    ORDER BY d.request_id, d.posted_at, d.seq),
x AS (SELECT r.id, r.product_id, r.remaining, r.used, CAST(p.price AS DECIMAL(18,2)) AS price, p.quantity AS stock,
             f.posted_at, f.seq
      FROM firsts f JOIN request_history r USING (id) JOIN products p ON p.id = r.product_id)
SELECT id, product_id, remaining AS returned_qty, used, 0 AS remaining,
       CAST(used * price AS DECIMAL(18,2)) AS gst_exclusive,
       CAST(round(CAST(used * price AS DECIMAL(18,2)) * 1.18, 2) AS DECIMAL(18,2)) AS total_inclusive,
       'Returned ' || remaining || ' item(s) to stock for request id #' || id AS return_comment,
       CAST(stock + sum(remaining) OVER (PARTITION BY product_id ORDER BY posted_at, seq
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS stock_after
FROM x
"""

_BATCH = """
    SELECT f.*, first_value(f.actor) OVER w AS first_actor, first_value(f.files) OVER w AS first_files,
           first_value(f.form.remark) OVER w AS first_remark, first_value(f.posted_at) OVER w AS bt,
           first_value(f.seq) OVER w AS bs
    FROM form_posts f WHERE f.action = '{action}'
    WINDOW w AS (PARTITION BY f.form.batch_key ORDER BY f.posted_at, f.seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

RECEIVE_STOCK_SQL = f"""
WITH b AS ({_BATCH.format(action='receive')}),
l AS (
    SELECT b.seq, b.posted_at, b.form.batch_key AS batch_key, b.bt, b.bs,
           {s.form_long('b.form.product_id')} AS product_id, {s.form_int('b.form.quantity')} AS quantity,
           coalesce(nullif(b.form.quality, ''), 'genuine') AS quality, b.first_files[1] AS invoice_filename
    FROM b
    WHERE (SELECT arg_min_null(role, id) FROM users u WHERE u.username = b.first_actor) = 'admin'
      AND coalesce(lower(b.first_files[1]) LIKE '%.pdf', false)),
ok AS (SELECT l.*, p.quantity AS stock FROM l JOIN products p ON p.id = l.product_id WHERE l.quantity >= 1),
nb AS (SELECT batch_key, row_number() OVER (ORDER BY bt, bs) AS n FROM (SELECT DISTINCT batch_key, bt, bs FROM ok))
SELECT ok.seq, ok.batch_key, ok.product_id, ok.quantity,
       CAST((SELECT coalesce(max(purchase_id), 0) FROM stock_history) + nb.n AS BIGINT) AS purchase_id,
       ok.quality, ok.invoice_filename,
       CAST(ok.stock + sum(ok.quantity) OVER (PARTITION BY ok.product_id ORDER BY ok.bt, ok.bs, ok.posted_at, ok.seq
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS stock_after
FROM ok JOIN nb USING (batch_key)
"""

EDIT_PRODUCTS_SQL = f"""
WITH e AS (
    SELECT f.seq, f.posted_at, {s.form_long('f.form.product_id')} AS product_id, f.form.name AS name,
           f.form.type AS type, {s.form_int('f.form.quantity')} AS new_quantity
    FROM form_posts f WHERE f.action = 'edit_product' AND {_ROLE} = 'admin'),
v AS (SELECT e.*, p.quantity AS stock FROM e JOIN products p ON p.id = e.product_id WHERE e.new_quantity IS NOT NULL)
SELECT seq, product_id, name, type,
       CAST(coalesce(lag(new_quantity) OVER (PARTITION BY product_id ORDER BY posted_at, seq), stock) AS INTEGER)
           AS old_quantity,
       new_quantity,
       CAST(new_quantity - coalesce(lag(new_quantity) OVER (PARTITION BY product_id ORDER BY posted_at, seq), stock)
            AS INTEGER) AS change_amount
FROM v
"""

CREATE_JOBS_SQL = f"""
SELECT f.seq, f.form.title AS title, coalesce({s.trim('f.form.description')}, '') AS description,
       f.form.assigned_to AS assigned_to, 'pending' AS status, f.form.priority AS priority,
       CASE WHEN regexp_matches(f.form.due_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
            THEN try_cast(f.form.due_date AS DATE) END AS due_date,
       timezone('UTC', f.posted_at - INTERVAL '330 minutes') AS created_at,
       f.form.reason AS reason, f.form.sub_reason AS sub_reason, f.form.drone_number AS drone_number
FROM form_posts f
WHERE f.action = 'new_job' AND {_ROLE} = 'admin'
  AND f.form.title IN ('Planned Maintenance', 'Predective Maintenance', 'Full Overhaul')
  AND f.form.priority IN ('Low', 'Normal', 'High')
  AND EXISTS (SELECT 1 FROM users u WHERE u.username = f.form.assigned_to)
  AND (f.form.due_date IS NULL OR f.form.due_date = ''
       OR (regexp_matches(f.form.due_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
           AND try_cast(f.form.due_date AS DATE) IS NOT NULL))
"""

COMPLETE_JOBS_SQL = f"""
SELECT DISTINCT ON (j.id) j.id, j.status AS previous_status, 'completed' AS status, f.seq AS first_seq
FROM form_posts f
JOIN job_assignment j ON j.id = (CASE WHEN regexp_matches({s.trim('f.form.job_id')}, '^[0-9]+$')
                                      THEN try_cast({s.trim('f.form.job_id')} AS BIGINT) END)
WHERE f.action = 'complete_job' AND {_ROLE} = 'viewer' AND f.actor = j.assigned_to
ORDER BY j.id, f.posted_at, f.seq
"""

RECORD_LOGINS_SQL = f"""
WITH l AS (
    SELECT f.seq, f.posted_at, f.actor,
           (SELECT arg_min_null(id, id) FROM users u WHERE u.username = f.actor) AS user_id,
           (SELECT arg_min_null(is_active, id) FROM users u WHERE u.username = f.actor) AS active,
           {s.decimal_number('f.form.latitude')} AS latitude, {s.decimal_number('f.form.longitude')} AS longitude,
           {s.extension('f.files[1]')} AS ext
    FROM form_posts f WHERE f.action = 'login' AND f.form.authenticated = 'true')
SELECT seq, user_id, actor AS username, CAST(posted_at AS DATE) AS att_date, latitude, longitude,
       'login_snapshots/' || user_id || '_' || CAST(floor(epoch(posted_at - INTERVAL '330 minutes')) AS BIGINT)
           || '.' || ext AS snapshot_key
FROM l
WHERE active AND latitude IS NOT NULL AND longitude IS NOT NULL AND ext IN ('png', 'jpg', 'jpeg')
"""

DAILY_ATTENDANCE_SQL = f"""
SELECT DISTINCT user_id, att_date FROM (
    SELECT user_id, att_date FROM user_attendance
    UNION ALL SELECT user_id, att_date FROM ({RECORD_LOGINS_SQL}))
"""

APPEND_COMMENTS_SQL = f"""
SELECT f.seq, {_REQ_ID} AS request_id, f.actor AS commenter,
       coalesce({s.trim('f.form.text')}, '') AS comment_text, f.posted_at AS commented_at,
       CAST(coalesce(len(list_filter(f.files, lambda x: {s.extension('x')} IN ('png', 'jpg', 'jpeg', 'pdf', 'docx'))), 0)
            AS INTEGER) AS file_count
FROM form_posts f
WHERE f.action = 'comment' AND EXISTS (SELECT 1 FROM users u WHERE u.username = f.actor)
  AND {_REQ_ID} IN (SELECT id FROM request_history)
"""


def build_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Accepted edits, issues, returns, receipts and removals of the form
    log in one ledger, in the order in which they were posted, with chained
    levels per product."""
    posts, products, users, requests, ledger = _t(
        spark, root, "form_posts", "products", "users", "request_history", "stock_history")
    log = Timeline(posts, products, users, requests)
    courses = stored(request_courses(log.posts, products, log.users, log.requests), "request-courses")
    moves = accepted_movements(log.posts, products, log.users, log.requests, ledger, courses)
    return chain_levels(moves.select(LEDGER_ROW), products)


def admin_digests(spark: SparkSession, root: str) -> DataFrame:
    """Outbox mails to admins: one per cart submission and one per applied
    stock-removal batch, listing their lines."""
    posts, products, users, requests = _t(spark, root, "form_posts", "products", "users", "request_history")
    lines = forms.cart_to_requests(posts, users, products, requests)
    removed = movements.removal_movements(posts, products, users)
    return outbox.submission_digests(lines, users).unionByName(outbox.removal_digests(removed, users))


def refused_commands(spark: SparkSession, root: str) -> DataFrame:
    """Every form post that changed nothing, with the rule it broke."""
    posts, products, users, requests, jobs, ledger = _t(
        spark, root, "form_posts", "products", "users", "request_history", "job_assignment", "stock_history")
    return refusals.refused_commands(posts, products, users, requests, jobs, ledger)


def write_cart_to_requests(spark: SparkSession, root: str, out: str) -> None:
    """Write the request lines with the new ones, one attachment row per (new
    line, accepted file), a mail to the admins for each submission and the
    refused cart adds."""
    posts, users, products, requests = _t(spark, root, "form_posts", "users", "products", "request_history")
    lines = forms.cart_to_requests(posts, users, products, requests).persist()
    try:
        write_parquet(lines, f"{out}/request_lines")
        new = lines.withColumns({name: F.lit(0) for name in ("used", "remaining", "gst_exclusive", "total_inclusive")})
        write_parquet(requests.unionByName(in_layout_of(requests, new)), f"{out}/request_history")
        write_parquet(outbox.submission_digests(lines, users), f"{out}/notices")
        write_parquet(forms.cart_attachments(lines, posts).drop("_pos"), f"{out}/attachments")
        write_parquet(forms.cart_refusals(posts, users, products), f"{out}/refused_adds")
    finally:
        lines.unpersist()


def write_append_comments(spark: SparkSession, root: str, out: str) -> None:
    """Append the form log's comments with new ids, their accepted files
    and a read marker for each commenter on their thread."""
    posts, users, requests, comments, reads = _t(
        spark, root, "form_posts", "users", "request_history", "request_comments", "discussion_read")
    new = forms.append_comments(posts, users, requests)
    top = comments.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    numbered = with_position(new, [F.asc("seq")], name="_pos").crossJoin(top) \
        .withColumn("id", (F.col("_top") + F.col("_pos")).cast("bigint")).drop("_top", "_pos").persist()
    try:
        write_parquet(comments.unionByName(numbered.select(*comments.columns)), f"{out}/request_comments")
        write_parquet(forms.comment_attachments(numbered, posts), f"{out}/comment_attachments")
        marks = numbered.select("request_id", F.col("commenter").alias("username"),
                                F.col("commented_at").alias("last_read_at"))
        write_parquet(upsert_read_markers(reads, marks), f"{out}/discussion_read")
    finally:
        numbered.unpersist()


_CART_LINES = f"""
ev AS (
    SELECT f.seq, f.posted_at, f.actor, f.action, f.files,
           {s.form_long('f.form.product_id')} AS product_id, {s.form_int('f.form.quantity')} AS quantity,
           f.form.reason AS reason, f.form.sub_reason AS sub_reason, f.form.drone_number AS drone_number
    FROM form_posts f
    WHERE f.action IN ('cart_add', 'cart_remove', 'cart_submit', 'logout') AND {_ROLE} = 'viewer'),
ep AS (
    SELECT *, coalesce(sum(CASE WHEN action IN ('cart_submit', 'logout') THEN 1 ELSE 0 END) OVER (
               PARTITION BY actor ORDER BY posted_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS epoch
    FROM ev),
ar AS (
    SELECT ep.*, p.name AS product_name FROM ep LEFT JOIN products p ON p.id = ep.product_id
    WHERE ep.action IN ('cart_add', 'cart_remove') AND ep.product_id IS NOT NULL),
sg AS (
    SELECT *, coalesce(sum(CASE WHEN action = 'cart_remove' THEN 1 ELSE 0 END) OVER (
               PARTITION BY actor, epoch, product_id ORDER BY posted_at, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg,
           sum(CASE WHEN action = 'cart_remove' THEN 1 ELSE 0 END) OVER (PARTITION BY actor, epoch, product_id)
           AS removes
    FROM ar),
firsts AS (
    SELECT DISTINCT ON (actor, epoch, product_id, seg) * FROM sg
    WHERE action = 'cart_add' AND quantity >= 1 AND product_name IS NOT NULL
      AND coalesce(reason, '') <> '' AND coalesce(drone_number, '') <> ''
    ORDER BY actor, epoch, product_id, seg, posted_at, seq),
kept AS (SELECT * FROM firsts WHERE seg = removes)
"""

RESOLVE_CARTS_SQL = f"""
WITH {_CART_LINES},
la AS (SELECT actor, max(epoch) AS last_epoch, arg_max(action, (posted_at, seq)) AS last_action FROM ep GROUP BY actor)
SELECT k.actor, k.product_id,
       CAST(row_number() OVER (PARTITION BY k.actor ORDER BY k.posted_at, k.seq) AS INTEGER) AS line_no,
       k.quantity, k.reason, k.sub_reason, k.drone_number
FROM kept k JOIN la ON la.actor = k.actor AND k.epoch = la.last_epoch
WHERE la.last_action NOT IN ('cart_submit', 'logout')
"""

CART_TO_REQUESTS_SQL = f"""
WITH {_CART_LINES},
sub AS (
    SELECT actor, epoch, seq AS submit_seq, posted_at AS sat,
           CAST(coalesce(len(list_filter(files, lambda x: {s.extension('x')} IN ('png', 'jpg', 'jpeg', 'pdf', 'docx'))), 0)
                AS INTEGER) AS file_count
    FROM ep WHERE action = 'cart_submit'),
ln AS (
    SELECT k.*, sub.submit_seq, sub.sat, sub.file_count,
           CAST(row_number() OVER (PARTITION BY sub.submit_seq ORDER BY k.posted_at, k.seq) AS INTEGER) AS line_no
    FROM kept k JOIN sub ON sub.actor = k.actor AND sub.epoch = k.epoch)
SELECT CAST((SELECT coalesce(max(id), 0) FROM request_history)
            + row_number() OVER (ORDER BY sat, submit_seq, line_no) AS BIGINT) AS id,
       submit_seq, line_no, actor AS username, product_id, product_name, quantity, reason, sub_reason,
       drone_number, 'pending' AS status, strftime(sat, '%Y-%m-%d %H:%M:%S') AS requested_at, file_count
FROM ln
"""

APPLY_USER_CHANGES_SQL = f"""
WITH st AS (SELECT username, arg_min_null(role, id) AS role0, arg_min_null(email, id) AS email0,
                   arg_min_null(is_active, id) AS active0 FROM users GROUP BY username),
cmd AS (
    SELECT f.seq, f.posted_at, f.action, f.actor, {s.trim('f.form.username')} AS username, f.form.role AS role,
           {s.trim('f.form.email')} AS email
    FROM form_posts f
    WHERE f.action IN ('user_create', 'user_email', 'user_activate', 'user_deactivate') AND {_ROLE} = 'admin'),
cr AS (
    SELECT DISTINCT ON (c.username) c.username, c.posted_at AS c_at, c.seq AS c_seq, c.role AS c_role,
           c.email AS c_email
    FROM cmd c
    WHERE c.action = 'user_create' AND coalesce(c.username, '') <> '' AND c.role IN ('admin', 'viewer')
      AND coalesce(c.email, '') <> '' AND c.username NOT IN (SELECT username FROM st WHERE username IS NOT NULL)
    ORDER BY c.username, c.posted_at, c.seq),
ch AS (
    SELECT c.* FROM cmd c LEFT JOIN cr ON cr.username = c.username
    WHERE c.action <> 'user_create'
      AND (c.username IN (SELECT username FROM st WHERE username IS NOT NULL)
           OR (cr.username IS NOT NULL AND (c.posted_at, c.seq) > (cr.c_at, cr.c_seq)))
      AND ((c.action = 'user_email' AND coalesce(c.email, '') <> '') OR c.action = 'user_activate'
           OR (c.action = 'user_deactivate' AND c.actor <> c.username))),
last AS (
    SELECT username,
           arg_max(email, (posted_at, seq)) FILTER (WHERE action = 'user_email') AS new_email,
           arg_max(action = 'user_activate', (posted_at, seq)) FILTER (WHERE action <> 'user_email') AS new_active
    FROM ch GROUP BY username),
touched AS (SELECT username FROM cr UNION SELECT username FROM last)
SELECT t.username,
       CASE WHEN cr.username IS NOT NULL THEN cr.c_role ELSE st.role0 END AS role,
       coalesce(last.new_email, CASE WHEN cr.username IS NOT NULL THEN cr.c_email ELSE st.email0 END) AS email,
       coalesce(last.new_active, CASE WHEN cr.username IS NOT NULL THEN true ELSE st.active0 END) AS is_active,
       cr.username IS NOT NULL AS created
FROM touched t LEFT JOIN cr USING (username) LEFT JOIN last USING (username) LEFT JOIN st USING (username)
"""

REMOVE_STOCK_SQL = f"""
WITH RECURSIVE posts AS (
    SELECT f.*, f.form.batch_key AS batch_key,
           first_value(f.actor) OVER w AS first_actor, first_value(f.form.remark) OVER w AS first_remark,
           first_value(f.posted_at) OVER w AS bt, first_value(f.seq) OVER w AS bs
    FROM form_posts f WHERE f.action = 'remove_stock'
    WINDOW w AS (PARTITION BY f.form.batch_key ORDER BY f.posted_at, f.seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
lines AS (
    SELECT p.bs, {s.form_long('p.form.product_id')} AS product_id, {s.form_int('p.form.quantity')} AS quantity
    FROM posts p),
valid AS (SELECT * FROM lines WHERE quantity > 0 AND product_id IN (SELECT id FROM products)),
per_product AS (SELECT bs, product_id, CAST(sum(quantity) AS BIGINT) AS amount FROM valid GROUP BY ALL),
batches AS (
    SELECT DISTINCT batch_key, bs, bt, first_actor, first_remark FROM posts),
summary AS (
    SELECT b.*, coalesce(v.n, 0) AS n_lines, coalesce(v.units, 0) AS units,
           CASE WHEN coalesce((SELECT arg_min_null(role, id) FROM users u WHERE u.username = b.first_actor), '')
                     <> 'admin' THEN 'not_admin'
                WHEN coalesce({s.trim('b.first_remark')}, '') = '' THEN 'no_remark'
                WHEN coalesce(v.n, 0) = 0 THEN 'no_lines' END AS pre_reason
    FROM batches b
    LEFT JOIN (SELECT bs, count(*) AS n, sum(quantity) AS units FROM valid GROUP BY bs) v USING (bs)),
cand AS (
    SELECT s.bs, row_number() OVER (ORDER BY s.bt, s.bs) AS k,
           (SELECT list({{'key': pp.product_id, 'value': pp.amount}}) FROM per_product pp WHERE pp.bs = s.bs) AS amounts
    FROM summary s WHERE s.pre_reason IS NULL),
fold AS (
    SELECT CAST(0 AS BIGINT) AS k, CAST(NULL AS BIGINT) AS bs, NULL::BOOLEAN AS ok,
           (SELECT map_from_entries(list({{'key': id, 'value': CAST(quantity AS BIGINT)}})) FROM products) AS stock
    UNION ALL
    SELECT c.k, c.bs,
           list_bool_and(list_transform(c.amounts, lambda a: a.value <= f.stock[a.key])),
           CASE WHEN list_bool_and(list_transform(c.amounts, lambda a: a.value <= f.stock[a.key]))
                THEN map_from_entries(list_transform(map_entries(f.stock), lambda e: {{'key': e.key,
                     'value': e.value - coalesce(map_from_entries(c.amounts)[e.key], 0)}}))
                ELSE f.stock END
    FROM fold f JOIN cand c ON c.k = f.k + 1)
SELECT s.batch_key,
       coalesce(s.pre_reason, CASE WHEN NOT f.ok THEN 'overdrawn' END) IS NULL AS applied,
       coalesce(s.pre_reason, CASE WHEN NOT f.ok THEN 'overdrawn' END) AS reason,
       CAST(s.n_lines AS INTEGER) AS lines, CAST(s.units AS BIGINT) AS units
FROM summary s LEFT JOIN fold f ON f.bs = s.bs
"""
