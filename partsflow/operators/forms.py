"""Form-log commands for jobs, accounts, carts, logins and comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partsflow.functions.text import decimal_number, file_extension, safe_filename, trim_ws
from partsflow.functions.times import epoch_seconds, seconds_text, wall_clock_instant
from partsflow.operators import commands as c
from partsflow.operators.accounts import roles_by_name
from partsflow.operators.ordered import with_running_sum
from partsflow.operators.ranking import with_position
from partsflow.operators.upkeep import ALLOWED_EXTENSIONS

# Job titles, priorities and roles the forms accept.
JOB_TITLES = ["Planned Maintenance", "Predective Maintenance", "Full Overhaul"]
JOB_PRIORITIES = ["Low", "Normal", "High"]
ROLES = ["admin", "viewer"]


def _allowed_files(kind: str) -> F.Column:
    """Number of entries of ``files`` with an extension allowed for ``kind``."""
    allowed = ALLOWED_EXTENSIONS[kind]
    return F.coalesce(F.size(F.filter(F.col("files"), lambda f: file_extension(f).isin(*allowed))),
                      F.lit(0)).cast("int")


def create_jobs(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Jobs created by admins with a known title, assignee and priority and
    an empty or valid due date."""
    names = roles_by_name(users).select(F.col("username").alias("_assignee"))
    due_text = c.field("due_date")
    due = F.when(due_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(due_text, "yyyy-MM-dd"))
    cmds = c.with_role(c.of_action(posts, "new_job"), users).select(
        "seq", "posted_at", "actor_role",
        c.field("title").alias("title"), c.trimmed_or_empty("description").alias("description"),
        c.field("assigned_to").alias("assigned_to"), c.field("priority").alias("priority"),
        due_text.alias("_due_text"), due.alias("due_date"),
        c.field("reason").alias("reason"), c.field("sub_reason").alias("sub_reason"),
        c.field("drone_number").alias("drone_number"))
    valid = cmds.filter(
        c.is_admin() & F.col("title").isin(*JOB_TITLES) & F.col("priority").isin(*JOB_PRIORITIES)
        & (F.col("_due_text").isNull() | (F.col("_due_text") == "") | F.col("due_date").isNotNull())
    ).join(names, F.col("assigned_to") == F.col("_assignee"), "left_semi")
    return valid.select(
        "seq", "title", "description", "assigned_to", F.lit("pending").alias("status"), "priority",
        "due_date", wall_clock_instant("posted_at").alias("created_at"), "reason", "sub_reason",
        "drone_number")


def complete_jobs(posts: DataFrame, jobs: DataFrame, users: DataFrame) -> DataFrame:
    """Jobs completed by their own (viewer) assignee; repeats are harmless."""
    cmds = c.with_role(c.of_action(posts, "complete_job"), users).filter(c.is_viewer()).select(
        "seq", "posted_at", "actor", c.request_ref("job_id").alias("id"))
    valid = cmds.join(jobs.select("id", "assigned_to", F.col("status").alias("previous_status")), "id") \
        .filter(F.col("actor") == F.col("assigned_to"))
    return valid.groupBy("id", "previous_status").agg(
        F.min_by("seq", c.order_key()).alias("first_seq")).select(
        "id", "previous_status", F.lit("completed").alias("status"), "first_seq")


def apply_user_changes(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Account creations, e-mail changes, activations and deactivations by
    admins, in order.  Per username, a change applies when the account
    exists then: stored, or created by an earlier applied creation."""
    return account_changes(posts, users, users).drop("at", "made_by")


def account_changes(posts: DataFrame, users: DataFrame, actors: DataFrame) -> DataFrame:
    """The changes of ``apply_user_changes`` to ``users``, posted by ``actors``,
    and when and by which post a new account was made."""
    cmds = c.with_role(c.of_action(posts, "user_create", "user_email", "user_activate",
                                   "user_deactivate"), actors).filter(c.is_admin()).select(
        "seq", "posted_at", "action", "actor",
        trim_ws(c.field("username")).alias("username"), c.field("role").alias("role"),
        trim_ws(c.field("email")).alias("email"))
    stored = roles_by_name(users).select("username", F.col("role").alias("_role0"),
                                         F.col("email").alias("_email0"),
                                         F.col("is_active").alias("_active0"), F.lit(True).alias("_stored"))
    j = cmds.join(stored, "username", "left").withColumn("_stored", F.coalesce("_stored", F.lit(False)))
    creates = j.filter(
        (F.col("action") == "user_create") & ~F.col("_stored")
        & (F.coalesce(F.col("username"), F.lit("")) != "") & F.col("role").isin(*ROLES)
        & (F.coalesce(F.col("email"), F.lit("")) != ""))
    first_create = creates.groupBy("username").agg(
        F.min_by(F.struct("posted_at", "seq", "role", "email"), c.order_key()).alias("_c"))
    changes = j.filter(F.col("action") != "user_create").join(first_create, "username", "left")
    exists = F.col("_stored") | (F.col("_c").isNotNull()
                                 & (F.struct("posted_at", "seq") > F.struct("_c.posted_at", "_c.seq")))
    applied = changes.filter(exists & (
        ((F.col("action") == "user_email") & (F.coalesce(F.col("email"), F.lit("")) != ""))
        | (F.col("action") == "user_activate")
        | ((F.col("action") == "user_deactivate") & (F.col("actor") != F.col("username")))))
    last = applied.groupBy("username").agg(
        F.max_by(F.col("email"), F.when(F.col("action") == "user_email", c.order_key())).alias("_email"),
        F.max_by(F.col("action") == "user_activate",
                 F.when(F.col("action") != "user_email", c.order_key())).alias("_active"),
        F.count(F.lit(1)).alias("_n"))
    touched = first_create.select("username").unionByName(last.select("username")).distinct()
    out = touched.join(first_create, "username", "left").join(last, "username", "left") \
        .join(stored, "username", "left")
    created = F.col("_c").isNotNull()
    return out.select(
        "username",
        F.when(created, F.col("_c.role")).otherwise(F.col("_role0")).alias("role"),
        F.coalesce(F.col("_email"), F.when(created, F.col("_c.email")).otherwise(F.col("_email0")))
        .alias("email"),
        F.coalesce(F.col("_active"), F.when(created, F.lit(True)).otherwise(F.col("_active0")))
        .alias("is_active"),
        created.alias("created"), F.col("_c.posted_at").alias("at"), F.col("_c.seq").alias("made_by"))


def _cart_events(posts: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Cart events of viewers with the epoch each belongs to: an epoch ends
    with a submit or a logout."""
    ev = c.with_role(c.of_action(posts, "cart_add", "cart_remove", "cart_submit", "logout"),
                     users).filter(c.is_viewer())
    ev = ev.select("seq", "posted_at", "actor", "action", "files",
                   c.long_number("product_id").alias("product_id"),
                   c.number("quantity").alias("quantity"),
                   c.field("reason").alias("reason"), c.field("sub_reason").alias("sub_reason"),
                   c.field("drone_number").alias("drone_number"))
    resets = F.col("action").isin("cart_submit", "logout").cast("long")
    ev = with_running_sum(ev.withColumn("_reset", resets), ["actor"], ["posted_at", "seq"], "_reset", "_resets")
    ev = ev.withColumn("epoch", F.col("_resets") - F.col("_reset")).drop("_reset", "_resets")
    known = products.select(F.col("id").alias("_pid"), F.col("name").alias("product_name"))
    return ev.join(known, F.col("product_id") == F.col("_pid"), "left").drop("_pid")


def _valid_adds(events: DataFrame) -> DataFrame:
    """Adds that break no rule, with the number of removes of the product
    before them (``_seg``) and in the whole epoch (``_removes``)."""
    adds_removes = events.filter(F.col("action").isin("cart_add", "cart_remove")
                                 & F.col("product_id").isNotNull())
    is_remove = (F.col("action") == "cart_remove").cast("long")
    keys = ["actor", "epoch", "product_id"]
    seg = with_running_sum(adds_removes.withColumn("_is_remove", is_remove), keys, ["posted_at", "seq"],
                           "_is_remove", "_removes_upto")
    totals = seg.groupBy(*keys).agg(F.sum("_is_remove").alias("_removes"))
    seg = seg.withColumn("_seg", F.col("_removes_upto") - F.col("_is_remove")).join(totals, keys)
    return seg.filter(
        (F.col("action") == "cart_add") & (F.col("quantity") >= 1) & F.col("product_name").isNotNull()
        & (F.coalesce(F.col("reason"), F.lit("")) != "")
        & (F.coalesce(F.col("drone_number"), F.lit("")) != ""))


def _first_adds(valid: DataFrame) -> DataFrame:
    """The add that put each line in the cart; later ones find it there."""
    return valid.groupBy("actor", "epoch", "product_id", "_seg", "_removes").agg(
        F.min_by(F.struct("posted_at", "seq", "quantity", "reason", "sub_reason", "drone_number",
                          "product_name"), c.order_key()).alias("_a"))


def _cart_lines(events: DataFrame) -> DataFrame:
    """Lines in the cart at the end of their epoch: the first valid add of a
    product after its latest remove within the epoch."""
    kept = _first_adds(_valid_adds(events)).filter(F.col("_seg") == F.col("_removes"))
    return kept.select("actor", "epoch", "product_id", "_a.*")


def validate_request_lines(lines: DataFrame, products: DataFrame, check_stock: bool = False) -> DataFrame:
    """Adds ``reject_reason`` to request lines (``product_id`` and
    ``quantity`` as parsed numbers, ``reason``, ``drone_number``): a
    quantity that is missing or below 1, an unknown product, an empty
    reason or drone number, and with ``check_stock`` a quantity above the
    product's stock.  NULL means the line is acceptable."""
    stock = products.select(F.col("id").alias("_pid"), F.col("quantity").alias("_stock"))
    j = lines.join(stock, F.col("product_id") == F.col("_pid"), "left")
    reason = (F.when(F.col("quantity").isNull() | (F.col("quantity") < 1), F.lit("bad_quantity"))
              .when(F.col("_pid").isNull(), F.lit("unknown_product"))
              .when(F.coalesce(F.col("reason"), F.lit("")) == "", F.lit("no_reason"))
              .when(F.coalesce(F.col("drone_number"), F.lit("")) == "", F.lit("no_drone")))
    if check_stock:
        reason = reason.when(F.col("quantity") > F.col("_stock"), F.lit("above_stock"))
    return j.withColumn("reject_reason", reason).drop("_pid", "_stock")


def cart_refusals(posts: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Cart adds that changed nothing, with the reason: only viewers have a
    cart, the line must be valid, and a product is in the cart once."""
    others = c.with_role(c.of_action(posts, "cart_add"), users).filter(~c.is_viewer()).select(
        "seq", "actor", F.when(F.col("actor_role").isNull(), "unknown_actor").otherwise("not_viewer").alias("reason"))
    events = _cart_events(posts, users, products)
    invalid = validate_request_lines(events.filter(F.col("action") == "cart_add"), products).select(
        "seq", "actor", F.col("reject_reason").alias("reason")).filter(F.col("reason").isNotNull())
    valid = _valid_adds(events)
    repeated = valid.join(_first_adds(valid).select("_a.seq"), "seq", "left_anti").select(
        "seq", "actor", F.lit("already_in_cart").alias("reason"))
    return others.unionByName(invalid).unionByName(repeated)


def resolve_carts(posts: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Open cart lines of every user after the whole log."""
    events = _cart_events(posts, users, products)
    last_epoch = events.groupBy("actor").agg(F.max("epoch").alias("_last"),
                                             F.max_by("action", c.order_key()).alias("_last_action"))
    lines = _cart_lines(events).join(last_epoch, "actor").filter(
        (F.col("epoch") == F.col("_last")) & ~F.col("_last_action").isin("cart_submit", "logout"))
    order = Window.partitionBy("actor").orderBy("posted_at", "seq")
    return lines.select("actor", "product_id", F.row_number().over(order).cast("int").alias("line_no"),
                        F.col("quantity").cast("int").alias("quantity"), "reason", "sub_reason",
                        "drone_number")


def cart_to_requests(posts: DataFrame, users: DataFrame, products: DataFrame,
                     requests: DataFrame) -> DataFrame:
    """Pending request lines made by cart submissions, with new ids."""
    events = _cart_events(posts, users, products)
    submits = events.filter(F.col("action") == "cart_submit").select(
        "actor", "epoch", F.col("seq").alias("submit_seq"), F.col("posted_at").alias("_sat"),
        _allowed_files("request").alias("file_count"))
    lines = _cart_lines(events).join(submits, ["actor", "epoch"])
    order = Window.partitionBy("submit_seq").orderBy("posted_at", "seq")
    numbered = lines.withColumn("line_no", F.row_number().over(order).cast("int"))
    ranked = with_position(numbered, [F.asc("_sat"), F.asc("submit_seq"), F.asc("line_no")], name="_pos")
    top = requests.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    return ranked.crossJoin(top).select(
        (F.col("_top") + F.col("_pos")).cast("bigint").alias("id"), "submit_seq", "line_no",
        F.col("actor").alias("username"), "product_id", "product_name",
        F.col("quantity").cast("int").alias("quantity"), "reason", "sub_reason", "drone_number",
        F.lit("pending").alias("status"), seconds_text("_sat").alias("requested_at"), "file_count")


def record_logins(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted logins: attendance day, position and photo key."""
    cmds = c.with_role(c.of_action(posts, "login"), users).filter(
        (c.field("authenticated") == "true") & F.coalesce(F.col("actor_active"), F.lit(False)))
    photo = F.try_element_at(F.col("files"), F.lit(1))
    ext = file_extension(photo)
    rows = cmds.select(
        "seq", F.col("actor_id").alias("user_id"), F.col("actor").alias("username"),
        F.to_date("posted_at").alias("att_date"),
        decimal_number(c.field("latitude")).alias("latitude"),
        decimal_number(c.field("longitude")).alias("longitude"),
        ext.alias("_ext"), "posted_at")
    ok = rows.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                     & F.col("_ext").isin(*ALLOWED_EXTENSIONS["photo"]))
    return ok.select(
        "seq", "user_id", "username", "att_date", "latitude", "longitude",
        F.format_string("login_snapshots/%d_%d.%s", F.col("user_id"), epoch_seconds("posted_at"),
                        F.col("_ext")).alias("snapshot_key"))


def daily_attendance(attendance: DataFrame, logins: DataFrame) -> DataFrame:
    """Attendance rows plus accepted login days, once per (user, day)."""
    return attendance.select("user_id", "att_date").unionByName(
        logins.select("user_id", "att_date")).distinct()


def append_comments(posts: DataFrame, users: DataFrame, requests: DataFrame) -> DataFrame:
    """Comments posted by known users on existing requests, trimmed, with
    their count of allowed files."""
    names = roles_by_name(users).select(F.col("username").alias("actor"))
    ids = requests.select(F.col("id").alias("request_id"))
    cmds = c.of_action(posts, "comment").join(names, "actor", "left_semi").select(
        "seq", c.request_ref().alias("request_id"), F.col("actor").alias("commenter"),
        c.trimmed_or_empty("text").alias("comment_text"), F.col("posted_at").alias("commented_at"),
        _allowed_files("comment").alias("file_count"))
    return cmds.join(ids, "request_id", "left_semi").select(
        "seq", "request_id", "commenter", "comment_text", "commented_at", "file_count")


def cart_attachments(lines: DataFrame, posts: DataFrame) -> DataFrame:
    """Attachment rows of submitted carts: every accepted file of a
    submission on every line it created, under ``<request id>/<safe name>``.

    ``lines`` are cart_to_requests rows; the join brings each submission's
    file list, which is bounded by what one form can upload.
    """
    files = posts.select(F.col("seq").alias("submit_seq"), F.col("actor").alias("uploaded_by"),
                         F.col("posted_at").alias("uploaded_at"), F.posexplode("files").alias("_pos", "_raw"))
    accepted = files.filter(file_extension("_raw").isin(*ALLOWED_EXTENSIONS["request"])) \
        .withColumn("filename", safe_filename("_raw")).filter(F.col("filename") != "")
    return lines.select(F.col("id").alias("request_id"), "submit_seq").join(accepted, "submit_seq").select(
        "request_id", "filename", F.concat_ws("/", F.col("request_id").cast("string"), "filename")
        .alias("stored_path"), "uploaded_by", "uploaded_at", "_pos")


def comment_attachments(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """File rows of appended comments: each accepted file under
    ``comments/<comment id>/<safe name>``.  ``comments`` carry the new
    comment ``id`` and the post's ``seq``."""
    files = posts.select("seq", F.posexplode("files").alias("_pos", "_raw"))
    accepted = files.filter(file_extension("_raw").isin(*ALLOWED_EXTENSIONS["comment"])) \
        .withColumn("filename", safe_filename("_raw")).filter(F.col("filename") != "")
    return comments.select(F.col("id").alias("comment_id"), "seq", F.col("commenter").alias("uploaded_by"),
                           F.col("commented_at").alias("uploaded_at")).join(accepted, "seq").select(
        "comment_id", "filename",
        F.concat_ws("/", F.lit("comments"), F.col("comment_id").cast("string"), "filename").alias("stored_path"),
        "uploaded_by", "uploaded_at")
