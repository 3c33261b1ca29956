"""Table upkeep: declared-rule checks, cascading deletes, photo retention,
upload checks, idempotent account loads and catalog reloads."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.functions.text import file_extension
from partsflow.functions.times import text_before, wall_clock
from partsflow.operators.conform import typed_requests
from partsflow.operators.ranking import with_position

# Allowed upload extensions per kind of file.
ALLOWED_EXTENSIONS = {
    "request": ["png", "jpg", "jpeg", "pdf", "docx"],
    "comment": ["png", "jpg", "jpeg", "pdf", "docx"],
    "invoice": ["pdf"],
    "photo": ["png", "jpg", "jpeg"],
}

# Form actions that carry uploads, and the kind of their files.
UPLOAD_ACTIONS = {"cart_submit": "request", "comment": "comment", "receive": "invoice",
                  "login": "photo"}

# Declared rules of the store: required columns and allowed values.
NOT_NULL = {
    "products": ["id", "name", "type", "quantity", "price", "reorder_level"],
    "users": ["username", "role", "email"],
    "request_history": ["username", "product_id", "product_name", "quantity", "reason",
                        "drone_number", "status", "requested_at"],
    "job_assignment": ["title", "assigned_to", "status", "priority", "created_at"],
}
DOMAINS = {
    ("users", "role"): ["admin", "viewer"],
    ("request_history", "status"): ["pending", "approved", "rejected"],
    ("job_assignment", "status"): ["pending", "in-progress", "completed"],
    ("job_assignment", "priority"): ["Low", "Normal", "High"],
}


def _rules_per_row(df: DataFrame, table: str, rules: list[tuple[str, F.Column]]) -> DataFrame:
    """One pass over a table: each row's broken rules, one output row each."""
    broken = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]), lambda r: r.isNotNull())
    return df.select(F.lit(table).alias("table_name"), F.explode(broken).alias("rule"),
                     F.col("id").cast("string").alias("row_key"))


def _missing(df: DataFrame, col: str, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Adds ``flag``: the row's non-NULL ``col`` has no match in ``keys``."""
    present = keys.select(F.col(key).alias(f"_k_{flag}")).filter(F.col(f"_k_{flag}").isNotNull()).distinct() \
        .withColumn(flag, F.lit(False))
    out = df.join(present, df[col] == present[f"_k_{flag}"], "left").drop(f"_k_{flag}")
    return out.withColumn(flag, F.col(col).isNotNull() & F.col(flag).isNull())


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule, row id) breaking a declared rule: required
    values, allowed values, unique usernames and references.

    Each table is read once: its row-level rules become an array of broken
    rule names per row, and each reference check is one left join against
    the distinct keys it points at.
    """
    def base_rules(table):
        rules = [(f"not_null:{c}", F.col(c).isNull()) for c in NOT_NULL.get(table, [])]
        rules += [(f"domain:{c}", F.col(c).isNotNull() & ~F.col(c).isin(*allowed))
                  for (t, c), allowed in DOMAINS.items() if t == table]
        return rules

    products, users = tables["products"], tables["users"]
    requests = tables["request_history"]
    parts = [_rules_per_row(products, "products", base_rules("products"))]

    repeated = users.groupBy("username").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1") \
        .select(F.col("username").alias("_dup"), F.lit(True).alias("_is_dup"))
    u = users.join(repeated, users["username"] == repeated["_dup"], "left")
    parts.append(_rules_per_row(u, "users", base_rules("users")
                                + [("unique:username", F.coalesce(F.col("_is_dup"), F.lit(False)))]))

    r = _missing(requests, "product_id", products, "id", "_no_product")
    r = _missing(r, "username", users, "username", "_no_user")
    r = r.withColumn("_no_user", F.col("_no_user") | F.col("username").isNull())
    parts.append(_rules_per_row(r, "request_history", base_rules("request_history")
                                + [("fk:product_id", F.col("_no_product")), ("fk:username", F.col("_no_user"))]))

    ledger = _missing(tables["stock_history"], "product_id", products, "id", "_no_product")
    parts.append(_rules_per_row(ledger, "stock_history", [("fk:product_id", F.col("_no_product"))]))

    for table in ("request_comments", "attachments"):
        t = _missing(tables[table], "request_id", requests, "id", "_no_request")
        t = t.withColumn("_no_request", F.col("_no_request") | F.col("request_id").isNull())
        parts.append(_rules_per_row(t, table, [("fk:request_id", F.col("_no_request"))]))

    parts.append(_rules_per_row(tables["job_assignment"], "job_assignment", base_rules("job_assignment")))
    return reduce(DataFrame.unionByName, parts).distinct()


def old_rejections(requests: DataFrame, before: dt.datetime) -> DataFrame:
    """Ids of rejected requests decided before ``before``."""
    lines = requests.filter(text_before("decision_at", before.date() + dt.timedelta(days=1)))
    return typed_requests(lines).filter(
        (F.col("status") == "rejected")
        & (F.col("decision_ts") < wall_clock(before))).select("id")


# Rows that go with a row of another table: the table, its column, and the
# table whose id the column holds.  Parents come before their children.
DEPENDENTS = [
    ("request_comments", "request_id", "request_history"),
    ("attachments", "request_id", "request_history"),
    ("discussion_read", "request_id", "request_history"),
    ("comment_attachments", "comment_id", "request_comments"),
]
# What names a removed row where it has no id of its own.
ROW_KEYS = {
    "discussion_read": "concat_ws('|', request_id, username)",
    "comment_attachments": "stored_path",
}


def cascade_delete(tables: dict[str, DataFrame], ids: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove requests ``ids`` with all rows that depend on them, level by level:
    comments, attachments and read markers, then the comments' files.

    Returns the removed rows as (table_name, row_key) and the given tables
    without them; those not given are passed over.  Each level is a semi and
    an anti join on the parent's id, so nothing is collected.  Ids that are
    not in the table remove nothing, not even rows that refer to them.  A
    child stays where another row with its parent's id does."""
    requests = tables["request_history"]
    removed = {"request_history": requests.join(ids.select("id").distinct(), "id", "left_semi")}
    kept = {"request_history": requests.join(ids.select("id").distinct(), "id", "left_anti").select(*requests.columns)}
    for name, column, parent in DEPENDENTS:
        if name not in tables:
            continue
        gone = removed[parent].select("id").distinct()
        if parent != "request_history":
            gone = gone.join(kept[parent].select("id"), "id", "left_anti")
        gone = gone.withColumnRenamed("id", column)
        removed[name] = tables[name].join(gone, column, "left_semi")
        kept[name] = tables[name].join(gone, column, "left_anti").select(*tables[name].columns)
    rows = [df.select(F.lit(name).alias("table_name"), F.expr(ROW_KEYS.get(name, "cast(id as string)")).alias("row_key")) for name, df in removed.items()]
    return reduce(DataFrame.unionByName, rows).distinct(), kept


def expire_snapshots(snapshots: DataFrame, as_of: dt.datetime, days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Split login photos into expired rows (strictly older than ``days``,
    repeats once) and kept rows."""
    cutoff = wall_clock(as_of - dt.timedelta(days=days))
    expired = snapshots.filter(F.col("captured_at") < cutoff).distinct()
    kept = snapshots.filter(~(F.col("captured_at") < cutoff) | F.col("captured_at").isNull())
    return expired, kept


def file_manifest(posts: DataFrame) -> DataFrame:
    """Every uploaded file name of the form log, with its kind, extension and
    whether that extension is allowed for the kind."""
    kind = F.coalesce(*[F.when(F.col("action") == a, F.lit(k)) for a, k in UPLOAD_ACTIONS.items()])
    files = posts.filter(F.col("action").isin(*UPLOAD_ACTIONS)).select(
        "seq", kind.alias("kind"), F.posexplode("files").alias("position", "filename"))
    ext = file_extension("filename")
    allowed = F.coalesce(*[F.when(F.col("kind") == k, ext.isin(*v)) for k, v in ALLOWED_EXTENSIONS.items()])
    return files.select(
        "seq", F.col("position").cast("int").alias("position"), "kind", "filename",
        ext.alias("extension"),
        (F.coalesce(allowed, F.lit(False)) & (F.coalesce(F.col("filename"), F.lit("")) != ""))
        .alias("accepted"))


def insert_missing(target: DataFrame, candidates: DataFrame, key: str, order: str,
                   id_col: str = "id", defaults: dict | None = None) -> DataFrame:
    """Idempotent load: existing rows win; otherwise the first candidate
    (by ``order``) per key is added with ids above the largest existing id,
    increasing with ``order``."""
    first = candidates.groupBy(key).agg(F.min_by(F.struct(*candidates.columns), order).alias("_c")) \
        .select("_c.*")
    new = first.join(target.select(key), key, "left_anti")
    top = target.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_top"))
    numbered = with_position(new, [F.asc(order), F.asc(key)], name="_pos")
    added = numbered.crossJoin(top).withColumn(id_col, (F.col("_top") + F.col("_pos")).cast("bigint"))
    for c, v in (defaults or {}).items():
        added = added.withColumn(c, v)
    return target.unionByName(added.select(*target.columns))


def account_candidates(posts: DataFrame) -> DataFrame:
    """Account creations of the form log: non-empty username, as typed."""
    return posts.filter((F.col("action") == "user_create") & (F.col("form.username") != "")).select(
        "seq", F.col("form.username").alias("username"), F.col("form.role").alias("role"),
        F.col("form.email").alias("email"))


def insert_missing_accounts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Users plus each new username's first creation, active, with new ids."""
    return insert_missing(users, account_candidates(posts), key="username", order="seq",
                          defaults={"is_active": F.lit(True)})


def reload_catalog(products: DataFrame, requests: DataFrame, ledger: DataFrame,
                   new_products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace the catalog with ``new_products`` (name, type, quantity,
    optional price).

    The store's references forbid dropping a product that a request line or
    ledger row still points at, so the reload is refused (the old catalog
    stays) while any such reference exists.  Otherwise the new products get
    ids above the largest id ever used, in list order, reorder level 5 and
    price 0 when not given.  Returns the resulting catalog and a one-row
    status (refused, blocking_references).
    """
    referenced = requests.select("product_id").unionByName(ledger.select("product_id")) \
        .filter(F.col("product_id").isNotNull()) \
        .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    blocking = referenced.agg(F.count(F.lit(1)).alias("blocking_references"))
    top = products.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    incoming = new_products if "price" in new_products.columns else new_products.withColumn("price", F.lit(0.0))
    if "seq" not in incoming.columns:
        incoming = incoming.withColumn("seq", F.monotonically_increasing_id())
    numbered = with_position(incoming, [F.asc("seq")], name="_pos")
    fresh = numbered.crossJoin(top).select(
        (F.col("_top") + F.col("_pos")).cast("bigint").alias("id"), "name", "type",
        F.col("quantity").cast("int").alias("quantity"), F.coalesce(F.col("price").cast("float"), F.lit(0.0).cast("float")).alias("price"),
        F.lit(5).alias("reorder_level"))
    status = blocking.select((F.col("blocking_references") > 0).alias("refused"), "blocking_references")
    refused = status.select("refused")
    catalog = (products.crossJoin(refused).filter(F.col("refused")).drop("refused")
               .unionByName(fresh.crossJoin(refused).filter(~F.col("refused")).drop("refused")))
    return catalog, status
