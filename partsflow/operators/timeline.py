"""Commands of all kinds in the order in which they were posted.

An approval or removal takes effect only if the stock of that moment covers it,
and that stock comes from everything before: edits, receipts, returns and other
approvals and removals.  An edit sets a level whatever was there, so each stretch
between edits has a stock of its own.  Within it, movements without condition are
summed up, and the others are settled against what these leave.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsflow.operators import commands as c
from partsflow.operators import forms, movements
from partsflow.operators.ordered import with_latest, with_running_sum
from partsflow.operators.settlement import settle_batches
from partsflow.operators.writeback import in_layout_of, with_new_ids
from partsflow.session import stored


_THERE = "at is null or (at, made_by) < (posted_at, seq)"


def after_creation(posts: DataFrame, named: Column, created: DataFrame) -> DataFrame:
    """Posts without those that name something before it was there.  ``created``
    has the ``key`` of what the log made, with its time ``at`` and ``made_by`` seq."""
    marked = posts.withColumn("_named", named).join(created.withColumnRenamed("key", "_named"), "_named", "left")
    return marked.where(_THERE).select(posts.columns)


def by_known_actors(posts: DataFrame, created: DataFrame) -> DataFrame:
    """Posts without the name of an actor whose account was made later.  They
    stay, since a batch is judged by its first post."""
    marked = posts.join(created.withColumnRenamed("key", "actor"), "actor", "left")
    return marked.withColumn("actor", F.when(F.expr(_THERE), F.col("actor"))).select(posts.columns)


def value_then(rows: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``rows`` with the latest value of ``columns`` that ``changes`` gave their
    key before (posted_at, seq); NULL where there is none."""
    own = rows.select(key, "posted_at", "seq", F.lit(1).alias("_asks"), *[F.lit(None).cast(changes.schema[x].dataType).alias(x) for x in columns]).distinct()
    both = own.unionByName(changes.select(key, "posted_at", "seq", F.lit(0).alias("_asks"), *columns))
    then = with_latest(both, [key], ["posted_at", "seq", "_asks"], columns).where("_asks = 1").drop("_asks")
    return rows.drop(*columns).join(then, [key, "posted_at", "seq"])


def accepted_movements(posts: DataFrame, products: DataFrame, users: DataFrame, requests: DataFrame, ledger: DataFrame,
                       courses: DataFrame) -> DataFrame:
    """Every movement of stock that takes effect: product_id, ``kind``, ``ref``
    (request, purchase, or post), posted_at, seq, the change as ``amount`` or an
    edit's ``set_level``, the remark, the receipt's columns, and for what follows
    from an approval in the log that post's seq as ``batch``."""
    summary, removed = movements.removal_candidates(posts, products, users)
    removals = removed.join(summary.where("reason is null").select("_bs", "remark"), "_bs")
    line = requests.select(F.col("id").alias("request_id"), "product_id")
    steps = courses.where("step <> 'last'").join(line, "request_id")
    issued = F.col("step") == "approve"
    columns = {"kind": "string", "ref": "bigint", "amount": "bigint", "set_level": "bigint", "remark": "string", "batch": "bigint", "once": "bigint",
               "checked": "boolean", "invoice_filename": "string", "purchase_id": "bigint", "quality": "string"}

    def lines(df: DataFrame, **values: Column) -> DataFrame:
        return df.select("product_id", "posted_at", "seq", *[values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in columns.items()])

    rows = reduce(DataFrame.unionByName, [
        lines(movements.edit_products(posts, products, users), kind=F.lit("edit"), ref=F.col("seq"), set_level=F.col("new_quantity")),
        lines(movements.receive_stock(posts, products, users, ledger), kind=F.lit("receipt"), ref=F.col("purchase_id"), amount=F.col("quantity"),
              invoice_filename=F.col("invoice_filename"), purchase_id=F.col("purchase_id"), quality=F.col("quality")),
        lines(removals.withColumnsRenamed({"_bt": "posted_at", "_bs": "seq"}), kind=F.lit("removal"), ref=F.col("seq"), amount=-F.col("amount"),
              remark=F.col("remark"), batch=F.col("seq"), checked=F.lit(True)),
        lines(steps, kind=F.when(issued, "issue").otherwise("return"), ref=F.col("request_id"),
              amount=F.when(issued, -F.col("used")).otherwise(F.col("returned")),
              remark=F.when(issued, F.format_string("Issued for request #%d", "request_id")).otherwise(
                  F.format_string("Returned %d item(s) to stock for request id #%d", "returned", "request_id")),
              batch=F.col("approval"), once=F.when(issued | F.col("approval").isNotNull(), F.col("request_id")), checked=issued)])

    order = ["posted_at", "seq", "kind", "ref", "batch"]
    opening = products.select(F.col("id").alias("product_id"), F.col("quantity").cast("bigint").alias("_open"))
    rows = rows.join(opening, "product_id").withColumns({
        "_edit": F.col("set_level").isNotNull().cast("long"), "_sure": F.when(F.col("batch").isNull(), F.coalesce("amount", F.lit(0))).otherwise(0).cast("long")})
    rows = with_running_sum(rows, ["product_id"], order, "_edit", "_stretch")
    rows = with_running_sum(rows, ["product_id", "_stretch"], order, "_sure", "_moved")
    levels = rows.where("_edit = 1").select("product_id", "_stretch", F.col("set_level").alias("_set"))
    rows = stored(rows.join(levels, ["product_id", "_stretch"], "left"), "movements")
    verdicts = settle_batches(rows.where("batch is not null").select(
        F.col("posted_at").alias("at"), F.col("seq").alias("line"), "batch", F.struct("product_id", "_stretch").alias("product_id"),
        (-F.col("amount")).alias("amount"), (F.coalesce("_set", "_open") + F.col("_moved")).alias("stock"), "once", "checked"))
    accepted = rows.join(verdicts.where("applied").select("batch", "applied"), "batch", "left").where("batch is null or applied")
    return accepted.select("product_id", "posted_at", "seq", *[x for x in columns if x not in ("once", "checked")])


def active_logins(posts: DataFrame, users: DataFrame, created: DataFrame) -> DataFrame:
    """Login posts of accounts that are active at that time.  ``users`` are the
    stored accounts and ``created`` those that the log made, with their time."""
    switch = c.with_role(c.of_action(posts, "user_activate", "user_deactivate"), users.unionByName(created.select(users.columns))).where(c.is_admin())
    on = F.col("action") == "user_activate"
    name = F.trim(c.field("username"), F.lit(" \t\n\r\f\x0b"))
    switches = switch.where(on | (F.col("actor") != name)).select(name.alias("actor"), "posted_at", "seq", on.alias("active"))
    made = created.select(F.col("username").alias("actor"), F.col("at").alias("posted_at"), F.col("made_by").alias("seq"), F.lit(True).alias("active"))
    then = value_then(c.of_action(posts, "login"), switches.unionByName(made), "actor", ["active"])
    before = users.groupBy(F.col("username").alias("actor")).agg(F.min_by("is_active", "id").alias("_before"))
    return then.join(before, "actor", "left").where(F.coalesce("active", "_before")).select(posts.columns)


class Timeline:
    """The form log with all that it makes: ``posts`` without what comes too
    early for the accounts and requests that it names, and ``users`` and ``requests`` with the new ones.

    ``changes`` are the changed accounts, ``created`` the new ones and ``lines``
    the new request lines, each with the time ``at`` which it was ``made_by`` a post.
    """

    def __init__(self, posts: DataFrame, products: DataFrame, users: DataFrame, requests: DataFrame):
        actors, log, known = users, posts, 0
        while True:
            self.changes = stored(forms.account_changes(log, users, actors), "account-changes")
            self.created = with_new_ids(self.changes.where("created"), users, [F.asc("username")]).select(*users.columns, "at", "made_by")
            self.users = users.unionByName(self.created.select(users.columns))
            log = by_known_actors(posts, self.names_made())
            # New accounts may make further ones.
            makers = c.of_action(posts, "user_create").join(self.changes.where("created").select(F.col("username").alias("actor")), "actor", "left_semi")
            actors, before, known = self.users, known, makers.count() and self.changes.where("created").count()
            if known == before:
                break
        lines = forms.cart_to_requests(log, self.users, products, requests).join(
            log.select(F.col("seq").alias("submit_seq"), F.col("posted_at").alias("at")), "submit_seq")
        names = movements.edit_products(log, products, self.users).select("product_id", "posted_at", "seq", "name")
        named = value_then(lines.withColumns({"posted_at": F.col("at"), "seq": F.col("submit_seq")}), names, "product_id", ["name"])
        self.lines = stored(named.select(*[x for x in lines.columns if x != "product_name"], F.coalesce("name", "product_name").alias("product_name"),
                                         F.col("submit_seq").alias("made_by")), "submitted-lines")
        zeros = self.lines.withColumns({name: F.lit(0) for name in ("used", "remaining", "gst_exclusive", "total_inclusive")})
        self.requests = requests.unionByName(in_layout_of(requests, zeros))
        on_line = F.when(F.col("action").isin("approve", "reject", "usage", "return", "comment"), c.request_ref())
        self.posts = stored(after_creation(log, on_line, self.lines.select(F.col("id").alias("key"), "at", "made_by")), "posts-in-time")

    def names_made(self) -> DataFrame:
        return self.created.select(F.col("username").alias("key"), "at", "made_by")
