"""What happens to a request line after each approval that it may get.

A line's use and returns depend on when it was approved, and whether an approval
takes effect depends on the stock, which returns raise.  So the course of a line
is worked out for each approval that could be the one, before stock decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.operators import commands as c

COURSE = ("request_id BIGINT, approval BIGINT, step STRING, posted_at TIMESTAMP_NTZ, seq BIGINT, returned BIGINT, used BIGINT, "
          "remaining BIGINT, usage_remark STRING, usage_location STRING, last_returned BIGINT, billed BIGINT")


def _line_posts(posts: DataFrame, products: DataFrame, users: DataFrame, requests: DataFrame) -> DataFrame:
    """Posts on request lines that break no rule but those of time and stock."""
    cmds = c.with_role(c.of_action(posts, "approve", "reject", "usage", "return"), users).select(
        c.request_ref().alias("request_id"), "posted_at", "seq", "action", "actor", c.is_admin().alias("admin"),
        F.coalesce(c.number("used"), F.lit(-1)).cast("bigint").alias("new_used"),
        F.coalesce(c.number("remaining"), F.lit(-1)).cast("bigint").alias("new_remaining"),
        c.trimmed_or_empty("remark").alias("remark"), c.trimmed_or_empty("location").alias("location"))
    lines = requests.where(F.col("status").isin("pending", "approved")).select(
        F.col("id").alias("request_id"), "username", "product_id", "status", *[F.col(x).cast("bigint").alias(x) for x in ("quantity", "used", "remaining")])
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("known"))
    by_admin = F.col("admin") & (F.col("known") | (F.col("action") == "reject"))
    by_owner = (F.col("actor") == F.col("username")) & (F.col("new_used") >= 0) & (F.col("new_remaining") >= 0)
    return cmds.join(lines, "request_id").join(known, "product_id", "left").where(
        F.when(F.col("action") == "usage", by_owner).otherwise(F.coalesce(by_admin, F.lit(False))))


def request_courses(posts: DataFrame, products: DataFrame, users: DataFrame, requests: DataFrame) -> DataFrame:
    """Steps of request lines: an ``approve`` for each admin's approval before
    the first rejection, a ``return`` for each that would find parts left, and
    ``last`` with the line's state after the log.

    ``approval`` is the approval post from which the step follows, NULL where
    the line was approved before.  Posts of a line are read in order and only
    its present states are held, so a busy line needs no more memory.
    """
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        line, pending, states = None, False, {}

        def ended() -> list[tuple]:
            return [(line, approval, "last", None, None, None, *state) for state, approvals in states.items() for approval in approvals]

        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if row.request_id != line:
                    out += ended()
                    line, pending = row.request_id, row.status == "pending"
                    # A state is used, remaining, remark, location, last returned, billed; with the approvals that lead to it.
                    states = {} if pending else {(row.used, row.remaining, None, None, None, None): [None]}
                if row.action == "reject":
                    pending = False
                elif row.action == "approve":
                    if pending:
                        states.setdefault((row.quantity, 0, None, None, None, None), []).append(row.seq)
                        out.append((line, row.seq, "approve", row.posted_at, row.seq, None, row.quantity, 0, None, None, None, None))
                else:
                    after: dict[tuple, list] = {}
                    for state, approvals in states.items():
                        used, remaining = state[:2]
                        if row.action == "usage" and 0 < used + remaining == row.new_used + row.new_remaining:
                            state = (row.new_used, row.new_remaining, row.remark, row.location, *state[4:])
                        elif row.action == "return" and remaining > 0:
                            out += [(line, a, "return", row.posted_at, row.seq, remaining, used, 0, None, None, None, None) for a in approvals]
                            state = (used, 0, *state[2:4], remaining, used)
                        after.setdefault(state, []).extend(approvals)
                    states = after
            yield frame(out)
        yield frame(ended())

    names = [field.split()[0] for field in COURSE.split(", ")]
    frame = lambda rows: pd.DataFrame(rows, columns=names).astype(object)
    rows = _line_posts(posts, products, users, requests).select(
        "request_id", "posted_at", "seq", "action", "status", "quantity", "used", "remaining", "new_used", "new_remaining", "remark", "location")
    return rows.repartition("request_id").sortWithinPartitions("request_id", "posted_at", "seq").mapInPandas(walk, COURSE)
