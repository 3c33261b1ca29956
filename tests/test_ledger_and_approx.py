"""The merged ledger's level chain, and the approximate jobs within their
allowed error."""

import bisect
import datetime as dt
import math

import pytest

from partsflow.operators import ledger
from partsflow.plans import analytics
from tests.compare import duck_rows

T = dt.datetime(2025, 1, 1, 8, 0)


def test_chain_restarts_at_edits(spark):
    products = spark.createDataFrame([(1, 10), (2, 0)], "id BIGINT, quantity INT")
    edits = spark.createDataFrame([(5, 1, T + dt.timedelta(hours=2), 3)],
                                  "seq BIGINT, product_id BIGINT, posted_at TIMESTAMP_NTZ, new_quantity INT")
    issues = spark.createDataFrame([(100, 1, 4, T + dt.timedelta(hours=1), 2), (101, 2, 1, T, 1)],
                                   "id BIGINT, product_id BIGINT, quantity INT, posted_at TIMESTAMP_NTZ, seq BIGINT")
    returns = spark.createDataFrame([(100, 1, 2, "back", T + dt.timedelta(hours=3), 7)],
                                    "id BIGINT, product_id BIGINT, returned_qty INT, return_comment STRING, "
                                    "posted_at TIMESTAMP_NTZ, seq BIGINT")
    receipts = spark.createDataFrame([], "product_id BIGINT, purchase_id BIGINT, posted_at TIMESTAMP_NTZ, "
                                         "seq BIGINT, quantity INT, invoice_filename STRING")
    removals = spark.createDataFrame([(1, -1, T + dt.timedelta(hours=4), 9, "worn")],
                                     "product_id BIGINT, change_amount INT, posted_at TIMESTAMP_NTZ, seq BIGINT, "
                                     "remark STRING")
    moves = ledger.movement_rows(edits, issues, returns, receipts, removals)
    rows = ledger.chain_levels(moves, products).orderBy("product_id", "posted_at", "seq").collect()
    got = [(r.product_id, r.kind, r.old_quantity, r.new_quantity, r.change_amount) for r in rows]
    # Product 1: 10 -> issue 4 -> 6 -> edit to 3 -> return 2 -> 5 -> removal 1 -> 4.
    # Product 2 may go negative: 0 -> issue 1 -> -1.
    assert got == [(1, "issue", 10, 6, -4), (1, "edit", 6, 3, -3), (1, "return", 3, 5, 2),
                   (1, "removal", 5, 4, -1), (2, "issue", 0, -1, -1)]


def _rank_ok(sorted_values, value, q):
    """True when ``value`` is a delay whose rank is within 1% of the exact
    quantile's rank."""
    n = len(sorted_values)
    exact = max(0, math.ceil(q * n) - 1)
    lo = bisect.bisect_left(sorted_values, value - 1e-6)
    hi = bisect.bisect_right(sorted_values, value + 1e-6) - 1
    slack = max(1, math.floor(0.01 * n))
    return lo <= hi and not (hi < exact - slack or lo > exact + slack)


@pytest.mark.parametrize("which", ["root_small", "root_odd"])
def test_approval_delay_within_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    exact = {r[0]: (r[1], list(r[2])) for r in duck_rows(root, analytics.APPROVAL_DELAY_EXACT_SQL)}
    got = analytics.approx_approval_delay(spark, root).collect()
    assert {r.product_id for r in got} == set(exact)
    for r in got:
        lines, values = exact[r.product_id]
        assert r.lines == lines
        assert _rank_ok(values, r.p50_hours, 0.5) and _rank_ok(values, r.p90_hours, 0.9)


def test_built_ledger_chains_on_real_log(spark, root_small):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from partsflow.plans import commands
    from partsflow.sources import read_table
    led = commands.build_ledger(spark, root_small)
    opening = read_table(spark, root_small, "products").select(F.col("id").alias("product_id"), "quantity")
    w = Window.partitionBy("product_id").orderBy("posted_at", "seq", "kind", "ref")
    checked = led.join(opening, "product_id").select(
        "old_quantity", "new_quantity", "change_amount",
        F.coalesce(F.lag("new_quantity").over(w), F.col("quantity")).alias("expected_old"))
    bad = checked.filter((F.col("old_quantity") != F.col("expected_old"))
                         | (F.col("new_quantity") - F.col("old_quantity") != F.col("change_amount")))
    assert led.count() > 0 and bad.count() == 0


def test_zero_filled_daily_approvals(spark, root_small):
    from partsflow.operators.analytics import daily_approved as daily
    from partsflow.sources import read_table
    requests = read_table(spark, root_small, "request_history")
    as_of = dt.date(2024, 12, 31)
    filled = {r.day: r.approved_qty for r in daily(requests, as_of, fill=True).collect()}
    sparse = {r.day: r.approved_qty for r in daily(requests, as_of).collect()}
    assert len(filled) == 45 and min(filled) == dt.date(2024, 11, 17) and max(filled) == as_of
    assert all(filled[d] == sparse.get(d, 0) for d in filled)
