"""Stateful command jobs against sequential replays of the same log."""

import pytest

from partsflow.plans import commands
from tests import models


@pytest.mark.parametrize("which", ["root_small", "root_odd"])
def test_remove_stock_matches_sequential_replay(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.batch_key: (r.applied, r.reason, r.lines, r.units)
           for r in commands.remove_stock(spark, root).collect()}
    assert got == models.removals(root)


@pytest.mark.parametrize("which", ["root_small", "root_odd"])
def test_user_changes_match_sequential_replay(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.username: (r.role, r.email, r.is_active, r.created)
           for r in commands.apply_user_changes(spark, root).collect()}
    assert got == models.user_changes(root)


@pytest.mark.parametrize("which", ["root_small", "root_odd"])
def test_carts_match_sequential_replay(spark, request, which):
    root = request.getfixturevalue(which)
    submitted, remaining, max_req = models.carts(root)
    rows = commands.cart_to_requests(spark, root).collect()
    got = sorted(tuple(r)[1:] for r in rows)
    assert got == sorted(submitted)
    ids = [r.id for r in rows]
    assert len(set(ids)) == len(ids) and all(i > max_req for i in ids)
    open_lines = {(r.actor, r.product_id): (r.line_no, r.quantity, r.reason, r.sub_reason, r.drone_number)
                  for r in commands.resolve_carts(spark, root).collect()}
    assert open_lines == remaining
