"""Small cases with results worked out by hand.  All rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from partsflow.operators import forms, jobs
from partsflow.sources.tables import FORM_FIELDS, TABLE_SCHEMAS


def _table(spark, name, *rows):
    """Rows given as dicts; columns that they lack are NULL."""
    names = spark.createDataFrame([], TABLE_SCHEMAS[name]).columns
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], TABLE_SCHEMAS[name])


def _posts(spark, *posts):
    """Forms in order, a minute apart: (actor, action, values[, files])."""
    return _table(spark, "form_posts", *[
        {"seq": n, "posted_at": dt.datetime(2025, 1, 1, 9, n), "actor": actor, "action": action,
         "form": tuple(values.get(f) for f in FORM_FIELDS), "files": files[0] if files else []}
        for n, (actor, action, values, *files) in enumerate(posts)])


@pytest.fixture()
def users(spark):
    return _table(spark, "users", {"id": 1, "username": "adam", "role": "admin", "is_active": True},
                  {"id": 2, "username": "vera", "role": "viewer", "is_active": True})


def _product(number, quantity, price=100.0):
    return {"id": number, "name": f"P{number}", "type": "Frame", "quantity": quantity, "price": price, "reorder_level": 5}


def _line(number, quantity, **values):
    return {"id": number, "username": "vera", "product_id": 1, "product_name": "P1", "quantity": quantity, "status": "pending",
            "used": 0, "remaining": 0, "gst_exclusive": 0.0, "total_inclusive": 0.0} | values


def test_cart_keeps_the_first_add_after_a_remove(spark, users):
    def add(product, quantity):
        return "vera", "cart_add", {"product_id": product, "quantity": quantity, "reason": "Accident", "drone_number": "D1"}
    posts = _posts(spark, add("1", "1"), add("1", "5"), ("vera", "cart_remove", {"product_id": "1"}), add("1", "2"), add("2", "1"),
                   ("vera", "cart_submit", {}, ["a.PDF", "b.png", "c.exe"]))
    lines = forms.cart_to_requests(posts, users, _table(spark, "products", _product(1, 9), _product(2, 9)), _table(spark, "request_history"))
    assert sorted((r.product_id, r.quantity) for r in lines.collect()) == [(1, 2), (2, 1)]
    assert forms.cart_attachments(lines, posts).count() == 4


def test_open_jobs_of_admins_and_viewers(spark, users):
    work = _table(spark, "job_assignment", *[
        {"id": n, "assigned_to": "vera", "status": s} for n, s in enumerate(["pending", "in-progress", "completed"])])
    assert {r.username: r.open_jobs for r in jobs.open_job_counts(users, work).collect()} == {"adam": 1, "vera": 2}
