"""Cart adds that changed nothing are all reported."""

import datetime as dt

from partsflow.operators import forms
from partsflow.sources.tables import FORM_FIELDS, TABLE_SCHEMAS


def _post(seq, actor, action, product="1", quantity="2", reason="Accident", drone="D1"):
    values = {"product_id": product, "quantity": quantity, "reason": reason, "drone_number": drone}
    return seq, dt.datetime(2025, 1, 1, 0, seq), actor, action, tuple(values.get(f) for f in FORM_FIELDS), []


def test_each_refused_add_has_its_reason(spark):
    # Made-up forms for the test.
    posts = spark.createDataFrame([
        _post(1, "vera", "cart_add"), _post(2, "vera", "cart_add", quantity="5"), _post(3, "vera", "cart_remove"),
        _post(4, "vera", "cart_add"), _post(5, "vera", "cart_submit"), _post(6, "vera", "cart_add"),
        _post(7, "adam", "cart_add"), _post(8, "nobody", "cart_add"), _post(9, "vera", "cart_add", quantity="x"),
        _post(10, "vera", "cart_add", product="9"), _post(11, "vera", "cart_add"),
    ], TABLE_SCHEMAS["form_posts"])
    users = spark.createDataFrame([(1, "adam", "admin", None, True), (2, "vera", "viewer", None, True)], TABLE_SCHEMAS["users"])
    products = spark.createDataFrame([(1, "Arm", "Frame", 3, 1.0, 5)], TABLE_SCHEMAS["products"])
    assert {r.seq: r.reason for r in forms.cart_refusals(posts, users, products).collect()} == {
        2: "already_in_cart", 7: "not_viewer", 8: "unknown_actor", 9: "bad_quantity", 10: "unknown_product", 11: "already_in_cart"}
