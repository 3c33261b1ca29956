"""Refused and applied posts split each kind of command exactly."""

import pytest

from partsflow.operators import forms



def test_request_line_checks(spark):
    products = spark.createDataFrame([(1, 5)], "id BIGINT, quantity INT")
    # Made-up request lines covering each refusal.
    lines = spark.createDataFrame([
        (1, 1, 2, "Maintenance", "D-1"), (2, 1, 0, "Maintenance", "D-1"), (3, 9, 1, "Maintenance", "D-1"),
        (4, 1, 1, "", "D-1"), (5, 1, 1, "Accident", None), (6, 1, 6, "Accident", "D-2"), (7, None, 1, "x", "y"),
    ], "seq BIGINT, product_id BIGINT, quantity INT, reason STRING, drone_number STRING")
    plain = {r.seq: r.reject_reason for r in forms.validate_request_lines(lines, products).collect()}
    assert plain == {1: None, 2: "bad_quantity", 3: "unknown_product", 4: "no_reason", 5: "no_drone", 6: None,
                     7: "unknown_product"}
    stocked = {r.seq: r.reject_reason for r in forms.validate_request_lines(lines, products, True).collect()}
    assert stocked[6] == "above_stock" and stocked[1] is None
