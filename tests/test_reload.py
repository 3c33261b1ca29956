"""Catalog reloads: refused while referenced, otherwise ids keep rising."""

from partsflow.operators.upkeep import reload_catalog

PRODUCTS = "id BIGINT, name STRING, type STRING, quantity INT, price FLOAT, reorder_level INT"


def test_reload_refused_while_referenced_and_applied_otherwise(spark):
    products = spark.createDataFrame([(3, "Bolt", "Fasteners", 4, 1.5, 7), (8, "Nut", "Fasteners", 9, 0.5, 5)],
                                     PRODUCTS)
    new = spark.createDataFrame([(1, "Prop", "Rotor", 12, 20.0), (2, "Arm", "Frame", 3, None)],
                                "seq BIGINT, name STRING, type STRING, quantity INT, price DOUBLE")
    referencing = spark.createDataFrame([(3,)], "product_id BIGINT")
    nothing = spark.createDataFrame([], "product_id BIGINT")

    kept, status = reload_catalog(products, referencing, nothing, new)
    assert status.first().refused and status.first().blocking_references == 1
    assert sorted(r.id for r in kept.collect()) == [3, 8]

    fresh, status = reload_catalog(products, nothing, nothing, new)
    assert not status.first().refused
    rows = sorted(fresh.collect(), key=lambda r: r.id)
    assert [(r.id, r.name, r.reorder_level) for r in rows] == [(9, "Prop", 5), (10, "Arm", 5)]
