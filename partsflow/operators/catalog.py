"""New products from submitted forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.functions.money import zero_money
from partsflow.functions.text import INTEGER_TEXT, trim_ws
from partsflow.operators import commands as c
from partsflow.operators.ranking import with_position

# Reorder level of a product that was added without one.
REORDER_LEVEL = 5


def product_forms(posts: DataFrame, users: DataFrame) -> DataFrame:
    """The ``add_product`` forms with their values and, when one is refused,
    the ``reason``."""
    text = trim_ws(c.field("quantity"))
    forms = c.with_role(c.of_action(posts, "add_product"), users).select(
        "seq", "posted_at", "actor", "actor_role", c.field("name").alias("name"), c.field("type").alias("type"),
        F.when(text.rlike(INTEGER_TEXT), text.try_cast("int")).alias("quantity"))
    reason = (F.when(F.col("actor_role").isNull(), "unknown_actor")
              .when(F.col("actor_role") != "admin", "not_admin")
              .when(F.col("name").isNull(), "no_name")
              .when(F.col("type").isNull(), "no_type")
              .when(F.col("quantity").isNull(), "bad_quantity"))
    return forms.withColumn("reason", reason)


def add_products(posts: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """One new product per accepted form.  Ids go on from the largest in the
    catalog, in the order of the forms."""
    accepted = with_position(product_forms(posts, users).where("reason is null"), [F.asc("posted_at"), F.asc("seq")], name="_n")
    top = products.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    return accepted.crossJoin(top).select(
        "seq", (F.col("_top") + F.col("_n")).alias("id"), "name", "type", "quantity",
        zero_money().alias("price"), F.lit(REORDER_LEVEL).alias("reorder_level"))


def refused_products(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Forms that added no product, with the reason."""
    return product_forms(posts, users).where("reason is not null").select("seq", "actor", "name", "type", "reason")


def catalog_with(products: DataFrame, added: DataFrame) -> DataFrame:
    """The catalog with the new products, in the catalog's own types."""
    return products.unionByName(added.select([F.col(f.name).cast(f.dataType) for f in products.schema]))
