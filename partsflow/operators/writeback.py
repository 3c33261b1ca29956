"""Tables as they are after a command: rows updated, rows appended under new
ids, and stock moved together with its ledger rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsflow.functions.times import seconds_text
from partsflow.operators.ordered import with_running_sum
from partsflow.operators.ranking import with_position


def with_new_ids(rows: DataFrame, table: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with an ``id`` that goes on from the table's largest in ``order``."""
    top = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    return with_position(rows, order, name="_pos").crossJoin(top).withColumn(
        "id", (F.col("_top") + F.col("_pos")).cast("bigint")).drop("_top", "_pos")


def in_layout_of(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the table's columns and types, NULL where they lack one."""
    return rows.select([
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in table.schema])


def appended(table: DataFrame, rows: DataFrame, order: list[Column]) -> DataFrame:
    """The table with ``rows`` added under new ids."""
    return table.unionByName(in_layout_of(table, with_new_ids(rows, table, order)))


def updated(table: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """The table with the columns of ``changes`` put in place for its keys;
    a NULL there is a new value too."""
    columns = [name for name in changes.columns if name in table.columns and name != key]
    new = changes.select(key, F.struct(*columns).alias("_new"))
    return table.join(new, key, "left").select([
        F.when(F.col("_new").isNotNull(), F.col("_new")[f.name].cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
        if f.name in columns else F.col(f.name) for f in table.schema])


def moved_stock(products: DataFrame, moves: DataFrame) -> DataFrame:
    """Products with the ``change_amount`` of all movements added."""
    change = moves.groupBy(F.col("product_id").alias("id")).agg(F.sum("change_amount").alias("_change"))
    return products.join(change, "id", "left").withColumn(
        "quantity", F.col("quantity") + F.coalesce("_change", F.lit(0))).transform(lambda df: in_layout_of(products, df))


def ledger_rows(moves: DataFrame, products: DataFrame) -> DataFrame:
    """Ledger rows of movements (product_id, change_amount, posted_at, seq and
    any ledger columns) with their levels before and after, chained from the
    product's stock in (posted_at, seq) order.  A change beyond an INT is
    written as NULL beside its levels."""
    stock = products.select(F.col("id").alias("product_id"), F.col("name").alias("_name"), F.col("quantity").alias("_stock"))
    named = F.col("product_name") if "product_name" in moves.columns else F.col("_name")
    return with_running_sum(moves, ["product_id"], ["posted_at", "seq"], "change_amount", "_moved") \
        .join(stock, "product_id").withColumns({
            "product_name": named, "new_quantity": F.col("_stock") + F.col("_moved"),
            "old_quantity": F.col("_stock") + F.col("_moved") - F.col("change_amount"),
            "change_amount": F.col("change_amount").try_cast("int"),
            "changed_at": seconds_text("posted_at")}).drop("_name", "_stock", "_moved")
