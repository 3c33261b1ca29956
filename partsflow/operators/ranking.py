"""Listing order: 1-based positions over a whole table.

A window without partition would pull every row into one task.  Instead
the rows are range-partitioned by the sort key, each row learns its place
inside its partition, and a tiny table of per-partition counts (one row per
partition, so its size is bounded by the partition count, not the data)
turns that into a global position.  The sorted stage is stored with each
row's partition and place, so both passes see the very same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsflow.session import stored

_PART = "_rank_part"
_MID = "_rank_mid"


def with_position(df: DataFrame, order: list[Column], name: str = "rank",
                  dtype: str = "bigint") -> DataFrame:
    """Adds ``name`` = 1-based position of each row in ``order``.

    ``order`` must be total (end with a unique key) for stable positions.
    """
    staged = stored(
        df.orderBy(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id()),
        "listing-order")
    counts = staged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local_index = F.col(_MID) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    return (
        staged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col("_off") + local_index + 1).cast(dtype))
        .drop(_PART, _MID, "_off")
    )


def first_positions(df: DataFrame, order: list[Column], upto: int, name: str = "rank",
                    dtype: str = "bigint") -> DataFrame:
    """Rows at positions 1..upto of ``order`` with their position.

    Planned as a top-k (TakeOrderedAndProject): each task keeps at most
    ``upto`` rows, so nothing beyond the requested prefix moves.
    """
    top = df.orderBy(*order).limit(upto)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(dtype))
