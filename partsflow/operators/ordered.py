"""Ordered scans within a key that stay balanced when one key is hot.

A window partitioned by the key puts all of a key's rows in one task.  Here
the rows are range-partitioned on (key, order), so a key holding a third of
the table spreads over a third of the partitions.  Each partition computes
its part of the scan locally; the only thing that crosses partitions is one
row per partition (its last row), which is tiny and bounded by the
partition count, so it is broadcast.  The range-partitioned rows are
stored (with their partition number) so every later step sees the same
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partsflow.session import stored


def _ranged(df: DataFrame, cols: list[str], partitions: int | None) -> DataFrame:
    """Range-partition on ``cols``.  Without an explicit count, adaptive
    execution sizes the partitions to the data (it only merges neighbouring
    ranges, so the order holds, and a hot key's large partitions stay
    apart)."""
    if partitions:
        return df.repartitionByRange(partitions, *cols)
    return df.repartitionByRange(*cols)


def with_previous(df: DataFrame, key: str, order: list[str], cols: list[str],
                  partitions: int | None = None, prefix: str = "prev_") -> DataFrame:
    """Adds ``prev_<col>`` for each of ``cols``: the value on the previous row
    of the same key in ``order`` (NULL on a key's first row).  ``order`` must
    be unique within a key."""
    # Stored once, so the local scans and the per-partition last rows see
    # the very same partition of every row.
    staged = stored(_ranged(df, [key, *order], partitions).withColumn("_part", F.spark_partition_id()),
                    "previous-in-key")
    local = Window.partitionBy("_part", key).orderBy(*order)
    with_local = staged.select(
        "*", *[F.lag(c).over(local).alias(f"_lag_{c}") for c in cols],
        (F.row_number().over(local) == 1).alias("_first_here"))

    # Last row of every non-empty partition, then the nearest earlier one.
    last = staged.groupBy("_part").agg(
        F.max_by(F.struct(F.col(key).alias("_k"), *[F.col(c).alias(f"_v_{c}") for c in cols]),
                 F.struct(F.col(key), *order)).alias("_last"))
    before = Window.orderBy("_part")
    carry = last.select("_part", F.lag("_last").over(before).alias("_carry"))

    joined = with_local.join(F.broadcast(carry), "_part", "left")
    from_before = F.col("_first_here") & (F.col("_carry._k") == F.col(key))
    out = joined.select(
        *[c for c in df.columns],
        *[F.when(from_before, F.col(f"_carry._v_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}")
          for c in cols],
        F.when(from_before, F.lit(False)).otherwise(F.col("_first_here")).alias("_first_of_key"))
    return out


def in_slices(df: DataFrame, keys: list[str], order: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` stored in ranges of (keys, order), with the range's number in
    ``_part``: the form that ``sums_over_slices`` takes."""
    return stored(_ranged(df, [*keys, *order], partitions).withColumn("_part", F.spark_partition_id()), "running-sum")


def sums_over_slices(staged: DataFrame, order: list[str], sums: list[tuple[list[str], str, str]]) -> DataFrame:
    """Adds the running sums of ``with_running_sums`` to rows of ``in_slices``
    or to any part of them.

    Each slice of a key is summed locally; the totals of a key's earlier
    slices come from a table with one row per (partition, key), scanned by
    key, so a hot key costs one row per partition it spans.
    """
    by_keys: dict[tuple[str, ...], list[tuple[str, str]]] = {}
    for sum_keys, value, name in sums:
        by_keys.setdefault(tuple(sum_keys), []).append((value, name))
    out = staged
    for sum_keys, columns in by_keys.items():
        upto = Window.partitionBy("_part", *sum_keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        slices = staged.groupBy("_part", *sum_keys).agg(*[F.sum(value).alias(name) for value, name in columns])
        earlier = Window.partitionBy(*sum_keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        carry = slices.select("_part", *sum_keys, *[
            F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_carry_{name}") for _, name in columns])
        out = out.withColumns({name: F.sum(value).over(upto) for value, name in columns}) \
            .join(carry, ["_part", *sum_keys]) \
            .withColumns({name: F.col(f"_carry_{name}") + F.col(name) for _, name in columns}) \
            .drop(*[f"_carry_{name}" for _, name in columns])
    return out


def with_running_sums(df: DataFrame, keys: list[str], order: list[str],
                      sums: list[tuple[list[str], str, str]], partitions: int | None = None) -> DataFrame:
    """Adds running sums that share one range-partitioned pass.

    Each entry of ``sums`` is ``(sum_keys, value, name)``: ``name`` is the
    sum of ``value`` over rows with the same ``sum_keys`` up to and including
    this row in ``order``.  Every ``sum_keys`` must start with ``keys`` (the
    range key), and ``order`` must be total within ``keys``.
    """
    for sum_keys, _, _ in sums:
        if list(sum_keys[:len(keys)]) != list(keys):
            raise ValueError(f"{sum_keys} must start with the range key {keys}")
    return sums_over_slices(in_slices(df, keys, order, partitions), order, sums).drop("_part")


def with_running_sum(df: DataFrame, keys: list[str], order: list[str], value: str, name: str,
                     partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = sum of ``value`` over the rows of the same ``keys``
    up to and including this row in ``order`` (which must be total within
    the keys); see ``with_running_sums``."""
    return with_running_sums(df, keys, order, [(keys, value, name)], partitions)


def with_latest(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                partitions: int | None = None) -> DataFrame:
    """Replaces NULLs of ``cols`` by the last value that is not NULL on an
    earlier row of the same ``keys``; ``order`` must be total within them.

    As with running sums, only one row per (partition, key) crosses slices.
    """
    staged = in_slices(df, keys, order, partitions)
    upto = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ends = staged.groupBy("_part", *keys).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(c) for c in cols])
    carry = ends.select("_part", *keys, *[
        F.last(c, ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in cols])
    return staged.withColumns({c: F.last(c, ignorenulls=True).over(upto) for c in cols}) \
        .join(carry, ["_part", *keys]) \
        .withColumns({c: F.coalesce(c, f"_carry_{c}") for c in cols}) \
        .drop("_part", *[f"_carry_{c}" for c in cols])
