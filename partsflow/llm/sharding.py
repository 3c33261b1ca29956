"""Shards a table by extendible hashing.

A row's address is a string of hash bits, a shard is a prefix of it.  A shard
over the byte limit is split on its next bit; the others stay as they are.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from partsflow.session import scratch_path, stored


def _prefix(address: Column, depth: Column | int) -> Column:
    """The first ``depth`` (0 to 64) bits as a number."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.when(depth == 0, F.lit(0)).otherwise(F.call_function("shiftrightunsigned", address, (64 - depth).cast("int")))


def _address(columns: list[str]) -> Column:
    """64 bits: 32 from the id, 16 from the whole row, and 16 from its place in
    the table, which part only equal rows."""
    id_bits = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    row_bits = F.xxhash64(*[F.col(f"`{c}`") for c in columns]).bitwiseAND(F.lit(0xFFFF))
    place_bits = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(0xFFFF))
    return F.shiftleft(id_bits, 32).bitwiseOR(F.shiftleft(row_bits, 16)).bitwiseOR(place_bits)


def shard_rows(docs: DataFrame, max_bytes: int = 8 << 20, step: int = 8) -> DataFrame:
    """Every row with ``n_bytes`` of its text and ``shard``, a string of bits.

    No shard exceeds ``max_bytes``, but for a single text that does so alone.
    A repeated id stays together while it fits; beyond that its rows are parted,
    even equal ones.  A null id is one key, a null text has no bytes.  ``step``
    is the number of bits that are looked at together; it doesn't change the
    result.  Columns named ``n_bytes`` or ``shard`` are replaced.

    Only addresses and sizes are stored and split.  The rows themselves are read
    once more at the end and look up their shard in the directory.
    """
    columns = [c for c in docs.columns if c.lower() not in ("n_bytes", "shard")]
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("whole"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        _address([c for c in columns if not isinstance(docs.schema[c].dataType, MapType)]).alias("address"))
    rows = stored(whole.select("n_bytes", "address"), "shard-addresses")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    known, depth = -1, min(64, max(0, math.ceil(math.log2(max(total / max_bytes, 1)))) + 3)
    shard = F.lit(None).cast("string")
    while True:
        # Bytes of every bucket between the depths that are known to be too full and this one.
        cells = rows.groupBy(_prefix(F.col("address"), depth).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
        cells = stored(cells, "shard-cells")
        levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(known + 1), F.lit(depth)))).withColumn(
            "shard", F.when(F.col("depth") == 0, F.lit(0)).otherwise(F.call_function("shiftrightunsigned", F.col("cell"), (depth - F.col("depth")).cast("int"))))
        fits = levels.groupBy("depth", "shard").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n").alias("n")).where(
            (F.col("n_bytes") <= max_bytes) | (F.col("n") == 1) | (F.col("depth") == 64)).select("depth", "shard")
        leaves = levels.select("cell", "depth", "shard").join(fits, ["depth", "shard"]).groupBy("cell").agg(F.min(F.struct("depth", "shard")).alias("leaf"))
        found = stored(leaves.select(F.col("cell").alias(f"cell{depth}"), F.when(F.col("leaf.depth") == 0, F.lit("")).otherwise(
            F.lpad(F.bin("leaf.shard"), F.col("leaf.depth"), F.lit("0"))).alias(f"shard{depth}")), "shard-directory")
        whole = whole.withColumn(f"cell{depth}", _prefix(F.col("address"), depth)).join(found, f"cell{depth}", "left")
        shard = F.coalesce(shard, F.col(f"shard{depth}"))
        here = rows.withColumn(f"cell{depth}", _prefix(F.col("address"), depth)).join(found, f"cell{depth}", "left_anti")
        if depth == 64 or not here.limit(1).count():
            return whole.select("whole.*", "n_bytes", shard.alias("shard"))
        rows = stored(here.select("n_bytes", "address"), "shard-open")
        known, depth = depth, min(64, depth + step)


def write_shards(docs: DataFrame, path: str, max_bytes: int = 8 << 20, task_bytes: int = 128 << 20) -> None:
    """Writes all rows and columns to the new folder ``path``, with a folder
    for each shard.  A task writes about ``task_bytes`` of text."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(total // task_bytes + 1, 2 * docs.sparkSession.sparkContext.defaultParallelism)
    shard_rows(docs, max_bytes).drop("n_bytes").repartition(int(tasks), "shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The rows of written shards.  Bits stay a string, and the only shard of
    a table that needed no split has none."""
    kinds = spark.read.parquet(path).drop("shard").schema.add("shard", "string")
    return spark.read.schema(kinds).parquet(path).withColumn("shard", F.coalesce("shard", F.lit("")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Writes the whole ``documents`` table in shards of up to 8 MB; doc_id,
    n_bytes and shard of each row as they are read back."""
    path = scratch_path(spark, f"shards-{uuid.uuid4().hex}")
    write_shards(spark.read.parquet(f"{root}/documents.parquet"), path)
    return read_shards(spark, path).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "shard")
