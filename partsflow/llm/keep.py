"""Applies verdicts on documents to the document table.

Documents without an id would share their verdicts.  So each gets a key of its own
for the time of a stage; equal rows, whose verdicts are equal too, have one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_FIRST_KEY = 1 << 62  # keys of documents without an id start here, beyond all ids


def with_keys(docs: DataFrame) -> DataFrame:
    """Documents with a key in place of a missing doc_id."""
    content = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).bitwiseAND(F.lit(_FIRST_KEY - 1)).bitwiseOR(F.lit(_FIRST_KEY))
    return docs.withColumn("doc_id", F.coalesce("doc_id", content))


def without_keys(docs: DataFrame) -> DataFrame:
    """Documents of ``with_keys`` as they were."""
    return docs.withColumn("doc_id", F.when(F.col("doc_id") < _FIRST_KEY, F.col("doc_id")))


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose doc_id is in ``ids`` (a column doc_id)."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose doc_id is not in ``ids``."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def first_of_id(docs: DataFrame) -> DataFrame:
    """One row per doc_id (the first by text hash)."""
    number = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    return docs.select(F.struct("*").alias("row"), number.alias("number")).where("number = 1").select("row.*")
