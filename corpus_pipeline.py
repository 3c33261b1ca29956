"""Prepares the ``documents`` table for training a language model.

Low quality, near copies, repeated passages and benchmark questions go; what
is left is encoded.  Each stage takes (spark, docs, sf_dir) and is written as
Parquet before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm.decontaminate import benchmark_leaks
from partsflow.llm.encode import encoded, read_vocabulary
from partsflow.llm.keep import first_of_id, with_ids, with_keys, without_ids, without_keys
from partsflow.llm.passages import without_repeated_passages
from partsflow.llm.quality import quality_verdicts
from partsflow.llm.simhash import simhash_groups
from partsflow.session import scratch_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.  Of an id that repeats, all rows
    stay if one passes.  Null and empty texts fail."""
    keyed = with_keys(docs)
    return without_keys(with_ids(keyed, quality_verdicts(keyed).where("kept")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; one
    without an id only where all are."""
    keyed = with_keys(docs)
    return without_keys(first_of_id(with_ids(keyed, simhash_groups(keyed, shingle=4, radius=4).where("doc_id = component_id"))))


def first_of_each_passage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that came before; those that had nothing
    else go."""
    left = without_repeated_passages(docs)
    return left.where("size(removed) = 0 or text rlike '[^\\\\s]'").withColumn(
        "n_chars", F.when(F.size("removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))).select(docs.columns)


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    keyed = with_keys(docs)
    return without_keys(without_ids(keyed, benchmark_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, as little-endian 32-bit integers."""
    return encoded(docs, read_vocabulary()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", first_of_each_passage),
    ("benchmark decontamination", no_benchmark),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
