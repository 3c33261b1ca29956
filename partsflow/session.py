"""Session helpers: a local session for trials and the checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "partsflow", checkpoint: str | None = None) -> SparkSession:
    """A local session with the settings the jobs assume.

    On a cluster, build the session from the cluster's own configuration
    instead, with ``spark.checkpoint.dir`` on shared storage.
    """
    parts = shuffle_partitions or cores
    builder = SparkSession.builder
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    return (
        builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A cluster names it in ``spark.checkpoint.dir``; that setting is always
    used when present.  Only a local session without it (a trial run) gets
    a fresh folder of its own; a cluster session without it is an error,
    since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="partsflow-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A sub-folder of the checkpoint folder for intermediate tables."""
    return os.path.join(checkpoint_dir(spark), name)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read
    it back: the lineage is cut, the data is computed once (an RDD
    checkpoint would compute it a second time to save it) and a lost
    executor only costs a re-read of shared storage."""
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "stored", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
