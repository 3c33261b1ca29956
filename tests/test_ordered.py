"""The balanced previous-row scan equals a plain window, hot key included."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from partsflow.operators.ordered import with_previous
from tests.compare import spark_rows


def test_previous_row_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 == 0 else rng.randint(2, 40)   # key 1 holds a third of the rows
        value = None if i % 97 == 0 else rng.randint(-5, 50)
        rows.append((key, i, value))
    df = spark.createDataFrame(rows, "k BIGINT, id BIGINT, v INT")
    got = with_previous(df, "k", ["id"], ["v"], partitions=12).select("k", "id", "v", "prev_v", "_first_of_key")
    w = Window.partitionBy("k").orderBy("id")
    want = df.select("k", "id", "v", F.lag("v").over(w).alias("prev_v"),
                     (F.row_number().over(w) == 1).alias("_first_of_key"))
    assert spark_rows(got) == spark_rows(want)
    parts = df.repartitionByRange(12, "k", "id").filter("k = 1").select(F.spark_partition_id()).distinct()
    assert parts.count() > 1


def test_running_sum_with_a_hot_key(spark):
    from partsflow.operators.ordered import with_running_sum
    rng = random.Random(11)
    rows = [(1 if i % 3 == 0 else rng.randint(2, 30), rng.randint(0, 1), i, rng.randint(-3, 9)) for i in range(2500)]
    df = spark.createDataFrame(rows, "k BIGINT, g INT, id BIGINT, v BIGINT")
    got = with_running_sum(df, ["k", "g"], ["id"], "v", "run", partitions=10).select("k", "g", "id", "run")
    w = Window.partitionBy("k", "g").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "g", "id", F.sum("v").over(w).alias("run"))
    assert spark_rows(got) == spark_rows(want)


def test_shared_running_sums_with_a_hot_key(spark):
    from partsflow.operators.ordered import with_running_sums
    rng = random.Random(5)
    rows = [(1 if i % 3 == 0 else rng.randint(2, 20), rng.randint(0, 3), i, rng.randint(0, 1)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k BIGINT, u INT, id BIGINT, v BIGINT")
    got = with_running_sums(df, ["k"], ["id"], [(["k"], "v", "by_k"), (["k", "u"], "v", "by_ku")],
                            partitions=9).select("k", "u", "id", "by_k", "by_ku")
    run = Window.unboundedPreceding
    want = df.select("k", "u", "id",
                     F.sum("v").over(Window.partitionBy("k").orderBy("id").rowsBetween(run, 0)).alias("by_k"),
                     F.sum("v").over(Window.partitionBy("k", "u").orderBy("id").rowsBetween(run, 0)).alias("by_ku"))
    assert spark_rows(got) == spark_rows(want)
