"""Request files of older layouts, read into the current one.

Files of one layout lie in one folder.  CSV files have a header; in them an
empty field is NULL and a quoted empty one is empty text.  JSON files hold one
object a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partsflow.sources.tables import TABLE_SCHEMAS

# What a column holds when a file was written before it existed.  Others are NULL.
DEFAULTS = {"username": "", "used": 0, "remaining": 0, "gst_exclusive": 0.0, "total_inclusive": 0.0}

# Stands for an empty CSV field while it is read; a noncharacter, so no text holds it.
_ABSENT = "\uffff"


def _layout() -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS["request_history"])


def read_old_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files whose header may lack columns of the current layout.  Files
    in the folder with another header than the first end the job."""
    reader = spark.read.options(
        header=True, multiLine=True, lineSep="\n", quote='"', escape='"', nullValue=_ABSENT, emptyValue="",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, enforceSchema=False, mode="FAILFAST")
    layout = _layout()
    known = {f.name: f for f in layout}
    present = reader.csv(path).columns
    rows = reader.schema(StructType([known[name] for name in present])).csv(path)
    return rows.select([
        F.col(f.name) if f.name in present else F.lit(DEFAULTS.get(f.name)).cast(f.dataType).alias(f.name) for f in layout])


def read_old_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines; a key that a line lacks takes its default, while a null
    stays NULL."""
    layout = _layout()
    lines = spark.read.text(path).select(
        F.from_json("value", layout, {"mode": "FAILFAST"}).alias("row"), F.json_object_keys("value").alias("keys"))
    return lines.select([
        F.when(F.array_contains("keys", f.name), F.col("row")[f.name])
        .otherwise(F.lit(DEFAULTS[f.name]).cast(f.dataType)).alias(f.name) if f.name in DEFAULTS
        else F.col("row")[f.name].alias(f.name) for f in layout])


def read_old_requests(spark: SparkSession, csv_path: str, json_path: str) -> DataFrame:
    """Request lines of both kinds of file in the current layout."""
    return read_old_csv(spark, csv_path).unionByName(read_old_json(spark, json_path))
