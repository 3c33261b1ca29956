"""Inspection checklists of maintenance jobs.

A submitted checklist is a JSON object of answers (``na``, ``ok`` or
``rr``) keyed by item name with blanks written as underscores, plus a few
header fields.  Expanding it gives one row per section item; an item
without an answer shows ``—``.  "Hoses" appears in two sections and both
rows read the same answer, as the form stores it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sections and items of the inspection checklist, in form order.
CHECKLIST = [
    ("Outside Checks", [
        "Lights", "Steps/Hand Rails", "Tires/Tracks",
        "Exhaust", "Fenders", "Bucket", "Cutting Edge/Teeth",
        "Lifting Mechanism", "Hoses", "Fittings Greased",
        "Hitch/Coupler", "Wipers",
    ]),
    ("Engine Compartment", [
        "Battery Cable", "Fan Belt", "Hoses",
        "Air Filter", "Guards",
    ]),
    ("Inside Cab", [
        "Brakes, Service", "Brakes, Parking",
        "Backup Alarm", "Fire Extinguisher",
        "Gauges", "Horn", "Hydraulic Controls",
    ]),
    ("Fluids", [
        "Visible Leaks", "Oil Level/Pressure",
        "Coolant Level", "Hydraulic Oil Level",
        "Transmission Fluid Level", "Fuel Level",
    ]),
]

# Keys of the header fields, in form order.
HEADER_KEYS = ["date", "inspector", "defects", "operator_signature", "mechanic_signature"]

MISSING = "—"
SUBMISSION_SCHEMA = "job_id BIGINT, submitted_by STRING, data STRING, submitted_at TIMESTAMP_NTZ"


def checklist_items(spark: SparkSession) -> DataFrame:
    """The fixed item list (30 rows) with the key each answer is stored under."""
    rows = [(s_no, section, i_no, item, item.replace(" ", "_"))
            for s_no, (section, items) in enumerate(CHECKLIST, 1)
            for i_no, item in enumerate(items, 1)]
    return spark.createDataFrame(
        rows, "section_no INT, section STRING, item_no INT, item STRING, answer_key STRING")


def checklist_answers(jobs: DataFrame, submissions: DataFrame) -> DataFrame:
    """One row per (job, submission, section item) with the answer, ``—``
    when missing; jobs without a submission list every item as ``—``.

    The item list has a fixed size (30 rows), so pairing it with each
    submission is a broadcast of a bounded table.
    """
    items = F.broadcast(checklist_items(jobs.sparkSession))
    subs = submissions.select(
        "job_id", "submitted_by", "submitted_at",
        F.from_json("data", "map<string,string>").alias("_answers"))
    per_job = jobs.select(F.col("id").alias("job_id"), "title").join(subs, "job_id", "left")
    expanded = per_job.crossJoin(items)
    return expanded.select(
        "job_id", "title", "submitted_by", "submitted_at", "section_no", "section", "item_no", "item",
        F.coalesce(F.try_element_at("_answers", F.col("answer_key")), F.lit(MISSING)).alias("answer"))


def checklist_headers(submissions: DataFrame) -> DataFrame:
    """The header fields of each submission, ``—`` when missing."""
    answers = F.from_json("data", "map<string,string>")
    return submissions.select(
        "job_id", "submitted_by", "submitted_at",
        *[F.coalesce(F.try_element_at(answers, F.lit(key)), F.lit(MISSING)).alias(key)
          for key in HEADER_KEYS])
