"""Checklist expansion against a hand-built submission."""

import datetime as dt
import json

from partsflow.operators import checklist


def test_checklist_expansion(spark):
    jobs = spark.createDataFrame([(1, "Full Overhaul"), (2, "Planned Maintenance")], "id BIGINT, title STRING")
    # Invented answers; "Hoses" is stored once and read by both sections.
    data = json.dumps({"Lights": "ok", "Hoses": "rr", "Fuel_Level": "na", "Brakes,_Service": "ok",
                       "inspector": "a.tester"})
    subs = spark.createDataFrame([(1, "a.tester", data, dt.datetime(2025, 1, 2, 9, 0)),
                                  (1, "b.tester", "not json", dt.datetime(2025, 1, 3, 9, 0))],
                                 checklist.SUBMISSION_SCHEMA)
    rows = checklist.checklist_answers(jobs, subs).collect()
    assert len(rows) == 3 * 30
    first = {(r.section, r.item): r.answer for r in rows if r.submitted_by == "a.tester"}
    assert first[("Outside Checks", "Lights")] == "ok"
    assert first[("Outside Checks", "Hoses")] == "rr" and first[("Engine Compartment", "Hoses")] == "rr"
    assert first[("Fluids", "Fuel Level")] == "na"
    assert first[("Inside Cab", "Brakes, Service")] == "ok"
    assert first[("Inside Cab", "Horn")] == "—"
    assert all(r.answer == "—" for r in rows if r.submitted_by != "a.tester")
    heads = {r.submitted_by: r.inspector for r in checklist.checklist_headers(subs).collect()}
    assert heads == {"a.tester": "a.tester", "b.tester": "—"}
