"""Fallout rules, field validation and routing against stated results. All member rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from areamail.operators import quality

GOOD = {
    "member_key": 1, "member_id": "M1", "effective_date": "2025-01-01", "status_description": "Enrolled",
    "first_name": "Ann", "last_name": "Lee", "phys_state": "AA", "mail_line1": "1 Main St", "mail_line2": None,
    "mail_line3": None, "mail_city": "Town", "mail_state": "AA", "mail_zip": "12345", "contract": "H0001", "pbp": "001", "segment": "000",
    "span_start": dt.date(2025, 1, 1), "plan_name": "Plan One", "county_code": "01230", "language": "ENG",
    "alternate_format": None, "county_name": "Elm", "physical_state": "AA", "county_state": "AA", "plan_state": "Alpha",
    "record_id": "M1_SAR_20251001", "record_type": "MAPD", "material_id": "L1", "replacement_id": "R1",
}
EXTRACT = ", ".join(f"{c} {'bigint' if c == 'member_key' else 'date' if c == 'span_start' else 'string'}" for c in GOOD)
PENDING = {"status_description": "Pending", "span_start": None}


def extract(spark, changes):
    rows = [{**GOOD, "member_key": i, "record_id": f"R{i}", **change} for i, change in enumerate(changes)]
    return spark.createDataFrame([tuple(r[c] for c in GOOD) for r in rows], EXTRACT)


def test_each_fallout_rule(spark):
    cases = [
        ({"physical_state": "BB"}, "valid", "state_mismatch"),
        ({"mail_line1": None}, "fallout", "no_mail_address"),
        ({"member_id": None}, "fallout", "no_member_id"),
        ({"first_name": None}, "fallout", "no_first_name"),
        ({"last_name": None}, "fallout", "no_last_name"),
        ({"mail_city": None}, "fallout", "no_mail_city"),
        ({"mail_state": None}, "fallout", "no_mail_state"),
        ({"mail_zip": None}, "fallout", "no_mail_zip"),
        ({"plan_name": None}, "fallout", "no_plan_name"),
        ({"phys_state": None}, "fallout", "no_physical_state"),
        ({"material_id": None}, "materials_gap", "no_material"),
        ({"status_description": "Not Enrolled"}, "do_not_report", "not_enrolled"),
        ({**PENDING, "effective_date": "2025-09-30"}, "do_not_report", "pending_cancelled"),
        ({**PENDING, "effective_date": "2025-10-01"}, "fallout", "pending_no_span"),
        ({"status_description": "Pending"}, "valid", "pending_with_span"),
        ({"county_code": None}, "fallout", "no_county"),
        ({}, "valid", "ok"),
        ({"first_name": "", "mail_line1": " "}, "valid", "ok"),
        ({"last_name": None, "first_name": None}, "fallout", "no_first_name"),
    ]
    got = quality.classify_fallout(extract(spark, [c[0] for c in cases]), dt.date(2025, 10, 1)).orderBy("member_key")
    assert [(r.disposition, r.reason) for r in got.collect()] == [c[1:] for c in cases]


def test_each_validation_message(spark):
    good = {
        "member_id": "M1", "first_name": "Ann", "last_name": "Lee", "addr1": "1 Main St", "addr2": None, "city": "Town",
        "state": "AA", "zip": "12345-6789", "contract": "H0001", "pbp": "001", "segment": "000", "plan_name": "Plan One",
        "scc_code": "01230", "language": "ENG", "alternate_format": None, "county": None, "physical_state": "AA",
        "plan_state": "Alpha", "record_id": None, "record_type": "MAPD", "material_id": "L1", "replacement_id": "R1",
    }
    required = ["member_id", "first_name", "last_name", "addr1", "city", "state", "zip", "contract", "pbp", "segment",
                "plan_name", "scc_code", "language", "physical_state", "plan_state", "record_id", "record_type",
                "material_id", "replacement_id"]
    cases = [({}, [])] + [({field: blank}, [f"missing {field}"]) for field in required for blank in (None, " ")]
    cases += [
        ({"member_id": "M 1"}, ["bad member_id"]), ({"zip": "1234"}, ["bad zip"]), ({"zip": "12345-"}, ["bad zip"]),
        ({"contract": "R0001"}, ["bad contract"]), ({"pbp": "1"}, ["bad pbp"]), ({"segment": "0000"}, ["bad segment"]),
        ({"scc_code": "1230"}, ["bad scc_code"]),
        ({"record_id": "SAME"}, ["bad record_id"]), ({"record_id": "SAME"}, ["bad record_id"]),
        ({"zip": None, "city": "", "member_id": "?"}, ["bad member_id", "missing city", "missing zip"]),
    ]
    rows = [(i, *{**good, "record_id": f"R{i}", **change}.values()) for i, (change, _) in enumerate(cases)]
    layout = spark.createDataFrame(rows, "member_key bigint, " + ", ".join(f"{c} string" for c in good))
    got = quality.validate_fields(layout).orderBy("member_key").collect()
    assert [(r.errors, r.n_errors) for r in got] == [(errors, len(errors)) for _, errors in cases]


def test_route_can_differ_from_the_classification(spark):
    cases = [
        ({}, "ok", "mail"),
        ({"physical_state": "BB"}, "state_mismatch", "mail"),
        ({"physical_state": "BB", "first_name": None}, "state_mismatch", "error"),
        ({"first_name": " "}, "ok", "error"),
        ({"contract": "R0001"}, "ok", "error"),
        ({"status_description": "Not Enrolled", "first_name": None}, "no_first_name", "suppressed"),
        ({**PENDING, "effective_date": "2025-09-30", "material_id": None}, "no_material", "suppressed"),
        ({"status_description": "Pending", "county_code": None}, "pending_with_span", "error"),
    ]
    got = quality.route(extract(spark, [c[0] for c in cases]), dt.date(2025, 10, 1)).orderBy("member_key")
    assert [(r.reason, r.route) for r in got.collect()] == [c[1:] for c in cases]
