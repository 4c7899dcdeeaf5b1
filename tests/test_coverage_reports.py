"""Letter coverage and area conflicts against stated results. All rows are made up for the tests."""

import datetime as dt

from areamail import schemas
from areamail.operators import reports

KEY = "member_key bigint, contract string, pbp string, segment string"


def test_each_letter_status(spark):
    affected = [(m, "H0001", "001", "000") for m in range(1, 7)]
    ledger = [(m, "H0001", "001", "000", f"R{m}") for m in (1, 2, 3)] + [(4, "H0001", "001", "001", "R4")]
    unmailed = [(4, "H0001", "001", "000", "error"), (5, "H0001", "001", "000", "suppressed"), (6, "H0001", "001", "000", "error")]
    at = dt.datetime(2025, 10, 9)
    receipts = [("R1 ", "10/07/2025", "f", at), ("R1", "2025-10-05", "f", at), ("R2", "soon", "f", at), ("r3", "2025-10-05", "f", at),
                ("R4", "2025-10-05", "f", at), ("unknown", "2025-10-05", "f", at)]
    got = reports.letter_coverage(spark.createDataFrame(affected, KEY), spark.createDataFrame(unmailed, f"{KEY}, route string"),
                                  spark.createDataFrame(ledger, f"{KEY}, record_id string"),
                                  spark.createDataFrame(receipts, schemas.MAIL_RECEIPTS)).orderBy("member_key").collect()
    assert [tuple(r)[4:] for r in got] == [
        ("confirmed", "R1", dt.date(2025, 10, 5)), ("awaiting", "R2", None), ("awaiting", "R3", None),
        ("error", None, None), ("suppressed", None, None), ("error", None, None)]


def test_conflicts_need_a_yes_and_a_no(spark):
    area = spark.createDataFrame([("H0001", "1", "0", "AA", "Elm", "1230"), ("H0001", "1", "0", "AA", "Elm", "1230")],
                                 "contract string, pbp string, segment string, state string, county_name string, county_code string")
    places = [("01230", "01230", "01230", "aa "), ("01230", "09999", "01230", "AA"), (None, "1230", "1230", "AA"),
              (None, "01230", "01230", "BB"), ("09999", None, "09999", "AA"), ("01230", " ", "01230", None)]
    members = spark.createDataFrame([(n, "H0001", "001", "000", *p) for n, p in enumerate(places)] + [
        (9, "H0002", "001", "000", "01230", "09999", "01230", "AA")],
        f"{KEY}, span_county_code string, info_county_code string, county_code string, phys_state string")
    got = {r.member_key: (r.by_span, r.by_info, r.by_address) for r in reports.area_decision_conflicts(members, area).collect()}
    assert got == {1: (True, False, True), 3: (None, True, False)}
