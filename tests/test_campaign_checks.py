"""Version comparison, new enrollments, unexpected receipts and corrected records. All rows are made up for the tests."""

import datetime as dt

import pytest

from areamail import config, schemas
from areamail.operators import history, reports
from areamail.operators.comparison import changed_values
from areamail.operators.quality import VENDOR_FIELDS
from areamail.plans import corrections, run
from areamail.sources import files
from areamail.sources.tables import read_member_tables
from tests.conftest import rows_of, tables_dir
from tests.test_rules import enrollment_row

NEXT_DAY = config.RunConfig(run_date=dt.date(2025, 10, 2))


def test_changed_values_tell_null_from_empty_and_swap_with_their_tables(spark):
    old = spark.createDataFrame([(1, "a", "x", 0), (2, None, "x", 0), (3, "a", None, 0)], "id int, name string, note string, gone int")
    new = spark.createDataFrame([("x", "A", 1, 5), ("x", "", 2, 5), ("x", "a", 4, 5)], "note string, name string, id int, added int")
    got = rows_of(changed_values(old, new, "id"))
    assert got == [(1, "name", "a", "A"), (2, "name", None, ""), (3, "id", "3", None), (4, "id", None, "4")]
    assert sorted(map(str, got)) == sorted(str((k, c, b, a)) for k, c, a, b in rows_of(changed_values(new, old, "id")))


def test_joining_a_plan_anew_is_told_from_returning_to_it(spark):
    columns = schemas.ENROLLMENT.fieldNames()
    rows = []
    for member, pbp, effective in [(1, "001", "2025-03-01"), (2, "001", "2025-03-01"), (2, "002", "2024-01-01"),
                                   (3, "001", "2025-03-01"), (3, "002", "2024-06-01"), (3, "001", "2023-01-01"),
                                   (4, "001", "soon"), (1, "001", "2025-03-01"), (5, "001", "2025-12-01")]:
        row = dict(zip(columns, enrollment_row(member, "9999-12-31", effective=effective)))
        rows.append(tuple((row | {"contract": "H0001", "pbp": pbp})[c] for c in columns))
    letters = spark.createDataFrame([(m, f"M{m}", "H0001", "001", "000") for m in range(1, 6)],
                                    "member_key bigint, member_id string, contract string, pbp string, segment string")
    got = {r.member_key: (str(r.plan_since), str(r.member_since), r.kind)
           for r in history.joined_in_year(letters, spark.createDataFrame(rows, schemas.ENROLLMENT), 2025).collect()}
    assert got == {1: ("2025-03-01", "2025-03-01", "new_member"), 2: ("2025-03-01", "2024-01-01", "new_enrollment"),
                   5: ("2025-12-01", "2025-12-01", "new_member")}


def test_each_cause_of_an_unexpected_receipt(spark):
    at = dt.datetime(2025, 10, 9)
    receipts = spark.createDataFrame([(r, d, "f", at) for r, d in [
        ("A_SAR_20251001", "2025-10-05"), ("A_SAR_20250901 ", "10/07/2025"), ("A_SAR_20250901", "2025-10-06"),
        ("A_SAR_20250901", None), ("B_SAR_20251001", "2025-10-05"), ("a_SAR_20251001", "2025-10-05"),
        ("B", "2025-10-05"), ("C_SAR_1_SAR_2", "2025-10-05"), ("B_SAR_20251002", "soon")]], schemas.MAIL_RECEIPTS)
    ledger = spark.createDataFrame([("A_SAR_20251001",)], "record_id string")
    enrollment = spark.createDataFrame([("A",), ("B",), ("B",), (None,)], "member_id string")
    assert {r.record_id: tuple(r)[1:] for r in reports.receipt_exceptions(receipts, ledger, enrollment).collect()} == {
        "A_SAR_20250901": ("A", dt.date(2025, 10, 6), 3, "other_record"),
        "B_SAR_20251001": ("B", dt.date(2025, 10, 5), 1, "not_mailed"),
        "a_SAR_20251001": ("a", dt.date(2025, 10, 5), 1, "unknown_member"),
        "B": (None, dt.date(2025, 10, 5), 1, "unknown_member"),
        "C_SAR_1_SAR_2": ("C_SAR_1", dt.date(2025, 10, 5), 1, "unknown_member")}


@pytest.fixture()
def errors_of_first_run(spark, tmp_path):
    """Tables, locations, and a folder with one returned record: an affected member's, completed by hand."""
    tables, where = read_member_tables(spark, tables_dir("sf0.001")), run.Locations(str(tmp_path))
    work = files.Staging(spark, f"{tmp_path}/work")
    mailed = run.routed_rows(spark, tables, config.RunConfig(), work).where("route = 'mail'").orderBy("member_key").limit(1).collect()[0]
    good = {f: mailed[f"v_{f}"] for f in VENDOR_FIELDS}
    records = [good | {"errors": "missing city"}, good | {"record_id": "r2", "zip": "1234", "errors": "bad zip"},
               good | {"record_id": "r3", "errors": "missing state; pending_no_span"},
               good | {"record_id": "r4", "errors": None}, good | {"record_id": "r4", "errors": None}]
    name = f"{config.MAIL_FILE_PREFIX}_returned_error.csv"
    rows = spark.createDataFrame([tuple(r[c] for c in [*VENDOR_FIELDS, "errors"]) for r in records],
                                 ", ".join(f"{c} string" for c in [*VENDOR_FIELDS, "errors"]))
    work.write_single(rows, name, "\t")
    work.publish(f"{tmp_path}/returned")
    work.close()
    return tables, where, f"{tmp_path}/returned", mailed


def test_corrected_records_are_mailed_once(spark, errors_of_first_run):
    tables, where, returned, member = errors_of_first_run
    for _ in range(2):  # a repeated day changes nothing
        got = corrections.resend_corrected(spark, returned, tables.enrollment, where, NEXT_DAY)
    name = f"{config.MAIL_FILE_PREFIX}_{member.contract}_{member.pbp}_{member.segment}_20251002"
    assert sorted((r.file_name, r.record_id, r.errors or "") for r in got.collect()) == sorted([
        (f"{name}.csv", member.record_id, ""), (f"{name}_error.csv", "r2", "bad zip"),
        (f"{name}_error.csv", "r3", "pending_no_span"), (f"{name}_error.csv", "r4", "bad record_id"),
        (f"{name}_error.csv", "r4", "bad record_id")])

    run.mailing_run(spark, tables, where, NEXT_DAY)
    today = {r.member_key for r in run.read_ledger(spark, where.ledger_path).collect()}
    assert today and member.member_key not in today
    letters = [r for r in run.campaign_ledger(spark, where).collect() if r.member_key == member.member_key]
    assert [(r.record_id, r.run_date) for r in letters] == [(member.record_id, NEXT_DAY.run_date)]
