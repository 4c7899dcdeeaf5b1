"""A rerun of a date replaces all that the date wrote, and run settings leave members out."""

import datetime as dt
from dataclasses import replace

import pytest

from areamail import config, schemas
from areamail.plans import run
from areamail.plans.member_base import chosen_enrollment
from areamail.sources import files, text
from areamail.sources.tables import read_member_tables
from tests.conftest import tables_dir
from tests.test_rules import enrollment_row

FIRST = config.RunConfig(run_date=dt.date(2025, 10, 1))


def test_a_rerun_that_mails_nobody_clears_the_date(spark, tmp_path):
    tables, where = read_member_tables(spark, tables_dir("sf0.001")), run.Locations(str(tmp_path))
    nobody = tables.replace(service_area=tables.service_area.limit(0))
    run.mailing_run(spark, tables, where, FIRST, outbox=True)
    mailed = run.read_ledger(spark, where.ledger_path).count()
    assert mailed > 0 and files.list_names(spark, where.reports(FIRST.stamp))

    run.mailing_run(spark, nobody, where, FIRST, outbox=True)
    assert run.read_ledger(spark, where.ledger_path).count() == 0
    assert spark.read.parquet(where.outbox).count() == 0
    assert files.list_names(spark, where.reports(FIRST.stamp)) == []

    run.mailing_run(spark, tables, where, replace(FIRST, run_date=dt.date(2025, 10, 2)))
    assert run.read_ledger(spark, where.ledger_path).count() >= mailed * 0.9


@pytest.mark.parametrize("setting, member", [({"open_ended_only": True}, 1), ({"exclude_group_plans": True}, 2),
                                             ({"allowed_statuses": ("1", "2")}, 3)])
def test_a_member_rule_judges_the_newest_row_and_no_older_one_steps_in(spark, setting, member):
    old = [enrollment_row(m, "9999-12-31", effective="2024-01-01") for m in (1, 2, 3, 4)]
    columns = schemas.TABLES["enrollment"].fieldNames()
    newest = [dict(zip(columns, enrollment_row(m, "9999-12-31", effective="2025-01-01"))) for m in (1, 2, 3)]
    newest[0]["term_date"], newest[1]["pbp"], newest[2]["status"] = "2025-12-31", "801", "9"
    enrollment = spark.createDataFrame(old + [tuple(r[c] for c in columns) for r in newest], schemas.TABLES["enrollment"])
    members = lambda cfg: {r.member_key for r in chosen_enrollment(enrollment, cfg).collect()}
    assert members(FIRST) == {1, 2, 3, 4}
    assert members(replace(FIRST, **setting)) == {1, 2, 3, 4} - {member}


def test_text_cells_may_hold_line_breaks(spark, tmp_path):
    (tmp_path / "lookup.csv").write_text('name,place\n"Elm\n",Oak\n"a\nb",c\n')
    rows = [("Elm", "Oak"), ("a\nb", "c")]
    assert list(map(tuple, text.csv_reference_load(spark, f"{tmp_path}/lookup.csv").collect())) == rows
    assert list(map(tuple, text.csv_ragged_load(spark, f"{tmp_path}/lookup.csv", ["name", "place"]).collect())) == rows
    folder = tmp_path / "receipts"
    folder.mkdir()
    (folder / "r.csv").write_text('record_id,mail_date,received_at\n"x\n",2025-10-02,2025-10-03 00:00:00.000000\n')
    assert [r["record_id"] for r in text.scan_receipt_files(spark, str(folder)).collect()] == ["x\n"]
