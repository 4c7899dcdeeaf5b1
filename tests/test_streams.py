"""Streams survive restarts: nothing lost, nothing counted twice. Receipt and member rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

from areamail import config, schemas
from areamail.sources import files
from areamail.streaming import new_members, receipts
from tests.conftest import assert_same_rows, rows_of
from tests.test_rules import COUNTIES, PLANS, STATES, STATUS, _tables, address, enrollment_row, info

TS = dt.datetime(2025, 10, 20, 8, 0)


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_receipt_stream_restart_neither_loses_nor_double_counts(spark):
    root = tempfile.mkdtemp(prefix="receipts-")
    source, changes, checkpoint = f"{root}/in", f"{root}/changes", f"{root}/checkpoint"
    first = [("A_SAR_20251001", "2025-10-05", "f1", TS), ("B_SAR_20251001 ", "10/07/2025", "f1", TS),
             ("B_SAR_20251001", "", "f1", TS), ("C_SAR_20251001", None, "f1", TS)]
    second = [("A_SAR_20251001", "2025-10-03", "f2", TS + dt.timedelta(days=1)),
              ("A_SAR_20251001", "2025-10-03", "f2", TS + dt.timedelta(days=1)),
              ("C_SAR_20251001", "not a date", "f2", TS), ("D_SAR_20251001", "2025-10-09", "f2", TS)]
    _write(spark, first, schemas.MAIL_RECEIPTS, source)
    receipts.start_receipt_stream(spark, source, changes, checkpoint).awaitTermination()
    _write(spark, second, schemas.MAIL_RECEIPTS, source)
    receipts.start_receipt_stream(spark, source, changes, checkpoint).awaitTermination()
    receipts.start_receipt_stream(spark, source, changes, checkpoint).awaitTermination()

    got = rows_of(receipts.current_receipts(spark, changes))
    expected = rows_of(receipts.receipt_totals(spark.createDataFrame(first + second, schemas.MAIL_RECEIPTS)))
    assert_same_rows(got, expected)
    by_id = {r[0]: r for r in got}
    assert by_id["A_SAR_20251001"][1:3] == (dt.date(2025, 10, 3), 3)
    assert by_id["B_SAR_20251001"][1:3] == (dt.date(2025, 10, 7), 2)
    assert by_id["C_SAR_20251001"][1] is None


def test_reading_receipts_takes_the_newest_snapshot_and_later_batches_only(spark):
    root = tempfile.mkdtemp(prefix="receipts-")
    source, changes, checkpoint = f"{root}/in", f"{root}/changes", f"{root}/checkpoint"
    batches = [[(f"{member}_SAR_20251001", f"2025-10-{20 - n}", f"f{n}", TS + dt.timedelta(days=n))
                for member in ("A", f"M{n}")] for n in range(5)]
    for rows in batches:
        _write(spark, rows, schemas.MAIL_RECEIPTS, source)
        receipts.start_receipt_stream(spark, source, changes, checkpoint, snapshot_every=2).awaitTermination()
    current = receipts.current_receipts(spark, changes)
    assert_same_rows(rows_of(current), rows_of(receipts.receipt_totals(spark.createDataFrame(sum(batches, []), schemas.MAIL_RECEIPTS))))
    read = {path.split(f"{root}/")[1].rsplit("/", 1)[0] for path in current.inputFiles()}
    assert files.list_names(spark, f"{changes}-snapshots") == ["through=1", "through=3"]
    assert "changes-snapshots/through=3" in read and "changes-snapshots/through=1" not in read
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan


FIRST, SECOND = dt.date(2025, 10, 1), dt.date(2025, 10, 15)


def _lookups(spark, members):
    return _tables(spark, member_info=[info(m) for m in members], member_status=STATUS, plans=PLANS, counties=COUNTIES,
                   states=STATES, addresses=[address(m, use) for m in members for use in ("1", "2")],
                   service_area=[("H0001", "001", s, "AA", "Elm", "01230") for s in ("000", "001")],
                   materials=[("2026", "MAPD", "H0001", "001", s, "Alpha", "L1", "R1") for s in ("000", "001")])


def _row(member, day, member_id=None, **changes):
    columns = schemas.TABLES["enrollment"].fieldNames()
    row = dict(zip(columns, enrollment_row(member, "9999-12-31", **changes)))
    row["updated_at"] = dt.datetime.combine(day, dt.time(8))
    row["member_id"] = member_id or row["member_id"]
    return tuple(row[c] for c in columns)


def _emit(spark, root, tables, day, *batches):
    for rows in batches:
        _write(spark, rows, schemas.TABLES["enrollment"], f"{root}/arrivals")
        new_members.emit_new_members(spark, f"{root}/arrivals", tables, f"{root}/sink", f"{root}/checkpoint",
                                     config.RunConfig(run_date=day))


def _emitted(spark, root):
    return sorted((r.member_key, r.segment, r.record_id) for r in new_members.emitted(spark, f"{root}/sink").collect())


def test_new_member_stream_emits_each_key_once_as_enrollments_arrive(spark):
    root, tables = tempfile.mkdtemp(prefix="arrivals-"), _lookups(spark, (1, 2, 3))
    _emit(spark, root, tables, FIRST, [_row(1, FIRST, segment="000"), _row(2, FIRST, segment="000")])
    _emit(spark, root, tables, SECOND, [_row(1, SECOND, segment="000"), _row(3, SECOND, segment="001"),
                                        _row(2, SECOND, effective="2025-10-10", segment="001")])
    assert _emitted(spark, root) == [(1, "000", "M1_SAR_20251001"), (2, "000", "M2_SAR_20251001"),
                                     (2, "001", "M2_SAR_20251015"), (3, "001", "M3_SAR_20251015")]


def test_the_split_of_a_date_into_batches_changes_nothing(spark):
    # Members 1 and 2 share a made-up member ID, so neither may be mailed, whenever their rows arrive.
    rows = [_row(1, FIRST, "SAME", segment="000"), _row(2, FIRST, "SAME", segment="000"), _row(3, FIRST, segment="000")]
    tables = _lookups(spark, (1, 2, 3))
    for split in ([rows], [rows[:1], rows[1:]]):
        root = tempfile.mkdtemp(prefix="arrivals-")
        _emit(spark, root, tables, FIRST, *split)
        assert _emitted(spark, root) == [(3, "000", "M3_SAR_20251001")]


def test_a_date_that_was_noted_but_not_released_is_released_by_the_next_run(spark):
    root, tables = tempfile.mkdtemp(prefix="arrivals-"), _lookups(spark, (1, 2))
    _write(spark, [_row(1, FIRST, segment="000")], schemas.TABLES["enrollment"], f"{root}/arrivals")
    new_members.note_changed_members(spark, f"{root}/arrivals", f"{root}/sink", f"{root}/checkpoint", FIRST).awaitTermination()
    _emit(spark, root, tables, SECOND, [_row(2, SECOND, segment="000")])
    assert _emitted(spark, root) == [(1, "000", "M1_SAR_20251001"), (2, "000", "M2_SAR_20251015")]


def test_many_noted_members_are_picked_from_the_letters_with_the_same_result(spark, monkeypatch):
    tables, picked = _lookups(spark, (1, 2, 3)), []
    letters = new_members.letter_rows
    monkeypatch.setattr(new_members, "letter_rows", lambda known, cfg: picked.append(known) or letters(known, cfg))
    for few in (0, 10):
        monkeypatch.setattr(new_members, "FEW_MEMBERS", few)
        root = tempfile.mkdtemp(prefix="arrivals-")
        _emit(spark, root, tables, FIRST, [_row(1, FIRST, segment="000"), _row(2, FIRST, segment="000")])
        _emit(spark, root, tables, SECOND, [_row(1, SECOND, segment="000"), _row(3, SECOND, segment="001")])
        assert _emitted(spark, root) == [(1, "000", "M1_SAR_20251001"), (2, "000", "M2_SAR_20251001"), (3, "001", "M3_SAR_20251015")]
    joined = ["Join" in known.spans._jdf.queryExecution().optimizedPlan().toString() for known in picked]
    assert joined == [False, False, True, True]  # many members: the span table is not joined whole
