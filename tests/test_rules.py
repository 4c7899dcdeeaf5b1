"""Hand-built cases for the history, segment, area and record rules, and a brute-force segment check.

All member rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from areamail import config, schemas
from areamail.functions import format_zip, parse_date_prefix, record_id
from areamail.operators import filters, history, lookups, reports
from areamail.operators.projection import project_rename
from areamail.plans.extract import mailing_extract
from areamail.plans.member_base import join_latest, member_base
from areamail.sources.tables import MemberTables
from tests.conftest import d

RUN = config.DEFAULT_RUN_DATE
TS = dt.datetime(2025, 1, 1, 12, 0)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, schemas.TABLES[table])


def enrollment_row(member, term, effective="2024-01-01", segment="001", source="210", status="1",
                   pbp="001", member_id=None, updated=TS):
    return (source, member, member_id or f"M{member}", "H0001", pbp, segment, effective, term, status, updated)


def test_term_date_must_be_after_run_date(spark):
    rows = [enrollment_row(1, "2025-10-01"), enrollment_row(2, "2025-10-02 00:00:00.000000"),
            enrollment_row(3, None), enrollment_row(4, ""), enrollment_row(5, "0000-00-00"),
            enrollment_row(6, "12/31/9999"), enrollment_row(7, "9999-12-31")]
    kept = filters.active_as_of(frame(spark, "enrollment", rows), RUN)
    assert sorted(r.member_key for r in kept.collect()) == [2, 7]


def test_filter_runs_before_ranking(spark):
    rows = [enrollment_row(1, "2025-06-30", effective="2025-01-01", segment="002"),
            enrollment_row(1, "9999-12-31", effective="2020-01-01", segment="001")]
    out = history.latest_enrollment(frame(spark, "enrollment", rows), RUN).collect()
    assert [(r.member_key, r.segment) for r in out] == [(1, "001")]


def test_latest_enrollment_ignores_other_sources(spark):
    rows = [enrollment_row(1, "9999-12-31", effective="2025-01-01", source="110"),
            enrollment_row(1, "9999-12-31", effective="2021-01-01", segment="000")]
    out = history.latest_enrollment(frame(spark, "enrollment", rows), RUN).collect()
    assert [(r.source_key, r.segment) for r in out] == [("210", "000")]


def span(member, kind, value, start, end, contract="H0001"):
    return (member, contract, "B1", kind, value, d(start), d(end), TS, TS)


def txn(member, segment, effective, code="61", reply=None, status=5, pbp="001", txn_id=1):
    return (txn_id, member, "H0001", pbp, segment, d(effective), code, reply, status, TS)


def resolved(spark, spans, txns=()):
    out = history.resolve_segment(frame(spark, "enrollment_spans", spans), frame(spark, "enrollment_txns", list(txns)))
    return {(r.member_key, r.pbp): r.segment for r in out.collect()}


def test_segment_precedence(spark):
    base = [span(1, "PBP", "001", "2025-01-01", "2025-12-31")]
    change = span(1, "SEGC", "001", "2025-02-01", "2025-12-31")
    detail = span(1, "SEGD", "002", "2025-02-01", "2025-12-31")
    t = [txn(1, "003", "2025-03-01")]
    assert resolved(spark, base + [change, detail], t) == {(1, "001"): "001"}
    blank_change = span(1, "SEGC", " ", "2025-02-01", "2025-12-31")
    assert resolved(spark, base + [blank_change, detail], t) == {(1, "001"): "002"}
    blank_detail = span(1, "SEGD", None, "2025-02-01", "2025-12-31")
    assert resolved(spark, base + [blank_change, blank_detail], t) == {(1, "001"): "003"}
    assert resolved(spark, base + [blank_change, blank_detail]) == {(1, "001"): "000"}


def test_detail_span_anchors_on_change_start(spark):
    spans = [span(1, "PBP", "001", "2025-01-01", "2025-12-31"),
             span(1, "SEGC", "", "2025-06-01", "2025-12-31"),
             span(1, "SEGD", "002", "2025-01-01", "2025-12-31")]
    assert resolved(spark, spans) == {(1, "001"): "000"}
    no_change = [spans[0], spans[2]]
    assert resolved(spark, no_change) == {(1, "001"): "002"}


def test_span_ends_are_inclusive(spark):
    spans = [span(1, "PBP", "001", "2025-01-01", "2025-12-31"),
             span(1, "SEGC", "002", "2025-12-31", "2026-12-31"),
             span(1, "SEGC", "001", "2026-01-01", "2026-12-31")]
    assert resolved(spark, spans) == {(1, "001"): "002"}


def test_transaction_codes(spark):
    t = [txn(1, "001", "2025-01-01"), txn(2, "002", "2025-01-01", code="80", reply="287"),
         txn(3, "003", "2025-01-01", code="80", reply="100"), txn(4, "004", "2025-01-01", status=4),
         txn(5, "005", "2025-01-01", code=None)]
    kept = filters.qualifying_transactions(frame(spark, "enrollment_txns", t)).collect()
    assert sorted(r.member_key for r in kept) == [1, 2]


def test_latest_segment_change_and_transaction_win(spark):
    spans = [span(1, "PBP", "001", "2025-01-01", "2025-12-31"),
             span(1, "PBP", "001", "2024-01-01", "2024-12-31"),
             span(1, "SEGC", "", "2025-03-01", "2025-12-31"),
             span(1, "SEGC", "", "2025-05-01", "2025-12-31"),
             span(1, "SEGC", "009", "2024-05-01", "2025-12-31")]
    t = [txn(1, "007", "2025-04-01"), txn(1, "005", "2025-08-01"), txn(1, "006", "2025-08-01", txn_id=2),
         txn(1, "001", "2026-01-01")]
    assert resolved(spark, spans, t) == {(1, "001"): "005"}


def _brute_force_segments(spans, txns):
    """The segment rule applied literally: all (plan, change, detail, transaction) combinations, then rank."""
    def blank(v):
        return v is None or v.strip(" \t\n\r\f\v") == ""

    def clean(v):
        return v.strip(" \t\n\r\f\v")

    out = {}
    qual = [t for t in txns if t[8] == 5 and (t[6] == "61" or (t[6] == "80" and t[7] == "287"))]
    for p in (s for s in spans if s[3] == "PBP"):
        m, c, pbp, start, end = p[0], p[1], p[4], p[5], p[6]
        changes = [s for s in spans if s[3] == "SEGC" and s[0] == m and s[1] == c and start <= s[5] <= end] or [None]
        for ch in changes:
            anchor = ch[5] if ch else start
            details = [s for s in spans if s[3] == "SEGD" and s[0] == m and s[1] == c and s[5] == anchor] or [None]
            for de in details:
                ts = [t for t in qual if t[1] == m and t[2] == c and t[3] == pbp and start <= t[5] <= end] or [None]
                for t in ts:
                    values = [ch[4] if ch else None, de[4] if de else None, t[4] if t else None]
                    seg = next((clean(v) for v in values if not blank(v)), "000")
                    key = (start, end, ch[5] if ch else dt.date.min, t[5] if t else dt.date.min)
                    out.setdefault((m, c, pbp), []).append((key, seg))
    result = {}
    for (m, _, pbp), candidates in out.items():
        top = max(k for k, _ in candidates)
        result[(m, pbp)] = min(s for k, s in candidates if k == top)
    return result


def test_segment_resolution_matches_brute_force_on_random_spans(spark):
    rng = random.Random(7)
    days = [d("2025-01-01") + dt.timedelta(days=10 * i) for i in range(12)]
    values = ["001", "002", " 003 ", "", " ", None, "0"]
    spans, txns = [], []
    for member in range(1, 40):
        for _ in range(rng.randint(1, 3)):
            a, b = sorted(rng.sample(days, 2))
            spans.append(span(member, "PBP", rng.choice(["001", "002"]), a.isoformat(), b.isoformat()))
        for _ in range(rng.randint(0, 4)):
            a = rng.choice(days)
            spans.append(span(member, rng.choice(["SEGC", "SEGD"]), rng.choice(values), a.isoformat(), "2026-12-31"))
        if rng.random() < 0.3 and spans:
            spans.append(spans[-1])
        for i in range(rng.randint(0, 3)):
            txns.append(txn(member, rng.choice(values), rng.choice(days).isoformat(), pbp=rng.choice(["001", "002"]),
                            code=rng.choice(["61", "80", "51"]), reply=rng.choice(["287", None]), txn_id=i))
    assert resolved(spark, spans, txns) == _brute_force_segments(spans, txns)


def _tables(spark, **rows) -> MemberTables:
    data = {name: frame(spark, table, rows.get(name, [])) for name, table in [
        ("enrollment", "enrollment"), ("member_info", "member_info"), ("member_status", "member_status"),
        ("spans", "enrollment_spans"), ("txns", "enrollment_txns"), ("plans", "plan_pbp"),
        ("counties", "scc_counties"), ("states", "state_counties"), ("service_area", "service_area"),
        ("materials", "materials"), ("addresses", "member_addresses")]}
    return MemberTables(**data)


STATUS = [("1", "Enrolled"), ("2", "Pending"), ("3", "Not Enrolled")]
PLANS = [("H0001", "001", "Plan One", "MA", 2026)]
COUNTIES = [("01230", "Elm", "AA"), ("04000", "Oak", "BB")]
STATES = [("AA", "Alpha", "Elm"), ("AA", "Alpha", None), ("BB", "Beta", "Oak")]


def info(member, county="01230"):
    return ("210", member, "Ann", "Lee", "Elm", county, None, None, 2)


def address(member, use, state="AA", source="210", start="2024-01-01", zip4=None):
    return (source, member, use, d(start), "1 Main St", None, None, "Town", state, "12345", zip4)


def test_default_segment_hides_enrollment_segment(spark):
    tables = _tables(spark, enrollment=[enrollment_row(1, "9999-12-31", segment="002"),
                                        enrollment_row(2, "9999-12-31", segment="002")],
                     member_info=[info(1), info(2)], member_status=STATUS, plans=PLANS,
                     spans=[span(1, "PBP", "001", "2024-01-01", "9999-12-31")])
    out = {r.member_key: r.segment for r in member_base(tables, RUN).collect()}
    assert out == {1: "000", 2: "002"}


def test_unpadded_area_row_matches_and_repeats_count_once(spark):
    area = [("H0001", "1", "0", "AA", "Elm ", "1230"), ("H0001", "001", "000", "AA", "Elm", "01230")]
    materials = [("2026", "MAPD  ", "H0001", "001", "000", "Alpha ", "L1", "R1")]
    tables = _tables(spark, enrollment=[enrollment_row(1, "9999-12-31", segment="")],
                     member_info=[info(1)], member_status=STATUS, plans=PLANS, counties=COUNTIES,
                     states=STATES, service_area=area, materials=materials,
                     addresses=[address(1, "1"), address(1, "2")])
    out = mailing_extract(tables).collect()
    assert len(out) == 1
    row = out[0]
    assert (row.segment, row.county_code, row.plan_state, row.record_type, row.material_id) == \
        ("000", "01230", "Alpha", "MAPD", "L1")
    assert row.record_id == "M1_SAR_20251001"


def test_moved_member_gets_plan_default_materials(spark):
    area = [("H0001", "001", "000", "AA", "Elm", "01230")]
    materials = [("2026", "MAPD", "H0001", "001", "000", "Beta", "LB", "RB"),
                 ("2026", "DSNP", "H0001", "001", "000", "Alpha", "LA", "RA")]
    tables = _tables(spark, enrollment=[enrollment_row(1, "9999-12-31", segment="000"),
                                        enrollment_row(2, "9999-12-31", segment="000")],
                     member_info=[info(1), info(2)], member_status=STATUS, plans=PLANS, counties=COUNTIES,
                     states=STATES, service_area=area, materials=materials,
                     addresses=[address(1, "1", state="BB"), address(2, "1", state="AA "), address(2, "2")])
    out = {r.member_key: r for r in mailing_extract(tables).collect()}
    assert (out[1].physical_state, out[1].plan_state, out[1].material_id) == ("AA", "Alpha", "LA")
    assert (out[2].physical_state, out[2].plan_state, out[2].material_id) == ("AA ", "Alpha", "LA")
    assert out[1].mail_line1 is None


def test_foreign_newer_address_hides_own(spark):
    tables = _tables(spark, enrollment=[enrollment_row(1, "9999-12-31")], member_info=[info(1)],
                     member_status=STATUS, plans=PLANS,
                     addresses=[address(1, "2", source="110", start="2025-01-01"), address(1, "2")])
    out = member_base(tables, RUN).collect()
    assert out[0].mail_line1 is None


def test_zip_and_record_id(spark):
    df = spark.createDataFrame([("12345", None), ("12345", "6789"), ("12345", ""), (None, "6789")],
                               "zip string, zip4 string")
    assert [r[0] for r in df.select(format_zip("zip", "zip4")).collect()] == ["12345", "12345-6789", "12345-", None]
    ids = spark.createDataFrame([("A1",), (None,)], "member_id string")
    assert [r[0] for r in ids.select(record_id("member_id", RUN)).collect()] == ["A1_SAR_20251001", None]


def test_date_prefix_is_strict(spark):
    df = spark.createDataFrame([("2025-02-28 00:00:00",), ("2025-02-30",), ("2025-1-01",), ("12/31/9999",),
                                ("",), (None,), ("2024-02-29",)], "t string")
    got = [r[0] for r in df.select(parse_date_prefix("t")).collect()]
    assert got == [d("2025-02-28"), None, None, None, None, None, d("2024-02-29")]


def test_missing_mail_dates(spark):
    outbound = spark.createDataFrame([("A", "A_SAR_20251001"), ("B", "B_SAR_20251001"), ("C", "C_SAR_20251001")],
                                     "member_id string, record_id string")
    receipts = frame(spark, "mail_receipts", [("A_SAR_20251001 ", "2025-10-05", "f1", TS),
                                              ("B_SAR_20251001", " ", "f1", TS),
                                              ("X_SAR_20251001", "2025-10-05", "f1", TS)])
    out = sorted(r.member_id for r in reports.missing_mail_dates(outbound, receipts).collect())
    assert out == ["B", "C"]


def test_pad_codes_never_cut(spark):
    area = frame(spark, "service_area", [("H0001", " 7", "0", "AA", "x", "4102"), ("H0001", "1234", "", "AA", "x", "123456")])
    out = [(r.pbp, r.segment, r.county_code) for r in lookups.pad_codes(area).collect()]
    assert out == [("007", "000", "04102"), ("1234", "000", "123456")]


def test_state_with_conflicting_names_keeps_one_row(spark):
    states = frame(spark, "state_counties", [("AA", "Alpha", "x"), ("AA", "Alpha", "y"), ("AA", "Omega", "z")])
    counties = frame(spark, "scc_counties", [("01230", "Elm", "AA")])
    codes = spark.createDataFrame([("01230",)], "county_code string")
    out = lookups.geography_lookup(codes, counties, states).collect()
    assert [(r.county_code, r.state_name) for r in out] == [("01230", "Alpha")]


def test_project_rename_keeps_order_and_spaces(spark):
    df = spark.createDataFrame([(1, "a", "b")], "`Member ID` int, x string, y string")
    out = project_rename(df, {"y": "why", "Member ID": "member_id"}, keep_rest=True)
    assert out.columns == ["why", "member_id", "x"]
    assert tuple(out.first()) == ("b", 1, "a")


def test_range_join_matches_brute_force(spark):
    rng = random.Random(3)
    base = d("2024-01-01")
    left, right = [], []
    for k in range(1, 15):
        for _ in range(rng.randint(0, 4)):
            a = base + dt.timedelta(days=rng.randint(0, 200))
            b = rng.choice([a, a + dt.timedelta(days=5), a + dt.timedelta(days=40), dt.date(9999, 12, 31)])
            left.append((k, a, b))
        if left and rng.random() < 0.3:
            left.append(left[-1])
        for _ in range(rng.randint(0, 5)):
            right.append((k, base + dt.timedelta(days=rng.randint(-20, 260)), rng.choice(["x", None])))
    lf = spark.createDataFrame(left, "k bigint, s date, e date")
    rf = spark.createDataFrame(right, "k bigint, p date, v string")
    got = sorted(map(tuple, history.range_join(lf, rf, ["k"], "s", "e", "p").collect()),
                 key=lambda r: tuple(str(x) for x in r))
    expected = []
    for (k, s, e) in left:
        hits = [(p, v) for (k2, p, v) in right if k2 == k and s <= p <= e]
        expected += [(k, s, e, p, v) for p, v in hits] or [(k, s, e, None, None)]
    assert got == sorted(expected, key=lambda r: tuple(str(x) for x in r))


def test_addresses_can_be_ranked_within_the_members_source(spark):
    members = history.latest_enrollment(frame(spark, "enrollment", [enrollment_row(1, "9999-12-31")]), RUN)
    addresses = frame(spark, "member_addresses", [address(1, "2", source="110", start="2025-01-01"),
                                                  address(1, "2", start="2024-01-01")])
    spans = frame(spark, "enrollment_spans", [])
    assert join_latest(members, addresses, spans).first().mail_line1 is None
    assert join_latest(members, addresses, spans, within_source=True).first().mail_line1 == "1 Main St"
