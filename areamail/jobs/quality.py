"""Jobs that classify, lay out, validate, route and count extract rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areamail import config
from areamail.functions import first_non_blank
from areamail.jobs import sql_parts as q
from areamail.jobs.extract import _tables
from areamail.operators import history, lookups, quality, reports
from areamail.plans import extract as plans
from areamail.plans.member_base import join_demographics, member_base
from areamail.sources.tables import read_table


def _extract(spark: SparkSession, tables_dir: str, run_date: dt.date, with_receipts: bool = False):
    t = _tables(spark, tables_dir, with_receipts=with_receipts)
    return t, plans.letter_rows(t, config.RunConfig(run_date=run_date))


def classify_fallout(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Each extract row labelled by the first fallout rule that holds."""
    _, extract = _extract(spark, tables_dir, run_date)
    return quality.classify_fallout(extract, run_date).select(
        "member_key", "contract", "pbp", "segment", "disposition", "reason")


def vendor_layout(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Extract rows in the print vendor's 22 fields."""
    _, extract = _extract(spark, tables_dir, run_date)
    return quality.vendor_layout(extract)


def validate_fields(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Missing and malformed vendor fields of every extract row."""
    _, extract = _extract(spark, tables_dir, run_date)
    return quality.validate_fields(quality.vendor_layout(extract))


def route_records(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Each extract row sent to exactly one of mail, error or suppressed."""
    _, extract = _extract(spark, tables_dir, run_date)
    return quality.route(extract, run_date).select("member_key", "contract", "pbp", "segment", "route", "reason")


def fallout_reason_counts(spark: SparkSession, tables_dir: str,
                          run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Extract rows per plan key and fallout reason."""
    _, extract = _extract(spark, tables_dir, run_date)
    return reports.fallout_reason_counts(quality.classify_fallout(extract, run_date))


def membership_summary(spark: SparkSession, tables_dir: str,
                       run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Mailed member records per contract, PBP and segment."""
    _, extract = _extract(spark, tables_dir, run_date)
    return reports.membership_summary(quality.route(extract, run_date))


def count_reconciliation(spark: SparkSession, tables_dir: str,
                         run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Per plan key, affected members split into mailed, error and suppressed."""
    _, extract = _extract(spark, tables_dir, run_date)
    return reports.count_reconciliation(quality.route(extract, run_date))


def county_membership(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """The service-area list with its affected-member counts filled in."""
    t, extract = _extract(spark, tables_dir, run_date)
    return reports.county_membership(t.service_area, extract)


def missing_mail_dates(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Mailed records for which no vendor receipt carries a mail date."""
    t, extract = _extract(spark, tables_dir, run_date, with_receipts=True)
    outbound = quality.route(extract, run_date).where(F.col("route") == "mail")
    return reports.missing_mail_dates(outbound, t.receipts)


def affected_members_by_plan(spark: SparkSession, tables_dir: str,
                             run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Active members per affected plan, from the enrollment's own segment and the demographic county."""
    t = _tables(spark, tables_dir)
    members = join_demographics(history.latest_enrollment(t.enrollment, run_date), t.member_info)
    members = members.select("member_key", "contract", "pbp",
                             first_non_blank("segment", default=config.DEFAULT_SEGMENT).alias("segment"),
                             F.col("info_county_code").alias("county_code"))
    kept = lookups.service_area_filter(members, t.service_area)
    return kept.groupBy(*lookups.PLAN_KEY).agg(F.count(F.lit(1)).alias("n"))


def area_decision_conflicts(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Active members of affected plans whose letter depends on which source of their county is believed."""
    t = _tables(spark, tables_dir)
    return reports.area_decision_conflicts(member_base(t, run_date), t.service_area)


def receipt_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor receipts with record IDs trimmed and mail dates parsed."""
    return reports.receipt_scan(read_table(spark, tables_dir, "mail_receipts"))


# ---------------------------------------------------------------------------
# Check statements.

_MISMATCH = ("(physical_state IS NOT NULL AND county_state IS NOT NULL "
             f"AND {q.trim('physical_state')} <> {q.trim('county_state')})")
_PENDING_NO_SPAN = f"(status_description = {q.PENDING} AND span_start IS NULL)"
_EFFECTIVE = q.date10("effective_date")
_REQUIRED_NULLS = [("mail_line1", "no_mail_address"), ("member_id", "no_member_id"),
                   ("first_name", "no_first_name"), ("last_name", "no_last_name"),
                   ("mail_city", "no_mail_city"), ("mail_state", "no_mail_state"), ("mail_zip", "no_mail_zip"),
                   ("plan_name", "no_plan_name"), ("phys_state", "no_physical_state")]


def _rule_sql(run_date: str) -> list[tuple[str, str, str]]:
    return ([(_MISMATCH, "state_mismatch", "valid")]
            + [(f"{c} IS NULL", r, "fallout") for c, r in _REQUIRED_NULLS]
            + [("material_id IS NULL", "no_material", "materials_gap"),
               (f"status_description = {q.NOT_ENROLLED}", "not_enrolled", "do_not_report"),
               (f"{_PENDING_NO_SPAN} AND {_EFFECTIVE} < {run_date}", "pending_cancelled", "do_not_report"),
               (f"{_PENDING_NO_SPAN} AND {_EFFECTIVE} >= {run_date}", "pending_no_span", "fallout"),
               (f"status_description = {q.PENDING}", "pending_with_span", "valid"),
               ("county_code IS NULL", "no_county", "fallout")])


def _field_checks() -> str:
    msgs = []
    patterns = {"member_id": "[A-Za-z0-9*]+", "zip": "[0-9]{5}(-[0-9]{4})?", "contract": "H[0-9]{4}",
                "scc_code": "[0-9]{5}"}
    for f in quality.VENDOR_FIELDS:
        required = f in quality.REQUIRED_FIELDS
        parts = []
        if required:
            parts.append(f"WHEN {q.blank(f)} THEN 'missing {f}'")
        if f in patterns:
            parts.append(f"WHEN NOT regexp_full_match({f}, '{patterns[f]}') THEN 'bad {f}'")
        elif f in ("pbp", "segment"):
            parts.append(f"WHEN length({f}) <> 3 THEN 'bad {f}'")
        elif f == "record_id":
            parts.append(f"WHEN {f} IN (SELECT record_id FROM dup_ids) THEN 'bad {f}'")
        if parts:
            msgs.append("CASE " + " ".join(parts) + " END")
    return "[" + ", ".join(msgs) + "]"


def quality_ctes(run_date: str = q.RUN_DATE, stamp: str = q.STAMP, enrollment: str = "enrollment",
                 keep: str = "TRUE") -> str:
    """Extract, classification, layout, validation and routing CTEs for one run.

    ``keep`` filters extract rows before routing (a later run leaves out members already mailed).
    """
    rules = _rule_sql(run_date)
    reason = "CASE " + " ".join(f"WHEN {c} THEN '{r}'" for c, r, _ in rules) + " ELSE 'ok' END"
    disposition = "CASE " + " ".join(f"WHEN {c} THEN '{d}'" for c, _, d in rules) + " ELSE 'valid' END"
    suppress = f"(status_description = {q.NOT_ENROLLED} OR ({_PENDING_NO_SPAN} AND {_EFFECTIVE} < {run_date}))"
    incomplete = ("(" + " OR ".join([f"{c} IS NULL" for c, _ in _REQUIRED_NULLS]
                                    + ["material_id IS NULL",
                                       f"({_PENDING_NO_SPAN} AND {_EFFECTIVE} >= {run_date})",
                                       "county_code IS NULL"]) + ")")
    named = [*_REQUIRED_NULLS, ("material_id", "no_material")]
    faults = ", ".join([f"CASE WHEN {c} IS NULL THEN '{r}' END" for c, r in named]
                       + [f"CASE WHEN {_PENDING_NO_SPAN} AND {_EFFECTIVE} >= {run_date} THEN 'pending_no_span' END",
                          "CASE WHEN county_code IS NULL THEN 'no_county' END"])
    return q.extract_ctes(run_date=run_date, stamp=stamp, enrollment=enrollment) + f""",
kept AS (SELECT *, {q.merge_lines('mail_line2', 'mail_line3')} AS addr2 FROM extract WHERE {keep}),
classified AS (SELECT *, {reason} AS reason, {disposition} AS disposition FROM kept),
layout AS (
  SELECT member_key, member_id, first_name, last_name, mail_line1 AS addr1, addr2, mail_city AS city,
         mail_state AS state, regexp_replace(mail_zip, '-$', '') AS zip, contract, pbp, segment, plan_name,
         county_code AS scc_code,
         CASE WHEN upper({q.trim('language')}) IN ({q.SPANISH_LIST}) THEN 'SPANISH' ELSE 'ENGLISH' END
           AS language,
         alternate_format, county_name AS county, physical_state, plan_state, record_id,
         {q.record_type_code('record_type')} AS record_type, material_id, replacement_id
  FROM kept
),
dup_ids AS (SELECT record_id FROM layout WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(*) > 1),
validated AS (
  SELECT member_key, errors, CAST(len(errors) AS INTEGER) AS n_errors FROM (
    SELECT member_key, list_filter({_field_checks()}, lambda m: m IS NOT NULL) AS errors FROM layout)
),
routed AS (
  SELECT c.*, v.errors, v.n_errors,
         list_filter([{faults}], lambda f: f IS NOT NULL) AS faults,
         CASE WHEN {suppress} THEN 'suppressed' WHEN {incomplete} OR v.n_errors > 0 THEN 'error'
              ELSE 'mail' END AS route
  FROM classified c JOIN validated v USING (member_key)
)"""


QUALITY_CTES = quality_ctes()

CLASSIFY_FALLOUT_SQL = f"WITH {QUALITY_CTES} SELECT member_key, contract, pbp, segment, disposition, reason " \
                       f"FROM classified"
VENDOR_LAYOUT_SQL = f"WITH {QUALITY_CTES} SELECT * FROM layout"
VALIDATE_FIELDS_SQL = f"WITH {QUALITY_CTES} SELECT * FROM validated"
ROUTE_RECORDS_SQL = f"WITH {QUALITY_CTES} SELECT member_key, contract, pbp, segment, route, reason FROM routed"
FALLOUT_REASON_COUNTS_SQL = (f"WITH {QUALITY_CTES} SELECT contract, pbp, segment, reason, disposition, "
                             f"count(*) AS n FROM classified GROUP BY ALL")
MEMBERSHIP_SUMMARY_SQL = (f"WITH {QUALITY_CTES} SELECT contract, pbp, segment, count(*) AS member_count "
                          f"FROM routed WHERE route = 'mail' GROUP BY ALL")
COUNT_RECONCILIATION_SQL = f"""
WITH {QUALITY_CTES}
SELECT contract, pbp, segment, count(*) AS affected, count(*) FILTER (WHERE route = 'mail') AS mailed,
       count(*) FILTER (WHERE route = 'error') AS error, count(*) FILTER (WHERE route = 'suppressed') AS suppressed
FROM routed GROUP BY ALL
"""
COUNTY_MEMBERSHIP_SQL = f"""
WITH {QUALITY_CTES},
keys AS (SELECT contract, pbp, segment, county_code, min(state) AS state, min(county_name) AS county_name
         FROM area_norm GROUP BY ALL),
counts AS (SELECT contract, pbp, segment, county_code, count(*) AS n FROM extract GROUP BY ALL)
SELECT k.contract, k.pbp, k.segment, k.county_code, k.state, k.county_name, coalesce(c.n, 0) AS member_count
FROM keys k LEFT JOIN counts c USING (contract, pbp, segment, county_code)
"""
MISSING_MAIL_DATES_SQL = f"""
WITH {QUALITY_CTES}
SELECT member_id, record_id FROM routed r
WHERE route = 'mail' AND NOT EXISTS (
  SELECT 1 FROM mail_receipts m WHERE {q.trim('m.record_id')} = r.record_id AND {q.trim('m.mail_date')} <> '')
"""
AFFECTED_MEMBERS_BY_PLAN_SQL = f"""
WITH {q.LATEST_ENROLLMENT}, {q.AREA_NORMALIZED}, info_d AS (SELECT DISTINCT * FROM member_info),
m AS (SELECT e.member_key, e.contract, e.pbp, {q.first_non_blank('e.segment')} AS segment, i.county_code
      FROM latest_enr e JOIN info_d i ON i.source_key = e.source_key AND i.member_key = e.member_key)
SELECT contract, pbp, segment, count(*) AS n FROM m
WHERE EXISTS (SELECT 1 FROM area_norm a WHERE a.contract = m.contract AND a.pbp = m.pbp AND a.segment = m.segment
              AND a.county_code = m.county_code)
GROUP BY ALL
"""
_PLAN_LISTED = "a.contract = b.contract AND a.pbp = b.pbp AND a.segment = b.segment"
AREA_DECISION_CONFLICTS_SQL = f"""
WITH {q.MEMBER_BASE_CTES}, {q.AREA_NORMALIZED},
answers AS (
  SELECT member_key, contract, pbp, segment, span_county_code, info_county_code, county_code, phys_state,
    CASE WHEN NOT {q.blank('span_county_code')} THEN EXISTS (
      SELECT 1 FROM area_norm a WHERE {_PLAN_LISTED} AND a.county_code = b.span_county_code) END AS by_span,
    CASE WHEN NOT {q.blank('info_county_code')} THEN EXISTS (
      SELECT 1 FROM area_norm a WHERE {_PLAN_LISTED} AND a.county_code = b.info_county_code) END AS by_info,
    CASE WHEN NOT {q.blank('county_code')} AND NOT {q.blank('phys_state')} THEN EXISTS (
      SELECT 1 FROM area_norm a WHERE {_PLAN_LISTED} AND a.county_code = b.county_code
        AND upper({q.trim('a.state')}) = upper({q.trim('b.phys_state')})) END AS by_address
  FROM base_geo b WHERE EXISTS (SELECT 1 FROM area_norm a WHERE {_PLAN_LISTED}))
SELECT * FROM answers
WHERE list_contains([by_span, by_info, by_address], TRUE) AND list_contains([by_span, by_info, by_address], FALSE)
"""
RECEIPT_SCAN_SQL = f"""
SELECT {q.trim('record_id')} AS record_id, mail_date AS mail_date_text,
       coalesce(CASE WHEN regexp_full_match(mail_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN try_strptime(mail_date, '%Y-%m-%d')::DATE END,
                CASE WHEN regexp_full_match(mail_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                     THEN try_strptime(mail_date, '%m/%d/%Y')::DATE END) AS mail_date,
       file_name
FROM mail_receipts
"""


def dropped_member_counts(spark: SparkSession, tables_dir: str,
                          run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Active members the extract loses for missing demographics, an unknown status or an unknown plan."""
    t = _tables(spark, tables_dir)
    latest = history.latest_enrollment(t.enrollment, run_date)
    return reports.dropped_member_counts(latest, t.member_info, t.member_status, t.plans)


DROPPED_MEMBER_COUNTS_SQL = f"""
WITH {q.LATEST_ENROLLMENT}
SELECT contract, pbp, reason, count(*) AS n_members FROM (
  SELECT e.contract, e.pbp,
         CASE WHEN NOT EXISTS (SELECT 1 FROM member_info i WHERE i.source_key = e.source_key
                               AND i.member_key = e.member_key) THEN 'no_demographics'
              WHEN NOT EXISTS (SELECT 1 FROM member_status s WHERE s.status = e.status) THEN 'unknown_status'
              WHEN NOT EXISTS (SELECT 1 FROM plan_pbp p WHERE p.contract = e.contract AND p.pbp = e.pbp)
                THEN 'unknown_plan' END AS reason
  FROM latest_enr e
) WHERE reason IS NOT NULL GROUP BY ALL
"""
