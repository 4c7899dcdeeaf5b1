"""Jobs of the member base and the mailing extracts.

Each job takes a Spark session and the folder holding the input tables and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
DuckDB SQL over the input tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areamail import config
from areamail.jobs import sql_parts as q
from areamail.operators import lookups
from areamail.operators.comparison import changed_values
from areamail.operators.history import joined_in_year, latest_enrollment
from areamail.plans import extract as plans
from areamail.plans import member_base as base
from areamail.session import tune_session
from areamail.sources.tables import read_member_tables


def _tables(spark: SparkSession, tables_dir: str, with_receipts: bool = False):
    tune_session(spark)
    return read_member_tables(spark, tables_dir, with_receipts=with_receipts)


def member_base(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Active members with plan, segment, both addresses, county and state (34 columns)."""
    return base.member_base(_tables(spark, tables_dir), run_date)


MEMBER_BASE_SQL = f"WITH {q.MEMBER_BASE_CTES} SELECT {q.MEMBER_BASE_SELECT} FROM base_geo"


def mailing_extract(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """The flagship 39-column extract: one row per affected active member, with letter materials."""
    return plans.mailing_extract(_tables(spark, tables_dir), config.RunConfig(run_date=run_date))


MAILING_EXTRACT_SQL = f"WITH {q.EXTRACT_CTES} SELECT * EXCLUDE (mail_line3) FROM extract"


def mailing_extract_basic(spark: SparkSession, tables_dir: str,
                          run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """The earlier 35-column extract (demographic county, exact-state materials only)."""
    return plans.mailing_extract_basic(_tables(spark, tables_dir), config.RunConfig(run_date=run_date))


MAILING_EXTRACT_BASIC_SQL = f"""
WITH {q.MEMBER_BASE_CTES}, {q.AREA_NORMALIZED}, {q.MATERIALS_TRIMMED}, {q.EXACT_MATERIAL},
b2 AS (
  SELECT b.* EXCLUDE (county_code),
         c.county_code, c.county_name, c.state AS county_state, s.state_name AS county_state_name
  FROM base b
  LEFT JOIN scc_counties c ON c.county_code = b.info_county_code
  LEFT JOIN states_d s ON s.state = c.state
  WHERE EXISTS (SELECT 1 FROM area_norm a WHERE a.contract = b.contract AND a.pbp = b.pbp
                AND a.segment = b.segment AND a.county_code = b.info_county_code)
)
SELECT b.member_key, b.member_id, b.effective_date, b.term_date, b.status_description, b.application_county,
       b.info_county_code, b.info_county_code_2, b.first_name, b.last_name, b.phys_line1, b.phys_line2,
       b.phys_city, b.phys_state, b.phys_zip, b.mail_line1, b.mail_line2, b.mail_city, b.mail_state,
       b.mail_zip, b.contract, b.pbp, b.segment, b.plan_name, b.county_code, b.raw_language AS language,
       b.alternate_format, b.county_name, b.phys_state AS physical_state, b.county_state,
       x.state_name AS plan_state, b.member_id || '{q.RECORD_INFIX}{q.STAMP}' AS record_id, x.record_type, x.material_id,
       x.replacement_id
FROM b2 b
LEFT JOIN mat_exact x ON x.contract = b.contract AND x.pbp = b.pbp AND x.segment = b.segment
                     AND x.state_name = b.county_state_name
"""


def extract_version_differences(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Every member and value that changes when the 39-column extract replaces the earlier one."""
    t, cfg = _tables(spark, tables_dir), config.RunConfig(run_date=run_date)
    return changed_values(plans.mailing_extract_basic(t, cfg), plans.mailing_extract(t, cfg), "member_key")


_CHANGES = "\nUNION ALL\n".join(
    f"SELECT o.member_key, '{c}' AS column_name, o.{c}::VARCHAR AS old_value, n.{c}::VARCHAR AS new_value "
    f"FROM earlier o JOIN newer n USING (member_key) WHERE o.{c} IS DISTINCT FROM n.{c}"
    for c in plans.BASIC_EXTRACT_COLUMNS if c != "member_key")
EXTRACT_VERSION_DIFFERENCES_SQL = f"""
WITH earlier AS ({MAILING_EXTRACT_BASIC_SQL}), newer AS ({MAILING_EXTRACT_SQL})
{_CHANGES}
UNION ALL SELECT member_key, 'member_key', member_key::VARCHAR, NULL FROM earlier ANTI JOIN newer USING (member_key)
UNION ALL SELECT member_key, 'member_key', NULL, member_key::VARCHAR FROM newer ANTI JOIN earlier USING (member_key)
"""


def new_enrollments(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Affected members who joined their plan in the year of the run date, as new members or from another plan."""
    t = _tables(spark, tables_dir)
    return joined_in_year(plans.mailing_extract(t, config.RunConfig(run_date=run_date)), t.enrollment, run_date.year)


_YEAR = config.DEFAULT_RUN_DATE.year
NEW_ENROLLMENTS_SQL = f"""
WITH {q.EXTRACT_CTES},
began AS (SELECT member_key, contract, pbp, {q.date10('effective_date')} AS since FROM enrollment
          WHERE source_key = '{config.MAIN_SOURCE}'),
dated AS (
  SELECT member_key, member_id, contract, pbp, segment,
         (SELECT min(since) FROM began b WHERE b.member_key = x.member_key AND b.contract = x.contract AND b.pbp = x.pbp) AS plan_since,
         (SELECT min(since) FROM began b WHERE b.member_key = x.member_key) AS member_since
  FROM extract x)
SELECT *, CASE WHEN year(member_since) = {_YEAR} THEN 'new_member' ELSE 'new_enrollment' END AS kind
FROM dated WHERE year(plan_since) = {_YEAR}
"""


def join_demographics(spark: SparkSession, tables_dir: str,
                      run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Each active member's enrollment with the demographics row of the same source."""
    t = _tables(spark, tables_dir)
    joined = base.join_demographics(latest_enrollment(t.enrollment, run_date), t.member_info)
    return joined.select("member_key", "source_key", "member_id", "contract", "pbp", "segment", "status",
                         "first_name", "last_name", "application_county",
                         F.col("info_county_code").alias("county_code"), "county_code_2", "language",
                         "accessibility_format")


JOIN_DEMOGRAPHICS_SQL = f"""
WITH {q.LATEST_ENROLLMENT}, info_d AS (SELECT DISTINCT * FROM member_info)
SELECT e.member_key, e.source_key, e.member_id, e.contract, e.pbp, e.segment, e.status, i.first_name,
       i.last_name, i.application_county, i.county_code, i.county_code_2, i.language, i.accessibility_format
FROM latest_enr e JOIN info_d i ON i.source_key = e.source_key AND i.member_key = e.member_key
"""


def join_dimensions(spark: SparkSession, tables_dir: str,
                    run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Status description and plan name of each active member; unknown codes drop out."""
    t = _tables(spark, tables_dir)
    members = base.join_demographics(latest_enrollment(t.enrollment, run_date), t.member_info)
    out = base.join_dimensions(members, t.member_status, t.plans)
    return out.select("member_key", "status", "status_description", "contract", "pbp", "plan_name")


JOIN_DIMENSIONS_SQL = f"""
WITH {q.LATEST_ENROLLMENT}, info_d AS (SELECT DISTINCT * FROM member_info)
SELECT e.member_key, e.status, s.description AS status_description, e.contract, e.pbp, p.plan_name
FROM latest_enr e
JOIN info_d i ON i.source_key = e.source_key AND i.member_key = e.member_key
JOIN member_status s ON s.status = e.status
JOIN plan_pbp p ON p.contract = e.contract AND p.pbp = e.pbp
"""


def join_latest(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Newest own-source addresses and newest county span of each active member."""
    t = _tables(spark, tables_dir)
    out = base.join_latest(latest_enrollment(t.enrollment, run_date), t.addresses, t.spans)
    return out.select("member_key", "phys_line1", "phys_line2", "phys_city", "phys_state", "phys_zip",
                      "mail_line1", "mail_line2", "mail_city", "mail_state", "mail_zip", "span_county_code")


JOIN_LATEST_SQL = f"""
WITH {q.LATEST_ENROLLMENT}, {q.LATEST_ADDRESS}, {q.LATEST_COUNTY_SPAN}
SELECT e.member_key, pa.line1 AS phys_line1, pa.line2 AS phys_line2, pa.city AS phys_city,
       pa.state AS phys_state, {q.format_zip('pa.zip', 'pa.zip4')} AS phys_zip,
       ma.line1 AS mail_line1, ma.line2 AS mail_line2, ma.city AS mail_city, ma.state AS mail_state,
       {q.format_zip('ma.zip', 'ma.zip4')} AS mail_zip, sc.county_code AS span_county_code
FROM latest_enr e
LEFT JOIN latest_addr pa ON pa.member_key = e.member_key AND pa.address_use = '{config.ADDRESS_PHYSICAL}'
                         AND pa.source_key = e.source_key
LEFT JOIN latest_addr ma ON ma.member_key = e.member_key AND ma.address_use = '{config.ADDRESS_MAILING}'
                         AND ma.source_key = e.source_key
LEFT JOIN latest_scc sc ON sc.member_key = e.member_key
"""


def service_area_filter(spark: SparkSession, tables_dir: str,
                        run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Members of the member base whose plan key and county are in the affected service area."""
    t = _tables(spark, tables_dir)
    members = base.member_base_wide(t, config.RunConfig(run_date=run_date), area=t.service_area)
    kept = lookups.service_area_filter(members, t.service_area)
    return kept.select("member_key", "contract", "pbp", "segment", "county_code")


SERVICE_AREA_FILTER_SQL = f"""
WITH {q.MEMBER_BASE_CTES}, {q.AREA_NORMALIZED}
SELECT member_key, contract, pbp, segment, county_code FROM base_geo b
WHERE EXISTS (SELECT 1 FROM area_norm a WHERE a.contract = b.contract AND a.pbp = b.pbp
              AND a.segment = b.segment AND a.county_code = b.county_code)
"""


def materials_exact(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Each active member's materials row for the state of the member's county."""
    t = _tables(spark, tables_dir)
    members = base.member_base(t, run_date)
    out = plans.materials_exact(members, t.materials)
    return out.select("member_key", F.col("exact_state_name").alias("state_name"),
                      F.col("exact_record_type").alias("record_type"),
                      F.col("exact_material_id").alias("material_id"),
                      F.col("exact_replacement_id").alias("replacement_id"))


MATERIALS_EXACT_SQL = f"""
WITH {q.MEMBER_BASE_CTES}, {q.MATERIALS_TRIMMED}, {q.EXACT_MATERIAL}
SELECT b.member_key, x.state_name, x.record_type, x.material_id, x.replacement_id
FROM base_geo b
LEFT JOIN mat_exact x ON x.contract = b.contract AND x.pbp = b.pbp AND x.segment = b.segment
                     AND x.state_name = b.county_state_name
"""


def materials_default(spark: SparkSession, tables_dir: str,
                      run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Each active member's plan-default materials row and the abbreviation of its state."""
    t = _tables(spark, tables_dir)
    members = base.member_base(t, run_date)
    out = plans.materials_default(members, t.materials, t.states)
    return out.select("member_key", F.col("default_state_name").alias("state_name"),
                      F.col("default_state").alias("state"), F.col("default_record_type").alias("record_type"),
                      F.col("default_material_id").alias("material_id"),
                      F.col("default_replacement_id").alias("replacement_id"))


MATERIALS_DEFAULT_SQL = f"""
WITH {q.MEMBER_BASE_CTES}, {q.MATERIALS_TRIMMED}, {q.DEFAULT_MATERIAL}
SELECT b.member_key, d.state_name, (SELECT s.state FROM state_of_name s WHERE s.state_name = d.state_name) AS state,
       d.record_type, d.material_id, d.replacement_id
FROM base_geo b
LEFT JOIN mat_default d ON d.contract = b.contract AND d.pbp = b.pbp AND d.segment = b.segment
"""


def resolve_materials(spark: SparkSession, tables_dir: str,
                      run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Physical state, plan state, record type, letter ID and insert ID of every active member."""
    t = _tables(spark, tables_dir)
    members = base.member_base(t, run_date)
    out = plans.resolve_materials(members, t.materials, t.states)
    return out.select("member_key", "physical_state", "plan_state", "record_type", "material_id",
                      "replacement_id")


RESOLVE_MATERIALS_SQL = f"""
WITH {q.MEMBER_BASE_CTES}, {q.MATERIALS_TRIMMED}, {q.EXACT_MATERIAL}, {q.DEFAULT_MATERIAL},
m AS (
  SELECT b.member_key,
         (b.phys_state IS NOT NULL AND b.county_state IS NOT NULL
          AND {q.trim('b.phys_state')} = {q.trim('b.county_state')}) AS agree,
         b.phys_state, x.state_name AS x_state_name, x.record_type AS x_record_type, x.material_id AS x_material_id,
         x.replacement_id AS x_replacement_id, d.state_name AS d_state_name, d.record_type AS d_record_type,
         d.material_id AS d_material_id, d.replacement_id AS d_replacement_id,
         (SELECT s.state FROM state_of_name s WHERE s.state_name = d.state_name) AS d_state
  FROM base_geo b
  LEFT JOIN mat_exact x ON x.contract = b.contract AND x.pbp = b.pbp AND x.segment = b.segment
                       AND x.state_name = b.county_state_name
  LEFT JOIN mat_default d ON d.contract = b.contract AND d.pbp = b.pbp AND d.segment = b.segment
)
SELECT member_key,
       CASE WHEN agree THEN phys_state ELSE d_state END AS physical_state,
       CASE WHEN agree THEN x_state_name ELSE d_state_name END AS plan_state,
       CASE WHEN agree THEN x_record_type ELSE d_record_type END AS record_type,
       CASE WHEN agree THEN x_material_id ELSE d_material_id END AS material_id,
       CASE WHEN agree THEN x_replacement_id ELSE d_replacement_id END AS replacement_id
FROM m
"""
