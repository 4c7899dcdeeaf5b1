"""Shared pieces of the DuckDB check queries.

Each job in this package may carry a plain-SQL statement of what it returns,
written for DuckDB over the input tables registered as views under their own
names. The statements spell the rules out directly (all matching span pairs,
then a ranking), independent of the Spark plans, and the tests compare the two.
"""

from __future__ import annotations

from areamail import config

RUN_DATE = f"DATE '{config.DEFAULT_RUN_DATE.isoformat()}'"
# Domain values, spelled from the configuration.
RECORD_INFIX = f"_{config.RECORD_TAG}_"
SPANISH_LIST = ", ".join(f"'{code}'" for code in config.SPANISH_CODES)
NOT_ENROLLED = f"'{config.STATUS_NOT_ENROLLED}'"
PENDING = f"'{config.STATUS_PENDING}'"


def record_type_code(x: str) -> str:
    """Trimmed record type mapped to the vendor's template code; other values stay trimmed."""
    t = trim(x)
    return "CASE " + " ".join(f"WHEN {t} = '{k}' THEN '{v}'" for k, v in config.RECORD_TYPE_CODES.items()) + \
        f" ELSE {t} END"
STAMP = config.DEFAULT_RUN_DATE.strftime("%Y%m%d")
NEXT_RUN_DATE = f"DATE '{config.DEFAULT_NEXT_RUN_DATE.isoformat()}'"


def trim(x: str) -> str:
    """Strip leading and trailing white space of every kind."""
    return rf"regexp_replace({x}, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')"


def blank(x: str) -> str:
    """NULL or empty after trimming."""
    return f"({x} IS NULL OR {trim(x)} = '')"


def date10(x: str) -> str:
    """First ten characters read strictly as yyyy-MM-dd, else NULL."""
    head = f"substr({x}, 1, 10)"
    return (f"(CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({head}, '%Y-%m-%d')::DATE END)")


def pad(x: str, width: int) -> str:
    """Trimmed and left-padded with zeros to ``width``, never cut."""
    t = trim(x)
    return f"(CASE WHEN length({t}) < {width} THEN lpad({t}, {width}, '0') ELSE {t} END)"


def merge_lines(a: str, b: str) -> str:
    """The lines that are not blank, trimmed, with one space between them; NULL when both are."""
    return f"nullif(concat_ws(' ', nullif({trim(a)}, ''), nullif({trim(b)}, '')), '')"


def format_zip(z: str, p4: str) -> str:
    """ZIP, or ZIP-plus4 when the extension is not NULL."""
    return f"(CASE WHEN {p4} IS NULL THEN {z} ELSE {z} || '-' || {p4} END)"


def decode_format(x: str) -> str:
    """Accessibility format code to its text; anything else gives an empty string."""
    return ("(CASE " + " ".join(f"WHEN {x} = {k} THEN '{v}'" for k, v in config.ALTERNATE_FORMATS.items())
            + " ELSE '' END)")


def first_non_blank(x: str, default: str = config.DEFAULT_SEGMENT) -> str:
    """The trimmed value, or ``default`` when it is blank."""
    return f"(CASE WHEN {blank(x)} THEN '{default}' ELSE {trim(x)} END)"


AREA_NORMALIZED = f"""
area_norm AS (
  SELECT {trim('contract')} AS contract, {pad('pbp', 3)} AS pbp, {pad('segment', 3)} AS segment,
         {trim('state')} AS state, {trim('county_name')} AS county_name, {pad('county_code', 5)} AS county_code
  FROM service_area
)"""

MATERIALS_TRIMMED = f"""
mat_trim AS (
  SELECT {trim('plan_year')} AS plan_year, {trim('record_type')} AS record_type, {trim('contract')} AS contract,
         {trim('pbp')} AS pbp, {trim('segment')} AS segment, {trim('state_name')} AS state_name,
         {trim('material_id')} AS material_id, {trim('replacement_id')} AS replacement_id
  FROM materials
)"""

STATES_DISTINCT = """
state_pairs AS (SELECT state, state_name, count(*) AS n FROM state_counties GROUP BY state, state_name),
states_d AS (
  SELECT state, state_name FROM (
    SELECT *, row_number() OVER (PARTITION BY state ORDER BY n DESC, state_name ASC) AS rn FROM state_pairs)
  WHERE rn = 1
),
state_of_name AS (
  SELECT state_name, state FROM (
    SELECT *, row_number() OVER (PARTITION BY state_name ORDER BY n DESC, state ASC) AS rn FROM state_pairs)
  WHERE rn = 1
)"""

ENROLLMENT_ORDER = f"""{date10('effective_date')} DESC NULLS LAST, updated_at DESC NULLS LAST,
  member_id ASC NULLS LAST, contract ASC NULLS LAST, pbp ASC NULLS LAST, segment ASC NULLS LAST,
  status ASC NULLS LAST, term_date ASC NULLS LAST, effective_date ASC NULLS LAST"""


def latest_enrollment_cte(run_date: str = RUN_DATE, enrollment: str = "enrollment") -> str:
    """CTE ``latest_enr`` for a run date (SQL date literal) over an enrollment relation."""
    return f"""
latest_enr AS (
  SELECT source_key, member_key, member_id, contract, pbp, segment, effective_date, term_date, status, updated_at
  FROM (
    SELECT e.*, row_number() OVER (
      PARTITION BY member_key
      ORDER BY {ENROLLMENT_ORDER}) AS rn
    FROM {enrollment} e
    WHERE source_key = '{config.MAIN_SOURCE}' AND {date10('term_date')} > {run_date}
  ) WHERE rn = 1
)"""


LATEST_ENROLLMENT = latest_enrollment_cte()

QUALIFYING_TXNS = f"""
qual_txn AS (
  SELECT * FROM enrollment_txns
  WHERE trans_status = {config.TXN_COMPLETED_STATUS} AND (trans_code = '{config.TXN_SEGMENT_CODE}'
        OR (trans_code = '{config.TXN_REPLY_CODE}' AND reply_code = '{config.TXN_ACCEPTED_REPLY}'))
)"""

SPAN_PAIRS = """
pbp_segc AS (
  SELECT p.member_key, p.contract, p.value AS pbp, p.start_date, p.end_date,
         c.value AS segc_value, c.start_date AS segc_start, c.end_date AS segc_end
  FROM (SELECT * FROM enrollment_spans WHERE span_type = 'PBP') p
  LEFT JOIN (SELECT * FROM enrollment_spans WHERE span_type = 'SEGC') c
    ON c.member_key = p.member_key AND c.contract = p.contract
   AND c.start_date BETWEEN p.start_date AND p.end_date
),
pbp_segd AS (
  SELECT x.*, d.value AS segd_value, d.start_date AS segd_start
  FROM pbp_segc x
  LEFT JOIN (SELECT * FROM enrollment_spans WHERE span_type = 'SEGD') d
    ON d.member_key = x.member_key AND d.contract = x.contract
   AND d.start_date = coalesce(x.segc_start, x.start_date)
),
pbp_txn AS (
  SELECT x.*, t.segment AS txn_segment, t.effective_date AS txn_effective_date
  FROM pbp_segd x
  LEFT JOIN qual_txn t
    ON t.member_key = x.member_key AND t.contract = x.contract AND t.pbp = x.pbp
   AND t.effective_date BETWEEN x.start_date AND x.end_date
)"""

RESOLVED_SEGMENT = f"""
resolved AS (
  SELECT member_key, contract, pbp, segment, start_date AS span_start, end_date AS span_end
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY member_key, contract, pbp
      ORDER BY start_date DESC NULLS LAST, end_date DESC NULLS LAST, segc_start DESC NULLS LAST,
               txn_effective_date DESC NULLS LAST, segment ASC) AS rn
    FROM (
      SELECT *, CASE WHEN NOT {blank('segc_value')} THEN {trim('segc_value')}
                     WHEN NOT {blank('segd_value')} THEN {trim('segd_value')}
                     WHEN NOT {blank('txn_segment')} THEN {trim('txn_segment')}
                     ELSE '000' END AS segment
      FROM pbp_txn)
  ) WHERE rn = 1
)"""

LATEST_ADDRESS = f"""
latest_addr AS (
  SELECT member_key, address_use, source_key, start_date, line1, line2, line3, city, state, zip, zip4
  FROM (
    SELECT a.*, row_number() OVER (
      PARTITION BY member_key, address_use
      ORDER BY start_date DESC NULLS LAST, source_key ASC NULLS LAST, line1 ASC NULLS LAST,
               line2 ASC NULLS LAST, line3 ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST,
               zip ASC NULLS LAST, zip4 ASC NULLS LAST) AS rn
    FROM member_addresses a WHERE address_use IN ('{config.ADDRESS_PHYSICAL}', '{config.ADDRESS_MAILING}')
  ) WHERE rn = 1
)"""

LATEST_COUNTY_SPAN = """
latest_scc AS (
  SELECT member_key, value AS county_code, start_date, end_date
  FROM (
    SELECT s.*, row_number() OVER (
      PARTITION BY member_key
      ORDER BY start_date DESC NULLS LAST, end_date DESC NULLS LAST, value ASC NULLS LAST) AS rn
    FROM enrollment_spans s WHERE span_type = 'SCC'
  ) WHERE rn = 1
)"""

MEMBER_BASE = f"""
info_d AS (SELECT DISTINCT * FROM member_info),
base AS (
  SELECT e.member_key, e.member_id, e.effective_date, e.term_date, st.description AS status_description,
         i.application_county, i.county_code AS info_county_code, i.county_code_2 AS info_county_code_2,
         i.first_name, i.last_name,
         pa.line1 AS phys_line1, pa.line2 AS phys_line2, pa.city AS phys_city, pa.state AS phys_state,
         {format_zip('pa.zip', 'pa.zip4')} AS phys_zip,
         ma.line1 AS mail_line1, ma.line2 AS mail_line2, ma.line3 AS mail_line3, ma.city AS mail_city, ma.state AS mail_state,
         {format_zip('ma.zip', 'ma.zip4')} AS mail_zip,
         e.contract, e.pbp,
         coalesce(r.segment, {first_non_blank('e.segment')}) AS segment,
         r.span_start, r.span_end, p.plan_name,
         coalesce(sc.county_code, i.county_code) AS county_code, sc.county_code AS span_county_code,
         i.county_code AS fallback_county_code,
         coalesce(i.language, '{config.DEFAULT_LANGUAGE}') AS language, {decode_format('i.accessibility_format')} AS alternate_format,
         i.language AS raw_language, e.source_key
  FROM latest_enr e
  JOIN info_d i ON i.source_key = e.source_key AND i.member_key = e.member_key
  JOIN member_status st ON st.status = e.status
  JOIN plan_pbp p ON p.contract = e.contract AND p.pbp = e.pbp
  LEFT JOIN resolved r ON r.member_key = e.member_key AND r.contract = e.contract AND r.pbp = e.pbp
  LEFT JOIN latest_addr pa ON pa.member_key = e.member_key AND pa.address_use = '{config.ADDRESS_PHYSICAL}'
                          AND pa.source_key = e.source_key
  LEFT JOIN latest_addr ma ON ma.member_key = e.member_key AND ma.address_use = '{config.ADDRESS_MAILING}'
                          AND ma.source_key = e.source_key
  LEFT JOIN latest_scc sc ON sc.member_key = e.member_key
),
base_geo AS (
  SELECT b.*, c.county_name, c.state AS county_state, s.state_name AS county_state_name
  FROM base b
  LEFT JOIN scc_counties c ON c.county_code = b.county_code
  LEFT JOIN states_d s ON s.state = c.state
)"""

def member_base_ctes(run_date: str = RUN_DATE, enrollment: str = "enrollment") -> str:
    """CTEs ending in ``base_geo``: the member base for a run date over an enrollment relation."""
    return ",".join([latest_enrollment_cte(run_date, enrollment), QUALIFYING_TXNS, SPAN_PAIRS, RESOLVED_SEGMENT,
                     LATEST_ADDRESS, LATEST_COUNTY_SPAN, STATES_DISTINCT, MEMBER_BASE])


MEMBER_BASE_CTES = member_base_ctes()

MEMBER_BASE_SELECT = """
member_key, member_id, effective_date, term_date, status_description, application_county, info_county_code,
info_county_code_2, first_name, last_name, phys_line1, phys_line2, phys_city, phys_state, phys_zip,
mail_line1, mail_line2, mail_city, mail_state, mail_zip, contract, pbp, segment, span_start, span_end,
plan_name, county_code, span_county_code, fallback_county_code, language, alternate_format, county_name,
county_state, county_state_name"""

EXACT_MATERIAL = """
mat_exact AS (
  SELECT * FROM (
    SELECT m.*, row_number() OVER (
      PARTITION BY contract, pbp, segment, state_name
      ORDER BY material_id ASC NULLS LAST, replacement_id ASC NULLS LAST, record_type ASC NULLS LAST,
               plan_year ASC NULLS LAST) AS rn
    FROM mat_trim m) WHERE rn = 1
)"""

DEFAULT_MATERIAL = """
mat_default AS (
  SELECT contract, pbp, segment, state_name, plan_year, record_type, material_id, replacement_id FROM (
    SELECT m.*, row_number() OVER (
      PARTITION BY contract, pbp, segment
      ORDER BY state_name ASC NULLS LAST, material_id ASC NULLS LAST, replacement_id ASC NULLS LAST,
               record_type ASC NULLS LAST, plan_year ASC NULLS LAST) AS rn
    FROM mat_trim m) WHERE rn = 1
)"""

# The 39-column extract as CTE ``extract``; ``plan_state_from_county`` selects the federated variant.


def extract_ctes(plan_state_from_county: bool = False, run_date: str = RUN_DATE, stamp: str = STAMP,
                 enrollment: str = "enrollment") -> str:
    """CTEs ending in ``extract``; ``plan_state_from_county`` gives the federated variant."""
    exact_state = "coalesce(x.state_name, b.county_state_name)" if plan_state_from_county else "x.state_name"
    agree = (f"(b.phys_state IS NOT NULL AND b.county_state IS NOT NULL "
             f"AND {trim('b.phys_state')} = {trim('b.county_state')})")
    return ",".join([member_base_ctes(run_date, enrollment), AREA_NORMALIZED, MATERIALS_TRIMMED, EXACT_MATERIAL, DEFAULT_MATERIAL, f"""
affected AS (
  SELECT * FROM base_geo b
  WHERE EXISTS (SELECT 1 FROM area_norm a WHERE a.contract = b.contract AND a.pbp = b.pbp
                AND a.segment = b.segment AND a.county_code = b.county_code)
),
extract AS (
  SELECT b.member_key, b.member_id, b.effective_date, b.term_date, b.status_description, b.application_county,
         b.info_county_code, b.info_county_code_2, b.first_name, b.last_name, b.phys_line1, b.phys_line2,
         b.phys_city, b.phys_state, b.phys_zip, b.mail_line1, b.mail_line2, b.mail_city, b.mail_state,
         b.mail_zip, b.contract, b.pbp, b.segment, b.span_start, b.span_end, b.plan_name, b.county_code,
         b.span_county_code, b.fallback_county_code, b.language, b.alternate_format, b.county_name,
         CASE WHEN {agree} THEN b.phys_state
              ELSE (SELECT s.state FROM state_of_name s WHERE s.state_name = d.state_name) END AS physical_state,
         b.county_state,
         CASE WHEN {agree} THEN {exact_state} ELSE d.state_name END AS plan_state,
         b.member_id || '{RECORD_INFIX}{stamp}' AS record_id,
         CASE WHEN {agree} THEN x.record_type ELSE d.record_type END AS record_type,
         CASE WHEN {agree} THEN x.material_id ELSE d.material_id END AS material_id,
         CASE WHEN {agree} THEN x.replacement_id ELSE d.replacement_id END AS replacement_id, b.mail_line3
  FROM affected b
  LEFT JOIN mat_exact x ON x.contract = b.contract AND x.pbp = b.pbp AND x.segment = b.segment
                       AND x.state_name = b.county_state_name
  LEFT JOIN mat_default d ON d.contract = b.contract AND d.pbp = b.pbp AND d.segment = b.segment
)"""])


EXTRACT_CTES = extract_ctes()
