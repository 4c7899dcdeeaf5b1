"""Declared schemas of every input table and of the ledger.

Codes (contract, PBP, segment, county) are strings, never integers, so leading
zeros survive. Dates inside enrollment rows are text and parsed on use.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _ddl(spec: str) -> T.StructType:
    """Parse a DDL column list into a StructType."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name](), True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType,
    "bigint": T.LongType,
    "int": T.IntegerType,
    "date": T.DateType,
    "timestamp_ntz": T.TimestampNTZType,
}


ENROLLMENT = _ddl(
    "source_key string, member_key bigint, member_id string, contract string, pbp string, "
    "segment string, effective_date string, term_date string, status string, updated_at timestamp_ntz")
MEMBER_INFO = _ddl(
    "source_key string, member_key bigint, first_name string, last_name string, "
    "application_county string, county_code string, county_code_2 string, language string, "
    "accessibility_format int")
MEMBER_STATUS = _ddl("status string, description string")
ENROLLMENT_SPANS = _ddl(
    "member_key bigint, contract string, beneficiary_id string, span_type string, value string, "
    "start_date date, end_date date, modified_at timestamp_ntz, created_at timestamp_ntz")
ENROLLMENT_TXNS = _ddl(
    "txn_id bigint, member_key bigint, contract string, pbp string, segment string, "
    "effective_date date, trans_code string, reply_code string, trans_status int, "
    "created_at timestamp_ntz")
PLAN_PBP = _ddl(
    "contract string, pbp string, plan_name string, plan_type string, effective_year int")
SCC_COUNTIES = _ddl("county_code string, county_name string, state string")
STATE_COUNTIES = _ddl("state string, state_name string, county_name string")
SERVICE_AREA = _ddl(
    "contract string, pbp string, segment string, state string, county_name string, county_code string")
MATERIALS = _ddl(
    "plan_year string, record_type string, contract string, pbp string, segment string, "
    "state_name string, material_id string, replacement_id string")
MAIL_RECEIPTS = _ddl(
    "record_id string, mail_date string, file_name string, received_at timestamp_ntz")
MEMBER_ADDRESSES = _ddl(
    "source_key string, member_key bigint, address_use string, start_date date, line1 string, "
    "line2 string, line3 string, city string, state string, zip string, zip4 string")

# Ledger of mailed members, one partition per run date.
LEDGER = _ddl(
    "member_key bigint, contract string, pbp string, segment string, member_id string, record_id string, "
    "run_date date")

TABLES = {
    "enrollment": ENROLLMENT,
    "member_info": MEMBER_INFO,
    "member_status": MEMBER_STATUS,
    "enrollment_spans": ENROLLMENT_SPANS,
    "enrollment_txns": ENROLLMENT_TXNS,
    "plan_pbp": PLAN_PBP,
    "scc_counties": SCC_COUNTIES,
    "state_counties": STATE_COUNTIES,
    "service_area": SERVICE_AREA,
    "materials": MATERIALS,
    "mail_receipts": MAIL_RECEIPTS,
    "member_addresses": MEMBER_ADDRESSES,
}

# Tables whose size does not grow with membership.
LOOKUP_TABLES = ("member_status", "plan_pbp", "scc_counties", "state_counties", "service_area", "materials")
