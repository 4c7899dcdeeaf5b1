"""Run settings of the service-area mailing job.

Every value a data team may need to change between campaigns lives here, so the
operators take them as arguments instead of hard-coding them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Default run date of the campaign; callers normally pass their own.
DEFAULT_RUN_DATE = dt.date(2025, 10, 1)
# Second daily run used by the incremental job when no date is given.
DEFAULT_NEXT_RUN_DATE = dt.date(2025, 10, 15)
# Open-ended enrollments carry this term date.
FAR_FUTURE = dt.date(9999, 12, 31)

# Source system whose enrollment and address rows count as the member's own.
MAIN_SOURCE = "210"
# Tag placed inside every vendor record ID.
RECORD_TAG = "SAR"

# Accessibility format codes and the alternate-format text the vendor expects.
ALTERNATE_FORMATS = {1: "Braille", 2: "Large Print", 3: "Audio CD", 4: "Data CD"}

# Member language codes that mean Spanish; everything else is English.
SPANISH_CODES = ("SPA", "ES", "SPANISH")

# Materials record type to the vendor's letter-template code.
RECORD_TYPE_CODES = {"MA-Only": "SAR_MA", "MAPD": "SAR_MAPD", "DSNP": "SAR_DSNP"}

# Transactions that may supply a segment: completed status, code 61, or code 80 with reply 287.
TXN_COMPLETED_STATUS = 5
TXN_SEGMENT_CODE = "61"
TXN_REPLY_CODE = "80"
TXN_ACCEPTED_REPLY = "287"

# Enrollment statuses kept by the optional status allow-list.
DEFAULT_ALLOWED_STATUSES = ("1", "2")
# PBPs starting with this prefix are employer group plans.
GROUP_PLAN_PREFIX = "8"
# Address uses: physical and mailing address.
ADDRESS_PHYSICAL = "1"
ADDRESS_MAILING = "2"
# Member ID suffix that once marked records to suppress.
SUPPRESSION_ID_SUFFIX = "XX"
# Default segment when no source supplies one.
DEFAULT_SEGMENT = "000"
# Default language when the member has none.
DEFAULT_LANGUAGE = "ENG"

# Status descriptions the classifier and router look at.
STATUS_NOT_ENROLLED = "Not Enrolled"
STATUS_PENDING = "Pending"

# Delivery file names.
MAIL_FILE_PREFIX = "2026SAR_Mailing_Fulfillment"
ERROR_FILE_SUFFIX = "_error"
SUMMARY_PREFIX = "SAR_Summary"
MISSING_MAIL_DATE_PREFIX = "SAR_MissingMailDate"

# Return address printed on the envelope; not part of the vendor layout, so unset by default.
RETURN_ADDRESS: str | None = None

# Code widths of the fixed-width plan and county codes.
PBP_WIDTH = 3
SEGMENT_WIDTH = 3
COUNTY_WIDTH = 5

# JDBC bulk-load settings: rows per batch and concurrent connections.
JDBC_BATCH_SIZE = 50_000
JDBC_WRITE_PARTITIONS = 1


@dataclass(frozen=True)
class RunConfig:
    """Settings of one run of the mailing job."""

    run_date: dt.date = DEFAULT_RUN_DATE
    source_key: str = MAIN_SOURCE
    record_tag: str = RECORD_TAG
    mail_prefix: str = MAIL_FILE_PREFIX
    summary_prefix: str = SUMMARY_PREFIX
    missing_prefix: str = MISSING_MAIL_DATE_PREFIX
    spanish_codes: tuple[str, ...] = SPANISH_CODES
    split_by_segment: bool = True
    # When set, a run only mails members whose enrollment became effective on or after this date.
    effective_since: dt.date | None = None
    # Leave out members whose enrollment already has an end date.
    open_ended_only: bool = False
    # Leave out enrollments in employer group plans.
    exclude_group_plans: bool = False
    # When set, only enrollments with one of these status codes count.
    allowed_statuses: tuple[str, ...] | None = None

    @property
    def stamp(self) -> str:
        """The run date as eight digits, as used in file names and record IDs."""
        return self.run_date.strftime("%Y%m%d")
