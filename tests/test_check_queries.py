"""Every job that has a DuckDB statement returns exactly that statement's rows.

The statements spell the rules out literally (all span pairs, then ranking),
so they check the Spark plans, which avoid those pair fan-outs.
"""

from __future__ import annotations

import pytest

from areamail.jobs import columns, delivery, extract, history, quality, storage, streams
from tests.conftest import assert_matches_sql, tables_dir

MODULES = [columns, history, extract, quality, delivery, streams, storage]


def _cases():
    for module in MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(module, name, None)):
                    yield module, name


CASES = list(_cases())
# The edge-case tables run through the jobs whose rules touch dirty values.
ODD = {"mailing_extract", "mailing_extract_basic", "member_base", "resolve_segment", "join_latest",
       "latest_enrollment", "route_records", "validate_fields", "county_membership", "geography_lookup",
       "materials_coverage_gaps", "pad_codes", "parse_date_prefix", "receipt_scan", "missing_mail_dates",
       "unparsable_term_dates", "transaction_range_join", "resolve_materials", "vendor_files",
       "mail_receipt_stream", "requirements_mailing_run", "vendor_layout",
       "letter_coverage", "area_decision_conflicts", "extract_version_differences", "new_enrollments",
       "receipt_exceptions"}


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql_smallest_scale(spark, module, name):
    folder = tables_dir("sf0.001")
    assert_matches_sql(getattr(module, name)(spark, folder), folder, getattr(module, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("module,name", [c for c in CASES if c[1] in ODD],
                         ids=[n for _, n in CASES if n in ODD])
def test_matches_sql_edge_cases(spark, module, name):
    folder = tables_dir("odd")
    assert_matches_sql(getattr(module, name)(spark, folder), folder, getattr(module, f"{name.upper()}_SQL"))


def test_every_job_with_sql_is_covered():
    assert len(CASES) >= 60
