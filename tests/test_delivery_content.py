"""The written mail and error files hold exactly the routed rows in vendor layout, values unchanged."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from areamail.jobs import delivery
from areamail.jobs.quality import QUALITY_CTES
from areamail.jobs.sql_parts import STAMP
from areamail.operators.quality import VENDOR_FIELDS
from tests.conftest import assert_same_rows, duck, tables_dir

_LAYOUT = ", ".join(f"l.{f}" for f in VENDOR_FIELDS)
_FILE = "'2026SAR_Mailing_Fulfillment_' || r.contract || '_' || r.pbp || '_' || r.segment || '_" + STAMP
EXPECTED_SQL = f"""
WITH {QUALITY_CTES}
SELECT {_FILE}.csv' AS file_name, {_LAYOUT}, NULL AS errors
FROM routed r JOIN layout l USING (member_key) WHERE r.route = 'mail'
UNION ALL
SELECT {_FILE}_error.csv', {_LAYOUT},
       array_to_string(r.errors || r.faults, '; ')
FROM routed r JOIN layout l USING (member_key) WHERE r.route = 'error'
"""


def _blank_as_empty(row):
    return tuple("" if v is None else v for v in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_files_hold_the_routed_rows(spark, folder):
    path = tables_dir(folder)
    out = tempfile.mkdtemp(prefix="content-")
    delivery.mailing_run(spark, path, out_dir=out).collect()
    written = f"{out}/deliveries/{STAMP}"
    schema = ", ".join(f"{f} string" for f in VENDOR_FIELDS + ["errors"])
    files = (spark.read.schema(schema).options(sep="\t", header="true", multiLine="true", quote='"', escape='"')
             .csv(f"{written}/*.csv").select(F.col("_metadata.file_name").alias("file_name"), "*"))
    got = [_blank_as_empty(r) for r in files.collect()]
    expected = [_blank_as_empty(r) for r in duck(path).sql(EXPECTED_SQL).fetchall()]
    assert len(got) == len(expected) > 0
    assert_same_rows(got, expected)
