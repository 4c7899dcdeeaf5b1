"""Plan shape of the flagship extract as it would run at scale (no automatic broadcast of member data)."""

from __future__ import annotations

import re

import pytest

from pyspark.sql import functions as F

from areamail.jobs import extract, quality
from areamail.jobs import history as history_jobs
from areamail.operators import history
from tests.conftest import tables_dir


@pytest.fixture()
def scale_plan(spark):
    """Physical plans with adaptive re-planning and size-based broadcast off, so every join shows its shuffles."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}

    def plan(job):
        df = job(spark, tables_dir("sf0.001"))
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return df._jdf.queryExecution().executedPlan().toString()
    yield plan
    for key, value in saved.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("job", [extract.mailing_extract, quality.route_records])
def test_no_cartesian_nested_loop_or_python(scale_plan, job):
    plan = scale_plan(job)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_member_tables_are_reduced_before_their_member_shuffle(scale_plan):
    plan = scale_plan(extract.mailing_extract)
    lines = plan.split("\n")
    repartitions = [i for i, line in enumerate(lines) if "REPARTITION_BY_COL" in line]
    assert repartitions
    for i in repartitions:
        j = i + 1
        while re.search(r"\+- (\*\(\d+\) )?(Project|Filter|Window |Sort )", lines[j]):
            j += 1
        assert re.search(r"WindowGroupLimit|Aggregate", lines[j]), lines[j]
    # The newest-row rankings send at most one row per key and task through their shuffles.
    assert plan.count("WindowGroupLimit") >= 8


def test_filters_reach_the_span_scan(scale_plan):
    plan = scale_plan(extract.mailing_extract)
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "span_type" in line]
    assert scans
    for scan in scans:
        assert "PushedFilters: [IsNotNull(span_type)" in scan or "PushedFilters: [In(span_type" in scan \
            or "EqualTo(span_type" in scan
        assert "beneficiary_id" not in scan.split("ReadSchema:")[1]


def test_small_lookups_are_broadcast_by_default(spark):
    plan = extract.mailing_extract(spark, tables_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 5


def test_routing_reads_demographics_once(scale_plan):
    plan = scale_plan(quality.route_records)
    assert sum("FileScan parquet" in line and "first_name" in line for line in plan.split("\n")) == 1


def test_addresses_are_joined_after_the_area_test(spark):
    df = extract.mailing_extract(spark, tables_dir("sf0.001"))
    lines = df._jdf.queryExecution().optimizedPlan().toString().split("\n")
    depth = [len(re.match(r"[ :+|-]*", line)[0]) for line in lines]
    address = next(i for i, line in enumerate(lines) if "Relation" in line and "address_use" in line)
    join = max(i for i in range(address) if "Join LeftOuter" in lines[i]
               and all(depth[j] > depth[i] for j in range(i + 1, address + 1)))
    area = [i for i in range(join, address) if "Join LeftSemi" in lines[i] and "_area_county" in lines[i]]
    assert area


def test_busy_member_is_split_in_range_joins(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "true",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    saved = {k: spark.conf.get(k) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        day = "date_add(date'2025-01-01', cast(id % 300 as int))"
        left = spark.range(0, 30000, 1, 8).selectExpr("if(id % 3 = 0, 0, id) AS k", f"{day} AS s", f"{day} AS e", "id")
        right = spark.range(0, 3000, 1, 4).selectExpr("id AS k", "date'2025-01-01' AS p")
        joined = history.range_join(left, right, ["k"], "s", "e", "p")
        tasks = {r[0] for r in joined.where("k = 0").select(F.spark_partition_id()).distinct().collect()}
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    assert len(tasks) > 1


@pytest.mark.parametrize("job", [extract.mailing_extract, extract.member_base, history_jobs.resolve_segment])
def test_the_largest_table_is_scanned_once(job, scale_plan):
    assert sum("FileScan parquet" in line and "span_type" in line for line in scale_plan(job).split("\n")) == 1


def test_segments_are_resolved_with_one_sort_of_member_rows(scale_plan):
    assert "Window" not in scale_plan(history_jobs.resolve_segment)
