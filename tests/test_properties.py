"""Laws the mailing job must keep, checked on the smallest tables."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from areamail import config
from areamail.__main__ import main
from areamail.jobs import delivery, quality
from areamail.plans import run
from areamail.plans.extract import mailing_extract
from areamail.session import cluster_conf
from areamail.sources.tables import read_member_tables
from tests.conftest import rows_of, tables_dir

FOLDER = tables_dir("sf0.001")


def test_extract_has_one_row_per_member(spark):
    tables = read_member_tables(spark, FOLDER)
    df = mailing_extract(tables)
    assert df.count() == df.select("member_key").distinct().count() > 0


def test_result_does_not_depend_on_input_order_or_partitioning(spark):
    tables = read_member_tables(spark, FOLDER)
    shuffled = tables.replace(**{name: getattr(tables, name).repartition(5, F.rand(11))
                                 for name in ("enrollment", "member_info", "spans", "txns", "addresses")})
    assert rows_of(mailing_extract(shuffled)) == rows_of(mailing_extract(tables))


def test_routes_add_up_per_plan(spark):
    for r in quality.count_reconciliation(spark, FOLDER).collect():
        assert r.affected == r.mailed + r.error + r.suppressed


def test_mail_files_hold_the_summary_counts(spark):
    manifest = delivery.mailing_run(spark, FOLDER, out_dir=tempfile.mkdtemp(prefix="run-")).collect()
    mail = {(r.contract, r.pbp, r.segment): r.n_rows for r in manifest if r.kind == "mail"}
    summary = {(r.contract, r.pbp, r.segment): r.member_count
               for r in quality.membership_summary(spark, FOLDER).collect()}
    assert mail == summary
    assert [r.n_rows for r in manifest if r.kind == "summary"] == [len(summary)]


def test_rerunning_a_date_changes_neither_files_nor_ledger(spark):
    where = run.Locations(tempfile.mkdtemp(prefix="rerun-"))
    tables = read_member_tables(spark, FOLDER)
    first, second = config.DEFAULT_RUN_DATE, config.DEFAULT_NEXT_RUN_DATE
    run.mailing_run(spark, tables, where, config.RunConfig(run_date=first), only_recorded=True)
    once = rows_of(run.mailing_run(spark, tables, where, config.RunConfig(run_date=second), only_recorded=True))
    ledger_once = rows_of(run.read_ledger(spark, where.ledger_path))
    twice = rows_of(run.mailing_run(spark, tables, where, config.RunConfig(run_date=second), only_recorded=True))
    assert once == twice
    assert rows_of(run.read_ledger(spark, where.ledger_path)) == ledger_once
    keys = [r[:4] for r in ledger_once]
    assert len(keys) == len(set(keys))


def test_cluster_settings_scale_with_input():
    big = cluster_conf(100 * 1024 ** 4, executors=1000, cores_per_executor=8)
    small = cluster_conf(10 * 1024 ** 3, executors=10, cores_per_executor=4)
    assert int(big["spark.sql.shuffle.partitions"]) == 102_400
    assert int(small["spark.sql.shuffle.partitions"]) == 80
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_command_line_extract_writes_the_flagship_rows(spark):
    out = f"{tempfile.mkdtemp(prefix='cli-')}/extract.parquet"
    main(["extract", "--tables", FOLDER, "--out", out, "--date", "2025-10-01"])
    tables = read_member_tables(spark, FOLDER)
    assert rows_of(spark.read.parquet(out)) == rows_of(mailing_extract(tables))


def test_effective_since_limits_the_run_to_recent_enrollments(spark):
    tables = read_member_tables(spark, FOLDER)
    everyone = rows_of(run.mailing_run(spark, tables, run.Locations(tempfile.mkdtemp(prefix="since-")),
                                       config.RunConfig(), use_ledger=False))
    nobody = run.mailing_run(spark, tables, run.Locations(tempfile.mkdtemp(prefix="since-")),
                             config.RunConfig(effective_since=dt.date(9999, 1, 1)), use_ledger=False).collect()
    assert everyone and nobody == []
