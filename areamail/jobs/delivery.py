"""Jobs that write delivery files, reports and the ledger, and read them back.

Each job writes into a fresh folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``) unless the caller names one, and returns
what it reads back from the written files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areamail import config
from areamail.jobs import sql_parts as q
from areamail.jobs.extract import _tables
from areamail.jobs.quality import MISSING_MAIL_DATES_SQL, QUALITY_CTES, RECEIPT_SCAN_SQL, quality_ctes
from areamail.operators import quality, reports
from areamail.operators.quality import VENDOR_FIELDS
from areamail.operators.ranking import asc, top_per_key
from areamail.plans import run
from areamail.plans.extract import letter_rows
from areamail.session import work_dir
from areamail.sources import files


def _locations(spark: SparkSession, name: str, out_dir: str | None) -> run.Locations:
    return run.Locations(out_dir or work_dir(spark, name))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _deliver(spark: SparkSession, tables_dir: str, cfg: config.RunConfig, where: run.Locations,
             kinds: tuple[str, ...]) -> DataFrame:
    t = _tables(spark, tables_dir)
    work = files.Staging(spark, f"{where.root}/work")
    try:
        routed = run.routed_rows(spark, t, cfg, work)
        return run.write_deliveries(spark, routed, where.deliveries(cfg.stamp), cfg, kinds=kinds)
    finally:
        work.close()


def vendor_files(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE,
                 out_dir: str | None = None) -> DataFrame:
    """One dated, tab-delimited mail file per plan key; returns the files read back."""
    cfg = config.RunConfig(run_date=run_date)
    where = _locations(spark, "vendor-files", out_dir)
    manifest = _deliver(spark, tables_dir, cfg, where, ("mail",))
    return manifest.select("file_name", "contract", "pbp", "segment", "n_rows")


def vendor_files_two_key(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE,
                         out_dir: str | None = None) -> DataFrame:
    """One mail file per contract and PBP, holding all its segments; returns the files read back."""
    cfg = config.RunConfig(run_date=run_date, split_by_segment=False)
    where = _locations(spark, "vendor-files-two-key", out_dir)
    manifest = _deliver(spark, tables_dir, cfg, where, ("mail",))
    return manifest.select("file_name", "contract", "pbp", "n_rows")


def error_files(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE,
                out_dir: str | None = None) -> DataFrame:
    """Per-plan error files in the mail layout plus what is wrong; returns the files read back."""
    cfg = config.RunConfig(run_date=run_date)
    where = _locations(spark, "error-files", out_dir)
    manifest = _deliver(spark, tables_dir, cfg, where, ("error",))
    return manifest.select("file_name", "contract", "pbp", "segment", "n_rows")


def report_files(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE,
                 out_dir: str | None = None) -> DataFrame:
    """The summary and the missing-mail-date report as one dated comma-delimited file each."""
    cfg = config.RunConfig(run_date=run_date)
    where = _locations(spark, "report-files", out_dir)
    t = _tables(spark, tables_dir, with_receipts=True)
    work = files.Staging(spark, f"{where.root}/work")
    try:
        routed = run.routed_rows(spark, t, cfg, work)
        outbound = routed.where(F.col("route") == "mail")
        summary_name = f"{cfg.summary_prefix}_{cfg.stamp}.csv"
        missing_name = f"{cfg.missing_prefix}_{cfg.stamp}.csv"
        return run.write_reports(
            spark, where.reports(cfg.stamp),
            {summary_name: reports.membership_summary(routed),
             missing_name: reports.missing_mail_dates(outbound, t.receipts)},
            order={summary_name: ["contract", "pbp", "segment"], missing_name: ["record_id"]})
    finally:
        work.close()


def mailing_run(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE,
                out_dir: str | None = None) -> DataFrame:
    """The whole daily job; returns one row per written file."""
    cfg = config.RunConfig(run_date=run_date)
    where = _locations(spark, "mailing-run", out_dir)
    return run.mailing_run(spark, _tables(spark, tables_dir), where, cfg)


def requirements_mailing_run(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE,
                             out_dir: str | None = None, open_ended_only: bool = True, exclude_group_plans: bool = True,
                             allowed_statuses: tuple[str, ...] | None = config.DEFAULT_ALLOWED_STATUSES) -> DataFrame:
    """The whole mailing under the written member rules; returns every row of the files, read back.

    Left out are members with a future disenrollment, in an employer group plan or with
    an unlisted status, judged by their newest row. Each rule can be switched off.
    """
    cfg = config.RunConfig(run_date=run_date, open_ended_only=open_ended_only, exclude_group_plans=exclude_group_plans,
                           allowed_statuses=allowed_statuses)
    where = _locations(spark, "requirements-mailing-run", out_dir)
    run.mailing_run(spark, _tables(spark, tables_dir), where, cfg, use_ledger=False)
    return run.read_delivery(spark, where.deliveries(cfg.stamp), cfg)


def delivery_manifest(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE,
                      out_dir: str | None = None) -> DataFrame:
    """Runs the daily job, then reads its delivery folder back: rows per mail and error file."""
    cfg = config.RunConfig(run_date=run_date)
    where = _locations(spark, "delivery-manifest", out_dir)
    run.mailing_run(spark, _tables(spark, tables_dir), where, cfg)
    return files.read_back(spark, where.deliveries(cfg.stamp), "\t")


def mail_date_reconciliation(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE,
                             out_dir: str | None = None) -> DataFrame:
    """Mailed records with no vendor mail date, read from the written mail files; also written as a report."""
    cfg = config.RunConfig(run_date=run_date)
    where = _locations(spark, "mail-date-reconciliation", out_dir)
    t = _tables(spark, tables_dir, with_receipts=True)
    run.mailing_run(spark, t, where, cfg)
    outbound = run.read_mail_files(spark, where.deliveries(cfg.stamp), cfg)
    missing = reports.missing_mail_dates(outbound, t.receipts)
    name = f"{cfg.missing_prefix}_{cfg.stamp}.csv"
    run.write_reports(spark, where.reports(cfg.stamp), {name: missing}, order={name: ["record_id"]})
    return run.read_report(spark, f"{where.reports(cfg.stamp)}/{name}", "member_id string, record_id string")


def daily_new_members(spark: SparkSession, tables_dir: str, first: dt.date = config.DEFAULT_RUN_DATE,
                      second: dt.date = config.DEFAULT_NEXT_RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """Runs the first and the second day; returns the members the second day mails for the first time."""
    where = _locations(spark, "daily-new-members", out_dir)
    t = _tables(spark, tables_dir)
    for day in (first, second):
        run.mailing_run(spark, t, where, config.RunConfig(run_date=day), only_recorded=True)
    ledger = run.read_ledger(spark, where.ledger_path)
    return ledger.where(F.col("run_date") == F.lit(second)).select(
        "member_key", "member_id", "contract", "pbp", "segment", "record_id")


def ledger_merge(spark: SparkSession, tables_dir: str, first: dt.date = config.DEFAULT_RUN_DATE,
                 second: dt.date = config.DEFAULT_NEXT_RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """Runs the first day, the second day and the second day again; returns the ledger."""
    where = _locations(spark, "ledger-merge", out_dir)
    t = _tables(spark, tables_dir)
    for day in (first, second, second):
        run.mailing_run(spark, t, where, config.RunConfig(run_date=day), only_recorded=True)
    return run.read_ledger(spark, where.ledger_path).select(
        "member_key", "contract", "pbp", "segment", "run_date", "record_id")


def letter_coverage(spark: SparkSession, tables_dir: str, first: dt.date = config.DEFAULT_RUN_DATE,
                    second: dt.date = config.DEFAULT_NEXT_RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """Runs both days; returns what became of the letter of every member affected on the second."""
    where = _locations(spark, "letter-coverage", out_dir)
    t = _tables(spark, tables_dir, with_receipts=True)
    for day in (first, second):
        run.mailing_run(spark, t, where, config.RunConfig(run_date=day), only_recorded=True)
    affected = _stored(letter_rows(run.visible_before(t, second), config.RunConfig(run_date=second)), f"{where.root}/affected")
    ledger = top_per_key(run.campaign_ledger(spark, where), run.MEMBER_PLAN, [asc("run_date"), asc("record_id")])
    unmailed = quality.route(run.not_yet_mailed(affected, ledger, second), second)
    return reports.letter_coverage(affected, unmailed, ledger, t.receipts)


def receipt_exceptions(spark: SparkSession, tables_dir: str, first: dt.date = config.DEFAULT_RUN_DATE,
                       second: dt.date = config.DEFAULT_NEXT_RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """Runs both days; returns the letters reported as mailed that no mail file asked for, and why they don't match."""
    where = _locations(spark, "receipt-exceptions", out_dir)
    t = _tables(spark, tables_dir, with_receipts=True)
    for day in (first, second):
        run.mailing_run(spark, t, where, config.RunConfig(run_date=day), only_recorded=True)
    return reports.receipt_exceptions(t.receipts, run.campaign_ledger(spark, where), t.enrollment)


# ---------------------------------------------------------------------------
# Check statements: what the written files must hold, from the routed rows.

def _file_sql(keys: str, suffix: str) -> str:
    parts = " || '_' || ".join(keys.split(", "))
    return f"'{config.MAIL_FILE_PREFIX}_' || {parts} || '_{q.STAMP}{suffix}.csv'"


_PER_PLAN = "contract, pbp, segment"
VENDOR_FILES_SQL = (f"WITH {QUALITY_CTES} SELECT {_file_sql(_PER_PLAN, '')} AS file_name, contract, pbp, segment, "
                    f"count(*) AS n_rows FROM routed WHERE route = 'mail' GROUP BY ALL")
ERROR_FILES_SQL = (f"WITH {QUALITY_CTES} SELECT {_file_sql(_PER_PLAN, '_error')} AS file_name, contract, pbp, "
                   f"segment, count(*) AS n_rows FROM routed WHERE route = 'error' GROUP BY ALL")
VENDOR_FILES_TWO_KEY_SQL = (f"WITH {QUALITY_CTES} SELECT {_file_sql('contract, pbp', '')} AS file_name, contract, "
                            f"pbp, count(*) AS n_rows FROM routed WHERE route = 'mail' GROUP BY ALL")
REPORT_FILES_SQL = f"""
WITH {QUALITY_CTES}
SELECT '{config.SUMMARY_PREFIX}_{q.STAMP}.csv' AS file_name,
       (SELECT count(DISTINCT (contract, pbp, segment)) FROM routed WHERE route = 'mail') AS n_rows
UNION ALL
SELECT '{config.MISSING_MAIL_DATE_PREFIX}_{q.STAMP}.csv',
       (SELECT count(*) FROM routed r WHERE route = 'mail' AND NOT EXISTS (
          SELECT 1 FROM mail_receipts m WHERE {q.trim('m.record_id')} = r.record_id AND {q.trim('m.mail_date')} <> ''))
"""
MAILING_RUN_SQL = f"""
WITH {QUALITY_CTES}
SELECT {_file_sql(_PER_PLAN, '')} AS file_name, 'mail' AS kind, contract, pbp, segment, count(*) AS n_rows
FROM routed WHERE route = 'mail' GROUP BY ALL
UNION ALL
SELECT {_file_sql(_PER_PLAN, '_error')}, 'error', contract, pbp, segment, count(*)
FROM routed WHERE route = 'error' GROUP BY ALL
UNION ALL
SELECT '{config.SUMMARY_PREFIX}_{q.STAMP}.csv', 'summary', NULL, NULL, NULL, count(DISTINCT (contract, pbp, segment))
FROM routed WHERE route = 'mail' HAVING count(*) > 0
"""
_ELIGIBLE = f"""(SELECT * FROM enrollment WHERE source_key = '{config.MAIN_SOURCE}' QUALIFY row_number() OVER (
  PARTITION BY member_key ORDER BY {q.ENROLLMENT_ORDER}) = 1
  AND {q.date10('term_date')} >= DATE '{config.FAR_FUTURE}' AND pbp NOT LIKE '{config.GROUP_PLAN_PREFIX}%'
  AND status IN {config.DEFAULT_ALLOWED_STATUSES})"""
_WRITTEN_FIELDS = ", ".join(f"nullif(l.{f}, '') AS {f}" for f in VENDOR_FIELDS)
REQUIREMENTS_MAILING_RUN_SQL = f"""
WITH {quality_ctes(enrollment=_ELIGIBLE)}
SELECT '{config.MAIL_FILE_PREFIX}_' || r.contract || '_' || r.pbp || '_' || r.segment || '_{q.STAMP}'
         || CASE WHEN route = 'error' THEN '{config.ERROR_FILE_SUFFIX}' ELSE '' END || '.csv' AS file_name,
       {_WRITTEN_FIELDS}, CASE WHEN route = 'error' THEN array_to_string(r.errors || r.faults, '; ') END AS errors
FROM routed r JOIN layout l USING (member_key) WHERE route IN ('mail', 'error')
"""
DELIVERY_MANIFEST_SQL = f"""
WITH {QUALITY_CTES}
SELECT {_file_sql(_PER_PLAN, '')} AS file_name, count(*) AS n_rows FROM routed WHERE route = 'mail' GROUP BY ALL
UNION ALL
SELECT {_file_sql(_PER_PLAN, '_error')}, count(*) FROM routed WHERE route = 'error' GROUP BY ALL
"""
MAIL_DATE_RECONCILIATION_SQL = MISSING_MAIL_DATES_SQL


def day_ctes(day: dt.date, keep: str = "TRUE") -> str:
    """CTEs of a run on ``day``, which sees enrollment rows recorded before the next day."""
    visible = (f"(SELECT * FROM enrollment WHERE updated_at < "
               f"TIMESTAMP '{(day + dt.timedelta(days=1)).isoformat()} 00:00:00')")
    return quality_ctes(f"DATE '{day.isoformat()}'", day.strftime("%Y%m%d"), visible, keep)


_MAILED = "SELECT * FROM routed WHERE route = 'mail'"
_FIRST, _SECOND = config.DEFAULT_RUN_DATE, config.DEFAULT_NEXT_RUN_DATE
FIRST_DAY = f"first_day AS (WITH {day_ctes(_FIRST)} {_MAILED})"
NOT_MAILED_ON_FIRST = ("NOT EXISTS (SELECT 1 FROM first_day f WHERE f.member_key = extract.member_key "
                       "AND f.contract = extract.contract AND f.pbp = extract.pbp AND f.segment = extract.segment)")
_TWO_DAYS = f"""
{FIRST_DAY},
second_day AS (WITH {day_ctes(_SECOND, NOT_MAILED_ON_FIRST)} {_MAILED})"""
DAILY_NEW_MEMBERS_SQL = f"""
WITH {_TWO_DAYS}
SELECT member_key, member_id, contract, pbp, segment, record_id FROM second_day
"""
LEDGER_MERGE_SQL = f"""
WITH {_TWO_DAYS}
SELECT member_key, contract, pbp, segment, DATE '{_FIRST.isoformat()}' AS run_date, record_id FROM first_day
UNION ALL
SELECT member_key, contract, pbp, segment, DATE '{_SECOND.isoformat()}', record_id FROM second_day
"""
LETTER_COVERAGE_SQL = f"""
WITH {FIRST_DAY},
today AS (WITH {day_ctes(_SECOND, NOT_MAILED_ON_FIRST)} SELECT member_key, contract, pbp, segment, record_id, route FROM routed),
affected AS (WITH {day_ctes(_SECOND)} SELECT member_key, contract, pbp, segment FROM extract),
mailed AS (SELECT member_key, contract, pbp, segment, record_id FROM first_day
           UNION ALL SELECT * EXCLUDE (route) FROM today WHERE route = 'mail'),
dates AS (SELECT record_id, min(mail_date) AS mail_date FROM ({RECEIPT_SCAN_SQL}) GROUP BY ALL)
SELECT a.*, CASE WHEN m.member_key IS NULL THEN t.route WHEN d.mail_date IS NOT NULL THEN 'confirmed' ELSE 'awaiting' END
         AS letter_status, m.record_id, d.mail_date
FROM affected a LEFT JOIN mailed m USING (member_key, contract, pbp, segment)
  LEFT JOIN today t USING (member_key, contract, pbp, segment) LEFT JOIN dates d ON d.record_id = m.record_id
"""
_MEMBER_OF = "CASE WHEN contains(record_id, '{tag}') THEN regexp_extract(record_id, '(?s)^(.*){tag}', 1) END".format(tag=q.RECORD_INFIX)
RECEIPT_EXCEPTIONS_SQL = f"""
WITH {_TWO_DAYS},
asked AS (SELECT record_id FROM first_day UNION ALL SELECT record_id FROM second_day),
reported AS (SELECT record_id, {_MEMBER_OF} AS member_id, min(mail_date) AS mail_date, count(*) AS receipts
             FROM ({RECEIPT_SCAN_SQL}) GROUP BY ALL)
SELECT *, CASE WHEN member_id IN (SELECT {_MEMBER_OF} FROM asked) THEN 'other_record'
               WHEN EXISTS (SELECT 1 FROM enrollment e WHERE e.member_id = r.member_id) THEN 'not_mailed'
               ELSE 'unknown_member' END AS cause
FROM reported r WHERE mail_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM asked a WHERE a.record_id = r.record_id)
"""
