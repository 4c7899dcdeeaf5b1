"""Jobs over enrollment history and dated spans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areamail import config
from areamail.functions import parse_date_prefix, trim_ws
from areamail.jobs import sql_parts as q
from areamail.operators import filters, history
from areamail.sources.tables import read_table

ENROLLMENT_SELECT = ("source_key, member_key, member_id, contract, pbp, segment, effective_date, term_date, "
                     "status, updated_at")


def latest_enrollment(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Each member's newest main-source enrollment among rows still active on the run date."""
    return history.latest_enrollment(read_table(spark, tables_dir, "enrollment"), run_date)


LATEST_ENROLLMENT_SQL = f"WITH {q.LATEST_ENROLLMENT} SELECT * FROM latest_enr"


def active_as_of(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Enrollment rows of any source whose term date lies strictly after the run date."""
    return filters.active_as_of(read_table(spark, tables_dir, "enrollment"), run_date)


ACTIVE_AS_OF_SQL = f"SELECT * FROM enrollment WHERE {q.date10('term_date')} > {q.RUN_DATE}"


def active_without_future_term(spark: SparkSession, tables_dir: str,
                               far_future: dt.date = config.FAR_FUTURE) -> DataFrame:
    """Members whose newest main-source enrollment is open-ended."""
    return history.active_without_future_term(read_table(spark, tables_dir, "enrollment"), far_future)


ACTIVE_WITHOUT_FUTURE_TERM_SQL = f"""
SELECT {ENROLLMENT_SELECT} FROM (
  SELECT e.*, row_number() OVER (
    PARTITION BY member_key
    ORDER BY {q.date10('effective_date')} DESC NULLS LAST, updated_at DESC NULLS LAST,
             member_id ASC NULLS LAST, contract ASC NULLS LAST, pbp ASC NULLS LAST, segment ASC NULLS LAST,
             status ASC NULLS LAST, term_date ASC NULLS LAST, effective_date ASC NULLS LAST) AS rn
  FROM enrollment e WHERE source_key = '{config.MAIN_SOURCE}'
) WHERE rn = 1 AND {q.date10('term_date')} >= DATE '{config.FAR_FUTURE.isoformat()}'
"""


def code_filter(spark: SparkSession, tables_dir: str, source_key: str = config.MAIN_SOURCE) -> DataFrame:
    """Enrollment rows of one source system."""
    return filters.code_filter(read_table(spark, tables_dir, "enrollment"), "source_key", source_key)


CODE_FILTER_SQL = f"SELECT * FROM enrollment WHERE source_key = '{config.MAIN_SOURCE}'"


def status_allowlist(spark: SparkSession, tables_dir: str,
                     statuses=config.DEFAULT_ALLOWED_STATUSES) -> DataFrame:
    """Enrollment rows whose status code is in the allowed list."""
    return filters.status_allowlist(read_table(spark, tables_dir, "enrollment"), statuses)


STATUS_ALLOWLIST_SQL = ("SELECT * FROM enrollment WHERE status IN ("
                        + ", ".join(f"'{c}'" for c in config.DEFAULT_ALLOWED_STATUSES) + ")")


def exclude_group_plans(spark: SparkSession, tables_dir: str, prefix: str = config.GROUP_PLAN_PREFIX) -> DataFrame:
    """Enrollment rows of plans that are not employer group plans."""
    return filters.exclude_group_plans(read_table(spark, tables_dir, "enrollment"), prefix)


EXCLUDE_GROUP_PLANS_SQL = f"SELECT * FROM enrollment WHERE NOT starts_with(pbp, '{config.GROUP_PLAN_PREFIX}')"


def id_suffix_match(spark: SparkSession, tables_dir: str, suffix: str = config.SUPPRESSION_ID_SUFFIX) -> DataFrame:
    """Distinct members whose member ID ends with the suppression marker."""
    return filters.id_suffix_members(read_table(spark, tables_dir, "enrollment"), suffix)


ID_SUFFIX_MATCH_SQL = ("SELECT DISTINCT member_key, member_id FROM enrollment "
                       f"WHERE ends_with(member_id, '{config.SUPPRESSION_ID_SUFFIX}')")


def unparsable_term_dates(spark: SparkSession, tables_dir: str, source_key: str = config.MAIN_SOURCE) -> DataFrame:
    """Main-source enrollment rows whose term date is missing or unreadable, per kind of problem."""
    enrollment = filters.code_filter(read_table(spark, tables_dir, "enrollment"), "source_key", source_key)
    problem = (F.when(F.col("term_date").isNull(), "null")
               .when(trim_ws("term_date") == "", "empty")
               .when(parse_date_prefix("term_date").isNull(), "unreadable"))
    return (enrollment.select(problem.alias("problem"), "member_key").where(F.col("problem").isNotNull())
            .groupBy("problem").agg(F.count(F.lit(1)).alias("n_rows"),
                                    F.countDistinct("member_key").alias("n_members")))


UNPARSABLE_TERM_DATES_SQL = f"""
SELECT problem, count(*) AS n_rows, count(DISTINCT member_key) AS n_members FROM (
  SELECT member_key, CASE WHEN term_date IS NULL THEN 'null'
                          WHEN {q.trim('term_date')} = '' THEN 'empty'
                          WHEN {q.date10('term_date')} IS NULL THEN 'unreadable' END AS problem
  FROM enrollment WHERE source_key = '{config.MAIN_SOURCE}'
) WHERE problem IS NOT NULL GROUP BY problem
"""


def latest_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's newest physical and newest mailing address, across all sources."""
    return history.latest_address(read_table(spark, tables_dir, "member_addresses"))


LATEST_ADDRESS_SQL = f"WITH {q.LATEST_ADDRESS} SELECT * FROM latest_addr"


def latest_plan_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's newest plan span per contract and PBP."""
    return history.latest_plan_span(read_table(spark, tables_dir, "enrollment_spans"))


LATEST_PLAN_SPAN_SQL = """
SELECT member_key, contract, pbp, span_start, span_end FROM (
  SELECT member_key, contract, value AS pbp, start_date AS span_start, end_date AS span_end,
         row_number() OVER (PARTITION BY member_key, contract, value
                            ORDER BY start_date DESC NULLS LAST, end_date DESC NULLS LAST) AS rn
  FROM enrollment_spans WHERE span_type = 'PBP'
) WHERE rn = 1
"""


def latest_county_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's newest county span, ended or not."""
    return history.latest_county_span(read_table(spark, tables_dir, "enrollment_spans"))


LATEST_COUNTY_SPAN_SQL = f"WITH {q.LATEST_COUNTY_SPAN} SELECT * FROM latest_scc"


def qualifying_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed transactions that can supply a segment."""
    return filters.qualifying_transactions(read_table(spark, tables_dir, "enrollment_txns"))


QUALIFYING_TRANSACTIONS_SQL = f"WITH {q.QUALIFYING_TXNS} SELECT * FROM qual_txn"


def span_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plan span with the segment-change spans that start inside it."""
    return history.span_interval_join(read_table(spark, tables_dir, "enrollment_spans"))


SPAN_INTERVAL_JOIN_SQL = f"WITH {q.SPAN_PAIRS} SELECT * FROM pbp_segc"


def span_anchor_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span pairs plus the segment-detail span anchored on the change start or the plan start."""
    spans = read_table(spark, tables_dir, "enrollment_spans")
    return history.span_anchor_join(history.span_interval_join(spans), spans)


SPAN_ANCHOR_JOIN_SQL = f"WITH {q.SPAN_PAIRS} SELECT * FROM pbp_segd"


def transaction_range_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span rows plus the qualifying transactions dated inside the plan span."""
    spans = read_table(spark, tables_dir, "enrollment_spans")
    txns = read_table(spark, tables_dir, "enrollment_txns")
    return history.transaction_range_join(history.span_anchor_join(history.span_interval_join(spans), spans), txns)


TRANSACTION_RANGE_JOIN_SQL = f"WITH {q.QUALIFYING_TXNS}, {q.SPAN_PAIRS} SELECT * FROM pbp_txn"


def resolve_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One segment per member, contract and PBP from the newest plan span."""
    return history.resolve_segment(read_table(spark, tables_dir, "enrollment_spans"),
                                   read_table(spark, tables_dir, "enrollment_txns"))


RESOLVE_SEGMENT_SQL = f"WITH {q.QUALIFYING_TXNS}, {q.SPAN_PAIRS}, {q.RESOLVED_SEGMENT} SELECT * FROM resolved"
