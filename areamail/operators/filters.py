"""Row filters over enrollment, transactions and materials.

All are plain predicates, so Catalyst pushes the simple ones (equality,
``IN``, prefix) into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areamail import config
from areamail.functions import parse_date_prefix, trim_ws


def code_filter(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (no trimming, case matters)."""
    return df.where(F.col(column) == value)


def active_as_of(df: DataFrame, run_date: dt.date, term_col: str = "term_date") -> DataFrame:
    """Rows whose term date (first ten characters as a date) is strictly after ``run_date``.

    NULL, empty and unreadable term dates are dropped.
    """
    return df.where(parse_date_prefix(term_col) > F.lit(run_date))


def qualifying_transactions(txns: DataFrame) -> DataFrame:
    """Completed transactions that may supply a segment: code 61, or code 80 with reply 287."""
    return txns.where(
        (F.col("trans_status") == config.TXN_COMPLETED_STATUS)
        & ((F.col("trans_code") == config.TXN_SEGMENT_CODE)
           | ((F.col("trans_code") == config.TXN_REPLY_CODE)
              & (F.col("reply_code") == config.TXN_ACCEPTED_REPLY))))


def exclude_group_plans(df: DataFrame, prefix: str = config.GROUP_PLAN_PREFIX, column: str = "pbp") -> DataFrame:
    """Drops employer group plans, whose raw PBP starts with ``prefix``."""
    return df.where(~F.col(column).startswith(prefix))


def status_allowlist(df: DataFrame, statuses: Sequence[str] = config.DEFAULT_ALLOWED_STATUSES,
                     column: str = "status") -> DataFrame:
    """Rows whose status code is one of ``statuses`` exactly."""
    return df.where(F.col(column).isin(*statuses))


def non_blank_filter(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is non-empty after trimming; NULL is dropped."""
    return df.where(trim_ws(column) != "")


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def id_suffix_members(enrollment: DataFrame, suffix: str = config.SUPPRESSION_ID_SUFFIX) -> DataFrame:
    """Distinct (member_key, member_id) whose raw member ID ends with ``suffix``."""
    return enrollment.where(F.col("member_id").endswith(suffix)).select("member_key", "member_id").distinct()
