"""History operators: newest rows per member and segment resolution from dated spans.

A span is a dated interval (both ends inclusive) holding one attribute of a
member: ``PBP`` spans hold the plan, ``SEGC`` and ``SEGD`` spans a segment,
``SCC`` spans a county code.

Segment resolution never builds all (plan span, segment span, transaction)
combinations. One pass reduces all span types together: the newest span of each
plan, and the segment values of each day. Each member's reduced rows then come together in
short lists, where the latest segment change, detail and transaction of each plan span
are looked up. Repeated rows and busy members collapse before they are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areamail import config
from areamail.functions import format_zip, is_blank, parse_date_prefix, trim_ws
from areamail.operators.filters import active_as_of, code_filter, qualifying_transactions
from areamail.operators.ranking import asc, desc, top_per_key

ENROLLMENT_COLUMNS = ["source_key", "member_key", "member_id", "contract", "pbp", "segment",
                      "effective_date", "term_date", "status", "updated_at"]



def _enrollment_order() -> list[Column]:
    """Total order of one member's enrollment rows, newest first; rows tied on all of it are identical."""
    return ([parse_date_prefix("effective_date").desc_nulls_last(), desc("updated_at")]
            + [asc(c) for c in ("member_id", "contract", "pbp", "segment", "status", "term_date",
                                "effective_date")])


def by_member(df: DataFrame) -> DataFrame:
    """Hash-partitions member rows on ``member_key``.

    Every later window, aggregate and join keyed by (member_key, ...) reuses
    this partitioning. Applied to rows already reduced per key, so exact
    copies and busy members do not pile up in one task.
    """
    return df.repartition("member_key")


def latest_enrollment(enrollment: DataFrame, run_date: dt.date = config.DEFAULT_RUN_DATE,
                      source_key: str = config.MAIN_SOURCE) -> DataFrame:
    """Each member's newest main-source enrollment among rows still active on ``run_date``.

    The term filter runs before the ranking, so an older open row wins over a
    newer row that has already ended. The ranking's own shuffle is on
    ``member_key``, pre-limited in the map tasks.
    """
    active = active_as_of(code_filter(enrollment, "source_key", source_key), run_date)
    return top_per_key(active, ["member_key"], _enrollment_order()).select(*ENROLLMENT_COLUMNS)


def active_without_future_term(enrollment: DataFrame, far_future: dt.date = config.FAR_FUTURE,
                               source_key: str = config.MAIN_SOURCE) -> DataFrame:
    """Members whose newest main-source enrollment is open-ended (term date on or after ``far_future``)."""
    newest = top_per_key(code_filter(enrollment, "source_key", source_key), ["member_key"], _enrollment_order())
    return newest.where(parse_date_prefix("term_date") >= F.lit(far_future)).select(*ENROLLMENT_COLUMNS)


def joined_in_year(letters: DataFrame, enrollment: DataFrame, year: int, source_key: str = config.MAIN_SOURCE) -> DataFrame:
    """Members of ``letters`` who first held their plan in ``year``, and whether they were members before.

    ``plan_since`` is the earliest readable effective date in the plan's contract and PBP, in any
    segment and status, and ``member_since`` the earliest in any plan. A return to a plan held in an
    earlier year is not new. The history is reduced to one date for each member and plan first.
    """
    began = code_filter(enrollment, "source_key", source_key) \
        .groupBy("member_key", F.col("contract").alias("_contract"), F.col("pbp").alias("_pbp")) \
        .agg(F.min(parse_date_prefix("effective_date")).alias("_since"))
    same_plan = (F.col("contract") == F.col("_contract")) & (F.col("pbp") == F.col("_pbp"))
    dated = letters.join(began, "member_key").groupBy("member_key", "member_id", "contract", "pbp", "segment") \
        .agg(F.min(F.when(same_plan, F.col("_since"))).alias("plan_since"), F.min("_since").alias("member_since"))
    kind = F.when(F.year("member_since") == year, "new_member").otherwise("new_enrollment")
    return dated.where(F.year("plan_since") == year).withColumn("kind", kind)


def latest_address(addresses: DataFrame, within_source: bool = False) -> DataFrame:
    """Each member's newest physical (use ``1``) and mailing (use ``2``) address, across all sources.

    With ``within_source`` the newest address is kept per source system instead.
    """
    order = [desc("start_date")] + [asc(c) for c in
                                    ("source_key", "line1", "line2", "line3", "city", "state", "zip", "zip4")]
    kept = addresses.where(F.col("address_use").isin(config.ADDRESS_PHYSICAL, config.ADDRESS_MAILING))
    keys = ["member_key", "address_use"] + (["source_key"] if within_source else [])
    return top_per_key(kept, keys, order).select(
        "member_key", "address_use", "source_key", "start_date", "line1", "line2", "line3",
        "city", "state", "zip", "zip4")


def latest_plan_span(spans: DataFrame) -> DataFrame:
    """Newest ``PBP`` span per (member, contract, PBP): latest start, then latest end."""
    plan = spans.where(F.col("span_type") == "PBP").select(
        "member_key", "contract", F.col("value").alias("pbp"),
        F.col("start_date").alias("span_start"), F.col("end_date").alias("span_end"))
    return top_per_key(plan, ["member_key", "contract", "pbp"], [desc("span_start"), desc("span_end")])


def latest_county_span(spans: DataFrame) -> DataFrame:
    """Each member's newest ``SCC`` span, ended or not: latest start, then latest end, then smallest value."""
    county = spans.where(F.col("span_type") == "SCC").select(
        "member_key", F.col("value").alias("county_code"), "start_date", "end_date")
    return top_per_key(county, ["member_key"], [desc("start_date"), desc("end_date"), asc("county_code")])


def member_addresses_wide(addresses: DataFrame, within_source: bool = False) -> DataFrame:
    """Newest physical and mailing address side by side, one row per member (per source with ``within_source``).

    ``phys_source``/``mail_source`` tell which source system each came from.
    """
    newest = latest_address(addresses, within_source)
    fields = {"line1": "line1", "line2": "line2", "line3": "line3", "city": "city", "state": "state"}

    def pick(use: str, value: Column) -> Column:
        return F.max(F.when(F.col("address_use") == use, value))

    cols = []
    for use, prefix in ((config.ADDRESS_PHYSICAL, "phys"), (config.ADDRESS_MAILING, "mail")):
        cols.append(pick(use, F.col("source_key")).alias(f"{prefix}_source"))
        for src, name in fields.items():
            cols.append(pick(use, F.col(src)).alias(f"{prefix}_{name}"))
        cols.append(pick(use, format_zip("zip", "zip4")).alias(f"{prefix}_zip"))
    keys = ["member_key"] + ([F.col("source_key").alias("_source")] if within_source else [])
    return newest.groupBy(*keys).agg(*cols)


# ---------------------------------------------------------------------------
# Span joins, as stand-alone operators that list every matching pair.


def range_join(left: DataFrame, right: DataFrame, keys: list[str], start: str, end: str, point: str) -> DataFrame:
    """Left join of each left row to the right rows of the same ``keys`` whose ``point`` lies in [start, end].

    Repeated rows on either side all count. Adaptive execution splits the left
    side where one key holds many rows. ``left`` and ``right`` must not share
    column names other than ``keys``.
    """
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    within = F.col(point).between(F.col(start), F.col(end))
    for key in keys:
        within = (F.col(key) == F.col(f"_{key}")) & within
    return left.join(renamed, within, "left").drop(*[f"_{k}" for k in keys])


def span_interval_join(spans: DataFrame) -> DataFrame:
    """Each ``PBP`` span with every ``SEGC`` span of the same member and contract starting inside it."""
    plan = spans.where(F.col("span_type") == "PBP").select(
        "member_key", "contract", F.col("value").alias("pbp"), "start_date", "end_date")
    segc = spans.where(F.col("span_type") == "SEGC").select(
        "member_key", "contract", F.col("value").alias("segc_value"),
        F.col("start_date").alias("segc_start"), F.col("end_date").alias("segc_end"))
    return range_join(plan, segc, ["member_key", "contract"], "start_date", "end_date", "segc_start")


def span_anchor_join(interval_pairs: DataFrame, spans: DataFrame) -> DataFrame:
    """Adds the ``SEGD`` span starting on the ``SEGC`` start, or on the plan start when there is no ``SEGC``."""
    segd = spans.where(F.col("span_type") == "SEGD").select(
        F.col("member_key").alias("_m"), F.col("contract").alias("_c"),
        F.col("value").alias("segd_value"), F.col("start_date").alias("segd_start"))
    left = interval_pairs.withColumn("_anchor", F.coalesce("segc_start", "start_date"))
    cond = (left.member_key == segd._m) & (left.contract == segd._c) & (left._anchor == segd.segd_start)
    return left.join(segd, cond, "left").drop("_m", "_c", "_anchor")


def transaction_range_join(anchor_rows: DataFrame, txns: DataFrame) -> DataFrame:
    """Adds the qualifying transactions of the same member, contract and PBP dated inside the plan span."""
    q = qualifying_transactions(txns).select(
        "member_key", "contract", "pbp", F.col("segment").alias("txn_segment"),
        F.col("effective_date").alias("txn_effective_date"))
    return range_join(anchor_rows, q, ["member_key", "contract", "pbp"], "start_date", "end_date",
                      "txn_effective_date")


# ---------------------------------------------------------------------------
# Segment resolution without pair fan-out.


def _segment_values(df: DataFrame, keys: list[str], date_col: str, value_col: str, prefix: str) -> DataFrame:
    """Per key and date: the smallest non-blank trimmed value, and whether a blank one exists."""
    return df.groupBy(*keys, F.col(date_col).alias(f"{prefix}_date")).agg(
        *_smallest_value(F.lit(True), value_col, prefix))


def _smallest_value(counts: Column, value_col: str, prefix: str) -> list[Column]:
    """The smallest non-blank trimmed value of the rows that count, and whether a blank one is among them (NULL without rows)."""
    return [F.min(F.when(counts & ~is_blank(value_col), trim_ws(value_col))).alias(f"{prefix}_min"),
            F.max(F.when(counts, is_blank(value_col))).alias(f"{prefix}_blank")]


def _reduced_spans(spans: DataFrame) -> DataFrame:
    """Plan, segment and county spans reduced together, in one pass that starts in the map tasks.

    ``kind`` tells the rows apart. A ``plan`` row holds the ``newest`` span of a member's plan;
    a ``segment`` row what changes (``c_``) and details (``d_``) start on a ``day``; a
    ``county`` row the smallest county code of spans with equal dates.
    """
    kind = F.when(F.col("span_type") == "PBP", "plan").when(F.col("span_type") == "SCC", "county").otherwise("segment")
    kept = spans.where(F.col("span_type").isin("PBP", "SEGC", "SEGD", "SCC")).withColumn("kind", kind)
    of_kind = lambda name, value: F.when(F.col("kind") == name, F.col(value))
    return kept.groupBy(
        "member_key", "kind", F.when(F.col("kind") != "county", F.col("contract")).alias("contract"),
        of_kind("plan", "value").alias("pbp"), F.when(F.col("kind") != "plan", F.col("start_date")).alias("day"),
        of_kind("county", "end_date").alias("until")).agg(
        F.max(F.when(F.col("kind") == "plan", F.struct("start_date", "end_date"))).alias("newest"),
        F.min(of_kind("county", "value")).alias("county_code"),
        *_smallest_value(F.col("span_type") == "SEGC", "value", "c"), *_smallest_value(F.col("span_type") == "SEGD", "value", "d"))


def _by_plan() -> Column:
    """Each plan span of a member with its segment, from the member's lists in ``spans_by_member``.

    The latest segment change inside the span counts and brings the detail of its own
    day; without one, the detail must lie on the span's start. The transaction is the latest inside the span.
    """
    start, end = "span_start", "span_end"

    def found(plan: Column) -> Column:
        same_contract = lambda row: row["contract"].eqNullSafe(plan["contract"])
        change = F.filter("days", lambda d: same_contract(d) & d["c_blank"].isNotNull() & d["day"].between(plan[start], plan[end]))
        detail = F.filter("days", lambda d: same_contract(d) & d["d_blank"].isNotNull() & (d["day"] == plan[start]))
        txn = F.filter("txns", lambda t: same_contract(t) & t["pbp"].eqNullSafe(plan["pbp"]) & t["day"].between(plan[start], plan[end]))
        return F.struct(plan.alias("plan"), F.array_max(change).alias("change"), F.array_max(detail).alias("detail"),
                        F.array_max(txn).alias("txn"))

    def resolved(row: Column) -> Column:
        # A missing match stands for one combination whose value is NULL, that is blank.
        blank = lambda value: F.coalesce(value, F.lit(True))
        plan, change, txn = row["plan"], row["change"], row["txn"]
        anchor = lambda name: F.when(change.isNotNull(), change[name]).otherwise(row["detail"][name])
        c_blank, d_blank, t_blank = blank(change["c_blank"]), blank(anchor("d_blank")), blank(txn["t_blank"])
        segment = F.least(
            change["c_min"],
            F.when(c_blank, anchor("d_min")),
            F.when(c_blank & d_blank, txn["t_min"]),
            F.when(c_blank & d_blank & t_blank, F.lit(config.DEFAULT_SEGMENT)))
        return F.struct(plan["contract"].alias("contract"), plan["pbp"].alias("pbp"), segment.alias("segment"),
                        plan[start].alias(start), plan[end].alias(end))

    return F.transform(F.transform("plans", found), resolved)


def resolve_segment(spans: DataFrame, txns: DataFrame) -> DataFrame:
    """One segment per (member, contract, PBP) from the newest plan span.

    Precedence per combination: the segment-change value, else the
    segment-detail value, else the transaction segment, else ``000`` (blank
    values are skipped, values are trimmed). Among the newest plan span's
    combinations the latest segment-change start wins, then the latest
    transaction date, then the smallest resulting segment.
    """
    return spans_by_member(spans.where(F.col("span_type") != "SCC"), txns).select("member_key", F.inline("plan_spans"))


def spans_by_member(spans: DataFrame, txns: DataFrame) -> DataFrame:
    """Everything the extract needs from the spans, one row for each member, from one scan.

    ``span_county_code`` is as in ``latest_county_span``; ``plan_spans`` lists each
    plan's (contract, pbp, segment, span_start, span_end) as in ``resolve_segment``, at most
    one entry for each plan there is.

    Spans and transactions are first reduced to one row for each plan and day, so a member's
    lists are no longer than there are plans and days, however many rows the member has.
    Bringing them together by member takes one shuffle and one sort.
    """
    txn = _segment_values(qualifying_transactions(txns), ["member_key", "contract", "pbp"], "effective_date", "segment", "t") \
        .select("member_key", F.lit("txn").alias("kind"), "contract", "pbp", F.col("t_date").alias("day"), "t_min", "t_blank")
    of_kind = lambda name, *fields: F.collect_list(F.when(F.col("kind") == name, F.struct(*fields)))
    lists = _reduced_spans(spans).unionByName(txn, allowMissingColumns=True).groupBy("member_key").agg(
        F.max(F.when(F.col("kind") == "county", F.struct("day", "until", "county_code"))).alias("county"),
        of_kind("plan", "contract", "pbp", F.col("newest.start_date").alias("span_start"), F.col("newest.end_date").alias("span_end"))
        .alias("plans"),
        of_kind("segment", "day", "contract", "c_min", "c_blank", "d_min", "d_blank").alias("days"),
        of_kind("txn", "day", "contract", "pbp", "t_min", "t_blank").alias("txns"))
    return lists.select("member_key", F.col("county.county_code").alias("span_county_code"), _by_plan().alias("plan_spans"))
