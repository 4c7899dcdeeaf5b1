"""Active members with plan, segment, addresses, county and state.

The member-sized tables (enrollment, member_info, spans, transactions,
addresses) are only ever joined on ``member_key``; for the lookups Spark chooses
the join from their sizes. When the affected service area is
known, rows of plans outside it are dropped right after the scan, before any
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areamail import config
from areamail.functions import coalesce_default, decode_format, first_non_blank, parse_date_prefix
from areamail.operators import filters, history, lookups
from areamail.operators.filters import qualifying_transactions
from areamail.sources.tables import MemberTables

MEMBER_BASE_COLUMNS = [
    "member_key", "member_id", "effective_date", "term_date", "status_description",
    "application_county", "info_county_code", "info_county_code_2", "first_name", "last_name",
    "phys_line1", "phys_line2", "phys_city", "phys_state", "phys_zip",
    "mail_line1", "mail_line2", "mail_city", "mail_state", "mail_zip",
    "contract", "pbp", "segment", "span_start", "span_end", "plan_name",
    "county_code", "span_county_code", "fallback_county_code", "language", "alternate_format",
    "county_name", "county_state", "county_state_name",
]


def join_demographics(members: DataFrame, member_info: DataFrame) -> DataFrame:
    """Members with their demographics row of the same source system (inner; copies count once).

    Copies are dropped with a partial aggregation before the shuffle, then the
    rows are partitioned on ``member_key`` like the members they join.
    """
    info = history.by_member(member_info.dropDuplicates(["source_key", "member_key"]))
    return members.join(info.withColumnRenamed("county_code", "info_county_code"),
                        ["source_key", "member_key"], "inner")


def join_dimensions(members: DataFrame, member_status: DataFrame, plans: DataFrame) -> DataFrame:
    """Adds status description and plan name; members with an unknown status or plan drop out."""
    status = member_status.select("status", F.col("description").alias("status_description"))
    plan = plans.select("contract", "pbp", "plan_name")
    out = members.join(status, "status", "inner")
    return out.join(plan, ["contract", "pbp"], "inner")


def join_addresses(members: DataFrame, addresses: DataFrame, within_source: bool = False) -> DataFrame:
    """Adds the newest physical and mailing address of the member's own source.

    By default addresses are ranked across all sources, so an address from
    another source hides an older one of the member's own source and such a
    member has no address of that use. ``within_source`` ranks within the
    member's own source instead.
    """
    wide = history.member_addresses_wide(addresses, within_source)
    if within_source:
        out = members.join(wide, (members.member_key == wide.member_key) & (members.source_key == wide._source),
                           "left").drop(wide.member_key).drop("_source")
    else:
        out = members.join(wide, "member_key", "left")
    cols = []
    for prefix in ("phys", "mail"):
        own = F.col(f"{prefix}_source") == F.col("source_key")
        for name in ("line1", "line2", "line3", "city", "state", "zip"):
            cols.append(F.when(own, F.col(f"{prefix}_{name}")).alias(f"{prefix}_{name}"))
    return out.select(*members.columns, *cols)


def join_county_span(members: DataFrame, spans: DataFrame) -> DataFrame:
    """Adds the county code of each member's newest county span."""
    county = history.latest_county_span(spans).select("member_key", F.col("county_code").alias("span_county_code"))
    return members.join(county, "member_key", "left").select(*members.columns, "span_county_code")


def join_latest(members: DataFrame, addresses: DataFrame, spans: DataFrame,
                within_source: bool = False) -> DataFrame:
    """Adds both addresses (see ``join_addresses``) and the newest county span."""
    return join_county_span(join_addresses(members, addresses, within_source), spans)


def chosen_enrollment(enrollment: DataFrame, cfg: config.RunConfig) -> DataFrame:
    """The enrollment row that decides about each member, where the run's member rules accept it.

    The row is chosen before it is tested. A member whose newest row breaks a rule is
    left out, and no older row steps in.
    """
    if cfg.open_ended_only:
        chosen = history.active_without_future_term(enrollment, source_key=cfg.source_key)
    else:
        chosen = history.latest_enrollment(enrollment, cfg.run_date, cfg.source_key)
    if cfg.exclude_group_plans:
        chosen = filters.exclude_group_plans(chosen)
    if cfg.allowed_statuses is not None:
        chosen = filters.status_allowlist(chosen, cfg.allowed_statuses)
    if cfg.effective_since is not None:
        chosen = chosen.where(parse_date_prefix("effective_date") >= F.lit(cfg.effective_since))
    return chosen


def member_base_wide(tables: MemberTables, cfg: config.RunConfig = config.RunConfig(), area: DataFrame | None = None,
                     area_county: str = "county_code") -> DataFrame:
    """Member base plus the raw language of the earlier extract layout and the third line of the mailing address.

    Each member-sized input is filtered at the scan and reduced before it is
    shuffled (newest rows are pre-limited and per-date values pre-aggregated
    in the map tasks, so exact copies and busy members collapse early); the
    reduced sets are hash-partitioned on ``member_key``, which every later
    window and join keyed by (member_key, ...) reuses. With ``area`` (the service-area
    table), enrollments, plan and segment spans and transactions of plans that no area
    row lists are dropped before that shuffle, and only members whose plan key and
    ``area_county`` the area lists are kept and get their addresses.
    """
    enrollment = chosen_enrollment(tables.enrollment, cfg)
    spans = tables.spans.where(F.col("span_type").isin("PBP", "SEGC", "SEGD", "SCC"))
    txns = qualifying_transactions(tables.txns)
    if area is not None:
        plan_keys = lookups.area_plans(area)
        contracts = lookups.area_plans(area).select("contract").distinct().withColumn("_listed", F.lit(True))
        enrollment = enrollment.join(plan_keys, ["contract", "pbp"], "left_semi")
        spans = spans.join(contracts, "contract", "left") \
            .where((F.col("span_type") == "SCC") | F.col("_listed").isNotNull()).drop("_listed")
        txns = txns.join(plan_keys, ["contract", "pbp"], "left_semi")

    members = join_demographics(enrollment, tables.member_info)
    members = join_dimensions(members, tables.member_status, tables.plans)
    members = members.join(history.spans_by_member(spans, txns), "member_key", "left")
    own = F.filter("plan_spans", lambda span: (span["contract"] == F.col("contract")) & (span["pbp"] == F.col("pbp")))
    members = members.withColumn("_span", F.get(own, F.lit(0))).withColumns({
        "span_segment": F.col("_span.segment"), "span_start": F.col("_span.span_start"), "span_end": F.col("_span.span_end")}) \
        .drop("_span", "plan_spans")

    members = members.select(
        "*",
        F.coalesce("span_segment", first_non_blank("segment", default=config.DEFAULT_SEGMENT)).alias("_segment"),
        F.coalesce("span_county_code", "info_county_code").alias("_county_code"),
    ).drop("segment", "span_segment").withColumnsRenamed({"_segment": "segment", "_county_code": "county_code"})
    if area is not None:
        members = lookups.service_area_filter(members, area, area_county)
    members = join_addresses(members, tables.addresses)

    geo = lookups.geography_lookup(members, tables.counties, tables.states, "county_code")
    return geo.select(
        "member_key", "member_id", "effective_date", "term_date", "status_description",
        "application_county", "info_county_code", F.col("county_code_2").alias("info_county_code_2"),
        "first_name", "last_name",
        "phys_line1", "phys_line2", "phys_city", "phys_state", "phys_zip",
        "mail_line1", "mail_line2", "mail_city", "mail_state", "mail_zip",
        "contract", "pbp", "segment", "span_start", "span_end", "plan_name",
        "county_code", "span_county_code", F.col("info_county_code").alias("fallback_county_code"),
        coalesce_default("language", config.DEFAULT_LANGUAGE).alias("language"),
        decode_format("accessibility_format").alias("alternate_format"),
        "county_name", F.col("state").alias("county_state"), F.col("state_name").alias("county_state_name"),
        F.col("language").alias("raw_language"), "mail_line3",
    )


def member_base(tables: MemberTables, run_date: dt.date = config.DEFAULT_RUN_DATE,
                source_key: str = config.MAIN_SOURCE) -> DataFrame:
    """The 34-column member base, one row per active member, before the service-area test."""
    return member_base_wide(tables, config.RunConfig(run_date=run_date, source_key=source_key)).select(*MEMBER_BASE_COLUMNS)
