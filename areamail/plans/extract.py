"""The mailing extract: one row per affected member with letter materials attached.

Three layouts exist:

* ``mailing_extract`` (39 columns): county from the newest county span, else
  the demographic county; materials for the county's state, else the plan's
  default materials row when the address state differs from the county state.
* ``mailing_extract_basic`` (35 columns): the earlier layout that tests the
  demographic county only and attaches exact-state materials only.
* ``mailing_extract_federated``: the member half comes from a database query;
  only the lookups and the materials choice run in Spark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areamail import config
from areamail.functions import record_id, trim_ws
from areamail.operators import lookups
from areamail.plans.member_base import member_base_wide
from areamail.sources.tables import MemberTables

EXTRACT_COLUMNS = [
    "member_key", "member_id", "effective_date", "term_date", "status_description",
    "application_county", "info_county_code", "info_county_code_2", "first_name", "last_name",
    "phys_line1", "phys_line2", "phys_city", "phys_state", "phys_zip",
    "mail_line1", "mail_line2", "mail_city", "mail_state", "mail_zip",
    "contract", "pbp", "segment", "span_start", "span_end", "plan_name",
    "county_code", "span_county_code", "fallback_county_code", "language", "alternate_format",
    "county_name", "physical_state", "county_state", "plan_state",
    "record_id", "record_type", "material_id", "replacement_id",
]

BASIC_EXTRACT_COLUMNS = [c for c in EXTRACT_COLUMNS
                         if c not in ("span_start", "span_end", "span_county_code", "fallback_county_code")]


def states_agree(phys_state: str = "phys_state", county_state: str = "county_state"):
    """True when both states are present and equal after trimming (case matters)."""
    return (F.col(phys_state).isNotNull() & F.col(county_state).isNotNull()
            & (trim_ws(phys_state) == trim_ws(county_state)))


def materials_exact(members: DataFrame, materials: DataFrame, state_name_col: str = "county_state_name") -> DataFrame:
    """Adds ``exact_*`` columns: the plan's materials row for the given state name (trimmed values)."""
    exact = lookups.exact_materials(materials).select(
        F.col("contract").alias("_mc"), F.col("pbp").alias("_mp"), F.col("segment").alias("_ms"),
        F.col("state_name").alias("exact_state_name"), F.col("record_type").alias("exact_record_type"),
        F.col("material_id").alias("exact_material_id"), F.col("replacement_id").alias("exact_replacement_id"))
    cond = ((members.contract == exact._mc) & (members.pbp == exact._mp) & (members.segment == exact._ms)
            & (members[state_name_col] == exact.exact_state_name))
    return members.join(exact, cond, "left").drop("_mc", "_mp", "_ms")


def materials_default(members: DataFrame, materials: DataFrame, states: DataFrame) -> DataFrame:
    """Adds ``default_*`` columns: the plan's default materials row and the abbreviation of its state."""
    chosen = lookups.default_material(materials)
    by_name = lookups.state_by_name(states)
    default = chosen.join(by_name, "state_name", "left").select(
        F.col("contract").alias("_dc"), F.col("pbp").alias("_dp"), F.col("segment").alias("_ds"),
        F.col("state_name").alias("default_state_name"), F.col("state").alias("default_state"),
        F.col("record_type").alias("default_record_type"), F.col("material_id").alias("default_material_id"),
        F.col("replacement_id").alias("default_replacement_id"))
    cond = (members.contract == default._dc) & (members.pbp == default._dp) & (members.segment == default._ds)
    return members.join(default, cond, "left").drop("_dc", "_dp", "_ds")


def resolve_materials(members: DataFrame, materials: DataFrame, states: DataFrame, plan_state_from_county: bool = False) -> DataFrame:
    """Adds physical_state, plan_state, record_type, material_id and replacement_id.

    When the address state agrees with the county state, the materials row of
    the county's state is used and the address state is kept. Otherwise the
    plan's default row is used and the physical state becomes that row's
    state. With ``plan_state_from_county`` the county's state name stands in
    for a missing exact row's plan state.
    """
    out = materials_default(materials_exact(members, materials), materials, states)
    agree = states_agree()
    exact_plan_state = F.col("exact_state_name")
    if plan_state_from_county:
        exact_plan_state = F.coalesce(exact_plan_state, F.col("county_state_name"))
    return out.select(
        *members.columns,
        F.when(agree, F.col("phys_state")).otherwise(F.col("default_state")).alias("physical_state"),
        F.when(agree, exact_plan_state).otherwise(F.col("default_state_name")).alias("plan_state"),
        F.when(agree, F.col("exact_record_type")).otherwise(F.col("default_record_type")).alias("record_type"),
        F.when(agree, F.col("exact_material_id")).otherwise(F.col("default_material_id")).alias("material_id"),
        F.when(agree, F.col("exact_replacement_id")).otherwise(F.col("default_replacement_id"))
        .alias("replacement_id"))


def extract_from_base(base: DataFrame, service_area: DataFrame, materials: DataFrame, states: DataFrame,
                      run_date: dt.date, tag: str = config.RECORD_TAG,
                      plan_state_from_county: bool = False) -> DataFrame:
    """Area test, materials and record ID over member-base rows."""
    affected = lookups.service_area_filter(base, service_area, "county_code")
    return with_letters(affected, materials, states, run_date, tag, plan_state_from_county).select(*EXTRACT_COLUMNS)


def with_letters(affected: DataFrame, materials: DataFrame, states: DataFrame, run_date: dt.date,
                 tag: str = config.RECORD_TAG, plan_state_from_county: bool = False) -> DataFrame:
    """Materials and record ID for members of the affected area, with ``mail_line3`` where they have it."""
    chosen = resolve_materials(affected, materials, states, plan_state_from_county=plan_state_from_county)
    more = [c for c in ("mail_line3",) if c in affected.columns]
    return chosen.withColumn("record_id", record_id("member_id", run_date, tag)).select(*EXTRACT_COLUMNS, *more)


def mailing_extract(tables: MemberTables, cfg: config.RunConfig = config.RunConfig()) -> DataFrame:
    """The 39-column extract: one row per active member of an affected plan key and county."""
    return letter_rows(tables, cfg).select(*EXTRACT_COLUMNS)


def letter_rows(tables: MemberTables, cfg: config.RunConfig = config.RunConfig()) -> DataFrame:
    """The extract with the third line of the mailing address, which the letters need too."""
    base = member_base_wide(tables, cfg, area=tables.service_area)
    return with_letters(base, tables.materials, tables.states, cfg.run_date, cfg.record_tag)


def mailing_extract_basic(tables: MemberTables, cfg: config.RunConfig = config.RunConfig()) -> DataFrame:
    """The earlier 35-column extract.

    Tests the area on the demographic county, takes county name and state from
    that county, keeps the raw language and physical state, and attaches only
    materials of the county's state.
    """
    base = member_base_wide(tables, cfg, area=tables.service_area, area_county="info_county_code")
    base = base.drop("county_code", "county_name", "county_state", "county_state_name", "language")
    county = tables.counties.select(F.col("county_code").alias("_code"), "county_name",
                                    F.col("state").alias("county_state"))
    names = lookups.state_names(tables.states).select(F.col("state").alias("_st"),
                                                          F.col("state_name").alias("county_state_name"))
    base = base.join(county, base.info_county_code == county._code, "left")
    base = base.join(names, base.county_state == names._st, "left")
    base = base.withColumnsRenamed({"_code": "county_code", "raw_language": "language"}).drop("_st")
    with_exact = materials_exact(base, tables.materials)
    return with_exact.select(
        "*",
        F.col("phys_state").alias("physical_state"),
        F.col("exact_state_name").alias("plan_state"),
        record_id("member_id", cfg.run_date, cfg.record_tag).alias("record_id"),
        F.col("exact_record_type").alias("record_type"),
        F.col("exact_material_id").alias("material_id"),
        F.col("exact_replacement_id").alias("replacement_id"),
    ).select(*BASIC_EXTRACT_COLUMNS)
