"""Lookup tables: service area, letter materials and geography.

These tables keep their size as membership grows (a few hundred rows). Joins
against them leave the choice of a broadcast to Spark, which knows their sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areamail import config
from areamail.functions import pad_code, trim_ws
from areamail.operators.ranking import asc, desc, top_per_key

AREA_KEY = ["contract", "pbp", "segment", "county_code"]
PLAN_KEY = ["contract", "pbp", "segment"]


def trim_cells(df: DataFrame) -> DataFrame:
    """Every string column trimmed of leading and trailing white space (tabs and line breaks too)."""
    return df.select(*[trim_ws(f.name).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
                       for f in df.schema.fields])


def pad_codes(service_area: DataFrame) -> DataFrame:
    """Service-area rows trimmed, with PBP and segment padded to 3 and county code to 5.

    Restores the leading zeros that spreadsheet round trips drop (``7`` becomes
    ``007``); an empty segment becomes ``000``; longer values are kept whole.
    """
    trimmed = trim_cells(service_area)
    return trimmed.select(
        "contract",
        pad_code("pbp", config.PBP_WIDTH).alias("pbp"),
        pad_code("segment", config.SEGMENT_WIDTH).alias("segment"),
        "state", "county_name",
        pad_code("county_code", config.COUNTY_WIDTH).alias("county_code"))


def area_keys(service_area: DataFrame) -> DataFrame:
    """Distinct normalized (contract, pbp, segment, county_code) of the affected service area."""
    return pad_codes(service_area).select(*AREA_KEY).distinct()


def area_plans(service_area: DataFrame) -> DataFrame:
    """Distinct normalized (contract, pbp) of the affected service area."""
    return pad_codes(service_area).select("contract", "pbp").distinct()


def service_area_filter(members: DataFrame, service_area: DataFrame, county_col: str = "county_code") -> DataFrame:
    """Members whose (contract, pbp, segment, county) is a normalized service-area key.

    A semi-join: a member matching several area rows (repeats included) stays
    one row, and no area column is added.
    """
    keys = area_keys(service_area).withColumnRenamed("county_code", "_area_county")
    cond = [members[c] == keys[c] for c in PLAN_KEY] + [members[county_col] == keys["_area_county"]]
    return members.join(keys, cond, "left_semi")


def distinct_states(states: DataFrame) -> DataFrame:
    """Distinct (state, state_name) pairs of the county-level state table."""
    return states.select("state", "state_name").distinct()


def trimmed_materials(materials: DataFrame) -> DataFrame:
    """Materials with every value trimmed (states and record types carry trailing blanks)."""
    return trim_cells(materials)


def exact_materials(materials: DataFrame) -> DataFrame:
    """One trimmed materials row per (plan key, state name): the smallest material ID."""
    trimmed = trimmed_materials(materials)
    return top_per_key(trimmed, PLAN_KEY + ["state_name"],
                       [asc(c) for c in ("material_id", "replacement_id", "record_type", "plan_year")])


def default_material(materials: DataFrame) -> DataFrame:
    """Each plan key's default materials row: the alphabetically first state name (binary order)."""
    trimmed = trimmed_materials(materials)
    chosen = top_per_key(trimmed, PLAN_KEY,
                         [asc(c) for c in ("state_name", "material_id", "replacement_id", "record_type",
                                           "plan_year")])
    return chosen.select("contract", "pbp", "segment", "state_name", "plan_year", "record_type",
                         "material_id", "replacement_id")


def _pair_counts(states: DataFrame) -> DataFrame:
    return states.groupBy("state", "state_name").agg(F.count(F.lit(1)).alias("_rows"))


def state_names(states: DataFrame) -> DataFrame:
    """One full name per state abbreviation.

    The table should pair each abbreviation with one name; where rows
    disagree, the name most rows give wins (ties go to the smallest name), so
    a member never turns into several rows.
    """
    return top_per_key(_pair_counts(states), ["state"], [desc("_rows"), asc("state_name")]) \
        .select("state", "state_name")


def state_by_name(states: DataFrame) -> DataFrame:
    """One abbreviation per full state name: the one most rows pair with it (ties to the smallest)."""
    return top_per_key(_pair_counts(states), ["state_name"], [desc("_rows"), asc("state")]) \
        .select("state_name", "state")


def geography_lookup(codes: DataFrame, counties: DataFrame, states: DataFrame,
                     code_col: str = "county_code") -> DataFrame:
    """County code to county name and state, then state to its full name (left lookups, exact)."""
    county = counties.select(F.col("county_code").alias("_code"), "county_name", "state")
    names = state_names(states).select(F.col("state").alias("_state"), "state_name")
    out = codes.join(county, codes[code_col] == county["_code"], "left").drop("_code")
    return out.join(names, out["state"] == names["_state"], "left").drop("_state")


def materials_coverage_gaps(service_area: DataFrame, states: DataFrame, materials: DataFrame) -> DataFrame:
    """Affected (plan key, state) combinations with no letter-materials row for that state's name."""
    area = pad_codes(service_area).select(*PLAN_KEY, "state").distinct()
    names = state_names(states).withColumnRenamed("state", "_state")
    named = area.join(names, area["state"] == names["_state"], "left").drop("_state")
    have = trimmed_materials(materials).select(*PLAN_KEY, "state_name").distinct()
    cond = [named[c] == have[c] for c in PLAN_KEY] + [named["state_name"] == have["state_name"]]
    return named.join(have, cond, "left_anti").select(*PLAN_KEY, "state", "state_name")
