"""Jobs that apply one column function to every row of a table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areamail import config
from areamail import functions as fx
from areamail.jobs import sql_parts as q
from areamail.operators import filters, lookups
from areamail.sources.tables import read_table


def format_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIP or ZIP+4 of every address row."""
    a = read_table(spark, tables_dir, "member_addresses")
    return a.select("member_key", "address_use", "zip", "zip4", fx.format_zip("zip", "zip4").alias("zip_out"))


FORMAT_ZIP_SQL = f"SELECT member_key, address_use, zip, zip4, {q.format_zip('zip', 'zip4')} AS zip_out " \
                 f"FROM member_addresses"


def first_non_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrollment segment, with blank or missing values replaced by 000."""
    e = read_table(spark, tables_dir, "enrollment")
    return e.select("member_key", "segment",
                    fx.first_non_blank("segment", default=config.DEFAULT_SEGMENT).alias("segment_out"))


FIRST_NON_BLANK_SQL = f"SELECT member_key, segment, {q.first_non_blank('segment')} AS segment_out FROM enrollment"


def coalesce_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member language with NULL defaulted to ENG; empty values kept."""
    m = read_table(spark, tables_dir, "member_info")
    return m.select("source_key", "member_key", "language",
                    fx.coalesce_default("language", config.DEFAULT_LANGUAGE).alias("language_out"))


COALESCE_DEFAULT_SQL = (f"SELECT source_key, member_key, language, coalesce(language, '{config.DEFAULT_LANGUAGE}') "
                        "AS language_out FROM member_info")


def decode_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accessibility format code decoded to the alternate-format text."""
    m = read_table(spark, tables_dir, "member_info")
    return m.select("source_key", "member_key", "accessibility_format",
                    fx.decode_format("accessibility_format").alias("alternate_format"))


DECODE_FORMAT_SQL = (f"SELECT source_key, member_key, accessibility_format, "
                     f"{q.decode_format('accessibility_format')} AS alternate_format FROM member_info")


def parse_date_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment effective and term dates read from the first ten characters of their text."""
    e = read_table(spark, tables_dir, "enrollment")
    return e.select("member_key", "effective_date", "term_date",
                    fx.parse_date_prefix("effective_date").alias("effective_on"),
                    fx.parse_date_prefix("term_date").alias("term_on"))


PARSE_DATE_PREFIX_SQL = (f"SELECT member_key, effective_date, term_date, {q.date10('effective_date')} AS effective_on, "
                         f"{q.date10('term_date')} AS term_on FROM enrollment")


def cast_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span audit timestamps as calendar dates."""
    s = read_table(spark, tables_dir, "enrollment_spans")
    return s.select("member_key", "span_type", "start_date", "end_date",
                    fx.cast_date("modified_at").alias("modified_on"), fx.cast_date("created_at").alias("created_on"))


CAST_DATE_SQL = ("SELECT member_key, span_type, start_date, end_date, CAST(modified_at AS DATE) AS modified_on, "
                 "CAST(created_at AS DATE) AS created_on FROM enrollment_spans")


def record_id(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Vendor record ID of every enrollment row."""
    e = read_table(spark, tables_dir, "enrollment")
    return e.select("member_key", "member_id", fx.record_id("member_id", run_date).alias("record_id"))


RECORD_ID_SQL = f"SELECT member_key, member_id, member_id || '{q.RECORD_INFIX}{q.STAMP}' AS record_id FROM enrollment"


def trim_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service-area list with every cell trimmed."""
    return lookups.trim_cells(read_table(spark, tables_dir, "service_area"))


TRIM_CELLS_SQL = (f"SELECT {q.trim('contract')} AS contract, {q.trim('pbp')} AS pbp, {q.trim('segment')} AS segment, "
                  f"{q.trim('state')} AS state, {q.trim('county_name')} AS county_name, "
                  f"{q.trim('county_code')} AS county_code FROM service_area")


def pad_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service-area list trimmed, with its lost leading zeros restored."""
    return lookups.pad_codes(read_table(spark, tables_dir, "service_area"))


PAD_CODES_SQL = f"WITH {q.AREA_NORMALIZED} SELECT * FROM area_norm"


def normalize_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member language mapped to the vendor's SPANISH or ENGLISH."""
    m = read_table(spark, tables_dir, "member_info")
    return m.select("source_key", "member_key", "language", fx.normalize_language("language").alias("language_out"))


NORMALIZE_LANGUAGE_SQL = (f"SELECT source_key, member_key, language, CASE WHEN upper({q.trim('language')}) IN "
                          f"({q.SPANISH_LIST}) THEN 'SPANISH' ELSE 'ENGLISH' END AS language_out FROM member_info")


def map_record_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materials record type mapped to the vendor's letter-template code."""
    m = read_table(spark, tables_dir, "materials")
    return m.select("contract", "pbp", "segment", "state_name", "record_type",
                    fx.map_record_type("record_type").alias("record_type_out"))


MAP_RECORD_TYPE_SQL = (f"SELECT contract, pbp, segment, state_name, record_type, "
                       f"{q.record_type_code('record_type')} AS record_type_out FROM materials")


def merge_address_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address lines two and three combined into one second line."""
    a = read_table(spark, tables_dir, "member_addresses")
    return a.select("member_key", "address_use", "line2", "line3",
                    fx.merge_address_lines("line2", "line3").alias("addr2"))


MERGE_ADDRESS_LINES_SQL = f"""
SELECT member_key, address_use, line2, line3,
       CASE WHEN NOT {q.blank('line2')} AND NOT {q.blank('line3')} THEN {q.trim('line2')} || ' ' || {q.trim('line3')}
            WHEN NOT {q.blank('line2')} THEN {q.trim('line2')}
            WHEN NOT {q.blank('line3')} THEN {q.trim('line3')} END AS addr2
FROM member_addresses
"""


def file_name(spark: SparkSession, tables_dir: str, run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Dated mail and error file names of every affected plan key."""
    keys = lookups.pad_codes(read_table(spark, tables_dir, "service_area")).select(*lookups.PLAN_KEY).distinct()
    return keys.select(*lookups.PLAN_KEY,
                       fx.file_name(config.MAIL_FILE_PREFIX, lookups.PLAN_KEY, run_date).alias("mail_file"),
                       fx.file_name(config.MAIL_FILE_PREFIX, lookups.PLAN_KEY, run_date,
                                    suffix=config.ERROR_FILE_SUFFIX).alias("error_file"))


FILE_NAME_SQL = f"""
WITH {q.AREA_NORMALIZED}
SELECT DISTINCT contract, pbp, segment,
       '{config.MAIL_FILE_PREFIX}_' || contract || '_' || pbp || '_' || segment || '_{q.STAMP}.csv' AS mail_file,
       '{config.MAIL_FILE_PREFIX}_' || contract || '_' || pbp || '_' || segment || '_{q.STAMP}_error.csv'
         AS error_file
FROM area_norm
"""


def non_blank_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materials rows whose plan year is filled in."""
    return filters.non_blank_filter(read_table(spark, tables_dir, "materials"), "plan_year")


NON_BLANK_FILTER_SQL = f"SELECT * FROM materials WHERE NOT {q.blank('plan_year')}"


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of materials rows whose plan year is filled in."""
    return filters.row_count(filters.non_blank_filter(read_table(spark, tables_dir, "materials"), "plan_year"))


ROW_COUNT_SQL = f"SELECT count(*) AS n FROM materials WHERE NOT {q.blank('plan_year')}"


def distinct_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (abbreviation, name) pairs of the county-level state table."""
    return lookups.distinct_states(read_table(spark, tables_dir, "state_counties"))


DISTINCT_STATES_SQL = "SELECT DISTINCT state, state_name FROM state_counties"


def default_material(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plan key's default letter-materials row."""
    return lookups.default_material(read_table(spark, tables_dir, "materials"))


DEFAULT_MATERIAL_SQL = f"WITH {q.MATERIALS_TRIMMED}, {q.DEFAULT_MATERIAL} SELECT * FROM mat_default"


def geography_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County name, state and state name of every county code members use."""
    codes = read_table(spark, tables_dir, "member_info").where(F.col("county_code").isNotNull()) \
        .select("county_code").distinct()
    return lookups.geography_lookup(codes, read_table(spark, tables_dir, "scc_counties"),
                                    read_table(spark, tables_dir, "state_counties"))


GEOGRAPHY_LOOKUP_SQL = f"""
WITH {q.STATES_DISTINCT}
SELECT m.county_code, c.county_name, c.state, s.state_name
FROM (SELECT DISTINCT county_code FROM member_info WHERE county_code IS NOT NULL) m
LEFT JOIN scc_counties c ON c.county_code = m.county_code
LEFT JOIN states_d s ON s.state = c.state
"""


def materials_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affected plan keys and states without a letter-materials row."""
    return lookups.materials_coverage_gaps(read_table(spark, tables_dir, "service_area"),
                                           read_table(spark, tables_dir, "state_counties"),
                                           read_table(spark, tables_dir, "materials"))


MATERIALS_COVERAGE_GAPS_SQL = f"""
WITH {q.AREA_NORMALIZED}, {q.MATERIALS_TRIMMED}, {q.STATES_DISTINCT},
combos AS (SELECT DISTINCT contract, pbp, segment, state FROM area_norm)
SELECT c.contract, c.pbp, c.segment, c.state, s.state_name
FROM combos c LEFT JOIN states_d s ON s.state = c.state
WHERE NOT EXISTS (SELECT 1 FROM mat_trim m WHERE m.contract = c.contract AND m.pbp = c.pbp
                  AND m.segment = c.segment AND m.state_name = s.state_name)
"""
