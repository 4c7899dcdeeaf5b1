"""Scalar ``Column`` builders: trimming, code padding, dates, record IDs, file names."""

from areamail.functions.columns import (
    cast_date,
    coalesce_default,
    date_stamp,
    decode_format,
    file_name,
    first_non_blank,
    format_zip,
    id_suffix_match,
    is_blank,
    map_record_type,
    merge_address_lines,
    normalize_language,
    pad_code,
    parse_date_prefix,
    parse_mail_date,
    record_id,
    return_address,
    strip_trailing_hyphen,
    trim_ws,
)

__all__ = [
    "cast_date", "coalesce_default", "date_stamp", "decode_format", "file_name", "first_non_blank",
    "format_zip", "id_suffix_match", "is_blank", "map_record_type", "merge_address_lines",
    "normalize_language", "pad_code", "parse_date_prefix", "parse_mail_date", "record_id", "return_address",
    "strip_trailing_hyphen", "trim_ws",
]
