"""Column builders of the mailing job.

Each function returns a Spark ``Column`` made only of built-in expressions, so
everything stays inside whole-stage code generation; none of them runs Python
per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from areamail import config

# White space removed by trimming: space, tab, line feed, carriage return, form feed, vertical tab.
_EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"
_EDGE_SPACE_SQL = r"^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strips leading and trailing white space of every kind (Spark's ``trim`` keeps tabs)."""
    if isinstance(c, str) and c.isidentifier():
        return F.expr(rf"regexp_replace(`{c}`, '{_EDGE_SPACE_SQL}', '')")
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or empty after trimming."""
    return col(c).isNull() | (trim_ws(c) == "")


def first_non_blank(*cols: str | Column, default: str | None = None) -> Column:
    """The first value that is non-empty after trimming, trimmed; else ``default``."""
    parts = [F.when(trim_ws(c) != "", trim_ws(c)) for c in cols]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)


def coalesce_default(c: str | Column, default: str) -> Column:
    """NULL-only fallback: empty strings are kept as they are."""
    return F.coalesce(col(c), F.lit(default))


def decode_format(c: str | Column, mapping: dict[int, str] | None = None, default: str = "") -> Column:
    """Accessibility format code to its alternate-format text; any other value gives ``default``."""
    mapping = mapping or config.ALTERNATE_FORMATS
    out = None
    for code, text in mapping.items():
        out = (F.when(col(c) == code, text) if out is None else out.when(col(c) == code, text))
    return out.otherwise(default)


def parse_date_prefix(c: str | Column) -> Column:
    """The first ten characters read strictly as ``yyyy-MM-dd``; NULL when they are not a real date."""
    if isinstance(c, str) and c.isidentifier():
        head = f"substring(`{c}`, 1, 10)"
        return F.expr(f"CASE WHEN {head} RLIKE '{_ISO_DATE}' THEN try_to_date({head}, 'yyyy-MM-dd') END")
    head = F.substring(col(c), 1, 10)
    return F.when(head.rlike(_ISO_DATE), F.try_to_date(head, "yyyy-MM-dd"))


def parse_mail_date(c: str | Column) -> Column:
    """A vendor mail date written exactly as ``yyyy-MM-dd`` or ``MM/dd/yyyy``; NULL otherwise."""
    text = col(c)
    return F.coalesce(
        F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd")),
        F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(text, "MM/dd/yyyy")),
    )


def cast_date(c: str | Column) -> Column:
    """Calendar date of a timestamp as written (no time-zone shift for ``timestamp_ntz``)."""
    return col(c).cast("date")


def date_stamp(run_date: dt.date) -> Column:
    """The run date as eight digits ``yyyyMMdd``."""
    return F.lit(run_date.strftime("%Y%m%d"))


def record_id(member_id: str | Column, run_date: dt.date, tag: str = config.RECORD_TAG) -> Column:
    """Vendor record ID ``<member_id>_<tag>_<yyyyMMdd>``; NULL when the member ID is NULL."""
    return F.concat(col(member_id), F.lit(f"_{tag}_"), date_stamp(run_date))


def format_zip(zip_col: str | Column, plus4: str | Column) -> Column:
    """ZIP, or ZIP-plus4 when the extension is not NULL; an empty extension leaves a trailing hyphen."""
    return F.when(col(plus4).isNull(), col(zip_col)).otherwise(F.concat(col(zip_col), F.lit("-"), col(plus4)))


def strip_trailing_hyphen(c: str | Column) -> Column:
    """The value without one trailing hyphen (a ZIP whose extension was empty)."""
    return F.regexp_replace(col(c), "-$", "")


def pad_code(c: str | Column, width: int) -> Column:
    """Trimmed code left-padded with zeros to ``width``; longer values are kept whole, never cut."""
    if isinstance(c, str) and c.isidentifier():
        t = rf"regexp_replace(`{c}`, '{_EDGE_SPACE_SQL}', '')"
        return F.expr(f"CASE WHEN length({t}) < {width} THEN lpad({t}, {width}, '0') ELSE {t} END")
    t = trim_ws(c)
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def normalize_language(c: str | Column, spanish_codes=config.SPANISH_CODES) -> Column:
    """``SPANISH`` for a Spanish code (any case, surrounding blanks ignored), else ``ENGLISH``."""
    return F.when(F.upper(trim_ws(c)).isin(*spanish_codes), "SPANISH").otherwise("ENGLISH")


def map_record_type(c: str | Column, mapping: dict[str, str] | None = None) -> Column:
    """Materials record type to the vendor's template code; other values are returned trimmed."""
    mapping = mapping or config.RECORD_TYPE_CODES
    t = trim_ws(c)
    out = None
    for source, target in mapping.items():
        out = F.when(t == source, target) if out is None else out.when(t == source, target)
    return out.otherwise(t)


def merge_address_lines(*lines: str | Column) -> Column:
    """Joins the non-blank lines, trimmed, with one space; NULL when none has text."""
    parts = [F.when(trim_ws(c) != "", trim_ws(c)) for c in lines]
    joined = F.concat_ws(" ", *parts)
    return F.when(joined != "", joined)


def file_name(prefix: str, keys: list[str | Column], run_date: dt.date, suffix: str = "",
              extension: str = ".csv") -> Column:
    """``<prefix>_<key>_..._<yyyyMMdd><suffix><extension>``."""
    return F.concat(F.concat_ws("_", F.lit(prefix), *[col(k) for k in keys], date_stamp(run_date)),
                    F.lit(suffix + extension))


def id_suffix_match(c: str | Column, suffix: str = config.SUPPRESSION_ID_SUFFIX) -> Column:
    """True when the raw value ends with ``suffix`` (case-sensitive); NULL never matches."""
    return F.coalesce(col(c).endswith(suffix), F.lit(False))


def return_address(text: str | None = config.RETURN_ADDRESS) -> Column:
    """The configured return address as a constant column (NULL when none is configured)."""
    return F.lit(text).cast("string")
