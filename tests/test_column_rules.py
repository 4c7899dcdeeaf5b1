"""Column rules against plain-Python definitions on generated strings (checked in one Spark batch)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from areamail.functions import normalize_language, pad_code, parse_date_prefix, trim_ws

WS = " \t\n\r\f\v"
TEXT = st.text(alphabet=st.sampled_from(list("0123456789-/abES " + WS + " é")), max_size=14)
CODES = st.one_of(st.none(), TEXT, st.sampled_from(["7", " 0", "4102\t", "", "  ", "spa", " es ", "SPANISH"]))
DATES = st.one_of(st.none(), TEXT, st.dates(min_value=dt.date(1, 1, 1)).map(
    lambda d: f"{d.year:04d}-{d.month:02d}-{d.day:02d}"), st.just("2025-02-30"), st.just("2025-10-01 00:00:00"))


def _trim(v):
    return None if v is None else v.strip(WS)


def _pad(v, width):
    if v is None:
        return None
    t = v.strip(WS)
    return t.rjust(width, "0") if len(t) < width else t


def _date10(v):
    if v is None:
        return None
    head = v[:10]
    if len(head) != 10 or head[4] != "-" or head[7] != "-" or not (head[:4] + head[5:7] + head[8:]).isdigit():
        return None
    if not all(c in "0123456789" for c in head[:4] + head[5:7] + head[8:]):
        return None
    try:
        return dt.date(int(head[:4]), int(head[5:7]), int(head[8:]))
    except ValueError:
        return None


def _language(v):
    return "SPANISH" if v is not None and v.strip(WS).upper() in ("SPA", "ES", "SPANISH") else "ENGLISH"


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(codes=st.lists(CODES, min_size=1, max_size=60), dates=st.lists(DATES, min_size=1, max_size=60))
def test_column_rules_match_python(spark, codes, dates):
    n = max(len(codes), len(dates))
    rows = [(codes[i] if i < len(codes) else None, dates[i] if i < len(dates) else None) for i in range(n)]
    df = spark.createDataFrame(rows, "code string, day string")
    got = df.select(trim_ws("code"), pad_code("code", 3), pad_code("code", 5), parse_date_prefix("day"),
                    normalize_language("code")).collect()
    for (code, day), row in zip(rows, got):
        assert tuple(row) == (_trim(code), _pad(code, 3), _pad(code, 5), _date10(day), _language(code)), (code, day)
