"""Record quality: fallout classification, vendor layout, field validation and routing.

Every rule is a column expression evaluated row by row inside code
generation. The one cross-row check (a record ID used twice) is a count over
the rows of the ID.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areamail import config
from areamail.functions import (map_record_type, merge_address_lines, normalize_language, parse_date_prefix,
                                strip_trailing_hyphen, trim_ws)

# The 22 vendor fields in file order.
VENDOR_FIELDS = [
    "member_id", "first_name", "last_name", "addr1", "addr2", "city", "state", "zip",
    "contract", "pbp", "segment", "plan_name", "scc_code", "language", "alternate_format", "county",
    "physical_state", "plan_state", "record_id", "record_type", "material_id", "replacement_id",
]
# Fields the vendor cannot print a letter without.
REQUIRED_FIELDS = [f for f in VENDOR_FIELDS if f not in ("addr2", "alternate_format", "county")]
# Format rules of present values, tested untrimmed.
FIELD_PATTERNS = {
    "member_id": r"^[A-Za-z0-9*]+\z",
    "zip": r"^[0-9]{5}(-[0-9]{4})?\z",
    "contract": r"^H[0-9]{4}\z",
    "scc_code": r"^[0-9]{5}\z",
}
FIELD_LENGTHS = {"pbp": 3, "segment": 3}

# Fallout rules in the order they are tested: (reason, disposition).
RULES = [
    ("state_mismatch", "valid"),
    ("no_mail_address", "fallout"),
    ("no_member_id", "fallout"),
    ("no_first_name", "fallout"),
    ("no_last_name", "fallout"),
    ("no_mail_city", "fallout"),
    ("no_mail_state", "fallout"),
    ("no_mail_zip", "fallout"),
    ("no_plan_name", "fallout"),
    ("no_physical_state", "fallout"),
    ("no_material", "materials_gap"),
    ("not_enrolled", "do_not_report"),
    ("pending_cancelled", "do_not_report"),
    ("pending_no_span", "fallout"),
    ("pending_with_span", "valid"),
    ("no_county", "fallout"),
    ("ok", "valid"),
]

# Extract columns whose NULL makes a record incomplete, with their reason codes.
_REQUIRED_EXTRACT = [
    ("mail_line1", "no_mail_address"), ("member_id", "no_member_id"), ("first_name", "no_first_name"),
    ("last_name", "no_last_name"), ("mail_city", "no_mail_city"), ("mail_state", "no_mail_state"),
    ("mail_zip", "no_mail_zip"), ("plan_name", "no_plan_name"), ("phys_state", "no_physical_state"),
]


def _conditions(run_date: dt.date) -> dict[str, Column]:
    """Each rule's own condition, independent of the rules before it."""
    pending = F.col("status_description") == config.STATUS_PENDING
    no_span = F.col("span_start").isNull()
    effective = parse_date_prefix("effective_date")
    cond = {
        "state_mismatch": (F.col("physical_state").isNotNull() & F.col("county_state").isNotNull()
                           & (trim_ws("physical_state") != trim_ws("county_state"))),
    }
    for column, reason in _REQUIRED_EXTRACT:
        cond[reason] = F.col(column).isNull()
    cond["no_material"] = F.col("material_id").isNull()
    cond["not_enrolled"] = F.col("status_description") == config.STATUS_NOT_ENROLLED
    cond["pending_cancelled"] = pending & no_span & (effective < F.lit(run_date))
    cond["pending_no_span"] = pending & no_span & (effective >= F.lit(run_date))
    cond["pending_with_span"] = pending
    cond["no_county"] = F.col("county_code").isNull()
    cond["ok"] = F.lit(True)
    return {k: F.coalesce(v, F.lit(False)) for k, v in cond.items()}


def classify_fallout(extract: DataFrame, run_date: dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Adds ``disposition`` and ``reason``: the first fallout rule that holds.

    Only NULL counts as missing here; empty strings pass.
    """
    cond = _conditions(run_date)
    reason = disposition = None
    for name, disp in RULES:
        reason = F.when(cond[name], name) if reason is None else reason.when(cond[name], name)
        disposition = F.when(cond[name], disp) if disposition is None else disposition.when(cond[name], disp)
    return extract.withColumns({"disposition": disposition, "reason": reason})


def vendor_columns(spanish_codes=config.SPANISH_CODES) -> dict[str, Column]:
    """The 22 vendor fields as expressions over extract columns, in file order."""
    return {
        "member_id": F.col("member_id"),
        "first_name": F.col("first_name"),
        "last_name": F.col("last_name"),
        "addr1": F.col("mail_line1"),
        "addr2": merge_address_lines("mail_line2", "mail_line3"),
        "city": F.col("mail_city"),
        "state": F.col("mail_state"),
        "zip": strip_trailing_hyphen("mail_zip"),
        "contract": F.col("contract"),
        "pbp": F.col("pbp"),
        "segment": F.col("segment"),
        "plan_name": F.col("plan_name"),
        "scc_code": F.col("county_code"),
        "language": normalize_language("language", spanish_codes),
        "alternate_format": F.col("alternate_format"),
        "county": F.col("county_name"),
        "physical_state": F.col("physical_state"),
        "plan_state": F.col("plan_state"),
        "record_id": F.col("record_id"),
        "record_type": map_record_type("record_type"),
        "material_id": F.col("material_id"),
        "replacement_id": F.col("replacement_id"),
    }


def vendor_layout(extract: DataFrame, spanish_codes=config.SPANISH_CODES) -> DataFrame:
    """The 22 vendor fields (plus ``member_key`` for matching), language and record type mapped."""
    return extract.select("member_key", *[c.alias(f) for f, c in vendor_columns(spanish_codes).items()])


def _spread_key(id_col: str, salt_col: str) -> Column:
    """Grouping key that spreads NULL IDs over the rows' own keys instead of one hot partition."""
    return F.coalesce(F.col(id_col), F.concat(F.lit("\u0000"), F.col(salt_col).cast("string")))


def validation_errors(rows: DataFrame, prefix: str = "") -> DataFrame:
    """Adds ``errors`` (messages in layout order) and ``n_errors`` to rows holding the vendor fields.

    The vendor fields are read from columns named ``<prefix><field>``. A
    record ID counts as bad when another row uses it too; the uses are counted
    with one window, so the rows are computed once.
    """
    rid = f"{prefix}record_id"
    checked = rows.withColumn("_uses", F.count(rid).over(Window.partitionBy(_spread_key(rid, "member_key"))))
    messages = []
    for field in VENDOR_FIELDS:
        value = F.col(f"{prefix}{field}")
        required = field in REQUIRED_FIELDS
        bad = None
        if field in FIELD_PATTERNS:
            bad = ~value.rlike(FIELD_PATTERNS[field])
        elif field in FIELD_LENGTHS:
            bad = F.length(value) != FIELD_LENGTHS[field]
        elif field == "record_id":
            bad = F.col("_uses") > 1
        if not required and bad is None:
            continue
        missing = (value.isNull() | (trim_ws(value) == "")) if required else F.lit(False)
        msg = F.when(missing, F.lit(f"missing {field}"))
        if bad is not None:
            msg = msg.when(bad, F.lit(f"bad {field}"))
        messages.append(msg)
    errors = F.array_compact(F.array(*messages))
    return checked.withColumns({"errors": errors, "n_errors": F.size(errors)}).drop("_uses")


def validate_fields(layout: DataFrame) -> DataFrame:
    """One row per vendor-layout row: ``member_key``, ``errors`` and ``n_errors``."""
    return validation_errors(layout).select("member_key", "errors", "n_errors")


def route(extract: DataFrame, run_date: dt.date = config.DEFAULT_RUN_DATE,
          spanish_codes=config.SPANISH_CODES) -> DataFrame:
    """Extract rows with classification, vendor fields (``v_*``), validation, ``faults`` and ``route``.

    ``faults`` names every completeness condition that holds, whichever rule the
    classifier reported.
    ``suppressed`` for members not enrolled or pending with a cancelled start;
    otherwise ``error`` when there is a fault or a vendor field fails validation;
    otherwise ``mail``.
    """
    classified = classify_fallout(extract, run_date)
    cond = _conditions(run_date)
    with_fields = classified.withColumns({f"v_{f}": c for f, c in vendor_columns(spanish_codes).items()})
    validated = validation_errors(with_fields, prefix="v_")
    suppress = cond["not_enrolled"] | cond["pending_cancelled"]
    reasons = [r for _, r in _REQUIRED_EXTRACT] + ["no_material", "pending_no_span", "no_county"]
    faults = F.array_compact(F.array(*(F.when(cond[reason], reason) for reason in reasons)))
    wrong = (F.size("faults") > 0) | (F.col("n_errors") > 0)
    return validated.withColumn("faults", faults) \
        .withColumn("route", F.when(suppress, "suppressed").when(wrong, "error").otherwise("mail"))


def error_text() -> Column:
    """Everything wrong with a routed row: validation messages, then faults."""
    return F.array_join(F.concat("errors", "faults"), "; ")
