"""Counting reports over routed extract rows, the service area and vendor receipts.

All are grouped aggregations with map-side partial aggregation, so a plan key
holding a large share of the members costs one partial row per task, not a
hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areamail import config
from areamail.functions import is_blank, parse_mail_date, trim_ws
from areamail.operators import lookups

PLAN_KEY = lookups.PLAN_KEY


def membership_summary(routed: DataFrame) -> DataFrame:
    """Mailed records per contract, PBP and segment."""
    return (routed.where(F.col("route") == "mail").groupBy(*PLAN_KEY)
            .agg(F.count(F.lit(1)).alias("member_count")))


def count_reconciliation(routed: DataFrame) -> DataFrame:
    """Per plan key: affected = mailed + error + suppressed."""
    def routed_as(name: str):
        return F.count(F.when(F.col("route") == name, F.lit(1)))
    return routed.groupBy(*PLAN_KEY).agg(
        F.count(F.lit(1)).alias("affected"), routed_as("mail").alias("mailed"),
        routed_as("error").alias("error"), routed_as("suppressed").alias("suppressed"))


def fallout_reason_counts(classified: DataFrame) -> DataFrame:
    """Rows per plan key and fallout reason, with the reason's disposition."""
    return (classified.groupBy(*PLAN_KEY, "reason", "disposition").agg(F.count(F.lit(1)).alias("n"))
            .select(*PLAN_KEY, "reason", "disposition", "n"))


def county_membership(service_area: DataFrame, extract: DataFrame) -> DataFrame:
    """The service-area list with affected members per plan key and county, zeros included."""
    area = lookups.pad_codes(service_area).groupBy(*lookups.AREA_KEY).agg(
        F.min("state").alias("state"), F.min("county_name").alias("county_name"))
    counts = extract.groupBy(*lookups.AREA_KEY).agg(F.count(F.lit(1)).alias("member_count"))
    return (area.join(counts, lookups.AREA_KEY, "left")
            .select(*lookups.AREA_KEY, "state", "county_name",
                    F.coalesce("member_count", F.lit(0)).cast("bigint").alias("member_count")))


def dated_receipts(receipts: DataFrame) -> DataFrame:
    """Trimmed record IDs of receipts that carry a non-empty mail date."""
    return (receipts.where(trim_ws("mail_date") != "")
            .select(trim_ws("record_id").alias("_receipt_id")).distinct())


def missing_mail_dates(outbound: DataFrame, receipts: DataFrame) -> DataFrame:
    """Outbound (member_id, record_id) with no receipt carrying a mail date for that record."""
    dated = dated_receipts(receipts)
    return (outbound.join(dated, outbound["record_id"] == dated["_receipt_id"], "left_anti")
            .select("member_id", "record_id"))


def receipt_scan(receipts: DataFrame) -> DataFrame:
    """Receipt rows with the record ID trimmed and the mail date read in either vendor format."""
    return receipts.select(trim_ws("record_id").alias("record_id"), F.col("mail_date").alias("mail_date_text"),
                           parse_mail_date("mail_date").alias("mail_date"), "file_name")


def letter_coverage(affected: DataFrame, unmailed: DataFrame, ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """What became of the letter of each ``affected`` member: confirmed, awaiting, error or suppressed.

    A member whose plan key the ``ledger`` holds was sent a letter, which counts as
    confirmed on the earliest date that a receipt of its record gives. The others have
    the route of their row in ``unmailed``. Unreadable dates confirm nothing.
    """
    key = ["member_key", *PLAN_KEY]
    dates = receipt_scan(receipts).groupBy("record_id").agg(F.min("mail_date").alias("mail_date"))
    mailed = ledger.select(*key, "record_id").join(dates, "record_id", "left").withColumn("_mailed", F.lit(True))
    status = F.when(F.col("_mailed").isNull(), F.col("route")).when(F.col("mail_date").isNotNull(), "confirmed") \
        .otherwise("awaiting")
    return affected.select(*key).join(mailed, key, "left").join(unmailed.select(*key, "route"), key, "left") \
        .select(*key, status.alias("letter_status"), "record_id", "mail_date")


def receipt_exceptions(receipts: DataFrame, ledger: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Letters the vendor reports as mailed although the ``ledger`` never asked for them, and why they don't match.

    ``cause`` is ``other_record`` when another letter of the same member ID was asked for,
    ``not_mailed`` when the ID is known but was sent nothing, and ``unknown_member`` otherwise.
    Receipts are counted per record before anything is joined; records without a readable date are left out.
    """
    tag = f"_{config.RECORD_TAG}_"

    def member_of(record: str) -> Column:
        return F.when(F.col(record).contains(tag), F.regexp_extract(record, f"(?s)^(.*){tag}", 1))

    reported = receipt_scan(receipts).groupBy("record_id") \
        .agg(F.min("mail_date").alias("mail_date"), F.count(F.lit(1)).alias("receipts")).where(F.col("mail_date").isNotNull())
    unasked = reported.join(ledger.select("record_id"), "record_id", "left_anti").withColumn("member_id", member_of("record_id"))
    asked = ledger.select(member_of("record_id").alias("member_id")).distinct().withColumn("_asked", F.lit(True))
    known = enrollment.select("member_id").distinct().withColumn("_known", F.lit(True))
    cause = F.when(F.col("_asked"), "other_record").when(F.col("_known"), "not_mailed").otherwise("unknown_member")
    return unasked.join(asked, "member_id", "left").join(known, "member_id", "left") \
        .select("record_id", "member_id", "mail_date", "receipts", cause.alias("cause"))


def area_decision_conflicts(members: DataFrame, service_area: DataFrame) -> DataFrame:
    """Members of affected plans for whom one source says that a letter is due and another that it is not.

    ``by_span`` asks the county span, ``by_info`` the demographic county, and
    ``by_address`` the county together with the state of the physical address.
    An answer is NULL where a value it needs is missing. The areas of a plan are a short list.
    """
    upper = lambda state: F.upper(trim_ws(state))
    places = lookups.pad_codes(service_area).groupBy(*PLAN_KEY).agg(
        F.collect_set("county_code").alias("_counties"),
        F.collect_set(F.struct("county_code", upper("state").alias("state"))).alias("_places"))

    def listed(county: str) -> Column:
        return F.when(~is_blank(county), F.array_contains("_counties", F.col(county)))

    at_address = F.struct("county_code", upper("phys_state").alias("state"))
    answers = {"by_span": listed("span_county_code"), "by_info": listed("info_county_code"),
               "by_address": F.when(~is_blank("county_code") & ~is_blank("phys_state"),
                                    F.exists("_places", lambda place: place == at_address))}
    asked = members.join(places, PLAN_KEY).withColumns(answers)
    return asked.where(F.greatest(*answers) & ~F.least(*answers)).select(
        "member_key", *PLAN_KEY, "span_county_code", "info_county_code", "county_code", "phys_state", *answers)


def dropped_member_counts(members: DataFrame, member_info: DataFrame, member_status: DataFrame,
                          plans: DataFrame) -> DataFrame:
    """Active members the member base drops at its inner joins, per plan and first reason.

    Reasons, tested in join order: ``no_demographics`` (no demographics row of
    the same source), ``unknown_status`` (status code not in the status table),
    ``unknown_plan`` (contract and PBP not in the plan table).
    """
    info = member_info.select("source_key", "member_key").dropDuplicates().withColumn("_info", F.lit(True))
    status = member_status.select("status").distinct().withColumn("_status", F.lit(True))
    plan = plans.select("contract", "pbp").distinct().withColumn("_plan", F.lit(True))
    joined = (members.join(info, ["source_key", "member_key"], "left").join(status, "status", "left")
              .join(plan, ["contract", "pbp"], "left"))
    reason = (F.when(F.col("_info").isNull(), "no_demographics").when(F.col("_status").isNull(), "unknown_status")
              .when(F.col("_plan").isNull(), "unknown_plan"))
    return (joined.select("contract", "pbp", reason.alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("contract", "pbp", "reason").agg(F.count(F.lit(1)).alias("n_members")))
