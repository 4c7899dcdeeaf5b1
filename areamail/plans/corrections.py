"""Error files that come back corrected by hand: complete records are mailed, the rest returned again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areamail import config
from areamail.operators import quality
from areamail.operators.filters import code_filter
from areamail.plans import run
from areamail.sources import files

# Reasons that no vendor field shows, so a complete-looking record still needs a decision.
UNSEEN_REASONS = ("no_physical_state", "pending_no_span")


def checked_again(returned: DataFrame) -> DataFrame:
    """Returned records in the form of routed rows: ``mail`` when nothing is wrong any more, else ``error``.

    The vendor fields pass unchanged. They are validated as in a daily run, and the reasons of
    ``UNSEEN_REASONS`` in the returned ``errors`` still hold. A record ID counts as repeated among the returned
    records alone.
    """
    fields = quality.VENDOR_FIELDS
    named = F.coalesce(F.split("errors", "; "), F.array().cast("array<string>"))
    still = F.array_compact(F.array(*(F.when(F.array_contains(named, r), r) for r in UNSEEN_REASONS)))
    rows = returned.select(*(F.col(f).alias(f"v_{f}") for f in fields), "contract", "pbp", "segment",
                           F.xxhash64(*fields).alias("member_key"), still.alias("faults"))
    validated = quality.validation_errors(rows, prefix="v_")
    wrong = (F.col("n_errors") > 0) | (F.size("faults") > 0)
    return validated.withColumn("route", F.when(wrong, "error").otherwise("mail"))


def ledger_rows(mailed: DataFrame, enrollment: DataFrame, source_key: str = config.MAIN_SOURCE) -> DataFrame:
    """Ledger entries of mailed records, whose files name members only by their ID.

    An ID stands for every member who held it in the same plan. A record whose ID no
    enrollment row has can't be entered.
    """
    letters = mailed.select(F.col("v_member_id").alias("member_id"), "contract", "pbp", "segment",
                            F.col("v_record_id").alias("record_id"))
    holders = code_filter(enrollment, "source_key", source_key).select("member_key", "member_id", "contract", "pbp").distinct()
    return letters.join(holders, ["member_id", "contract", "pbp"]).select(*run.MEMBER_PLAN, "member_id", "record_id")


def resend_corrected(spark: SparkSession, returned_dir: str, enrollment: DataFrame, where: run.Locations,
                     cfg: config.RunConfig) -> DataFrame:
    """Takes back the error files in ``returned_dir``; returns every row of the new files, read back.

    Complete records go to one mail file per plan key and are entered in the ledger, so later
    runs leave their members out. The others go to new error files. Both are dated ``cfg.run_date``; repeating a
    date replaces its files and its ledger entries.
    """
    target = where.corrections(cfg.stamp)
    work = files.Staging(spark, f"{where.root.rstrip('/')}/work")
    try:
        checked = run.stage(spark, checked_again(run.read_delivery(spark, returned_dir, cfg)), work, "checked")
        run.write_deliveries(spark, checked, target, cfg)
        entries = ledger_rows(checked.where(F.col("route") == "mail"), enrollment, cfg.source_key)
        run.replace_partition(entries, where.corrected_ledger, f"run_date={cfg.run_date.isoformat()}")
    finally:
        work.close()
    return run.read_delivery(spark, target, cfg)
