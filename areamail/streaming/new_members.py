"""New members to be mailed, driven by enrollment rows as they arrive.

The stream only notes which members' enrollment changed on a run date. The
date's members are then released as one set: their extract rows are built from
all rows recorded by that date and routed together, and the (member, plan key)
pairs that no earlier date emitted become the date's partition. So it does not matter
how arrivals are split into files or batches, and a stop at any point is made good by the
next run: a repeated batch or release replaces what it wrote before.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from areamail import config, schemas
from areamail.operators import quality
from areamail.plans import run
from areamail.plans.extract import letter_rows
from areamail.sources import files
from areamail.sources.tables import MemberTables

EMITTED_SCHEMA = ("member_key bigint, contract string, pbp string, segment string, member_id string, record_id string, "
                  "run_date date")
CHANGED_SCHEMA = "member_key bigint, run_date date, batch bigint"
FEW_MEMBERS = 500_000  # as many keys are sent to every task


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(folder) if files.exists(spark, folder) else spark.createDataFrame([], schema)


def emitted(spark: SparkSession, sink: str) -> DataFrame:
    """Rows emitted so far, each with the run date that emitted it."""
    return _read(spark, f"{sink}/emitted", EMITTED_SCHEMA)


def note_changed_members(spark: SparkSession, arrivals: str, sink: str, checkpoint: str, run_date: dt.date,
                         available_now: bool = True) -> StreamingQuery:
    """Notes in ``sink`` the members of each enrollment row that reaches ``arrivals``, under ``run_date``."""
    def note(rows: DataFrame, batch: int) -> None:
        run.replace_partition(rows.select("member_key").distinct(), f"{sink}/changed/run_date={run_date}", f"batch={batch}")

    enrollment = spark.readStream.schema(schemas.TABLES["enrollment"]).parquet(arrivals)
    writer = enrollment.writeStream.foreachBatch(note).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def release_new_members(spark: SparkSession, arrivals: str, tables: MemberTables, sink: str,
                        cfg: config.RunConfig = config.RunConfig()) -> None:
    """Emits the members noted under the run date whose letter is due, as one set that replaces an earlier one.

    The other tables are read whole from ``tables``, whose enrollment is not used. Few
    noted members are picked from each table at its scan; many are picked from the finished
    letters, which are far fewer rows than the tables hold.
    """
    day = F.lit(cfg.run_date)
    changed = _read(spark, f"{sink}/changed", CHANGED_SCHEMA).where(F.col("run_date") == day).select("member_key").distinct()
    arrived = tables.replace(enrollment=spark.read.schema(schemas.TABLES["enrollment"]).parquet(arrivals))
    known = run.visible_before(arrived, cfg.run_date)
    if changed.count() <= FEW_MEMBERS:
        known = known.replace(**{
            name: getattr(known, name).join(F.broadcast(changed), "member_key", "left_semi").select(*getattr(known, name).columns)
            for name in ("enrollment", "member_info", "spans", "txns", "addresses")})
    letters = letter_rows(known, cfg).join(changed, "member_key", "left_semi")
    rows = run.not_yet_mailed(letters, emitted(spark, sink), cfg.run_date)
    mailed = quality.route(rows, cfg.run_date, cfg.spanish_codes).where(F.col("route") == "mail")
    run.replace_partition(mailed.select(*run.MEMBER_PLAN, "member_id", "record_id"), f"{sink}/emitted", f"run_date={cfg.run_date}")


def emit_new_members(spark: SparkSession, arrivals: str, tables: MemberTables, sink: str, checkpoint: str,
                     cfg: config.RunConfig = config.RunConfig()) -> None:
    """Takes in what has reached ``arrivals`` and emits the run date's members; an earlier date that was left unreleased goes first."""
    note_changed_members(spark, arrivals, sink, checkpoint, cfg.run_date).awaitTermination()
    noted = _read(spark, f"{sink}/changed", CHANGED_SCHEMA).where(F.col("run_date") < F.lit(cfg.run_date))
    for row in noted.select("run_date").distinct().orderBy("run_date").collect():  # one row for each run date
        if not files.exists(spark, f"{sink}/emitted/run_date={row['run_date']}"):
            release_new_members(spark, arrivals, tables, sink, replace(cfg, run_date=row["run_date"]))
    release_new_members(spark, arrivals, tables, sink, cfg)
