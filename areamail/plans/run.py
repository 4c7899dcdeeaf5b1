"""The daily mailing run and its ledger of mailed members.

One run on date R:

1. builds the extract from the enrollment rows recorded by R (optional),
2. drops (member, plan key) pairs the ledger shows mailed by an earlier run,
3. classifies, validates and routes every remaining row,
4. writes the extract, then the routed rows, once each to the run's staging
   folder (cutting lineage, so routing and the several sinks never recompute
   the extract and a lost executor costs a re-read, not a recomputation),
5. writes one tab-delimited mail file and one error file per plan key and the
   comma-delimited summary, publishing the date's folder as a whole,
6. replaces the ledger partition of R with the keys mailed today,
7. reads the written files back into a manifest.

Files are published before the ledger is written, and the run ignores ledger
rows dated R itself, so repeating or restarting a date gives the same files
and the same ledger partition.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areamail import config, schemas
from areamail.functions import file_name
from areamail.operators import quality, reports
from areamail.plans.extract import letter_rows
from areamail.sources import files
from areamail.sources.tables import MemberTables

MEMBER_PLAN = ["member_key", "contract", "pbp", "segment"]
MANIFEST_COLUMNS = ["file_name", "kind", "contract", "pbp", "segment", "n_rows"]
MANIFEST_SCHEMA = "file_name string, kind string, contract string, pbp string, segment string, n_rows bigint"


@dataclass(frozen=True)
class Locations:
    """Where a run writes: delivery folders, report folders, the ledger and its staging.

    Corrected records have delivery folders and a ledger of their own, so that neither they
    nor a daily run of the same date replaces what the other wrote.
    """

    root: str
    ledger: str | None = None

    def deliveries(self, stamp: str) -> str:
        return f"{self.root.rstrip('/')}/deliveries/{stamp}"

    def reports(self, stamp: str) -> str:
        return f"{self.root.rstrip('/')}/reports/{stamp}"

    @property
    def ledger_path(self) -> str:
        return self.ledger or f"{self.root.rstrip('/')}/ledger"

    @property
    def corrected_ledger(self) -> str:
        return f"{self.ledger_path.rstrip('/')}-corrected"

    def corrections(self, stamp: str) -> str:
        return f"{self.root.rstrip('/')}/corrections/{stamp}"

    @property
    def outbox(self) -> str:
        return f"{self.root.rstrip('/')}/outbox"


def visible_before(tables: MemberTables, day: dt.date) -> MemberTables:
    """The tables as a run on ``day`` sees them: enrollment rows recorded before the next day."""
    cutoff = F.expr(f"TIMESTAMP_NTZ '{(day + dt.timedelta(days=1)).isoformat()} 00:00:00'")
    return tables.replace(enrollment=tables.enrollment.where(F.col("updated_at") < cutoff))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger, or an empty one before the first run."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], schemas.LEDGER)
    return spark.read.schema(schemas.LEDGER).parquet(path)


def campaign_ledger(spark: SparkSession, where: Locations) -> DataFrame:
    """Every letter of the campaign: those of the daily runs and those of corrected records."""
    return read_ledger(spark, where.ledger_path).unionByName(read_ledger(spark, where.corrected_ledger))


def not_yet_mailed(extract: DataFrame, ledger: DataFrame, run_date: dt.date) -> DataFrame:
    """Extract rows whose (member, plan key) no earlier run has mailed.

    Ledger rows of the run date itself and later are ignored, so a rerun of a
    date sees the same members as its first attempt.
    """
    earlier = ledger.where(F.col("run_date") < F.lit(run_date)).select(*MEMBER_PLAN)
    return extract.join(earlier, MEMBER_PLAN, "left_anti")


def delivery_rows(routed: DataFrame, cfg: config.RunConfig, kind: str) -> DataFrame:
    """Mail or error rows in vendor layout, with the target ``file_name`` column (not written)."""
    keys = ["contract", "pbp", "segment"] if cfg.split_by_segment else ["contract", "pbp"]
    suffix = config.ERROR_FILE_SUFFIX if kind == "error" else ""
    fields = [F.col(f"v_{f}").alias(f) for f in quality.VENDOR_FIELDS]
    if kind == "error":
        fields.append(quality.error_text().alias("errors"))
    return routed.where(F.col("route") == kind).select(
        *fields, file_name(cfg.mail_prefix, keys, cfg.run_date, suffix=suffix).alias("file_name"),
        F.col("member_key").alias("_member_key"))


def routed_rows(spark: SparkSession, tables: MemberTables, cfg: config.RunConfig, staging: files.Staging) -> DataFrame:
    """The first-run extract, classified, validated and routed, staged once for several sinks."""
    extract = stage(spark, letter_rows(tables, cfg), staging, "extract")
    return stage(spark, quality.route(extract, cfg.run_date, cfg.spanish_codes), staging, "routed")


def stage(spark: SparkSession, df: DataFrame, staging: files.Staging, name: str) -> DataFrame:
    """Writes ``df`` to the run's staging folder and reads it back, cutting its lineage.

    Used for the extract (read twice by routing, once for the duplicate
    record-ID count) and for the routed rows (read by every sink).
    """
    path = f"{staging.path}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _file_keys(routed: DataFrame, cfg: config.RunConfig, kinds: tuple[str, ...]) -> DataFrame:
    """File name, kind and plan key of every file the routed rows produce (one row per file)."""
    keys = ["contract", "pbp", "segment"] if cfg.split_by_segment else ["contract", "pbp"]
    out = None
    for kind in kinds:
        suffix = config.ERROR_FILE_SUFFIX if kind == "error" else ""
        one = routed.where(F.col("route") == kind).select(
            file_name(cfg.mail_prefix, keys, cfg.run_date, suffix=suffix).alias("file_name"),
            F.lit(kind).alias("kind"), "contract", "pbp",
            (F.col("segment") if cfg.split_by_segment else F.lit(None).cast("string")).alias("segment")).distinct()
        out = one if out is None else out.unionByName(one)
    return out


def write_deliveries(spark: SparkSession, routed: DataFrame, target: str, cfg: config.RunConfig,
                     kinds: tuple[str, ...] = ("mail", "error")) -> DataFrame:
    """Writes per-plan mail and/or error files into the dated folder ``target``; returns the manifest.

    The manifest has one row per file (bounded by the number of plan keys) and
    is built from the file names and the counts read back from the files.
    """
    keys = {r["file_name"]: r for r in _file_keys(routed, cfg, kinds).collect()}
    staging = files.Staging(spark, target.rstrip("/").rsplit("/", 1)[0])
    try:
        for kind in kinds:
            rows = delivery_rows(routed, cfg, kind)
            staging.write_per_name(rows.drop("_member_key"), "file_name", "\t", order=["record_id", "member_id"])
        staging.publish(target)
    finally:
        staging.close()
    counts = files.read_back(spark, target, "\t").collect()
    manifest = [(c["file_name"], keys[c["file_name"]]["kind"], keys[c["file_name"]]["contract"],
                 keys[c["file_name"]]["pbp"], keys[c["file_name"]]["segment"], c["n_rows"])
                for c in counts if c["file_name"] in keys]
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def write_reports(spark: SparkSession, target: str, named: dict[str, DataFrame], order: dict | None = None) -> DataFrame:
    """Writes each DataFrame as one comma-delimited file ``target/<name>`` (header even when empty)."""
    staging = files.Staging(spark, target.rstrip("/").rsplit("/", 1)[0])
    try:
        for name, df in named.items():
            staging.write_single(df, name, ",", order=(order or {}).get(name))
        staging.publish_files(target)
    finally:
        staging.close()
    counts = files.read_back(spark, target, ",", names=sorted(named)).collect()
    return spark.createDataFrame([(c["file_name"], c["n_rows"]) for c in counts], "file_name string, n_rows bigint")


def replace_partition(rows: DataFrame, folder: str, partition: str) -> None:
    """Makes ``rows`` the partition folder ``partition`` of ``folder``, also when there are none.

    The rows are written next to the partition and then renamed into its place, so
    an interrupted write leaves the old partition, never a partial one.
    """
    staging = files.Staging(rows.sparkSession, folder)
    try:
        rows.write.parquet(staging.ready)
        staging.publish(f"{folder.rstrip('/')}/{partition}")
    finally:
        staging.close()


def append_ledger(routed: DataFrame, ledger_path: str, run_date: dt.date) -> None:
    """Replaces the ledger partition of ``run_date`` with the keys mailed today."""
    mailed = routed.where(F.col("route") == "mail").select(*MEMBER_PLAN, "member_id", "record_id")
    replace_partition(mailed, ledger_path, f"run_date={run_date.isoformat()}")


def publish_outbox(routed: DataFrame, outbox: str, run_date: dt.date) -> None:
    """Replaces the outbox partition of ``run_date`` with today's rows routed to mail (for other jobs to read)."""
    mailed = routed.where(F.col("route") == "mail").select(
        "member_key", "member_id", "contract", "pbp", "segment", "record_id")
    replace_partition(mailed, outbox, f"run_date={run_date.isoformat()}")


def mailing_run(spark: SparkSession, tables: MemberTables, where: Locations,
                cfg: config.RunConfig = config.RunConfig(), only_recorded: bool = False,
                use_ledger: bool = True, outbox: bool = False) -> DataFrame:
    """Runs the daily mailing for ``cfg.run_date`` and returns the manifest of written files.

    ``only_recorded`` limits enrollment to rows recorded by the run date;
    ``use_ledger`` drops members mailed by earlier runs and records today's;
    ``outbox`` also publishes today's mail rows for other jobs.
    """
    stamp = cfg.stamp
    if only_recorded:
        tables = visible_before(tables, cfg.run_date)
    extract = letter_rows(tables, cfg)
    if use_ledger:
        extract = not_yet_mailed(extract, read_ledger(spark, where.ledger_path), cfg.run_date)
        if files.exists(spark, where.corrected_ledger):  # those of the same day count too
            extract = not_yet_mailed(extract, read_ledger(spark, where.corrected_ledger), cfg.run_date + dt.timedelta(days=1))
    work = files.Staging(spark, f"{where.root.rstrip('/')}/work")
    try:
        extract = stage(spark, extract, work, "extract")
        routed = stage(spark, quality.route(extract, cfg.run_date, cfg.spanish_codes), work, "routed")
        delivered = write_deliveries(spark, routed, where.deliveries(stamp), cfg)
        summary_name = f"{cfg.summary_prefix}_{stamp}.csv"
        named = {}
        if delivered.where(F.col("kind") == "mail").limit(1).count():
            named[summary_name] = reports.membership_summary(routed)
        else:
            files.set_aside(spark, where.reports(stamp), summary_name)
        summary = write_reports(spark, where.reports(stamp), named,
                                order={summary_name: ["contract", "pbp", "segment"]})
        if use_ledger:
            append_ledger(routed, where.ledger_path, cfg.run_date)
        if outbox:
            publish_outbox(routed, where.outbox, cfg.run_date)
        return delivered.unionByName(summary.select(
            "file_name", F.lit("summary").alias("kind"), F.lit(None).cast("string").alias("contract"),
            F.lit(None).cast("string").alias("pbp"), F.lit(None).cast("string").alias("segment"), "n_rows"))
    finally:
        work.close()


def read_delivery(spark: SparkSession, folder: str, cfg: config.RunConfig) -> DataFrame:
    """Every row of the mail and error files in a delivery folder: ``file_name``, the vendor fields and ``errors``.

    Empty fields are NULL, and so is ``errors`` in mail files.
    """
    names = [n for n in files.list_names(spark, folder) if n.startswith(cfg.mail_prefix)]
    columns = [*quality.VENDOR_FIELDS, "errors"]
    if not names:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in ["file_name", *columns]))
    rows = spark.read.schema(", ".join(f"{c} string" for c in columns)) \
        .options(sep="\t", header="true", multiLine="true", quote='"', escape='"').csv([f"{folder.rstrip('/')}/{n}" for n in names])
    return rows.select(F.url_decode("_metadata.file_name").alias("file_name"),
                       *(F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns))


def read_mail_files(spark: SparkSession, folder: str, cfg: config.RunConfig) -> DataFrame:
    """Member ID and record ID of every row of the mail files in a delivery folder."""
    mailed = ~F.col("file_name").endswith(f"{config.ERROR_FILE_SUFFIX}.csv")
    return read_delivery(spark, folder, cfg).where(mailed).select("member_id", "record_id")


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A comma-delimited report file with a header, read with a declared schema."""
    return spark.read.schema(schema).options(header="true", multiLine="true", quote='"', escape='"').csv(path)
