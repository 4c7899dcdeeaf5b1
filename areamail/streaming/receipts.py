"""Vendor mail-date receipts folded into one current row per record, as a stream.

Receipt files arrive in a folder. The stream keeps, per trimmed record ID, the
earliest readable mail date, the number of receipts and the latest receive
time in Spark's checkpointed state store. Each micro-batch writes the rows it
changed into its own ``batch_id=<n>`` partition (replaced, not appended, so a
replayed batch after a failure writes the same rows again), and the current
table is the newest change per record. min, count and max do not depend on
arrival order or on how files are grouped into batches.

Every so many batches the current table is stored as a snapshot. Reading takes the
newest snapshot and the batches after it, so its cost follows the number of
records, however long the stream has been running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from areamail import schemas
from areamail.functions import parse_mail_date, trim_ws
from areamail.operators.ranking import desc, top_per_key
from areamail.plans.run import replace_partition
from areamail.sources import files


CHANGES_SCHEMA = "record_id string, first_mail_date date, receipts bigint, last_received_at timestamp_ntz, batch_id bigint"


def receipt_totals(receipts: DataFrame) -> DataFrame:
    """Per trimmed record ID: first mail date, receipt count and last receive time (batch or stream)."""
    return (receipts.select(trim_ws("record_id").alias("record_id"), parse_mail_date("mail_date").alias("mail_date"),
                            "received_at")
            .groupBy("record_id")
            .agg(F.min("mail_date").alias("first_mail_date"), F.count(F.lit(1)).alias("receipts"),
                 F.max("received_at").alias("last_received_at")))


def start_receipt_stream(spark: SparkSession, source: str, changes_dir: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int | None = None,
                         snapshot_every: int = 100) -> StreamingQuery:
    """Starts folding the receipt files under ``source`` into ``changes_dir``.

    ``source`` is a folder of receipt files, or one file (its folder is then
    watched for files of that name). ``available_now`` processes what has
    arrived and stops; otherwise the query keeps running. Restarting with the
    same ``checkpoint`` resumes after the last committed batch. A snapshot is
    stored after every ``snapshot_every`` batches.
    """
    reader = spark.readStream.schema(schemas.MAIL_RECEIPTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not files.is_folder(spark, source):
        source, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    totals = receipt_totals(reader.parquet(source))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(changes_dir))
        if (batch_id + 1) % snapshot_every == 0:
            replace_partition(_newest_changes(spark, changes_dir), _snapshots(changes_dir), f"through={batch_id}")

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_changes)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _snapshots(changes_dir: str) -> str:
    return f"{changes_dir.rstrip('/')}-snapshots"


def _newest_changes(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The latest change of each record, from the newest snapshot and the batches after it."""
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(changes_dir)
    taken = [int(name.split("=")[1]) for name in files.list_names(spark, _snapshots(changes_dir))]
    if taken:
        snapshot = spark.read.schema(CHANGES_SCHEMA).parquet(f"{_snapshots(changes_dir)}/through={max(taken)}")
        changes = changes.where(F.col("batch_id") > max(taken)).unionByName(snapshot)
    return top_per_key(changes, ["record_id"], [desc("batch_id")])


def current_receipts(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The current row per record: its change from the latest batch."""
    return _newest_changes(spark, changes_dir).drop("batch_id")
