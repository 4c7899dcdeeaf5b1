"""Spark session settings and the shared work folder.

The job is written for a cluster: adaptive execution re-plans joins and
partition counts from measured sizes, and skewed join partitions are split.
Work files (staging folders, stream checkpoints, ledgers of test runs) go to the
folder the cluster names in ``spark.checkpoint.dir``; only a local session
without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the job is tuned for; a cluster submit adds memory and core sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins keyed on (member_key, ...) may reuse a member_key partitioning.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Skip recording the Python call site of every column expression (it doubles JVM round trips).
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def cluster_conf(input_bytes: int, executors: int, cores_per_executor: int,
                 target_partition_bytes: int = 256 * 1024 ** 2, shuffled_fraction: float = 0.25) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of input.

    Only what survives the scan filters and map-side reductions is shuffled
    (``shuffled_fraction`` of the input). The initial shuffle partition count
    gives each reducer about ``target_partition_bytes`` of that (adaptive
    execution then merges small partitions and splits skewed join partitions),
    with at least two waves of tasks over all cores.
    """
    cores = executors * cores_per_executor
    wanted = -(-int(input_bytes * shuffled_fraction) // target_partition_bytes)
    partitions = max(2 * cores, wanted)
    return {
        **{k: v for k, v in RECOMMENDED_CONF.items() if k != "spark.sql.execution.arrow.pyspark.enabled"},
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 ** 2),
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "areamail",
                  extra_conf: dict | None = None) -> SparkSession:
    """A session with the settings the mailing job expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Runtime SQL settings the jobs rely on for their plans; safe to apply to any session.
JOB_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def tune_session(spark: SparkSession) -> None:
    """Applies the runtime SQL settings the jobs are planned for.

    Joins keyed on (member_key, contract, ...) then reuse the member_key
    partitioning of both sides instead of shuffling them again.
    """
    for key, value in JOB_SQL_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a directory set earlier on the context).
    A local session without one gets a fresh temporary folder; a cluster session
    without one is an error, because a machine-local folder is invisible to
    other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="areamail-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
