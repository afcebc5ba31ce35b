"""Spark session settings and the shared working folder of a job.

On a cluster the session is created by ``spark-submit`` and its settings come
from there; :func:`build_session` is for local runs and tests. Jobs that
write intermediate tables, checkpoints or results without an explicit output
path use the folder named by ``spark.checkpoint.dir``, which on a cluster
must be shared storage (HDFS, S3, ...) visible to every executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC calendar arithmetic, adaptive execution
#: (runtime re-planning of join strategies, skewed-partition splitting and
#: coalescing of small shuffle partitions), and streaming state kept in
#: RocksDB on local disk with changelog checkpoints, so state larger than
#: memory (for example every hit-and-run unit already flagged) stays usable.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


#: Starting points for a large cluster (hundreds of executors, tens of terabytes per table).
#: Scans read 256 MiB splits; shuffles start wide and adaptive execution merges partitions
#: toward 256 MiB each, so no reducer holds more than a few hundred MiB of one stage's input.
#: A partition at least five times the median and over 512 MiB counts as skewed and is
#: split; a build side under 64 MiB, measured at run time, is broadcast.
CLUSTER_SETTINGS = {
    **JOB_SETTINGS,
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "crashlens",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session for local runs: UTC, adaptive execution, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Remove checkpoint files of iterative jobs once their data is no longer referenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The shared working folder named by ``spark.checkpoint.dir``.

    Falls back to the folder given to ``SparkContext.setCheckpointDir``. A session that names
    neither gets a temporary folder if it runs on this machine alone; on a cluster that folder
    would be lost with its executor, so the job fails with a clear error.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        folder = tempfile.mkdtemp(prefix="crashlens-")
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes ``DataFrame.checkpoint`` write under the shared folder and returns it."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{folder}/rdd-checkpoints")
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/crashlens/{job}/{uuid.uuid4().hex}"
