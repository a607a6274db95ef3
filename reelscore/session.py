"""Session helpers: a tuned SparkSession and the shared work folder.

Intermediate results that are reused across stages (the holdout split, fitted
effect tables, streaming state) are cut from their lineage with a reliable
``checkpoint()`` or written as tables under the folder named by the session's
``spark.checkpoint.dir``.  On a cluster that folder is shared storage, so a
lost executor never takes a materialized result with it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: AQE re-plans joins at runtime (broadcast
# when a side turns out small, skew-join splitting for hot movies and users),
# and all times are plain epoch seconds, so the session time zone is pinned.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "reelscore", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


SHUFFLE_PARTITION_BYTES = 256 << 20  # input bytes per shuffle partition before AQE merges small ones
ADVISORY_PARTITION_BYTES = 128 << 20  # AQE's target size when merging or splitting shuffle partitions


def size_shuffles(spark: SparkSession, input_bytes: int) -> int:
    """Size the session's shuffles for jobs over ``input_bytes`` of input and return the width.

    AQE only merges shuffle partitions (and splits skewed ones), so the
    starting width must be large enough for the data: about one partition
    per 256 MB of input, never fewer than the cluster's cores.  At 100 TB
    that is about 400,000 partitions, which AQE then merges towards
    ``ADVISORY_PARTITION_BYTES`` wherever stages turn out smaller.
    """
    width = max(spark.sparkContext.defaultParallelism, -(-int(input_bytes) // SHUFFLE_PARTITION_BYTES))
    spark.conf.set("spark.sql.shuffle.partitions", str(width))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(width))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(ADVISORY_PARTITION_BYTES))
    return width


def refuse_local_folder(master: str, folder: str) -> None:
    """Raise an error if a cluster's intermediate tables would lie in a folder that only one machine sees."""
    if not re.fullmatch(r"local(\[.*\])?", master) and re.match(r"file:|/", folder):
        raise ValueError(f"set spark.checkpoint.dir to storage that all executors share; {folder} is local to the driver")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-internal tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder set later with
    ``setCheckpointDir``).  Only when neither is set does the library name one
    itself: a folder under the session's table warehouse, the other location
    a deployment points at shared storage, which then also becomes the
    checkpoint folder.  On a cluster that folder must not be local to a machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    refuse_local_folder(spark.sparkContext.master, warehouse)
    fallback = f"{warehouse}/_reelscore_work"
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the work folder for one job's tables."""
    return f"{work_dir(spark)}/reelscore/{name}-{uuid.uuid4().hex[:12]}"
