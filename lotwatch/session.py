"""Session settings every job relies on, and the shared folder jobs write their state to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Local time of the car parks is a fixed UTC+8; all stored instants are UTC.
LOCAL_OFFSET_HOURS = 8

# Rows that Spark hands to Python at once. Long texts would make a batch of 10,000 rows very large.
ARROW_BATCH_BYTES = "8m"

# What a task reads of a Parquet file. Columns pack well: 128 MB can be 6 million readings, which a task
# then has to sort.
SPLIT_BYTES = "16m"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, turn on adaptive execution with skew handling, bound Arrow batches.

    Adaptive execution measures each shuffle's real size before choosing a join: a side
    measured below the broadcast threshold is broadcast, anything larger stays a sort-merge
    join whose oversized partitions (a hot car park) are split by the skew-join rule.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)
    conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    # A record may repeat a field that no table has.
    conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When neither that setting nor a checkpoint folder is there on a local session (tests, a
    laptop), a fresh temporary folder becomes the checkpoint folder; a cluster must name one.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not root:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; jobs keep tables and stream checkpoints there"
                )
            root = tempfile.mkdtemp(prefix="lotwatch-")
        context.setCheckpointDir(root)
    return (root or context.getCheckpointDir()).rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder under the shared root that no earlier run used."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
