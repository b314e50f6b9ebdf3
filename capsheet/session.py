"""Session defaults and the shared work folder.

Jobs that must cut lineage or keep state (stored tables, streaming checkpoints)
write under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Target size of one task's input and of one shuffle partition: large enough to
# amortize task start-up, small enough to sort and aggregate without heavy spill.
PARTITION_BYTES = 256 << 20

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = PARTITION_BYTES, minimum: int = 8) -> int:
    """Shuffle partitions so that shuffling ``input_bytes`` gives partitions of about
    ``target_bytes``; adaptive execution then coalesces the small ones. Streaming
    state keeps the partition count of its first run, so size it for the largest
    expected micro-batch."""
    return max(minimum, -(-int(input_bytes) // int(target_bytes)))


def build_session(master: str | None = None, app_name: str = "capsheet",
                  shuffle_partitions: int | None = None, rocksdb_state: bool = False,
                  **conf: str) -> SparkSession:
    """Get or create a session with the defaults the jobs assume.

    On a cluster, leave ``master`` unset, size ``shuffle_partitions`` with
    :func:`shuffle_partitions_for`, and set ``rocksdb_state`` for streaming jobs
    whose state outgrows executor memory (RocksDB keeps it on local disk and
    checkpoints it to the shared folder).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir``, or the folder given to
    ``SparkContext.setCheckpointDir`` (Spark adds a per-application subfolder to
    that one; the folder above it is used, so a restarted application finds its
    stored tables and stream checkpoints again). When neither is set and Spark runs
    in local mode, a fresh private folder is created and registered; on a cluster
    an unset folder is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    made = tempfile.mkdtemp(prefix="capsheet-ckpt-")
    sc.setCheckpointDir(made)
    return made


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared checkpoint folder for stored tables and stream state.

    With ``fresh=True`` a unique run folder is appended, for jobs whose result must
    reflect only the current run.
    """
    root = checkpoint_root(spark)
    path = "/".join([root, "capsheet", *parts])
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
