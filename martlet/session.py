"""Session helpers: a tuned SparkSession and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Target size of one scan split and of one shuffle partition after adaptive
# coalescing: large enough to keep task counts manageable on very large inputs,
# small enough that a partition's aggregation and sort buffers fit in executor memory.
PARTITION_BYTES = 256 * 1024 * 1024

# Settings that matter for the jobs in this library. Adaptive execution re-plans joins
# and coalesces small shuffle partitions at run time; the skew-join split protects the
# activity joins from the one very active learner.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "martlet",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a SparkSession configured for this library.

    ``master`` is left to the launcher when None (as on a cluster). Extra settings go in
    ``conf`` under their real names, for example ``**{"spark.driver.memory": "8g"}``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES,
                           minimum: int = 200) -> int:
    """Initial shuffle partition count for a job reading ``input_bytes``.

    One partition per ``partition_bytes`` of input (shuffles in these jobs are no
    larger than their input), never fewer than ``minimum``; adaptive execution then
    merges partitions that turn out small.
    """
    return max(minimum, -(-input_bytes // partition_bytes))


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, streaming checkpoints and lineage cuts.

    It is the session's checkpoint directory (``spark.checkpoint.dir``), which a
    cluster points at shared storage. Only a local session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a folder on
    one machine's disk is not visible to the executors.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            return configured
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage for this cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martlet-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the scratch root for one run of one job."""
    return f"{scratch_root(spark).rstrip('/')}/martlet/{label}-{uuid.uuid4().hex[:12]}"
