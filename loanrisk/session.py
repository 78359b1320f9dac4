"""Session helpers: a tuned SparkSession and the shared folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "loanrisk.output.dir"


def build_session(app_name: str = "loanrisk", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from ``loanrisk.output.dir`` or the session's checkpoint folder.  Only a
    local-mode session without either gets a fresh temporary folder of its own;
    a cluster session must name a shared folder.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None) or _checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or loanrisk.output.dir) to a folder all executors share")
    root = tempfile.mkdtemp(prefix="loanrisk-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(OUTPUT_ROOT_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a shared folder; returns it."""
    current = None
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        pass
    if current:
        return current
    target = f"{shared_dir(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return target


def materialize(df: DataFrame, keep_in_memory: bool = False) -> DataFrame:
    """Write ``df`` as a reliable checkpoint in the shared folder and cut its lineage.

    Used for intermediate tables that later steps read several times, so the
    (large) input they were derived from is computed once and a lost executor
    does not replay the whole lineage.  Iterative fits also keep the checkpointed
    rows in memory (``keep_in_memory``); a lost cached block is re-read from the
    checkpoint, not recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    out = df.checkpoint(eager=True)
    return out.persist(StorageLevel.MEMORY_AND_DISK) if keep_in_memory else out


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-before-used folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
