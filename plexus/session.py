"""Session helpers: building a session and locating shared scratch space.

Iterative algorithms cut their lineage by writing intermediate state as
Parquet.  That state must live on storage every executor can reach, so it
goes under the folder the session names in ``spark.checkpoint.dir``.  Only
when the setting is absent *and* Spark runs in local mode do we create a
temporary folder ourselves; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "plexus", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, from the session's settings.

    ``SparkContext.getCheckpointDir()`` wins, then ``spark.checkpoint.dir``.
    In local mode, when neither is set, a fresh temporary folder is created
    and registered; on a cluster the caller must name shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            configured = None
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage; "
                "iterative operators write their state there")
        configured = tempfile.mkdtemp(prefix="plexus-checkpoint-")
    sc.setCheckpointDir(configured)
    found = sc.getCheckpointDir() or configured
    return found.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder for one intermediate table."""
    return f"{checkpoint_dir(spark)}/plexus-{label}-{uuid.uuid4().hex[:12]}"


OUTPUT_CONF = "spark.plexus.output.dir"


def output_path(spark: SparkSession, label: str) -> str:
    """Where a job writes its tables when the caller names no folder.

    ``spark.plexus.output.dir`` if set, else a new folder under the checkpoint
    folder; each call gets its own sub-folder so runs never overwrite each other.
    """
    try:
        root = spark.conf.get(OUTPUT_CONF)
    except Exception:
        root = None
    if not root:
        root = f"{checkpoint_dir(spark)}/plexus-output"
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
