"""Session-level helpers: checkpoint and output locations, recommended settings.

Jobs that cut lineage or write results need a shared folder. On a cluster the
folder comes from the session (``spark.checkpoint.dir``, or the package's own
``spark.targetwise.outputDir``); a machine-local temporary folder is only used
when Spark runs in local mode and nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.targetwise.outputDir"

# Settings a cluster session should carry for these jobs: adaptive execution
# (runtime broadcast decisions, skew-join splitting, partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Startup settings: remove reliable checkpoints once unreferenced; keep
    # large streaming state on local disk rather than in executor memory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, taking it from the settings.

    ``spark.checkpoint.dir`` is used when the context has no folder yet. Only a
    local-mode session with neither gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        conf = tempfile.mkdtemp(prefix="targetwise-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def output_root(spark: SparkSession) -> str:
    """Shared base folder for job outputs (models, written tables)."""
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/") + "/targetwise-output"
    if not _is_local(spark):
        raise RuntimeError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder")
    return tempfile.mkdtemp(prefix="targetwise-out-")


def fresh_output_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the output root, for one job's results."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def new_version(path: str) -> str:
    """A new folder in ``path`` for one write of a table; the last name in order is the newest."""
    return f"{path}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
