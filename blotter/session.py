"""Session settings and the shared work folder.

Jobs that cut lineage or keep stream checkpoints write under the folder the
cluster names in ``spark.checkpoint.dir``; it must be shared storage that
every executor reaches.  Each run takes a fresh sub-folder, so nothing a
job writes ever overwrites or deletes another run's files.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Where report collections go; without it they lie in the shared work folder.
REPORTS_DIR_KEY = "spark.blotter.reports.dir"

# Settings the jobs are designed for: UTC for instants, adaptive execution
# (runtime broadcast of small measured sides, partition coalescing and
# skew-join splitting), and a RocksDB state store so per-id streaming state
# lives on local disk rather than in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage every executor can reach"
            )
        # A single-machine session has no shared storage to name: a fresh
        # folder on this machine serves, and is recorded on the session.
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the shared checkpoint folder if it is not yet."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/blotter/{label}-{stamp}-{uuid.uuid4().hex[:10]}"


def reports_root(spark: SparkSession) -> str:
    """The folder of the report collections that dashboards read."""
    return (spark.conf.get(REPORTS_DIR_KEY, None) or f"{checkpoint_root(spark)}/blotter/reports").rstrip("/")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so later steps do not repeat its plan."""
    folder = run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the job settings above on an existing session.

    Call it before the first start of a streaming job: a query keeps the
    state store it was first started with.
    """
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark
