"""Session helpers: the shared work folder for sinks, checkpoints and stream state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The folder that jobs write to: the session's `spark.checkpoint.dir`.

    A cluster names a shared folder there. When it is unset and Spark runs in local
    mode, a fresh folder is made once and recorded in the session, so every job of
    the session shares it; on a cluster an unset folder is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder")
    root = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def build_session(app: str = "ledgerlake", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for (AQE on, UTC, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def cut_lineage(df):
    """`df` computed once and saved below the work root, returned as a DataFrame over the saved copy.

    Uses Spark's reliable checkpoint, so the copy lives in the shared folder and
    survives the loss of the executors that computed it; later plans start from it
    instead of repeating its lineage.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(df.sparkSession) + "/rdd-checkpoints")
    return df.checkpoint(eager=True)
