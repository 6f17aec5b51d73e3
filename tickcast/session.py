"""Session helpers: one place for the settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def get_session(master: str | None = None, app_name: str = "tickcast") -> SparkSession:
    """Return the active session, or build one with adaptive execution on.

    Adaptive query execution re-plans joins at run time (broadcasting a side
    that turns out small) and splits skewed shuffle partitions, which matters
    because one product can hold a large share of all sales lines.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder named by ``spark.checkpoint.dir`` (required)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that cut lineage or keep "
            "state need a shared folder"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tickcast/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Checkpoint ``df`` into the shared folder, computing it only once.

    A reliable checkpoint runs the plan for the count and again for the
    file write unless the rows are persisted first; the persisted copy is
    dropped once the checkpoint files exist. The result survives the loss
    of executors (it is read back from the shared folder).
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out
