"""Session settings and the shared folder jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app: str = "vigencia", master: str | None = None) -> SparkSession:
    """A session with adaptive execution (runtime join choice, skew splitting,
    partition coalescing) and UTC timestamps."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    a machine-local temporary folder would not survive a lost executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return d.rstrip("/")


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Lets ``checkpoint()`` write to the shared folder the cluster names."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
