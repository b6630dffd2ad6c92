"""Spark session helpers and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "khonha", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs of this package.

    Adaptive execution stays on: it coalesces small shuffle partitions,
    splits skewed join partitions and turns joins into broadcasts only when
    runtime statistics show a side under the broadcast threshold.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf or {})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir`` or from the context's checkpoint
    directory.  Jobs that cut lineage or keep streaming state write beneath
    it, so on a cluster it must be reachable from every executor and a
    missing setting is an error.  A local-mode session without one (one
    machine, as in tests) gets a fresh temporary folder.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a shared path")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set(_CHECKPOINT_KEY, root)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    if not spark.conf.get(_CHECKPOINT_KEY, None) and \
            not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.conf.set(_CHECKPOINT_KEY, fallback.rstrip("/"))
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name beneath the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint it survives the loss of the executors that
    computed it, and its partitions and row order stay fixed for every later
    read.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
