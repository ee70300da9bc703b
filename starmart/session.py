"""Session helpers: a tuned local session for tests and benchmarks, and the
shared folder that jobs write intermediate and stored tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins from
# runtime sizes (broadcasting only sides that turn out small), coalesces
# small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "starmart", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster it must be configured (shared storage that every executor
    and a restarted driver can reach). Only a local-mode session without
    one gets a private folder, as tests need.
    """
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder; jobs store their "
                             "tables and intermediate results there")
        root = tempfile.mkdtemp(prefix="starmart-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run.

    Every run takes a new folder, so a run never reads or replaces files of
    another run and nothing needs to be deleted to start clean.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/starmart/{job}-{uuid.uuid4().hex[:12]}"


__all__ = [
    "RECOMMENDED_CONF", "build_session", "checkpoint_root", "ensure_checkpoint_dir", "job_folder",
]
