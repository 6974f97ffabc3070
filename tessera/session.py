"""Session defaults and the shared working folder of a job."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every tessera session wants: UTC timestamps, adaptive execution
# (coalesces small shuffles, splits skewed partitions at run time), Arrow for
# the few Python stages, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with tessera's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables, stream checkpoints and lineage cuts all live below it, so
    they survive the loss of any executor. On a cluster the setting must point
    at storage every node can reach (an HDFS or object-store path) and a job
    never falls back to a machine-local folder. Only a local-mode session
    without the setting gets a fresh folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an HDFS or object-store path) before running jobs")
        path = tempfile.mkdtemp(prefix="tessera-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output folder of ``job`` for the input tables under ``data_dir``.

    Outputs of different inputs never collide: the folder name carries a
    short digest of the input location.
    """
    location = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(location.encode()).hexdigest()[:10]
    return f"{shared_dir(spark)}/tessera/{job}/{digest}"


def cut_lineage(df):
    """Materialize ``df`` in the checkpoint folder and return the reloaded frame.

    Used where a plan is reused many times (training rounds) or grows long
    enough that recomputing it after a lost executor would be costly.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
