"""Session settings and the shared working folder.

Jobs that write intermediate tables, streaming checkpoints or run manifests
need a folder every executor can reach. The cluster names it in
``spark.checkpoint.dir``; this module reads that setting from the session.
Only a local-mode session without the setting gets a fresh temporary folder,
because there the machine's disk is the whole cluster.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions; UTC keeps
# calendar days independent of where the driver runs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ntscope", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up first for a bare local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ntscope-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder for one job's outputs."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "ntscope", *parts)


def input_token(path: str) -> str:
    """A short stable name for an input folder, used to keep job outputs apart."""
    name = os.path.basename(os.path.normpath(path)) or "input"
    digest = hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:10]
    return f"{name}-{digest}"
