"""Session settings and the shared folder for durable intermediate data.

Jobs that must survive executor loss or restarts (model checkpoints, stored
grid-search trials, streaming progress, written result tables) keep their
files under the folder the cluster names in ``spark.checkpoint.dir``. The
setting is read from the session. Only a local-mode session without it gets
a fresh private folder, which is then set as that session's checkpoint
directory.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings every job benefits from: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion from measured sizes) and UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "dinerank",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; the web UI stays off."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate data.

    Reads ``spark.checkpoint.dir`` from the session. A local-mode session
    without it gets a fresh private folder; a cluster session without it
    fails, since a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; name a shared folder (HDFS, S3, ...) for durable job state"
            )
        root = tempfile.mkdtemp(prefix="dinerank-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *identity: str) -> str:
    """A folder under the work root for one job over one input."""
    digest = hashlib.sha1("\x1f".join(identity).encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/{job}/{digest}"


def local_path(path: str) -> str | None:
    """The local filesystem path of a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
