"""Session helpers: shared storage locations and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library benefits from; none of them changes a result.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints, job state and scratch outputs of this library go below it, so they survive the
    loss of an executor. On a cluster the location is never invented: a session without one is
    an error. A local-mode session (one machine, as in tests) without one gets a new folder of
    its own under the system's temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="logweave-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make reliable ``DataFrame.checkpoint()`` usable and return the checkpoint folder."""
    shared_root(spark)
    return spark.sparkContext.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/logweave/{name}/{uuid.uuid4().hex}"
