"""Session conventions shared by every job.

All times in the library are UTC. Jobs that write (targets, archives, result
history, stream checkpoints) place their files under a *workspace* folder. The
workspace is the setting ``vigil.workspace.dir`` when present, else a ``vigil``
folder inside the cluster's shared ``spark.checkpoint.dir``. Nothing is ever
written to a machine-local temporary folder by the library itself.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "vigil.workspace.dir"


def use_utc(spark: SparkSession) -> None:
    """Make the session evaluate dates and hours in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; without one, an error on a cluster and a new folder in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        # One process does all the work, so a folder of this machine is shared by all of it.
        root = tempfile.mkdtemp(prefix="vigil-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the checkpoint folder with the SparkContext so ``checkpoint()`` works."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path inside the workspace folder."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = posixpath.join(checkpoint_root(spark), "vigil")
    return posixpath.join(root, *parts)


def input_tag(*paths: str) -> str:
    """A short stable tag naming a set of inputs, so outputs of different inputs never mix."""
    digest = hashlib.sha1("|".join(paths).encode("utf-8")).hexdigest()
    return digest[:12]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with a short plan.

    Used by iterative jobs (graph walks, connected components) so that each round
    starts from stored data instead of an ever longer plan, and so that a lost
    executor never forces a recomputation from the first round.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and return it reread.

    Like ``cut_lineage`` it survives the loss of executors, but computes ``df``
    only once, which matters when its tasks are costly. Each call writes a new
    folder below ``<checkpoint folder>/stages``; delete old ones when no job
    that reads them is running.
    """
    root = checkpoint_root(df.sparkSession)
    path = posixpath.join(root, "stages", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
