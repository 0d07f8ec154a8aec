"""Session-level helpers shared by all jobs.

* ``checkpoint_root`` finds the shared folder the cluster names in
  ``spark.checkpoint.dir``; lineage cuts and written tables go below it.
* ``scratch_path`` hands out a fresh, never reused folder under that root.
* ``remove_own_folder`` removes such a folder when its run is done with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    The folder comes from ``spark.checkpoint.dir``.  Only a local session may
    fall back to a private temporary folder; on a cluster a missing setting is
    an error, because a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="marquee-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the checkpoint root, unique to this call."""
    name = "/".join(p.strip("/") for p in parts if p)
    return f"{checkpoint_root(spark)}/marquee/{name}/{uuid.uuid4().hex}"


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable (it needs a checkpoint folder)."""
    checkpoint_root(spark)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run wrote, wherever Spark keeps it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)
