"""Session helpers: where jobs keep their state.

Streaming checkpoints, queue logs made by a job, and landed outputs must live on
storage every executor and a restarted driver can reach.  The cluster names that
place in ``spark.checkpoint.dir``; jobs read it from the session and make a new,
uniquely named folder below it for each run, so runs never share or clear state.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state, from ``spark.checkpoint.dir``.

    When the setting is absent the session must be a local one (a test or a
    laptop run); a fresh folder under the system temporary directory is then
    taken and recorded as the context's checkpoint folder.  On a cluster a missing setting is an
    error, because a machine-local folder would not survive losing that machine.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not (spark.sparkContext.master or "").startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage")
    root = tempfile.mkdtemp(prefix="run-")
    # spark.checkpoint.dir is fixed at start-up; the context's folder is settable.
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new folder, unique to this run of ``job``, below the checkpoint root."""
    path = f"{checkpoint_root(spark)}/queuestream/{job}/{uuid.uuid4().hex}"
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local:
        os.makedirs(local, exist_ok=True)
    return path


def materialize(df):
    """``df`` written once to the checkpoint folder and read back, with its lineage cut.

    Used where a job reads the same intermediate result several times, so the
    work behind it (JSON decoding above all) is not repeated, and a lost
    executor does not force that work to be redone.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
