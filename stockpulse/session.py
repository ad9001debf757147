"""Where jobs write the tables they produce.

Jobs that write (the fact-table load, published files, streaming progress)
need a folder every executor can reach.  On a cluster that is the shared
folder named by ``spark.checkpoint.dir``.  Only in local mode, where driver
and executors share one machine, does a missing setting fall back to a fresh
scratch folder, which is then also registered as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"

# One id per process, so that outputs of separate runs never share a folder.
RUN_ID = uuid.uuid4().hex[:12]


def _spark_context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` from the session, then the context's
    checkpoint directory.  When neither is set and the master is local, a new
    scratch folder is created and registered; on a cluster this raises, since a
    machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = _spark_context(spark)
    if sc is not None:
        configured = sc.getConf().get(_CHECKPOINT_CONF, None)
        if configured:
            return configured.rstrip("/")
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if sc.master.startswith("local"):
            scratch = tempfile.mkdtemp(prefix="stockpulse-ckpt-")
            sc.setCheckpointDir(scratch)
            return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors; "
        "jobs write their tables and streaming progress there"
    )


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one call's outputs, under the checkpoint root.

    Every call gets its own folder, so a job never appends to or overwrites
    what another call wrote.
    """
    return os.path.join(checkpoint_root(spark), f"stockpulse-{RUN_ID}", f"{name}-{uuid.uuid4().hex[:8]}")
