"""Scratch and checkpoint folders taken from the Spark session.

Jobs that write intermediate tables or streaming checkpoints put them under
the session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster is a shared, reliable location.  Each run takes a fresh sub-folder.
Only a local-mode session without that setting gets a private temporary
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder for this cluster session"
            )
        conf = tempfile.mkdtemp(prefix="contrail-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
