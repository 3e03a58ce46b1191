"""Session helpers: where a job may write, and how its shared scratch space is named."""

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job-owned tables.

    It is the folder named by ``spark.checkpoint.dir``.  On a cluster a job never
    invents a machine-local fallback: such a folder would not survive the loss of
    an executor, so a missing setting is an error there.  A single-machine
    session (master ``local...``) without the setting gets a new scratch folder,
    set once for the session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, never used folder below the shared folder."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, root: str, name: str):
    """Read one input table, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
