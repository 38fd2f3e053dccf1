"""Session-level helpers: table loading and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared folder used for staged writes, published tables and stream checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh private folder, which is then recorded in the setting so that every
    job of the session agrees on it. A cluster session without the setting is an error: a
    machine-local folder would not be visible to the other executors.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        conf = jdir.get() if jdir.isDefined() else None
    if conf:
        return conf.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="lakesync-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder, for one write or one stream."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
