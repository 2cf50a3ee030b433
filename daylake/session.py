"""Locations the library writes to, and table loading by name."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint directory.

    Jobs that must write intermediate state (work tables, stream checkpoints)
    keep it under this folder so every executor and a restarted driver see it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        # A single-machine session shares its local disk with every task.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="daylake-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared root for one job run."""
    return f"{shared_root(spark)}/daylake/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` from a folder holding one Parquet dataset per table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
