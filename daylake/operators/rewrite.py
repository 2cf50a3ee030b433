"""Rewrite some partitions of a stored table so that a stopped job can be run again.

A job that changes partitions in place first stores what it is going to write
in its work folder. A stop before that leaves the table as it was; after it, the
next run with the same work folder finds the stored rows and writes them again,
also where the first run had begun to replace a partition. Every job needs a work folder
of its own; the caller removes it once the job has returned.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daylake import storage
from daylake.operators.sinks import replace_partitions


def stored_once(spark: SparkSession, work_path: str, name: str, make: Callable[[], DataFrame],
                partition_col: str | None = None) -> DataFrame:
    """The rows of make(), stored under `name`; an earlier run's rows if it had stored them whole."""
    root = work_path.rstrip("/")
    for folder in storage.list_dirs(spark, root):
        if folder.startswith(f"{name}-") and storage.exists(spark, f"{root}/{folder}/_SUCCESS"):
            return _read_stored(spark, root, folder)
    folder, df = f"{name}-{uuid.uuid4().hex[:12]}", make()
    # A file without rows carries the schema, which partition folders alone don't if there are no rows.
    spark.createDataFrame([], df.schema).coalesce(1).write.parquet(f"{root}/schema-{folder}")
    (df.write.partitionBy(partition_col) if partition_col else df.write).parquet(f"{root}/{folder}")
    return _read_stored(spark, root, folder)


def _read_stored(spark: SparkSession, root: str, folder: str) -> DataFrame:
    return spark.read.schema(spark.read.parquet(f"{root}/schema-{folder}").schema).parquet(f"{root}/{folder}")


def rewrite_partitions(spark: SparkSession, table_path: str, partition_col: str, days: list,
                       make: Callable[[], DataFrame], work_path: str, name: str) -> None:
    """Replace the partitions `days` of a table by the rows of make(), which may read the table.

    A partition that make() gives no rows for is left without rows. `days` must be the
    same when a stopped job runs again, so take them from a table that is stored too.
    """
    if not days:
        return
    new = stored_once(spark, work_path, name, make, partition_col)
    replace_partitions(new, table_path, partition_col)
    filled = {r[0] for r in new.select(partition_col).distinct().collect()}  # one row a partition
    for day in set(days) - filled:
        (new.drop(partition_col).limit(0).coalesce(1)
         .write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{partition_col}={day}"))
