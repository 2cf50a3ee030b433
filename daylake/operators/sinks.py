"""Writes of date-partitioned Parquet tables.

Every replacing write sets dynamic partition overwrite on the write itself,
so only the partitions present in the new rows are replaced and the
session's setting is left alone. A static overwrite would delete every other
day of the table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake import storage

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"  # folder value that Spark writes for null


def reject_null_partition(df: DataFrame, partition_col: str) -> None:
    """Fail before writing when any row has a null partition value.

    Only the partition column is read, so for a Parquet source this is a
    narrow scan.
    """
    if df.select(partition_col).where(F.col(partition_col).isNull()).limit(1).count():
        raise ValueError(f"null value in partition column {partition_col}")


def write_partitioned(df: DataFrame, path: str, partition_col: str, mode: str = "errorifexists") -> None:
    """Write Parquet with one `col=value` folder per partition value.

    With the default mode the write fails when the location already holds
    data, and nothing is written.
    """
    spark = df.sparkSession
    reject_null_partition(df, partition_col)
    if mode == "errorifexists" and storage.has_data(spark, path):
        raise FileExistsError(f"destination already holds data: {path}")
    df.write.mode("append" if mode == "errorifexists" else mode).partitionBy(partition_col).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in df; other partitions stay as they are.

    Empty input replaces nothing, so a day's old rows stay when no new rows
    arrive. The write is staged and committed at the end of the job, so a
    failed job leaves the table unchanged.
    """
    reject_null_partition(df, partition_col)
    replace_partitions(df, path, partition_col)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """As `overwrite_partitions`, for rows whose partition value is known not to be null.

    Several such writes to different partitions of one table may run side by side.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def copy_table(spark: SparkSession, src: str, dst: str, fmt: str = "parquet",
               partition_col: str | None = None) -> DataFrame:
    """Copy a table's rows and partitioning to another location; the source stays.

    Equal or nested locations are rejected before anything is written.
    Returns the copy read back.
    """
    if storage.nested(spark, src, dst):
        raise ValueError(f"source and destination overlap: {src} and {dst}")
    if storage.has_data(spark, dst):
        raise FileExistsError(f"destination already holds data: {dst}")
    w = spark.read.format(fmt).load(src).write.mode("overwrite").format(fmt)
    (w.partitionBy(partition_col) if partition_col else w).save(dst)
    return spark.read.format(fmt).load(dst)


def _partition_value(name: str, partition_col: str) -> str | None:
    prefix = f"{partition_col}="
    return name[len(prefix):] if name.startswith(prefix) else None


def compact_partitions(spark: SparkSession, path: str, partition_col: str, max_files: int) -> DataFrame:
    """Rewrite every partition into at most `max_files` files without changing its rows.

    All partitions are rewritten by one job into a hidden staging folder of
    the table: rows are spread over `max_files` buckets by a hash of the whole
    row, so a retried task rebuilds exactly the same files. There are as many tasks
    as files, so that none sorts more than a few files' rows. Each partition's
    folder is then swapped for its compacted one; the replaced files are kept
    under a hidden `_replaced-*` folder of the table, which readers skip, for
    the caller to purge or restore.
    """
    run = uuid.uuid4().hex[:12]
    staging, replaced = f"{path.rstrip('/')}/_compacting-{run}", f"{path.rstrip('/')}/_replaced-{run}"
    df = spark.read.parquet(path)
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(max_files))
    folders = sum(_partition_value(name, partition_col) is not None for name in storage.list_dirs(spark, path))
    (df.repartition(max(1, folders * max_files), partition_col, bucket)
     .write.mode("errorifexists").partitionBy(partition_col).parquet(staging))
    for name in storage.list_dirs(spark, staging):
        if _partition_value(name, partition_col) is None:
            continue
        live = f"{path.rstrip('/')}/{name}"
        storage.rename(spark, live, f"{replaced}/{name}")
        storage.rename(spark, f"{staging}/{name}", live)
    return spark.read.parquet(path)


def drop_partitions_before(spark: SparkSession, path: str, partition_col: str, cutoff: dt.date) -> DataFrame:
    """Remove whole date partitions older than `cutoff` from a table; newer ones and rows without a date stay untouched.

    Retired partitions move to a hidden `_retired-*` folder of the table,
    which readers skip, so storage can be reclaimed (or a partition restored)
    by the caller. Returns the remaining table.
    """
    retired = f"{path.rstrip('/')}/_retired-{uuid.uuid4().hex[:12]}"
    for name in storage.list_dirs(spark, path):
        value = _partition_value(name, partition_col)
        if value not in (None, NULL_PARTITION) and dt.date.fromisoformat(value) < cutoff:
            storage.rename(spark, f"{path.rstrip('/')}/{name}", f"{retired}/{name}")
    return spark.read.parquet(path)
