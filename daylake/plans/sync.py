"""Bring the copy of a date-partitioned table up to date, and prove that it is complete.

Partitions are compared by fingerprints: the number of rows and two sums of
64-bit row hashes. Sums depend neither on the order of the rows nor on how files
are cut, and count repeated rows; so both tables are read once, and no row of the one
has to find its equal in the other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake import storage
from daylake.operators.rewrite import stored_once
from daylake.operators.sinks import reject_null_partition, replace_partitions

NESTED = (T.StructType, T.ArrayType, T.MapType)
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
PRINT = ["rows", "sum_a", "sum_b"]


def _hashed(field: T.StructField) -> list[Column]:
    """What to hash of a column: hashing skips nulls, so that a null is told apart by a flag, or by its JSON text."""
    value = F.col(f"`{field.name}`")
    return [F.to_json(value, JSON_OPTIONS) if isinstance(field.dataType, NESTED) else value, value.isNull()]


def partition_fingerprints(table: DataFrame, partition_col: str) -> DataFrame:
    """One row per partition: its value, `rows`, and the sums `sum_a` and `sum_b` of two hashes of its rows.

    Columns are taken by name. A null differs from an empty text.
    """
    fields = sorted((f for f in table.schema.fields if f.name != partition_col), key=lambda f: f.name)
    parts = [c for f in fields for c in _hashed(f)]

    def total(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(20,0)"))

    return table.groupBy(partition_col).agg(F.count(F.lit(1)).alias("rows"), total(1).alias("sum_a"), total(2).alias("sum_b"))


def compare_partitions(source: DataFrame, copy: DataFrame, partition_col: str) -> DataFrame:
    """One row per partition of either table: what a sync has to do with it, and the fingerprints of both.

    action is added (only in the source), removed (only in the copy), replaced (the rows differ) or kept.
    """
    a, b = (partition_fingerprints(t, partition_col).select(partition_col, F.struct(*PRINT).alias(name))
            for t, name in ((source, "source"), (copy, "copy")))
    action = (F.when(F.col("copy").isNull(), "added").when(F.col("source").isNull(), "removed")
              .when(F.col("source") != F.col("copy"), "replaced").otherwise("kept"))
    return a.join(b, partition_col, "full").withColumn("action", action)


def _read_copy(spark: SparkSession, path: str, source: DataFrame) -> DataFrame:
    """The copy as it is now; without rows if it doesn't exist yet."""
    if not storage.has_data(spark, path):
        return source.limit(0)
    copy = spark.read.parquet(path)
    kinds = [{f.name: f.dataType.simpleString() for f in t.schema.fields} for t in (source, copy)]
    if kinds[0] != kinds[1]:
        differing = sorted({name for name, _ in kinds[0].items() ^ kinds[1].items()})
        raise ValueError(f"source and copy differ in columns: {', '.join(differing)}")
    return copy


def sync_copy(spark: SparkSession, source_path: str, copy_path: str, partition_col: str, work_path: str) -> DataFrame:
    """Make the table at `copy_path` equal to the one at `source_path`, rewriting only partitions that differ.

    The source is only read. Partitions that it lacks move to a hidden `_removed-*`
    folder of the copy, which readers skip. At the end the copy is read again
    and must have the source's fingerprint in every partition, or the job fails with the
    names of those that differ. A stopped job is completed by another call with the
    same `work_path`, and reports what both did; a new job needs a new one.

    Returns one row per partition of either table: its value, action (see
    `compare_partitions`), and source_rows and copy_rows, the rows before the job.
    """
    if storage.nested(spark, source_path, copy_path):
        raise ValueError(f"source and copy overlap: {source_path} and {copy_path}")
    source = spark.read.parquet(source_path)
    reject_null_partition(source, partition_col)
    plan = stored_once(spark, work_path, "plan",
                       lambda: compare_partitions(source, _read_copy(spark, copy_path, source), partition_col).coalesce(1))
    days: dict[str, list] = {}
    for day, action in plan.select(partition_col, "action").collect():  # one row a partition
        days.setdefault(action, []).append(day)

    if stale := days.get("added", []) + days.get("replaced", []):
        replace_partitions(source.where(F.col(partition_col).isin(stale)), copy_path, partition_col)
    removed = f"{copy_path.rstrip('/')}/_removed-{uuid.uuid4().hex[:12]}"
    for day in days.get("removed", []):
        name = f"{partition_col}={day}"
        if storage.exists(spark, f"{copy_path.rstrip('/')}/{name}"):  # not yet moved by a stopped run
            storage.rename(spark, f"{copy_path.rstrip('/')}/{name}", f"{removed}/{name}")

    now = partition_fingerprints(_read_copy(spark, copy_path, source), partition_col).select(partition_col, F.struct(*PRINT).alias("now"))
    wrong = (plan.where("source IS NOT NULL").select(partition_col, "source").join(now, partition_col, "full")
             .where(~F.col("source").eqNullSafe(F.col("now"))).select(partition_col).collect())
    if wrong:
        raise RuntimeError(f"the copy differs from the source in {', '.join(sorted(str(r[0]) for r in wrong))}")
    return plan.select(partition_col, "action", *[F.coalesce(F.col(f"{t}.rows"), F.lit(0)).alias(f"{t}_rows") for t in ("source", "copy")])
