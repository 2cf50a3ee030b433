"""Repair a partitioned table whose partitions were written with different inferred types.

Each partition is read with the types of its own files and converted to the
wanted ones. Text that is a plain number, with a decimal point or comma, becomes
that number where a number is wanted. Other values that the wanted type
can't hold become null and are reported.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake import storage
from daylake.operators.rewrite import rewrite_partitions, stored_once
from daylake.operators.sinks import NULL_PARTITION

PLAIN_NUMBER = r"^ *[+-]?[0-9]+([.,][0-9]+)? *$"
LOST = T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("value", T.StringType())]))


def convert(value: Column, have: T.DataType, want: T.DataType) -> Column:
    """`value` in the wanted type; null where that can't hold it. Struct fields bind by name."""
    if have == want:
        return value
    if isinstance(want, T.StructType) and isinstance(have, T.StructType):
        own = {f.name: f.dataType for f in have.fields}
        fields = [convert(value.getField(f.name), own[f.name], f.dataType) if f.name in own else F.lit(None).cast(f.dataType)
                  for f in want.fields]
        return F.when(value.isNotNull(), F.struct(*[c.alias(f.name) for c, f in zip(fields, want.fields)]))
    if isinstance(want, T.ArrayType) and isinstance(have, T.ArrayType):
        return F.transform(value, lambda v: convert(v, have.elementType, want.elementType))
    if isinstance(want, T.StringType):
        nested = isinstance(have, (T.StructType, T.ArrayType, T.MapType))
        return F.to_json(value) if nested else value.cast("string")
    if isinstance(want, T.NumericType) and isinstance(have, (T.StringType, T.NumericType)):
        if isinstance(have, T.StringType):
            value = F.when(value.rlike(PLAIN_NUMBER), F.replace(F.trim(value), F.lit(","), F.lit(".")))
        if isinstance(want, T.IntegralType):  # no digits are cut off
            value = value.try_cast("decimal(38,9)")
            value = F.when(value == F.floor(value), value)
        return value.try_cast(want)
    return F.lit(None).cast(want)


def lost_values(value: Column, have: T.DataType, want: T.DataType, field: str) -> Column | None:
    """The values that `convert` makes null, as an array of LOST; None if the types hold the same."""
    if have == want or isinstance(want, T.StringType):
        return None
    if isinstance(want, T.StructType) and isinstance(have, T.StructType):
        wanted = {f.name: f.dataType for f in want.fields}
        parts = [lost_values(value.getField(f.name), f.dataType, wanted[f.name], f"{field}.{f.name}" if field else f.name)
                 for f in have.fields if f.name in wanted]
        parts = [p for p in parts if p is not None]
        return F.concat(*parts) if parts else None
    if isinstance(want, T.ArrayType) and isinstance(have, T.ArrayType):
        if lost_values(F.lit(None), have.elementType, want.elementType, field) is None:
            return None
        return F.coalesce(F.flatten(F.transform(value, lambda v: lost_values(v, have.elementType, want.elementType, field))),
                          F.array().cast(LOST))
    nested = isinstance(have, (T.StructType, T.ArrayType, T.MapType))
    text = F.to_json(value) if nested else value.cast("string")
    return F.when(value.isNotNull() & convert(value, have, want).isNull(),
                  F.array(F.struct(F.lit(field).alias("field"), text.alias("value")))).otherwise(F.array()).cast(LOST)


def repair_drifted_table(spark: SparkSession, table_path: str, schema: T.StructType, partition_col: str,
                         work_path: str) -> tuple[DataFrame, DataFrame]:
    """Give all partitions the columns of `schema`; returns the table and the values that were lost.

    Partitions that have these columns already are left alone, so a second repair changes
    nothing. The converted rows are stored before any partition is replaced, and a
    stopped job is completed by another call with the same `work_path`.
    The report holds the partition, field and text of each value that could not be converted.
    """
    root = table_path.rstrip("/")
    folders = [f for f in storage.list_dirs(spark, root) if f.startswith(f"{partition_col}=")]
    with ThreadPoolExecutor(16) as pool:  # each reads one file's footer
        found = list(pool.map(lambda f: spark.read.parquet(f"{root}/{f}").schema, folders))
    wanted = T.StructType([f for f in schema.fields if f.name != partition_col])
    alike: dict[str, tuple[T.StructType, list[str]]] = {}
    for folder, own in zip(folders, found):
        if [(f.name, f.dataType) for f in own] != [(f.name, f.dataType) for f in wanted]:
            alike.setdefault(own.json(), (own, []))[1].append(folder)

    def partitions(own: T.StructType, names: list[str]) -> DataFrame:
        fields = T.StructType([*own.fields, T.StructField(partition_col, T.DateType())])
        return spark.read.schema(fields).option("basePath", root).parquet(*[f"{root}/{n}" for n in names])

    def lost(own: T.StructType, names: list[str]) -> DataFrame:
        rows = partitions(own, names)
        values = lost_values(F.struct(*[F.col(f.name) for f in own.fields]), own, wanted, "")
        return rows.select(partition_col, F.explode(F.array().cast(LOST) if values is None else values).alias("l")).select(partition_col, "l.*")

    def converted(own: T.StructType, names: list[str]) -> DataFrame:
        row = convert(F.struct(*[F.col(f.name) for f in own.fields]), own, wanted)
        return partitions(own, names).select(row.alias("r"), partition_col).select("r.*", partition_col)

    def every(make, kind: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [make(*a) for a in alike.values()]) if alike else spark.createDataFrame([], kind)

    drifted = stored_once(spark, work_path, "drifted", lambda: spark.createDataFrame(
        [(n.split("=", 1)[1],) for _, names in alike.values() for n in names if NULL_PARTITION not in n], "day string"))
    report = stored_once(spark, work_path, "lost", lambda: every(lost, f"{partition_col} date, field string, value string"))
    days = [r[0] for r in drifted.select(F.to_date("day")).collect()]  # one row a partition
    rewrite_partitions(spark, root, partition_col, days, lambda: every(converted, "none int"), work_path, "converted")
    whole = T.StructType([*wanted.fields, T.StructField(partition_col, T.DateType())])
    return spark.read.schema(whole).parquet(root), report
