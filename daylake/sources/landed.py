"""Landed export files as rows: which landing of a key is current, and body text.

A landed-file table has one row per landing: `file_id, dataset, object_key,
export_date, landed_at, size_bytes, body`. It is what the fetch step records,
and what `spark.read.format("binaryFile")` yields over a landing zone once the
dataset and export day are taken from the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daylake.session import work_dir


def superseded_file_ids(landed: DataFrame) -> DataFrame:
    """file_id of every landing replaced by a later landing of the same key.

    Later means a greater landed_at, ties to the larger file_id. Only three
    narrow columns are shuffled, never the bodies.
    """
    w = Window.partitionBy("object_key").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    return (landed.select("object_key", "landed_at", "file_id")
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") > 1)
            .select("file_id"))


def current_landings(landed: DataFrame) -> DataFrame:
    """The current landing of every key: its latest landed_at, ties to the larger file_id.

    The superseded ids are stored in the work folder first, so the planner knows
    their real size before it plans the side that holds the bodies. Relandings
    are rare: the ids are broadcast and no body moves. Were they too many for
    that, the join would fall back to sorting both sides.
    """
    spark = landed.sparkSession
    path = work_dir(spark, "superseded")
    superseded_file_ids(landed).repartition(1).write.parquet(path)
    return landed.join(spark.read.schema("file_id long").parquet(path), "file_id", "left_anti")


def raw_text(body: Column) -> Column:
    """The body bytes viewed as text, without validation."""
    return body.cast("string")


def is_utf8(body: Column) -> Column:
    return F.is_valid_utf8(raw_text(body))


def text_replacing_invalid(body: Column) -> Column:
    """UTF-8 text of a body with every invalid byte sequence as U+FFFD."""
    return F.make_valid_utf8(raw_text(body))
