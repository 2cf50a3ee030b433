"""Landed export files loaded continuously into raw tables as they arrive.

Landings stream in landing order. Each batch writes the rows of its landings by
load date and batch in one job, so the number of files grows with the batches,
not with the keys. A marker row per landing tells its key and time:
`read_ingested` gives the rows of each key's latest landing alone, also when that
landing has no rows. Replays of a batch after a restart rewrite the same
partitions, so the final table does not depend on where the job stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.schemas import (APP_EVENT_COLUMNS, APP_EVENT_SCHEMA, CSV_LOAD_DATE_COL, INVOICE_COLUMNS, INVOICE_SCHEMA,
                             JSON_LOAD_DATE_COL)
from daylake.sources.csv import parse_csv_bodies
from daylake.sources.json import document_rows, readable
from daylake.sources.landed import current_landings, raw_text, superseded_file_ids
from daylake.streaming.common import run_until_caught_up


def _write_landing_rows(rows: DataFrame, landings: DataFrame, columns, load_col: str, table_path: str,
                        batch_id: int) -> None:
    marks = landings.select("file_id", F.col("export_date").alias(load_col), "object_key", "landed_at", F.lit(True).alias("_marker"))
    (rows.select("file_id", *columns, load_col).withColumn("_marker", F.lit(False))
     .unionByName(marks, allowMissingColumns=True)
     .withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(load_col, "batch_id").parquet(table_path))


def _csv_batch(table_path: str, dataset: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        landings = batch.where(F.col("dataset") == dataset)
        rows = (parse_csv_bodies(landings, APP_EVENT_SCHEMA, keep=("file_id", "export_date"))
                .withColumnRenamed("export_date", CSV_LOAD_DATE_COL))
        _write_landing_rows(rows, landings, APP_EVENT_COLUMNS, CSV_LOAD_DATE_COL, table_path, batch_id)
    return process


def _json_batch(table_path: str, quarantine_path: str, dataset: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        cur = current_landings(batch.where(F.col("dataset") == dataset)).withColumn("_ok", readable(F.col("body"))).persist()
        try:
            (cur.where(~F.col("_ok")).drop("_ok").withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
             .parquet(quarantine_path))
            good = cur.where(F.col("_ok"))
            rows = (good.select("file_id", "export_date",
                                F.explode(document_rows(raw_text(F.col("body")), INVOICE_SCHEMA)).alias("r"))
                    .select(*[F.col("r").getField(c).alias(c) for c in INVOICE_COLUMNS], "file_id",
                            F.col("export_date").alias(JSON_LOAD_DATE_COL)))
            _write_landing_rows(rows, cur, INVOICE_COLUMNS, JSON_LOAD_DATE_COL, table_path, batch_id)
        finally:
            cur.unpersist()
    return process


def run_csv_landing_ingest(stream: DataFrame, table_path: str, checkpoint: str, dataset: str = "app_org_events") -> None:
    run_until_caught_up(stream.writeStream.foreachBatch(_csv_batch(table_path, dataset)), checkpoint)


def run_json_landing_ingest(stream: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                            dataset: str = "invoice_detail") -> None:
    run_until_caught_up(stream.writeStream.foreachBatch(_json_batch(table_path, quarantine_path, dataset)), checkpoint)


def read_ingested(spark: SparkSession, table_path: str, columns, load_col: str) -> DataFrame:
    """The rows of each key's latest landing; those of landings that a later one replaced are left out."""
    table = spark.read.parquet(table_path)
    replaced = superseded_file_ids(table.where("_marker"))
    return table.where("NOT _marker").join(replaced, "file_id", "left_anti").select(*columns, load_col)
