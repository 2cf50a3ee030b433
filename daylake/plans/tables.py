"""Table-level jobs on the raw event and invoice tables: write, stamp, preview."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daylake.operators.sinks import write_partitioned
from daylake.operators.transforms import preview, stamp_load_date
from daylake.schemas import CSV_LOAD_DATE_COL
from daylake.session import read_table, work_dir


def run_write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw event table to a new location, one folder per load date, and read it back."""
    out = work_dir(spark, "partitioned")
    write_partitioned(read_table(spark, tables_dir, "app_events"), out, CSV_LOAD_DATE_COL)
    return spark.read.parquet(out)


DEFAULT_STAMP_DATE = dt.date(2024, 5, 30)


def run_stamp_load_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamp every raw invoice with one load date, replacing the upper-case column."""
    return stamp_load_date(read_table(spark, tables_dir, "invoice_docs"), DEFAULT_STAMP_DATE, CSV_LOAD_DATE_COL)


def run_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty rows of the raw event table, in no set order."""
    return preview(read_table(spark, tables_dir, "app_events"))


# DuckDB reference SQL over the raw tables as views.

WRITE_PARTITIONED_SQL = "SELECT * FROM app_events"

STAMP_LOAD_DATE_SQL = "SELECT * EXCLUDE (DATA_ATUALIZACAO), DATE '2024-05-30' AS data_atualizacao FROM invoice_docs"
