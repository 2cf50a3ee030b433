"""The extraction chain: due runs to requests, skip landed keys, fetch, land cleaned text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.operators.fetch import fetch_to_table
from daylake.operators.land import land_exports
from daylake.operators.requests import build_requests, filter_unlanded
from daylake.session import read_table, work_dir


def due_requests(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests of runs whose dataset is active and has an export URL, one per (dataset, load date)."""
    active = catalog.where(F.col("active")).select("dataset")
    req = build_requests(runs, catalog.join(active, "dataset", "left_semi")).where(F.col("api_url").isNotNull())
    return req.withColumn("load_date", F.col("start_date")).dropDuplicates(["dataset", "load_date"])


def run_fetch_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every request URL of the run parameters once; keep each body or error."""
    req = build_requests(read_table(spark, tables_dir, "run_params"), read_table(spark, tables_dir, "dataset_catalog"))
    return fetch_to_table(spark, req.where(F.col("api_url").isNotNull()), work_dir(spark, "fetched"), timeout_s=30.0)


def fetch_and_land(spark: SparkSession, runs: DataFrame, catalog: DataFrame, landed: DataFrame,
                   landing_root: str, record_path: str, **fetching) -> DataFrame:
    """Fetch the exports of due runs and land their cleaned text, each once.

    An export is skipped if `landed` (dataset, export_date, ...) holds its day or an
    earlier run has put it into the record. Returns this run's events: what was landed, and
    what could not be fetched with its error. `fetching` goes to `land_exports`.
    """
    todo = filter_unlanded(due_requests(runs, catalog), landed)
    name = F.concat("landing_key", "dataset", F.date_format("load_date", "'_'yyyyMMdd'.txt'"))
    return land_exports(todo.withColumn("landing_key", name), landing_root, record_path, **fetching)


def run_fetch_and_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "fetch-and-land")
    return fetch_and_land(spark, read_table(spark, tables_dir, "run_params"),
                          read_table(spark, tables_dir, "dataset_catalog"),
                          read_table(spark, tables_dir, "export_files"),
                          f"{root}/landing", f"{root}/record", timeout_s=30.0)
