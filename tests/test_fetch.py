import os

from pyspark.sql import functions as F
from daylake.plans import fetching
from tests.conftest import data_dir


def test_second_run_fetches_nothing_already_landed(spark):
    d = data_dir("sf0.01")
    runs = spark.read.parquet(f"{d}/run_params.parquet")
    cat = spark.read.parquet(f"{d}/dataset_catalog.parquet")
    landed = spark.read.parquet(f"{d}/export_files.parquet")
    due = fetching.due_requests(runs, cat)
    pretend_landed = due.select("dataset", F.col("load_date").alias("export_date"))
    from daylake.operators.requests import filter_unlanded
    assert filter_unlanded(due, landed.select("dataset", "export_date").unionByName(pretend_landed)).count() == 0
