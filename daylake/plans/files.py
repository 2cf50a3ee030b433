"""Daily loads and backfills straight from a landing zone of export files.

The landing location of a day is a template with a `{}` slot for the day as
yyyyMMdd, as a folder or in the file's name, e.g. `s3://landing/app_org_events/{}/`
or `s3://landing/events_{}.csv`. JSON files are read as one
document each; CSV files with a header and a fixed schema, bound by
position. Every row is stamped with the load date and exactly the loaded
partitions are replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake import storage
from daylake.operators.sinks import overwrite_partitions
from daylake.operators.transforms import stamp_load_date
from daylake.plans.daily import load_date_of
from daylake.sources.csv import scan_csv_files
from daylake.sources.json import scan_json_files


def _read(spark: SparkSession, fmt: str, paths, schema: T.StructType | None) -> DataFrame:
    if fmt == "csv":
        if schema is None:
            raise ValueError("CSV exports need a schema")
        return scan_csv_files(spark, paths, schema)
    if fmt == "json":
        return scan_json_files(spark, paths, schema)
    raise ValueError(f"unknown export format {fmt}")


def ingest_files_daily(spark: SparkSession, fmt: str, landing_template: str, table_path: str, run_date: str,
                       schema: T.StructType | None = None, load_col: str = "data_atualizacao") -> DataFrame:
    """Load the files landed for day D-1 into partition D-1; returns that partition.

    Without a schema, JSON is inferred afresh from the day's files.
    """
    day = load_date_of(run_date)
    rows = _read(spark, fmt, landing_template.format(f"{day:%Y%m%d}"), schema)
    overwrite_partitions(stamp_load_date(rows, day, load_col), table_path, load_col)
    return spark.read.parquet(table_path).where(F.col(load_col) == F.lit(day))


def backfill_files(spark: SparkSession, fmt: str, landing_template: str, table_path: str, first_run: str,
                   last_run: str, schema: T.StructType | None = None, on_missing: str = "error",
                   load_col: str = "data_atualizacao") -> DataFrame:
    """Reload run dates first_run..last_run from the landing zone in one job and one write.

    Only the days asked for are listed. Each row's load date is the yyyyMMdd
    day in its file's path. A missing day fails the job with
    `on_missing="error"` and is skipped (its partition keeps its rows) with
    `"skip"`. Pass a schema so that every day binds the same types; JSON
    inferred over the whole range may pick wider types than daily loads.
    """
    first, last = load_date_of(first_run), load_date_of(last_run)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    paths = [landing_template.format(f"{d:%Y%m%d}") for d in days]
    present = [p for p in paths if storage.exists(spark, p)]
    if on_missing == "error" and len(present) < len(paths):
        raise FileNotFoundError(f"no landed files at {sorted(set(paths) - set(present))[0]}")
    if not present:
        return spark.read.parquet(table_path).where(F.col(load_col).between(F.lit(first), F.lit(last)))
    rows = _read(spark, fmt, present, schema)
    before_day = "\\Q" + landing_template.split("{}")[0].rsplit(":", 1)[-1].lstrip("/") + "\\E"
    stamp = F.to_date(F.regexp_extract(F.input_file_name(), before_day + r"(\d{8})", 1), "yyyyMMdd")
    keep = [c for c in rows.columns if c.lower() != load_col.lower()]
    overwrite_partitions(rows.select(*keep, stamp.alias(load_col)), table_path, load_col)
    return spark.read.parquet(table_path).where(F.col(load_col).between(F.lit(first), F.lit(last)))
