"""Run parameter checks, the scheduler's run plan and per-day load status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.dates import format_dmy, parse_dmy, utc_date_minus_hours
from daylake.operators.requests import SCHEDULER_LAG_HOURS, run_date
from daylake.operators.steps import run_outcomes
from daylake.schemas import ENVIRONMENTS
from daylake.session import read_table


def run_param_validation(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """The first reason each run cannot start, or null when it can.

    unknown_dataset, bad_env, bad_run_date, no_config, in that order. A null
    run_date is valid, since the trigger time stands in.
    """
    known = catalog.select("dataset").distinct().withColumn("_known", F.lit(True))
    r = runs.join(known, "dataset", "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_dataset")
              .when(~F.coalesce(F.col("env").isin(*ENVIRONMENTS), F.lit(False)), "bad_env")
              .when(F.col("run_date").isNotNull() & parse_dmy(F.col("run_date")).isNull(), "bad_run_date")
              .when(F.col("config_path").isNull(), "no_config"))
    return r.select("run_id", reason.isNull().alias("valid"), reason.alias("reason"))


def run_run_param_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_param_validation(read_table(spark, tables_dir, "run_params"),
                                read_table(spark, tables_dir, "dataset_catalog"))


def catalog_run_plan(catalog: DataFrame, clock: dt.datetime) -> DataFrame:
    """The step every catalog entry submits at scheduler clock time `clock` (UTC).

    Run date R is the date of the clock minus three hours, as dd/MM/yyyy. Only
    entries whose source kind is exactly `Mongo` need the document-store
    connector.
    """
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=dt.timezone.utc)
    micros = int(clock.timestamp() * 1_000_000)
    r = format_dmy(utc_date_minus_hours(F.timestamp_micros(F.lit(micros)), SCHEDULER_LAG_HOURS))
    wf = F.concat(F.col("job_id"), F.lit("_"), F.col("dataset"), F.lit("_trusted"))
    return catalog.select(
        "dataset", "job_id", wf.alias("workflow_id"), F.concat(wf, F.lit("_"), r).alias("step_name"),
        r.alias("run_date"), F.coalesce(F.col("source_kind") == "Mongo", F.lit(False)).alias("uses_connector"),
        "schedule")


DEFAULT_PLAN_CLOCK = dt.datetime(2024, 5, 31, 2, 30, tzinfo=dt.timezone.utc)


def run_catalog_run_plan(spark: SparkSession, tables_dir: str,
                         clock: dt.datetime = DEFAULT_PLAN_CLOCK) -> DataFrame:
    return catalog_run_plan(read_table(spark, tables_dir, "dataset_catalog"), clock)


def dataset_daily_status(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per dataset and load date: runs, completed runs, whether any loaded it, last trigger."""
    out = run_outcomes(snapshots)
    r = (runs.withColumn("load_date", F.date_sub(run_date(), 1)).where(F.col("load_date").isNotNull())
         .join(out, "run_id", "left"))
    completed = F.coalesce(F.col("steps") > 0, F.lit(False)) & F.coalesce(F.col("all_completed"), F.lit(False))
    return (r.groupBy("dataset", "load_date")
            .agg(F.count(F.lit(1)).alias("runs"), F.count(F.when(completed, 1)).alias("completed_runs"),
                 F.max("triggered_at").alias("last_triggered_at"))
            .select("dataset", "load_date", "runs", "completed_runs",
                    (F.col("completed_runs") > 0).alias("loaded"), "last_triggered_at"))


def run_dataset_daily_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dataset_daily_status(read_table(spark, tables_dir, "run_params"),
                                read_table(spark, tables_dir, "step_snapshots"))


# DuckDB reference SQL over the raw tables as views.

RUN_PARAM_VALIDATION_SQL = r"""SELECT run_id, reason IS NULL AS valid, reason FROM (
  SELECT run_id, CASE WHEN dataset NOT IN (SELECT dataset FROM dataset_catalog) THEN 'unknown_dataset'
    WHEN env IS NULL OR env NOT IN ('dev', 'hlg', 'prd') THEN 'bad_env'
    WHEN run_date IS NOT NULL AND (NOT regexp_full_match(run_date, '\d{1,2}/\d{1,2}/\d{4}')
         OR try_strptime(run_date, '%d/%m/%Y') IS NULL) THEN 'bad_run_date'
    WHEN config_path IS NULL THEN 'no_config' END AS reason
  FROM run_params)"""

CATALOG_RUN_PLAN_SQL = """SELECT dataset, job_id, job_id || '_' || dataset || '_trusted' AS workflow_id,
  job_id || '_' || dataset || '_trusted_30/05/2024' AS step_name, '30/05/2024' AS run_date,
  coalesce(source_kind = 'Mongo', false) AS uses_connector, schedule FROM dataset_catalog"""

DATASET_DAILY_STATUS_SQL = """WITH f AS (SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, step_id ORDER BY term DESC,
        CASE WHEN term THEN polled_at END, CASE WHEN term THEN snapshot_id END,
        polled_at DESC, snapshot_id DESC) AS rk
    FROM (SELECT *, state IN ('FAILED', 'CANCELLED', 'INTERRUPTED', 'COMPLETED') AS term FROM step_snapshots))
  WHERE rk = 1),
o AS (SELECT run_id, count(*) > 0 AND bool_and(state = 'COMPLETED') AS completed FROM f GROUP BY run_id),
r AS (SELECT *, CASE WHEN run_date IS NULL THEN CAST(timezone('UTC', triggered_at - INTERVAL 3 HOUR) AS DATE)
          WHEN regexp_full_match(run_date, '\\d{1,2}/\\d{1,2}/\\d{4}') THEN CAST(try_strptime(run_date, '%d/%m/%Y') AS DATE)
        END - 1 AS load_date FROM run_params)
SELECT dataset, load_date, count(*) AS runs, count(*) FILTER (WHERE coalesce(o.completed, false)) AS completed_runs,
  count(*) FILTER (WHERE coalesce(o.completed, false)) > 0 AS loaded, max(triggered_at) AS last_triggered_at
FROM r LEFT JOIN o USING (run_id) WHERE load_date IS NOT NULL GROUP BY ALL"""
