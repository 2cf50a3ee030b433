"""Extraction requests: derive each run's window and locations, and skip landed ones.

Run date D is `run_date` read day-first (`parse_dmy`); a null `run_date`
stands for the scheduler clock minus three hours, as a UTC date. The run
loads day D-1: the window starts at D-1 and ends at D minus the dataset's
`end_lag_days`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.dates import parse_dmy, utc_date_minus_hours
from daylake.schemas import ENVIRONMENTS
from daylake.session import read_table

SCHEDULER_LAG_HOURS = 3


def run_date(c_run_date: Column | None = None, c_triggered: Column | None = None) -> Column:
    """Run date D of a run; null when `run_date` is present but not a valid date."""
    rd = F.col("run_date") if c_run_date is None else c_run_date
    tr = F.col("triggered_at") if c_triggered is None else c_triggered
    return F.when(rd.isNull(), utc_date_minus_hours(tr, SCHEDULER_LAG_HOURS)).otherwise(parse_dmy(rd))


def fill_template(template: Column, *values: Column) -> Column:
    """Replace the template's `{}` slots in order; with one value, every slot. Values without a slot are not used."""
    if len(values) == 1:
        return F.replace(template, F.lit("{}"), values[0])
    parts = F.split(template, r"\{\}", len(values) + 1)
    filled = F.get(parts, F.lit(0))
    for i, v in enumerate(values):
        filled = F.concat(filled, F.coalesce(F.concat(v, F.get(parts, F.lit(i + 1))), F.lit("")))
    return filled


def _iso(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def build_requests(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One request per run of a catalogued dataset with a valid environment and run date."""
    d = run_date()
    r = (runs.where(F.col("env").isin(*ENVIRONMENTS))
         .withColumn("_d", d).where(F.col("_d").isNotNull())
         .join(catalog.select("dataset", "end_lag_days", "landing_template", "table_template", "url_template"),
               "dataset"))
    start = F.date_sub(F.col("_d"), 1)
    end = F.date_sub(F.col("_d"), F.col("end_lag_days"))
    return r.select(
        "run_id", "dataset", "env", F.col("_d").alias("run_date"), start.alias("start_date"), end.alias("end_date"),
        fill_template(F.col("landing_template"), F.date_format(start, "yyyyMMdd")).alias("landing_key"),
        fill_template(F.col("table_template"), F.col("env")).alias("table_path"),
        fill_template(F.col("url_template"), _iso(start), _iso(end)).alias("api_url"))


def run_build_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_requests(read_table(spark, tables_dir, "run_params"),
                          read_table(spark, tables_dir, "dataset_catalog"))


def request_payloads(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """The extraction request of each run that can start, as its job sends it: run_id, bucket, payload.

    The payload is compact JSON text with file_path, api_url and bucket. The
    bucket is the host part of the table's URI; document-store datasets have no
    export URL and so no request.
    """
    requests = build_requests(runs, catalog.where(F.col("url_template").isNotNull()))
    bucket = F.coalesce(F.get(F.split(F.col("table_path"), "/"), F.lit(2)), F.lit(""))
    body = F.struct(F.col("landing_key").alias("file_path"), "api_url", "bucket")
    return requests.withColumn("bucket", bucket).select("run_id", "bucket", F.to_json(body, {"ignoreNullFields": "false"}).alias("payload"))


def run_request_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_payloads(read_table(spark, tables_dir, "run_params"), read_table(spark, tables_dir, "dataset_catalog"))


def landing_key(dataset: Column, load_date: Column) -> Column:
    return F.concat(F.lit("landing/"), dataset, F.lit("/"), F.date_format(load_date, "yyyyMMdd"), F.lit("/"))


def filter_unlanded(requests: DataFrame, landed: DataFrame, on_existing: str = "skip") -> DataFrame:
    """Requests whose (dataset, load_date) has no landed file yet.

    `on_existing="error"` raises when any request has already landed instead of
    skipping it. The landed side is reduced to distinct (dataset, day) pairs
    before the anti join, so its size is bounded by datasets times days.
    """
    days = landed.select("dataset", F.col("export_date").alias("load_date")).distinct()
    if on_existing == "error":
        clash = requests.join(days, ["dataset", "load_date"], "left_semi").limit(1).collect()
        if clash:
            raise FileExistsError(f"export already landed for {clash[0]['dataset']} {clash[0]['load_date']}")
    return requests.join(days, ["dataset", "load_date"], "left_anti")


def unlanded_requests(runs: DataFrame, landed: DataFrame) -> DataFrame:
    """Distinct (dataset, load_date) requested by runs with a valid run_date and not yet landed."""
    req = (runs.select("dataset", F.date_sub(parse_dmy(F.col("run_date")), 1).alias("load_date"))
           .where(F.col("load_date").isNotNull()).distinct())
    return (filter_unlanded(req, landed)
            .withColumn("landing_key", landing_key(F.col("dataset"), F.col("load_date"))))


def run_filter_unlanded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unlanded_requests(read_table(spark, tables_dir, "run_params"),
                             read_table(spark, tables_dir, "export_files"))


# DuckDB reference SQL over the raw tables as views.

RUN_DATE_SQL = r"""CASE WHEN run_date IS NULL THEN CAST(timezone('UTC', triggered_at - INTERVAL 3 HOUR) AS DATE)
  WHEN regexp_full_match(run_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(run_date, '%d/%m/%Y') AS DATE)
END"""

BUILD_REQUESTS_SQL = f"""SELECT run_id, dataset, r.env, d AS run_date, d - 1 AS start_date,
  CAST(d - end_lag_days AS DATE) AS end_date,
  replace(landing_template, '{{}}', strftime(d - 1, '%Y%m%d')) AS landing_key,
  replace(table_template, '{{}}', r.env) AS table_path,
  CASE WHEN url_template IS NOT NULL THEN
    split_part(url_template, '{{}}', 1) || strftime(d - 1, '%Y-%m-%d') || split_part(url_template, '{{}}', 2)
    || strftime(CAST(d - end_lag_days AS DATE), '%Y-%m-%d') || split_part(url_template, '{{}}', 3) END AS api_url
FROM (SELECT *, {RUN_DATE_SQL} AS d FROM run_params) r JOIN dataset_catalog c USING (dataset)
WHERE r.env IN ('dev', 'hlg', 'prd') AND d IS NOT NULL"""

FILTER_UNLANDED_SQL = r"""SELECT dataset, load_date, 'landing/' || dataset || '/' || strftime(load_date, '%Y%m%d') || '/' AS landing_key
FROM (SELECT DISTINCT dataset, CAST(try_strptime(run_date, '%d/%m/%Y') AS DATE) - 1 AS load_date FROM run_params
      WHERE regexp_full_match(run_date, '\d{1,2}/\d{1,2}/\d{4}')) r
WHERE load_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM export_files e WHERE e.dataset = r.dataset AND e.export_date = r.load_date)"""


REQUEST_PAYLOADS_SQL = f"""SELECT run_id, bucket,
  '{{"file_path":' || to_json(landing_key) || ',"api_url":' || to_json(api_url) || ',"bucket":' || to_json(bucket) || '}}' AS payload
FROM (SELECT *, split_part(table_path, '/', 3) AS bucket FROM ({BUILD_REQUESTS_SQL})) WHERE api_url IS NOT NULL"""
