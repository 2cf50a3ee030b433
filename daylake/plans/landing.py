"""Checks and reports over landed export files.

Several reports look only at the current landing of each key: per
object_key, the row with the latest landed_at, ties to the larger file_id.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake import storage
from daylake.functions.dates import parse_iso_local
from daylake.operators.land import put_file, root_uri
from daylake.operators.sinks import NULL_PARTITION
from daylake.operators.steps import exact_quantiles
from daylake.operators.transforms import clean_payload, clean_text
from daylake.schemas import APP_EVENT_COLUMNS, APP_EVENT_HEADER, APP_EVENT_SCHEMA, INVOICE_SCHEMA
from daylake.session import read_table, work_dir
from daylake.sources.csv import csv_records, field_count, parse_csv_bodies, parse_csv_record
from daylake.sources.json import body_problem, parse_json_bodies, readable
from daylake.sources.landed import current_landings, is_utf8, raw_text, text_replacing_invalid

INVOICE_DATASET = "invoice_detail"
CSV_DATASET = "app_org_events"
CSV_DATASETS = ("app_org_events", "app_installs")


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_files")


def run_clean_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_payload(_landed(spark, tables_dir))


def landing_inventory(landed: DataFrame) -> DataFrame:
    """Per dataset and export day: keys, landings, current bytes, first and last landing."""
    w = Window.partitionBy("object_key").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    narrow = (landed.select("dataset", "export_date", "object_key", "landed_at", "file_id", "size_bytes")
              .withColumn("_current", F.row_number().over(w) == 1))
    return narrow.groupBy("dataset", "export_date").agg(
        F.count_distinct("object_key").alias("files"), F.count(F.lit(1)).alias("landings"),
        F.sum(F.when(F.col("_current"), F.col("size_bytes"))).alias("current_bytes"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))


def run_landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_inventory(_landed(spark, tables_dir))


def missing_landing_days(spark: SparkSession, landed: DataFrame, datasets, first: dt.date,
                         last: dt.date) -> DataFrame:
    """(dataset, day) pairs of the list and inclusive range without any landed file."""
    grid = (spark.createDataFrame([(d,) for d in datasets], "dataset string")
            .select("dataset", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")))
    have = landed.select("dataset", F.col("export_date").alias("day")).distinct()
    return grid.join(have, ["dataset", "day"], "left_anti")


DEFAULT_MISSING_DATASETS = ("invoice_detail", "app_org_events", "app_installs", "store_traffic")
DEFAULT_MISSING_RANGE = (dt.date(2024, 3, 1), dt.date(2024, 5, 30))


def run_missing_landing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_landing_days(spark, _landed(spark, tables_dir), DEFAULT_MISSING_DATASETS,
                                *DEFAULT_MISSING_RANGE)


def relanded_keys(landed: DataFrame) -> DataFrame:
    """Keys landed more than once: landings, first and last landing, current file, same body.

    Bodies are compared through their SHA-256, so only digests are shuffled.
    """
    digest = F.sha2(F.col("body"), 256)
    g = (landed.select("object_key", "dataset", "landed_at", "file_id", digest.alias("_d"))
         .groupBy("object_key")
         .agg(F.first("dataset").alias("dataset"), F.count(F.lit(1)).alias("landings"),
              F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"),
              F.max(F.struct("landed_at", "file_id")).getField("file_id").alias("current_file_id"),
              (F.min("_d") == F.max("_d")).alias("same_body")))
    return g.where(F.col("landings") >= 2)


def run_relanded_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relanded_keys(_landed(spark, tables_dir))


def csv_header_check(landed: DataFrame, datasets=CSV_DATASETS) -> DataFrame:
    """Whether each current CSV file starts with the expected header line."""
    cur = current_landings(landed.where(F.col("dataset").isin(*datasets)))
    first = F.regexp_replace(F.substring_index(text_replacing_invalid(F.col("body")), "\n", 1), r"\r$", "")
    return cur.select("file_id", "object_key", first.alias("first_line"),
                      (first == F.lit(APP_EVENT_HEADER)).alias("header_ok"))


def run_csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_header_check(_landed(spark, tables_dir))


def csv_record_reasons(landed: DataFrame, dataset: str = CSV_DATASET) -> DataFrame:
    """Every record of the current CSV files with its record number, fields and first failing check."""
    cur = current_landings(landed.where(F.col("dataset") == dataset))
    recs = cur.select("file_id", "export_date",
                      F.posexplode(csv_records(text_replacing_invalid(F.col("body")))).alias("_pos", "_rec"))
    parsed = recs.select("file_id", "export_date", (F.col("_pos") + 1).cast("long").alias("record_no"),
                         field_count(F.col("_rec")).alias("_n"), F.col("_rec").alias("record"),
                         parse_csv_record(F.col("_rec"), APP_EVENT_SCHEMA).alias("r"))
    lat = F.lower(F.trim(F.col("r.Is_LAT")))
    reason = (F.when(F.col("_n") != len(APP_EVENT_COLUMNS), "field_count")
              .when(parse_iso_local(F.col("r.Event_Time")).isNull(), "bad_event_time")
              .when(~F.coalesce(lat.isin("true", "false", "1", "0"), F.lit(False)), "bad_is_lat"))
    return parsed.withColumn("reason", reason)


def csv_row_validation(spark: SparkSession, landed: DataFrame, valid_path: str, quarantine_path: str,
                       dataset: str = CSV_DATASET) -> DataFrame:
    """Write valid records and quarantined records with their text and reason.

    Returns file_id, record_no and reason of the quarantine.

    Both outputs come from one parse, cached by a checkpoint in the shared
    folder so the bodies are not parsed twice.
    """
    checked = csv_record_reasons(landed, dataset).checkpoint()
    (checked.where(F.col("reason").isNull())
     .select("r.*", F.col("export_date").alias("data_atualizacao"))
     .write.mode("errorifexists").partitionBy("data_atualizacao").parquet(valid_path))
    (checked.where(F.col("reason").isNotNull()).select("file_id", "record_no", "reason", "record")
     .write.mode("errorifexists").parquet(quarantine_path))
    return spark.read.parquet(quarantine_path).select("file_id", "record_no", "reason")


def run_csv_row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "csv-validation")
    return csv_row_validation(spark, _landed(spark, tables_dir), f"{root}/valid", f"{root}/quarantine")


def csv_landing_volume(landed: DataFrame, measured_path: str, datasets=CSV_DATASETS) -> DataFrame:
    """Records of every landed CSV file against its size; files that look truncated or padded are suspect.

    A file is suspect if it holds no records, if its recorded size is not the
    length of its body, if it lacks the closing line end, or if its bytes per
    record are below half or above one and a half times the dataset's median.
    Bodies are parsed once; only the narrow measures written to
    `measured_path` are compared.
    """
    records = F.size(csv_records(text_replacing_invalid(F.col("body")))).cast("long")
    whole = (F.col("size_bytes") == F.length("body")) & (F.substring("body", -1, 1) == F.lit(b"\n"))
    (landed.where(F.col("dataset").isin(*datasets))
     .select("file_id", "dataset", "object_key", "size_bytes", records.alias("records"), whole.alias("whole"))
     .write.mode("errorifexists").parquet(measured_path))
    rate = F.when(F.col("records") > 0, F.col("size_bytes") / F.col("records"))
    files = landed.sparkSession.read.parquet(measured_path).withColumn("bytes_per_record", rate)
    rates = files.where(F.col("bytes_per_record").isNotNull()).select("dataset", F.col("bytes_per_record").alias("x"))
    # The upper of the two middle values is the lower one in descending order.
    lower = exact_quantiles(rates, "dataset", "x", {"low": (1, 2)})
    upper = exact_quantiles(rates.withColumn("x", -F.col("x")), "dataset", "x", {"high": (1, 2)})
    typical = lower.join(upper, "dataset").select("dataset", ((F.col("low") - F.col("high")) / 2).alias("typical"))
    odd_rate = (F.col("bytes_per_record") < 0.5 * F.col("typical")) | (F.col("bytes_per_record") > 1.5 * F.col("typical"))
    return files.join(typical, "dataset", "left").select(
        "file_id", "dataset", "object_key", "size_bytes", "records", "bytes_per_record", "typical",
        ((F.col("records") == 0) | ~F.col("whole") | F.coalesce(odd_rate, F.lit(False))).alias("suspect"))


def run_csv_landing_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_landing_volume(_landed(spark, tables_dir), work_dir(spark, "csv-volume"))


def quarantine_bad_files(spark: SparkSession, landed: DataFrame, quarantine_path: str,
                         dataset: str = INVOICE_DATASET) -> DataFrame:
    """Flag current JSON files a daily load cannot use and copy them to a quarantine table.

    Returns (file_id, object_key, export_date, reason) of the flagged files
    as stored in the quarantine location.
    """
    cur = current_landings(landed.where(F.col("dataset") == dataset))
    flagged = cur.withColumn("reason", body_problem(F.col("body"))).where(F.col("reason").isNotNull())
    flagged.write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path).select("file_id", "object_key", "export_date", "reason")


def run_quarantine_bad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_bad_files(spark, _landed(spark, tables_dir), work_dir(spark, "quarantine"))


def top_level_values(landed: DataFrame, dataset: str = INVOICE_DATASET) -> DataFrame:
    """(file_id, export_date, key, kind) for each top-level key of each object of each readable file.

    Only the first JSON value of a file counts; its objects are the array
    elements or the value itself. Kinds: string, number, boolean, object,
    array; null values have no kind. A file without any key gives one row with a
    null key.
    """
    cur = current_landings(landed.where(F.col("dataset") == dataset)).where(readable(F.col("body")))
    text = raw_text(F.col("body"))
    objects = F.when(F.regexp_replace(text, r"^\s+", "").startswith("["),
                     F.from_json(text, T.ArrayType(T.MapType(T.StringType(), T.VariantType())))) \
        .otherwise(F.array(F.from_json(text, T.MapType(T.StringType(), T.VariantType()))))
    kv = (cur.select("file_id", "export_date", F.explode_outer(objects).alias("o"))
          .select("file_id", "export_date", F.explode_outer("o").alias("key", "v")))
    t = F.schema_of_variant(F.col("v"))
    kind = (F.when(F.col("v").isNull() | F.is_variant_null(F.col("v")), None)
            .when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array")
            .when(t == "STRING", "string").when(t == "BOOLEAN", "boolean").otherwise("number"))
    return kv.select("file_id", "export_date", "key", kind.alias("kind"))


def schema_drift_report(landed: DataFrame) -> DataFrame:
    """Per export day: top-level fields, and those added or removed since the previous day with files."""
    days = (top_level_values(landed).groupBy("export_date")
            .agg(F.array_sort(F.collect_set("key")).alias("fields")))
    w = Window.orderBy("export_date")
    prev = F.lag("fields").over(w)
    return days.select(
        "export_date", "fields",
        F.when(prev.isNull(), F.array().cast("array<string>")).otherwise(F.array_sort(F.array_except("fields", prev))).alias("added"),
        F.when(prev.isNull(), F.array().cast("array<string>")).otherwise(F.array_sort(F.array_except(prev, "fields"))).alias("removed"))


def run_schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_drift_report(_landed(spark, tables_dir))


def json_type_conflicts(landed: DataFrame) -> DataFrame:
    """Top-level fields whose value kind differs between files.

    `files` counts files holding a value of a kind other than the most common
    kind, where the most common kind is the one held by the most files (ties
    to the kind first in alphabetical order).
    """
    fk = top_level_values(landed).where(F.col("kind").isNotNull()).select("key", "kind", "file_id").distinct()
    per_kind = fk.groupBy("key", "kind").agg(F.count(F.lit(1)).alias("_files"))
    w = Window.partitionBy("key").orderBy(F.col("_files").desc(), F.col("kind"))
    top = (per_kind.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
           .select("key", F.col("kind").alias("_top")))
    kinds = per_kind.groupBy("key").agg(F.array_sort(F.collect_list("kind")).alias("kinds"))
    others = (fk.join(top, "key").where(F.col("kind") != F.col("_top"))
              .groupBy("key").agg(F.count_distinct("file_id").alias("files")))
    return (kinds.where(F.size("kinds") >= 2).join(others, "key")
            .select(F.col("key").alias("field"), "kinds", "files"))


def run_json_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_type_conflicts(_landed(spark, tables_dir))


def json_schema_union(landed: DataFrame, dataset: str = INVOICE_DATASET) -> DataFrame:
    """One nested schema covering every readable current JSON file, widened where files disagree.

    The per-element schemas are merged by `schema_of_variant_agg`, a
    distributed aggregate, and reported as a Spark DDL type with integers as
    bigint, or as a decimal where that can't hold them, and fractional numbers as double.
    """
    cur = current_landings(landed.where(F.col("dataset") == dataset)).where(readable(F.col("body")))
    text = raw_text(F.col("body"))
    elems = F.when(F.regexp_replace(text, r"^\s+", "").startswith("["),
                   F.from_json(text, T.ArrayType(T.VariantType()))).otherwise(F.array(F.try_parse_json(text)))
    merged = (cur.select("file_id", F.explode(elems).alias("e"))
              .agg(F.schema_of_variant_agg("e").alias("s"), F.count_distinct("file_id").alias("files"),
                   F.count(F.lit(1)).alias("documents")))
    ddl = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.col("s"), "OBJECT<", "STRUCT<"),
                                            r"DECIMAL\((\d|1[0-8]),0\)", "BIGINT"), r"DECIMAL\(\d+,[1-9]\d*\)", "DOUBLE")
    return merged.select(F.regexp_replace(ddl, "VOID", "STRING").alias("schema"), "files", "documents")


def run_json_schema_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_schema_union(_landed(spark, tables_dir))


def _name(value) -> str:
    """A value as part of a path; ASCII characters with a meaning in paths are escaped."""
    text = "" if value is None else str(value)
    return re.sub(r"[^\w.-]", lambda m: f"%{ord(m[0]):02X}" if m[0].isascii() else m[0], text) or NULL_PARTITION


def land_clean_text(spark: SparkSession, landed: DataFrame, landing_root: str, report_path: str) -> DataFrame:
    """Write each current body's cleaned text under dataset and export day, one file per key.

    The text is strict UTF-8 with every `b'A` replaced by `A`, ending in one
    newline. The files lie below `dataset=/export_date=`, so a daily load reads one
    day's directory. Each is named after its key and written by the task that
    holds the text, so a rerun replaces a key's text instead of adding a second copy.
    Bodies that are not UTF-8 are not landed; their file_id goes to `report_path`.
    Returns the landed files read back: dataset, export_date, object_key, text.
    """
    storage.make_dir(spark, landing_root)
    root = root_uri(spark, landing_root)

    def write(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in ("dataset", "export_date", "object_key", "text")}
                if row["text"] is None:
                    yield batch.slice(i, 1).select(["file_id", "object_key"])
                else:
                    folder = f"dataset={_name(row['dataset'])}/export_date={_name(row['export_date'])}"
                    put_file(root, f"{folder}/key={_name(row['object_key'])}", [row["text"].encode()])

    text = clean_text(raw_text(F.col("body")))
    text = F.when(is_utf8(F.col("body")), F.when(text.endswith("\n"), text).otherwise(F.concat(text, F.lit("\n"))))
    (current_landings(landed).select("file_id", "dataset", "export_date", "object_key", text.alias("text"))
     .mapInArrow(write, landed.select("file_id", "object_key").schema).write.mode("overwrite").parquet(report_path))
    return read_landed_text(spark, landing_root)


def read_landed_text(spark: SparkSession, landing_root: str) -> DataFrame:
    """Landed text files, one row per key: dataset, export_date, object_key, text."""
    df = (spark.read.option("basePath", landing_root)
          .schema("value string, dataset string, export_date date").text(landing_root, wholetext=True))
    key = F.url_decode(F.url_decode(F.regexp_extract("_metadata.file_path", "/key=([^/]*)$", 1)))
    return df.select("dataset", "export_date", F.nullif(key, F.lit(NULL_PARTITION)).alias("object_key"), F.col("value").alias("text"))


def run_land_clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "landing")
    return land_clean_text(spark, _landed(spark, tables_dir), f"{root}/text", f"{root}/not_utf8")


def ingest_lag_hours():
    """Hours from midnight UTC ending the export day until the landing."""
    end_of_day = (F.unix_date(F.col("export_date")).cast("long") + 1) * 86_400_000_000
    return (F.unix_micros("landed_at") - end_of_day) / F.lit(3_600_000_000.0)


def approx_ingest_lag_quantiles(landed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per dataset: landings and approximate p50, p95, p99 of the landing lag in hours."""
    q = F.percentile_approx(ingest_lag_hours(), [0.5, 0.95, 0.99], accuracy)
    return (landed.groupBy("dataset").agg(F.count(F.lit(1)).alias("landings"), q.alias("q"))
            .select("dataset", "landings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def run_approx_ingest_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_ingest_lag_quantiles(_landed(spark, tables_dir))


def scan_csv_schema(landed: DataFrame, dataset: str = CSV_DATASET, schema: T.StructType = APP_EVENT_SCHEMA) -> DataFrame:
    """Records of every current CSV file of a dataset, bound by position to `schema`."""
    cur = current_landings(landed.where(F.col("dataset") == dataset))
    return parse_csv_bodies(cur, schema, keep=()).select(*schema.fieldNames())


def run_scan_csv_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_csv_schema(_landed(spark, tables_dir))


def scan_json_multiline(landed: DataFrame, dataset: str = INVOICE_DATASET,
                        schema: T.StructType = INVOICE_SCHEMA) -> DataFrame:
    """Rows of every current JSON file of a dataset, bound by name to `schema`."""
    cur = current_landings(landed.where(F.col("dataset") == dataset))
    return parse_json_bodies(cur, schema, keep=())


def unreadable_json_files(landed: DataFrame, dataset: str = INVOICE_DATASET) -> DataFrame:
    """object_key of current JSON files that are not UTF-8 or do not begin with a JSON value."""
    cur = current_landings(landed.where(F.col("dataset") == dataset))
    return cur.where(~readable(F.col("body"))).select("object_key")


def scan_and_report_json(landed: DataFrame, report_path: str) -> DataFrame:
    """Rows of every current invoice file; the keys of unreadable files go to a table at `report_path`."""
    unreadable_json_files(landed).write.mode("errorifexists").parquet(report_path)
    return scan_json_multiline(landed)


def run_scan_json_multiline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_and_report_json(_landed(spark, tables_dir), work_dir(spark, "unreadable-json"))


# DuckDB reference SQL over the raw tables as views.

CURRENT_LANDINGS_SQL = """SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY object_key
  ORDER BY landed_at DESC, file_id DESC) AS rk FROM export_files) WHERE rk = 1"""

LANDING_INVENTORY_SQL = f"""SELECT dataset, export_date, count(DISTINCT object_key) AS files, count(*) AS landings,
  (SELECT sum(size_bytes) FROM ({CURRENT_LANDINGS_SQL}) c WHERE c.dataset = e.dataset AND c.export_date = e.export_date) AS current_bytes,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM export_files e GROUP BY dataset, export_date"""

MISSING_LANDING_DAYS_SQL = """SELECT l.ds AS dataset, CAST(g.day AS DATE) AS day
FROM (SELECT unnest(['invoice_detail', 'app_org_events', 'app_installs', 'store_traffic']) AS ds) l
CROSS JOIN generate_series(DATE '2024-03-01', DATE '2024-05-30', INTERVAL 1 DAY) g(day)
WHERE NOT EXISTS (SELECT 1 FROM export_files e WHERE e.dataset = l.ds AND e.export_date = CAST(g.day AS DATE))"""

RELANDED_KEYS_SQL = """SELECT object_key, any_value(dataset) AS dataset, count(*) AS landings,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
  arg_max(file_id, (landed_at, file_id)) AS current_file_id, count(DISTINCT md5(body)) = 1 AS same_body
FROM export_files GROUP BY object_key HAVING count(*) >= 2"""

APPROX_INGEST_LAG_COUNTS_SQL = """SELECT dataset, count(*) AS landings FROM export_files GROUP BY dataset"""
