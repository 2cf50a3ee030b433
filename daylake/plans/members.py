"""Loyalty member documents: the daily snapshot load, a clean flat view and joins to activity."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.text import digits, empty_as_null, nfc
from daylake.operators.sinks import overwrite_partitions
from daylake.operators.transforms import stamp_load_date
from daylake.plans.daily import load_date_of
from daylake.schemas import CSV_LOAD_DATE_COL, JSON_LOAD_DATE_COL, MEMBER_SCHEMA
from daylake.session import read_table, work_dir
from daylake.sources.connector import scan_connector


def read_members(spark: SparkSession, tables_dir: str, fmt: str = "parquet",
                 options: dict | None = None) -> DataFrame:
    """The member collection: its Parquet export, or the live store with `fmt` and its connection options."""
    opts = options if options is not None else {"path": f"{tables_dir.rstrip('/')}/member_docs.parquet"}
    return scan_connector(spark, fmt, opts, MEMBER_SCHEMA)


def run_scan_connector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_members(spark, tables_dir)


def ingest_connector_daily(spark: SparkSession, members: DataFrame, table_path: str, run_date: str) -> DataFrame:
    """Snapshot the collection into partition D-1 of a raw table; returns that partition."""
    day = load_date_of(run_date)
    overwrite_partitions(stamp_load_date(members, day, CSV_LOAD_DATE_COL), table_path, CSV_LOAD_DATE_COL)
    return spark.read.parquet(table_path).where(F.col(CSV_LOAD_DATE_COL) == F.lit(day))


DEFAULT_SNAPSHOT_RUN_DATE = "31/05/2024"


def run_ingest_connector_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_connector_daily(spark, read_members(spark, tables_dir), work_dir(spark, "member-snapshots"),
                                  DEFAULT_SNAPSHOT_RUN_DATE)


def flatten_member_docs(members: DataFrame) -> DataFrame:
    """One clean row per member for joining with sales and app data."""
    email = empty_as_null(F.lower(F.trim(F.col("email"))))
    return members.select(
        "_id", "loyalty_id", nfc(F.trim(F.col("name"))).alias("name"),
        digits(F.col("document")).alias("document_digits"), email.alias("email"),
        F.col("address.city").alias("city"), F.col("address.state").alias("state"), F.col("address.zip").alias("zip"),
        F.col("opt_ins.email").alias("opt_in_email"), F.col("opt_ins.sms").alias("opt_in_sms"),
        F.col("opt_ins.push").alias("opt_in_push"),
        F.when(F.col("phones").isNull(), 0).otherwise(F.size("phones")).cast("int").alias("phones"),
        F.array_sort(F.array_distinct(F.coalesce(F.col("tags"), F.array().cast("array<string>")))).alias("tags"),
        "created_at", "updated_at")


def run_flatten_member_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_member_docs(read_table(spark, tables_dir, "member_docs"))


def duplicate_members(members: DataFrame) -> DataFrame:
    """Tax document numbers held by two or more members, with their ids sorted."""
    d = members.select(digits(F.col("document")).alias("document_digits"), "_id").where(F.col("document_digits").isNotNull())
    return (d.groupBy("document_digits").agg(F.count(F.lit(1)).alias("members"),
                                             F.array_sort(F.collect_list("_id")).alias("ids"))
            .where(F.col("members") >= 2))


def run_duplicate_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_members(read_table(spark, tables_dir, "member_docs"))


def member_activity_summary(members: DataFrame, invoices: DataFrame, events: DataFrame) -> DataFrame:
    """Per member: invoices and spend from store purchases, app events and devices.

    Both activity sides are reduced to one row per loyalty id before joining,
    so the joins move aggregates, not raw rows.
    """
    inv = invoices.select(F.col("customer.loyalty_id").alias("loyalty_id"), "access_key", JSON_LOAD_DATE_COL,
                          "updated_at", "total_amount").where(F.col("loyalty_id").isNotNull() & F.col("access_key").isNotNull())
    per_key = (inv.groupBy("loyalty_id", "access_key")
               .agg(F.max(F.struct(JSON_LOAD_DATE_COL, "updated_at", "total_amount")).alias("_v")))
    spend = per_key.groupBy("loyalty_id").agg(F.count(F.lit(1)).alias("invoices"),
                                              F.sum("_v.total_amount").alias("spend"))
    app = (events.where(F.col("Customer_User_ID").isNotNull())
           .groupBy(F.col("Customer_User_ID").alias("loyalty_id"))
           .agg(F.count(F.lit(1)).alias("app_events"), F.count_distinct("Device_ID").alias("devices")))
    m = members.select("_id", "loyalty_id")
    j = m.join(spend, "loyalty_id", "left").join(app, "loyalty_id", "left")
    return j.select("_id", "loyalty_id",
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ["invoices"]],
                    F.coalesce(F.col("spend"), F.lit(0.0)).alias("spend"),
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ["app_events", "devices"]])


def run_member_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_activity_summary(read_table(spark, tables_dir, "member_docs"),
                                   read_table(spark, tables_dir, "invoice_docs"),
                                   read_table(spark, tables_dir, "app_events"))


# DuckDB reference SQL over the raw tables as views.

SCAN_CONNECTOR_SQL = "SELECT * FROM member_docs"

FLATTEN_MEMBER_DOCS_SQL = """SELECT _id, loyalty_id, nfc_normalize(trim(name)) AS name,
  nullif(regexp_replace(document, '[^0-9]', '', 'g'), '') AS document_digits, nullif(lower(trim(email)), '') AS email,
  address.city AS city, address.state AS state, address.zip AS zip,
  opt_ins.email AS opt_in_email, opt_ins.sms AS opt_in_sms, opt_ins.push AS opt_in_push,
  CAST(coalesce(len(phones), 0) AS INTEGER) AS phones, list_sort(list_distinct(coalesce(tags, []))) AS tags,
  created_at, updated_at FROM member_docs"""

DUPLICATE_MEMBERS_SQL = """SELECT document_digits, count(*) AS members, list_sort(list(_id)) AS ids
FROM (SELECT nullif(regexp_replace(document, '[^0-9]', '', 'g'), '') AS document_digits, _id FROM member_docs)
WHERE document_digits IS NOT NULL GROUP BY document_digits HAVING count(*) >= 2"""

MEMBER_ACTIVITY_SUMMARY_SQL = """WITH k AS (
  SELECT customer.loyalty_id AS lid, access_key,
    arg_max(total_amount, (DATA_ATUALIZACAO, updated_at)) AS amt
  FROM invoice_docs WHERE customer.loyalty_id IS NOT NULL AND access_key IS NOT NULL GROUP BY ALL),
s AS (SELECT lid, count(*) AS invoices, sum(amt) AS spend FROM k GROUP BY lid),
a AS (SELECT Customer_User_ID AS lid, count(*) AS app_events, count(DISTINCT Device_ID) AS devices
      FROM app_events WHERE Customer_User_ID IS NOT NULL GROUP BY ALL)
SELECT m._id, m.loyalty_id, coalesce(s.invoices, 0) AS invoices, coalesce(s.spend, 0.0) AS spend,
  coalesce(a.app_events, 0) AS app_events, coalesce(a.devices, 0) AS devices
FROM member_docs m LEFT JOIN s ON s.lid = m.loyalty_id LEFT JOIN a ON a.lid = m.loyalty_id"""
