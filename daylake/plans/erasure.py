"""Erase members who left the loyalty collection from the stored raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.operators.rewrite import rewrite_partitions, stored_once
from daylake.schemas import CSV_LOAD_DATE_COL, JSON_LOAD_DATE_COL

# By table: its load date, where its rows name a member, and the columns that tell who it is (none: the row goes).
# The snapshots come last, since they tell who has left.
TABLES = {
    "invoice_docs": (JSON_LOAD_DATE_COL, "customer.loyalty_id", ["customer"]),
    "app_events": (CSV_LOAD_DATE_COL, "Customer_User_ID", ["Customer_User_ID", "Device_ID", "Advertising_ID", "IP"]),
    "member_snapshots": (CSV_LOAD_DATE_COL, "loyalty_id", []),
}


def members_who_left(snapshots: DataFrame, load_col: str = CSV_LOAD_DATE_COL) -> DataFrame:
    """loyalty_id of members in some snapshot but not in the latest."""
    latest = snapshots.agg(F.max(load_col)).first()[0]
    now = F.max(F.col(load_col) == F.lit(latest))
    return snapshots.where("loyalty_id IS NOT NULL").groupBy("loyalty_id").agg(now.alias("_now")).where("NOT _now").select("loyalty_id")


def _marked(table: DataFrame, member: Column, left: DataFrame) -> DataFrame:
    """The table with `_left`, true in rows of members who left; every row comes once."""
    ids = left.select(F.col("loyalty_id").alias("_left_id"), F.lit(True).alias("_left"))
    return table.join(ids, member == F.col("_left_id"), "left").drop("_left_id")


def erase_members(spark: SparkSession, table_paths: dict[str, str], work_path: str) -> DataFrame:
    """Erase members who left from the tables named in `table_paths`; returns what was erased.

    table_paths gives the folder of invoice_docs, app_events and member_snapshots.
    Invoices lose their customer, app events the ids of the member and the device,
    and snapshots their rows. Only load dates that hold such rows are
    rewritten. A stopped job is completed by another call with the same `work_path`, and
    reports what both erased; a new job needs a new one. The work folder
    holds the ids of those erased, so remove it when the report has been read.

    Returns table_name, load_date and rows.
    """
    tables = {name: spark.read.parquet(path) for name, path in table_paths.items()}
    left = stored_once(spark, work_path, "left", lambda: members_who_left(tables["member_snapshots"]))

    def counted(name: str) -> DataFrame:
        load_col, member, _ = TABLES[name]
        return (_marked(tables[name].select(load_col, F.col(member).alias("_member")), F.col("_member"), left).where("_left")
                .groupBy(F.lit(name).alias("table_name"), F.col(load_col).alias("load_date")).agg(F.count(F.lit(1)).alias("rows")))

    report = stored_once(spark, work_path, "report", lambda: reduce(DataFrame.unionByName, map(counted, TABLES)))
    days: dict[str, list] = {}
    for name, day in report.select("table_name", "load_date").collect():  # one row a partition
        days.setdefault(name, []).append(day)

    def without(name: str) -> DataFrame:
        load_col, member, fields = TABLES[name]
        rows = _marked(tables[name].where(F.col(load_col).isin(days[name])), F.col(member), left)
        if not fields:
            return rows.where("_left IS NULL").drop("_left")
        return rows.withColumns({c: F.when(F.col("_left").isNull(), F.col(c)) for c in fields}).drop("_left")

    for name, (load_col, _, _) in TABLES.items():
        rewrite_partitions(spark, table_paths[name], load_col, days.get(name, []), lambda: without(name), work_path, name)
    return report
