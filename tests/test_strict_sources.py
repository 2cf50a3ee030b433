"""Readers and writers on odd input; all files and rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from daylake.operators.requests import fill_template
from daylake.operators.sinks import drop_partitions_before
from daylake.plans import invoices, landing
from tests.conftest import data_dir


def test_templates_with_fewer_slots_are_filled(spark):
    day = [F.lit("2024-03-01"), F.lit("2024-03-02")]
    got = spark.range(1).select(*[fill_template(F.lit(t), *day) for t in ("u?from={}&to={}", "u?day={}", "u", "{}{}{}")],
                                fill_template(F.lit(None).cast("string"), *day)).first()
    assert tuple(got) == ("u?from=2024-03-01&to=2024-03-02", "u?day=2024-03-01", "u", "2024-03-012024-03-02{}", None)


def test_retention_keeps_rows_without_a_date(spark, scratch):
    rows = [(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 3, 1)), (3, None)]
    spark.createDataFrame(rows, "id long, day date").write.partitionBy("day").parquet(f"{scratch}/t")
    left = drop_partitions_before(spark, f"{scratch}/t", "day", dt.date(2024, 2, 1))
    assert sorted(r.id for r in left.collect()) == [2, 3]


def test_the_first_daily_merge_inserts_everything(spark, scratch):
    day = spark.read.parquet(f"{data_dir('sf0.001')}/invoice_docs.parquet").where("access_key IS NOT NULL").limit(20)
    for action in ("inserted", "replaced"):
        changes = invoices.merge_invoices_trusted_daily(spark, day, f"{scratch}/trusted", f"{scratch}/{action}")
        assert {r.action for r in changes.collect()} == {action}


def test_schema_union_has_room_for_long_integers(spark):
    body = bytearray(b'[{"n": 12345678901234567890, "m": 5, "x": 1.5}]')
    landed = spark.createDataFrame([(1, "invoice_detail", "k", dt.datetime(2024, 3, 1), body)],
                                   "file_id long, dataset string, object_key string, landed_at timestamp, body binary")
    schema = landing.json_schema_union(landed).first()[0]
    assert "n: DECIMAL(20,0)" in schema and "m: BIGINT" in schema and "x: DOUBLE" in schema
