"""Batches of the streaming jobs."""

import datetime as dt
import os

from daylake.schemas import APP_EVENT_COLUMNS, CSV_LOAD_DATE_COL
from daylake.streaming import landing
from daylake.streaming.common import PARTITIONS_KEY, rocksdb_state


def test_state_has_no_more_parts_than_tasks_run_at_once(spark):
    before = spark.conf.get(PARTITIONS_KEY)
    spark.conf.set(PARTITIONS_KEY, "1000")
    try:
        with rocksdb_state(spark):
            assert int(spark.conf.get(PARTITIONS_KEY)) == spark.sparkContext.defaultParallelism
        assert spark.conf.get(PARTITIONS_KEY) == "1000"
    finally:
        spark.conf.set(PARTITIONS_KEY, before)


def csv_landings(spark, *rows):
    """Landings (file_id, key, text) of one day, each an hour after the one before."""
    day = dt.date(2024, 3, 1)
    return spark.createDataFrame(
        [(i, "d", key, day, dt.datetime(2024, 3, 2, i), bytearray(f"header\n{text}".encode())) for i, key, text in rows],
        "file_id long, dataset string, object_key string, export_date date, landed_at timestamp, body binary")


def test_relanded_keys_are_replaced_without_a_folder_each(spark, scratch):
    def landings(*rows):
        return csv_landings(spark, *rows)

    table = f"{scratch}/table"
    process = landing._csv_batch(table, "d")
    process(landings((1, "k1", "a\nb\n"), (2, "k2", "c\n"), (3, "k3", "d\n")), 0)
    for _ in range(2):  # a replayed batch changes nothing
        process(landings((4, "k1", "e\n"), (5, "k2", "")), 1)
    got = landing.read_ingested(spark, table, APP_EVENT_COLUMNS, CSV_LOAD_DATE_COL).collect()
    assert sorted(r.App_ID for r in got) == ["d", "e"]
    day = f"{table}/{CSV_LOAD_DATE_COL}=2024-03-01"
    assert sorted(os.listdir(day)) == ["batch_id=0", "batch_id=1"]


def test_the_latest_landing_counts_in_whatever_batch_it_comes(spark, scratch):
    table = f"{scratch}/table"
    process = landing._csv_batch(table, "d")
    process(csv_landings(spark, (3, "k", "latest\n"), (2, "k", "second\n")), 0)
    process(csv_landings(spark, (1, "k", "first\n")), 1)
    got = landing.read_ingested(spark, table, APP_EVENT_COLUMNS, CSV_LOAD_DATE_COL).collect()
    assert [r.App_ID for r in got] == ["latest"]
