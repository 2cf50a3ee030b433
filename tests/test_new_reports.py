import datetime as dt
import statistics

import pytest

from daylake.operators import requests
from daylake.plans import baskets, invoices
from daylake.plans import landing as ld
from daylake.sources.landed import current_landings
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    (baskets.run_products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (invoices.run_merge_invoices_trusted_daily, invoices.MERGE_INVOICES_TRUSTED_DAILY_SQL),
    (requests.run_request_payloads, requests.REQUEST_PAYLOADS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)


def _files(spark, bodies, dataset="app_org_events"):
    rows = [(i, dataset, f"k{i}", dt.date(2024, 3, 1 + i), dt.datetime(2024, 3, 9), len(b), bytearray(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_id long, dataset string, object_key string, export_date date, "
                                       "landed_at timestamp, size_bytes long, body binary")


def test_csv_volume_flags_truncated_and_padded_files(spark, scratch):
    # made-up exports: two sound ones, one cut off, one padded, one without records
    bodies = [b"h\n" + b"abc,def\n" * 10, b"h\n" + b'abc,"d\n"\n' * 10, b"h\n" + b"abc,def\n" * 9 + b"abc", b"h\n" + b"abc" * 90 + b"\n", b"h\n"]
    got = {r.file_id: r for r in ld.csv_landing_volume(_files(spark, bodies), f"{scratch}/m").collect()}
    assert [got[i].records for i in range(5)] == [10, 10, 10, 1, 0]
    assert [got[i].suspect for i in range(5)] == [False, False, True, True, True]
    assert got[4].typical == pytest.approx(statistics.median(len(bodies[i]) / got[i].records for i in range(4)))


def test_day_of_empty_files_stays_in_the_drift_report(spark):
    files = _files(spark, [b'[{"a": 1}]', b"[]", b'[{"a": 1, "b": null}]'], ld.INVOICE_DATASET)
    got = [(r.fields, r.added, r.removed) for r in ld.schema_drift_report(files).orderBy("export_date").collect()]
    assert got == [(["a"], [], []), ([], [], ["a"]), (["a", "b"], ["a", "b"], [])]


def test_bodies_are_not_shuffled(spark):
    plan = current_landings(spark.read.parquet(f"{data_dir('sf0.01')}/export_files.parquet")).select("file_id", "body")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text and "Exchange hashpartitioning" not in text


def test_merging_a_day_again_changes_nothing(spark, scratch):
    raw = spark.read.parquet(f"{data_dir('odd')}/invoice_docs.parquet")
    days = sorted(r[0] for r in raw.select(invoices.LOAD_DATE).distinct().collect())
    table = f"{scratch}/trusted"
    invoices.merge_invoices_trusted(spark, raw, table, days[:2], f"{scratch}/work")
    day = raw.where(raw[invoices.LOAD_DATE] == days[2])
    invoices.merge_invoices_trusted_daily(spark, day, table, f"{scratch}/a")
    once = sorted(map(str, spark.read.parquet(table).collect()))
    invoices.merge_invoices_trusted_daily(spark, day, table, f"{scratch}/b")
    assert sorted(map(str, spark.read.parquet(table).collect())) == once
