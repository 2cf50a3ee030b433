import datetime as dt

import pytest

from daylake.plans import invoices as inv
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    (inv.run_latest_invoice_version, inv.LATEST_INVOICE_VERSION_SQL),
    (inv.run_invoice_daily_totals, inv.INVOICE_DAILY_TOTALS_SQL),
    (inv.run_invoice_total_mismatch, inv.INVOICE_TOTAL_MISMATCH_SQL),
    (inv.run_payment_method_mix, inv.PAYMENT_METHOD_MIX_SQL),
    (inv.run_sku_daily_sales, inv.SKU_DAILY_SALES_SQL),
    (inv.run_top_skus_by_revenue, inv.TOP_SKUS_BY_REVENUE_SQL),
    (inv.run_flatten_invoice_items, inv.FLATTEN_INVOICE_ITEMS_SQL),
    (inv.run_mask_invoice_pii, inv.MASK_INVOICE_PII_SQL),
    (inv.run_invoice_status_daily, inv.INVOICE_STATUS_DAILY_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_merge_matches_latest_versions(spark):
    d = data_dir("odd")
    assert_same_rows(inv.run_merge_invoices_trusted(spark, d), duck(d), inv.MERGE_INVOICES_TRUSTED_SQL)


def test_merge_bulk_equals_one_day_at_a_time_and_remerge_is_noop(spark, scratch):
    raw = spark.read.parquet(f"{data_dir('odd')}/invoice_docs.parquet")
    dates = sorted(r[0] for r in raw.select("DATA_ATUALIZACAO").distinct().collect())
    one_by_one = inv.merge_invoices_trusted(spark, raw, f"{scratch}/trusted", dates, f"{scratch}/work")
    a = sorted(map(str, one_by_one.collect()))
    assert a == sorted(map(str, inv.merge_into_trusted(None, raw).collect()))
    again = inv.merge_invoices_trusted(spark, raw, f"{scratch}/trusted", dates[len(dates) // 2:][:1], f"{scratch}/work2")
    assert a == sorted(map(str, again.collect()))


def test_quantile_ranks_within_one_percent(spark):
    d = data_dir("sf0.01")
    q = {r.store_id: r for r in inv.run_approx_invoice_amount_quantiles(spark, d).collect()}
    latest = inv.latest_versions(spark.read.parquet(f"{d}/invoice_docs.parquet"))
    vals = {}
    for r in latest.where(inv.is_authorized() & latest.total_amount.isNotNull()).select("store_id", "total_amount").collect():
        vals.setdefault(r.store_id, []).append(r.total_amount)
    assert q.keys() == vals.keys()
    for store, vs in vals.items():
        vs.sort()
        n = len(vs)
        assert q[store].invoices == n
        for p, got in ((0.5, q[store].p50), (0.9, q[store].p90), (0.99, q[store].p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


def test_update_instant_reads_offsets_and_default_zone(spark):
    df = spark.createDataFrame([("2024-03-15T08:36:12-03:00",), ("2024-03-15T08:36:12",),
                                ("2024-03-15T11:36:12Z",), ("garbage",), (None,)], "updated_at string")
    got = [r[0] for r in df.select(inv.update_instant()).collect()]
    base = int(dt.datetime(2024, 3, 15, 11, 36, 12, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == [base, base, base, None, None]
