import pytest

from daylake.plans import members as mb
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    (mb.run_scan_connector, mb.SCAN_CONNECTOR_SQL),
    (mb.run_flatten_member_docs, mb.FLATTEN_MEMBER_DOCS_SQL),
    (mb.run_duplicate_members, mb.DUPLICATE_MEMBERS_SQL),
    (mb.run_member_activity_summary, mb.MEMBER_ACTIVITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_snapshot_replaces_only_its_day(spark, scratch):
    d = data_dir("odd")
    members = mb.read_members(spark, d)
    n = members.count()
    mb.ingest_connector_daily(spark, members, f"{scratch}/t", "2/3/2024")
    first = mb.ingest_connector_daily(spark, members, f"{scratch}/t", "3/3/2024").count()
    again = mb.ingest_connector_daily(spark, members, f"{scratch}/t", "3/3/2024").count()
    table = spark.read.parquet(f"{scratch}/t")
    assert first == again == n and table.count() == 2 * n
    assert assert_same_rows(mb.run_scan_connector(spark, d), duck(d), mb.SCAN_CONNECTOR_SQL) is None
