import collections

import duckdb
import pytest

from daylake.plans import landing, tables
from tests.conftest import data_dir


def test_preview_is_a_sample_of_the_table(spark):
    d = data_dir("odd")
    got = [tuple(r) for r in tables.run_preview(spark, d).collect()]
    table = collections.Counter(tuple(r) for r in spark.read.parquet(f"{d}/app_events.parquet").collect())
    assert len(got) == 20
    assert not collections.Counter(got) - table


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_clean_payload_over_landed_bodies(spark, scale):
    d = data_dir(scale)
    con = duckdb.connect()
    expected = {}
    for fid, body in con.execute(f"SELECT file_id, body FROM read_parquet('{d}/export_files.parquet')").fetchall():
        try:
            expected[fid] = (body.decode("utf-8").replace("b'A", "A") + "\n", None)
        except UnicodeDecodeError:
            expected[fid] = (None, "invalid_utf8")
    got = {r.file_id: (r.text, r.error) for r in landing.run_clean_payload(spark, d).collect()}
    assert got == expected
